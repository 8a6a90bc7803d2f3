"""Tokenization and shingling as native column expressions, which run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return an array column equivalent to ``range(0, stop, step)``."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace without normalizing the tokens. A null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def normalized_words(text: Column) -> Column:
    """Return lowercase alphanumeric tokens, so that matching ignores case, spacing and punctuation."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words, in order.

    Fewer than ``width`` words form a single shingle, and an empty array gives no shingles.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        num_shingles = F.least(
            F.size(word_hashes), F.greatest(F.size(word_hashes) - (width - 1), F.lit(1))
        )
        return F.transform(
            index_range(num_shingles),
            lambda i: F.xxhash64(*(F.get(word_hashes, i + k) for k in range(width))),
        )

    return bind(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
