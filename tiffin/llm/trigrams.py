"""A trigram inverted index, and Boolean trigram queries that prefilter texts for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries ignore ASCII case, so
one index serves all patterns. A query may return false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from tiffin.llm.buffers import Strings

MAX_ALTERNATIVES = 64
_SLICE_BYTES = 1 << 17

# Maps each byte to seven bits: ASCII is lowercased, and all other bytes become DEL.
_CASE_FOLD_TABLE = np.minimum(
    np.frombuffer(bytes(range(256)).lower(), np.uint8), 127
).astype(np.int32)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR over ``parts``, which are trigram codes and nested queries."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


class TrigramIndex:
    """An inverted index from each trigram in a vocabulary to the sorted indices of the texts that contain it."""

    def __init__(self, texts: Strings, vocabulary: Iterable[int]):
        in_vocabulary = np.zeros(1 << 21, bool)
        in_vocabulary[list(vocabulary)] = True
        entries = [np.empty(0, np.int64)]
        for start in range(0, len(texts.data) - 2, _SLICE_BYTES):
            codes = _encode_trigrams(texts.data[start : start + _SLICE_BYTES + 2])
            hits = np.flatnonzero(in_vocabulary.take(codes))
            text_ids = np.searchsorted(texts.offsets, start + hits, side="right") - 1
            in_bounds = start + hits + 3 <= texts.offsets[text_ids + 1]
            entries.append(
                np.unique(
                    codes[hits[in_bounds]].astype(np.int64) << 32 | text_ids[in_bounds]
                )
            )
        self._entries = np.unique(np.concatenate(entries))
        self._count = len(texts)

    def postings(self, trigram: int) -> np.ndarray:
        """Return the indices of the texts that contain ``trigram``."""
        start, stop = np.searchsorted(self._entries, [trigram << 32, trigram + 1 << 32])
        return self._entries[start:stop] & 0xFFFFFFFF

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``. Posting lists are intersected shortest first."""
        if query == MATCH_ALL:
            return np.arange(self._count)
        posting_lists = [
            (
                self.candidates(part)
                if isinstance(part, TrigramQuery)
                else self.postings(part)
            )
            for part in query.parts
        ]
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            sorted(posting_lists, key=len),
        )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a pattern matched with ``re.ASCII``. Returns ``MATCH_ALL`` if no trigram is mandatory."""
    return _build_sequence_query(syntax.parse(pattern, re.ASCII))


def _build_sequence_query(sequence: Iterable) -> TrigramQuery:
    """Expand the pattern into segments with few literal alternatives, requiring one alternative's trigrams for each."""
    required, alternatives = [], {""}
    for kind, value in _flatten_sequence(sequence):
        next_matches = _enumerate_matches(kind, value)
        extended = _cross_concat(alternatives, next_matches)
        if extended is None:
            required.append(_build_alternatives_query(alternatives))
            extended = (
                _cross_concat({text[-2:] for text in alternatives}, next_matches)
                or next_matches
                or {""}
            )
        if next_matches is None and kind is syntax.BRANCH:
            required.append(_or_queries(map(_build_sequence_query, value[1])))
        alternatives = extended
    return TrigramQuery(
        True,
        frozenset([*required, _build_alternatives_query(alternatives)]) - {MATCH_ALL},
    )


def _flatten_sequence(sequence: Iterable) -> Iterator[tuple]:
    """Inline groups and unroll the first repetitions of quantifiers. ``ANY`` stands for any further repetitions."""
    for kind, value in sequence:
        if kind is syntax.SUBPATTERN and not value[1] & re.UNICODE:
            yield from _flatten_sequence(value[3])
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_count, max_count, body = value
            for _ in range(min(min_count, 3)):
                yield from _flatten_sequence(body)
            if max_count > min(min_count, 3):
                yield (
                    (syntax.BRANCH, (None, [[], body]))
                    if max_count == 1
                    else (syntax.ANY, None)
                )
        elif kind not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield kind, value


def _enumerate_matches(kind, value) -> set[str] | None:
    """Return all lowercased strings that a regex element can match, or None if they are too many or not ASCII."""
    if kind is syntax.LITERAL:
        options = [{chr(value).lower()} if value < 127 else None]
    elif kind is syntax.RANGE:
        options = [
            _enumerate_matches(syntax.LITERAL, code_point)
            for code_point in range(min(value[0], 127), min(value[1], 127) + 1)
        ]
    elif kind is syntax.IN:
        options = [_enumerate_matches(*member) for member in value]
    elif kind is syntax.BRANCH:
        options = [
            reduce(
                _cross_concat,
                (_enumerate_matches(*item) for item in _flatten_sequence(branch)),
                {""},
            )
            for branch in value[1]
        ]
    else:
        return None
    return (
        None
        if None in options or len(set().union(*options)) > MAX_ALTERNATIVES
        else set().union(*options)
    )


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _build_alternatives_query(alternatives: set[str]) -> TrigramQuery:
    codes = (
        _encode_trigrams(np.frombuffer(text.encode(), np.uint8)).tolist()
        for text in alternatives
    )
    return _or_queries(TrigramQuery(True, frozenset(trigrams)) for trigrams in codes)


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    operands = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in operands else TrigramQuery(False, operands)


def _encode_trigrams(data: np.ndarray) -> np.ndarray:
    case_folded = _CASE_FOLD_TABLE.take(data)
    return case_folded[:-2] << 14 | case_folded[1:-1] << 7 | case_folded[2:]
