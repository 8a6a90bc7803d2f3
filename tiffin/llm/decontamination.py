"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. As in
LSH Ensemble (Zhu et al., VLDB 2016), items are therefore partitioned by size, and each partition derives its own
sketch parameters from the containment threshold. For each partition, documents are split into overlapping
windows just wide enough to contain any of its items. Items and windows get bottom-k MinHash sketches. Pairs that
share a sketch value become candidates, which are then verified by exact shingle containment.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.containment import (
    materialize_index,
    validate_rates,
    select_keyed_texts,
    min_required_shingles,
    with_shingles,
    verify_candidates,
)
from tiffin.llm.rows import row_key, join_lookup
from tiffin.llm.words import index_range
from tiffin.session import materialize


@dataclass(frozen=True)
class SizePartition:
    """MinHash sketch parameters for items with more than ``span / 2`` and at most ``span`` shingles."""

    span: int
    sketch_size: int

    @classmethod
    def tuned(
        cls, span: int, fewest_shingles: int, threshold: float, miss_rate: float
    ) -> "SizePartition":
        """Choose the smallest sketch whose false negative rate for the smallest item is at most ``miss_rate``.

        A window's k smallest hashes are a random sample of its shingles. Any of them that belongs to the item
        is also among the item's smallest hashes, after allowing for item shingles missing from the window.
        """
        window_size = 2 * span
        min_shared = min_required_shingles(fewest_shingles, threshold)
        sketch_size, miss_probability = 0, 1.0
        while miss_probability > miss_rate:
            miss_probability *= (window_size - min_shared - sketch_size) / (
                window_size - sketch_size
            )
            sketch_size += 1
        return cls(span, sketch_size)

    def windows(self, shingles: Column) -> Column:
        """Return a struct of the sketch parameters and window ``starts``.

        Windows overlap by half, so any ``span`` consecutive shingles fall within a single window.
        """
        starts = index_range(
            F.greatest(F.size(shingles) - self.span, F.lit(1)), self.span
        )
        return F.struct(
            F.lit(self.span).alias("span"),
            F.lit(self.sketch_size).alias("size"),
            starts.alias("starts"),
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, an array of each matched ``item_id`` and its exact ``containment``.

    Containment is the fraction of a benchmark item's distinct shingles found in the document, ignoring case and
    punctuation. A passage that is no longer than the item and reaches ``threshold`` is missed with probability at
    most ``miss_rate``, regardless of document length. Matches below the threshold are never reported.

    Documents and items whose text is null or has no words never match. An item shorter than one shingle only matches
    a document consisting of exactly those words. Duplicate documents get the same result, and a duplicate or null
    ``item_id`` is listed once with its highest containment. An empty benchmark flags no documents.
    Empty input produces empty output, and input columns with the same names as the output columns are overwritten.
    """
    validate_rates(threshold, miss_rate)
    items = materialize(_prepare_benchmark_items(benchmark, shingle_words))
    min_sizes = items.groupBy("span").agg(F.min("size")).collect()
    partitions = [
        SizePartition.tuned(span, size, threshold, miss_rate)
        for span, size in sorted(min_sizes) or [(1, 1)]
    ]
    candidates = _build_window_sketches(documents, partitions, shingle_words).join(
        materialize_index(_build_item_sketches(items, partitions, threshold)), "minhash"
    )
    leaks = (
        verify_candidates(documents, items, candidates, shingle_words, threshold)
        .groupBy("key", F.col("target.item_id").alias("item_id"))
        .agg(F.max("containment").alias("containment"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "containment"))).alias(
                "leaks"
            )
        )
    )
    return join_lookup(documents, row_key(), materialize(leaks)).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and add their distinct shingle count and size partition, one of at most 31 powers of two."""
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("version")).alias("target"), "text"
    )
    num_shingles = F.greatest(F.size("shingles"), F.lit(1))
    return (
        with_shingles(items.distinct(), shingle_words)
        .withColumn("size", F.size(F.array_distinct("shingles")))
        .withColumn("span", F.pow(2, F.ceil(F.log2(num_shingles))).cast("int"))
        .filter("size > 0")
    )


def _build_item_sketches(
    items: DataFrame, partitions: list[SizePartition], threshold: float
) -> DataFrame:
    sketch_sizes = F.create_map(
        *(
            F.lit(value)
            for part in partitions
            for value in (part.span, part.sketch_size)
        )
    )
    max_missing_shingles = F.ceil(F.col("size") * (1 - threshold)).cast("int")
    sketch = _bottom_k(
        F.col("shingles"), sketch_sizes[F.col("span")] + max_missing_shingles
    )
    return items.select("target", "span", F.explode(sketch).alias("value")).select(
        "target", _partitioned_minhash()
    )


def _build_window_sketches(
    documents: DataFrame, partitions: list[SizePartition], shingle_words: int
) -> DataFrame:
    """Compute the sketch values of all document windows.

    Windows are exploded into rows because ``slice`` copies the whole array when used inside a lambda.
    """
    window_shingles = F.slice("shingles", F.col("start") + 1, 2 * F.col("span"))
    return (
        with_shingles(select_keyed_texts(documents), shingle_words)
        .select(
            "*",
            F.inline_outer(
                F.array(*(part.windows(F.col("shingles")) for part in partitions))
            ),
        )
        .select("key", "shingles", "span", "size", F.explode("starts").alias("start"))
        .select(
            "key",
            "span",
            F.explode(_bottom_k(window_shingles, F.col("size"))).alias("value"),
        )
        .select("key", _partitioned_minhash())
    )


def _partitioned_minhash() -> Column:
    return F.xxhash64("span", "value").alias("minhash")


def _bottom_k(hashes: Column, k: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
