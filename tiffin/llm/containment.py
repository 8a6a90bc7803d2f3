"""Exact shingle containment of short target texts in documents, used to verify candidates in both MinHash searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.rows import row_key
from tiffin.llm.words import normalized_words, shingle_hashes
from tiffin.operators.lookups import prepare_for_skew_join
from tiffin.session import materialize

# Each index row holds an id and a few numbers, so this limit keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def with_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of its word shingle hashes."""
    return rows.withColumn(
        "shingles", shingle_hashes(normalized_words(F.col("text")), shingle_words)
    ).drop("text")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    return documents.select(row_key().alias("key"), "text")


def materialize_index(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for a broadcast join if the row count is small enough, or else for a skew join."""
    index_df = materialize(rows)
    return (
        F.broadcast(index_df)
        if index_df.count() <= MAX_BROADCAST_ROWS
        else prepare_for_skew_join(index_df)
    )


def verify_candidates(
    documents: DataFrame,
    targets: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return the (key, target) pairs whose document contains at least ``threshold`` of the target's distinct shingles.

    ``targets`` has one row per target text, with columns ``target`` and ``shingles``. Shingles are recomputed only
    for documents in ``candidates``, and only once per document regardless of its number of candidates.
    """
    candidates = materialize_index(candidates.select("key", "target").distinct())
    distinct_shingles = F.array_distinct("shingles")
    postings = targets.select(
        "target",
        F.size(distinct_shingles).alias("size"),
        F.explode(distinct_shingles).alias("shingle"),
    )
    candidate_documents = select_keyed_texts(documents).join(
        candidates.select("key"), "key", "left_semi"
    )
    return (
        with_shingles(candidate_documents, shingle_words)
        .select("key", F.explode_outer(distinct_shingles).alias("shingle"))
        .join(materialize_index(postings), "shingle")
        .join(candidates, ["key", "target"], "left_semi")
        .groupBy("key", "target")
        .agg((F.size(F.collect_set("shingle")) / F.max("size")).alias("containment"))
        .filter(F.col("containment") >= threshold)
    )


def min_required_shingles(size: int, threshold: float) -> int:
    """Return the minimum number of matching shingles, out of ``size``, needed to reach ``threshold``."""
    lower_bound = int(size * threshold)
    return lower_bound if lower_bound / size >= threshold else lower_bound + 1


def validate_rates(threshold: float, miss_rate: float) -> None:
    """Raise ``ValueError`` for settings that no sketch size or band count can satisfy."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
