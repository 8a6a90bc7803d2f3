"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Only fingerprints are shuffled. They are deduplicated before the search, so any number of exact copies becomes one
row, and each fingerprint has a bounded number of neighbours: 2,080 at Hamming distance 2.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiffin.llm.covering import find_near_pairs
from tiffin.llm.rows import releasing_shuffles, row_key, temp_column_name
from tiffin.operators.graph import connected_components
from tiffin.operators.lookups import lookup
from tiffin.session import materialize
from tiffin.storage.scratch import Scratch

SEED = 42
_SHINGLES_PER_BLOCK = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned fingerprint, whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` words joined
    by spaces, or all words if there are fewer. A repeated shingle counts each time. A text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each input row's ``key`` (see ``rows.row_key``), ``fingerprint`` (the 64 bits as a long) and group.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and each connected component is a group.
    ``group`` identifies it by one of its fingerprints and ``component_id`` by its smallest ``doc_id``.

    Null texts and texts with no words have fingerprint 0 and are linked like any other. Duplicate rows share a group.
    Rows with a null id are grouped too; ``component_id`` is null only if every id in the group is null.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = np.fromiter(
            (compute_simhash(text.as_py() or b"", shingle_words) for text in texts),
            np.uint64,
        )
        return pa.array(values.view(np.int64))

    spark = documents.sparkSession
    fingerprints = documents.select(
        row_key().alias("key"),
        simhash_udf(F.col("text").cast("binary")).alias("fingerprint"),
    )
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        fingerprints = materialize(fingerprints)
        fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first"), F.count("*").alias("n")
        )
        distinct = scratch.hold(fingerprint_stats)
        edges = find_near_pairs(distinct, max_distance).selectExpr(
            "high AS node", "low AS parent"
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
        grouped = distinct.join(roots, "fingerprint", "left").withColumn(
            "group", F.coalesce("root", "fingerprint")
        )
        group_stats = grouped.groupBy("group").agg(
            F.min("first").alias("component_id"), F.sum("n").alias("members")
        )
        duplicates = lookup(
            grouped, group_stats.filter("members > 1"), ["group"], "inner"
        )
        duplicates = materialize(
            duplicates.select("fingerprint", "group", "component_id")
        )
    return lookup(fingerprints, duplicates, ["fingerprint"]).selectExpr(
        "key",
        "fingerprint",
        "coalesce(group, fingerprint) AS group",
        "coalesce(component_id, key.doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, nulls last.

    The documents are anti-joined against only the duplicate keys. A retained row that itself occurs more than once
    is then added back once.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_key = F.min_by(
        "key", F.struct(F.col("key.doc_id").isNull(), "key")
    ).alias("keeper")
    duplicate_groups = (
        groups.groupBy("group")
        .agg(canonical_key, F.count("*").alias("members"))
        .filter("members > 1")
    )
    key_counts = (
        lookup(groups, duplicate_groups, ["group"], "inner")
        .groupBy("key", F.expr("key = keeper AS stays"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))

    key_name = temp_column_name()
    keyed = documents.withColumn(key_name, row_key())
    unique_rows = keyed.join(
        duplicate_keys.select(F.col("key").alias(key_name)), key_name, "left_anti"
    )
    repeated_rows = keyed.join(
        materialize(
            duplicate_keys.filter("stays").select(F.col("key").alias(key_name))
        ),
        key_name,
        "left_semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates([key_name])).drop(key_name)
