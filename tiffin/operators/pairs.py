"""Salted many-to-many joins for keys that may be skewed on both sides.

Adaptive query execution splits a join by input size, but the output of such a key is the product of its
two sides: a few megabytes can leave one task with billions of rows to write. These keys are therefore salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookups import anti_join, lookup

BLOCK_ROWS = 1024
TASKS_PER_CORE = 4


def block_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join two stored tables, distributing each skewed key across the cluster.

    A key with more than ``block_rows`` rows on either side is hashed into blocks, and each pair of left
    and right blocks gets its own salted join key. All other keys are joined without salting.
    """
    num_partitions = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    block_counts = tagged_keys.groupBy(*on).agg(
        F.expr(
            f"least(ceil(count_if(_is_left) / {block_rows}), {num_partitions}) AS _left_blocks"
        ),
        F.expr(
            f"least(ceil(count_if(NOT _is_left) / {block_rows}), {num_partitions}) AS _right_blocks"
        ),
    )
    skewed_keys = block_counts.filter("_left_blocks > 1 OR _right_blocks > 1")
    if skewed_keys.isEmpty():
        return left.join(right, list(on))

    salted_key = [*on, "_left", "_right"]
    matched_keys = skewed_keys.filter("_left_blocks > 0 AND _right_blocks > 0")

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_blocks")).alias(side)
        other_salts = F.expr(
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}"
        )
        # Set the partition count explicitly, or Spark would coalesce these small partitions again.
        return (
            lookup(df, matched_keys, on, "inner")
            .select(*df.columns, salt, other_salts)
            .repartition(num_partitions, *salted_key)
        )

    salted_join = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_key
    )
    unsalted_join = anti_join(left, skewed_keys, on).join(
        anti_join(right, skewed_keys, on), list(on)
    )
    return unsalted_join.unionByName(salted_join.drop("_left", "_right"))
