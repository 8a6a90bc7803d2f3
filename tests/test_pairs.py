"""Test the block join for many-to-many joins with keys that are skewed on both sides."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df
from tiffin.operators.pairs import block_join


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_block_join_emits_each_pair_once_regardless_of_key_skew(spark, block_rows):
    row_counts = {
        "both": (90, 11),
        "left": (9, 1),
        "right": (2, 7),
        "lone": (8, 0),
        "": (0, 8),
        "few": (2, 2),
        None: (5, 5),
    }
    # Values repeat and include null, so that some rows are exact duplicates.
    left = [
        (key, n % 40 or None)
        for key, (count, _) in row_counts.items()
        for n in range(count)
    ]
    right = [
        (n % 6 or None, key)
        for key, (_, count) in row_counts.items()
        for n in range(count)
    ]
    input_dfs = create_df(spark, "key STRING, a INT", left), create_df(
        spark, "b INT, key STRING", right
    )
    joined_df = block_join(*input_dfs, ["key"], block_rows)
    assert joined_df.columns == ["key", "a", "b"]
    assert bag(joined_df) == bag(
        (key, a, b)
        for key, a in left
        for b, right_key in right
        if key == right_key and key is not None
    )


def test_block_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(12_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined_df = block_join(
        df.toDF("key", "a"), df.toDF("key", "b"), ["key"], block_rows=256
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 * 4000 + 8000
    assert max(partition_sizes) < sum(partition_sizes) / 3
