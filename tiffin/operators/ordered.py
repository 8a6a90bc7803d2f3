"""Skew-tolerant window operations that spread each key across tasks.

A window partitioned by key runs in a single task per key, however many rows the key has. These operators
split the sort order into range buckets of roughly equal size, process the buckets in parallel, and then
combine only one or two rows per bucket across the key.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tiffin.functions.times import epoch_micros

RANGE_BUCKET_COL = "_slice"
BUCKETS_PER_CORE = 8
MAX_BUCKETS = 8192


def with_range_buckets(
    df: DataFrame, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Add a range bucket number based on ``column``, which must be a non-null number or timestamp.

    Bucket boundaries are quantiles of ``df``, or of ``like`` if that has the same column and is cheaper to
    read. They affect only load balancing, never results. Equal values share a bucket.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    sort_value = (epoch_micros(column) if is_timestamp else F.col(column)).cast(
        "double"
    )
    num_buckets = _get_bucket_count(df.sparkSession)
    values_df = (df if like is None else like).select(sort_value.alias("_position"))
    quantiles = values_df.approxQuantile(
        "_position",
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(quantiles) or {0.0}), inf],
        inputCol="_position",
        outputCol=RANGE_BUCKET_COL,
    )
    bucketed = bucketizer.transform(df.withColumn("_position", sort_value))
    return bucketed.select(
        *df.columns,
        F.col(RANGE_BUCKET_COL).cast("int").alias(RANGE_BUCKET_COL, metadata={}),
    )


def with_preceding_sum(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the running sum of ``value`` over the key's preceding rows, 0 for its first row."""
    return _with_preceding_aggregate(
        bucketed,
        keys,
        order,
        value,
        output_col,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_preceding_max(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the running maximum of ``value`` over the key's preceding rows, null for its first row."""
    return _with_preceding_aggregate(
        bucketed, keys, order, value, output_col, F.max, F.greatest
    )


def with_lag_lead(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add the structs ``previous`` and ``next``: the ``columns`` of the key's adjacent rows, null at either end.

    ``order`` must be unique within a key. Output of ``with_range_buckets`` is processed per bucket;
    other input uses one window per key, which suits keys that are known to have few rows.
    """

    def offset_expr(window_fn: str, partition_cols: Sequence[str]) -> str:
        return f"{window_fn}(struct({', '.join(columns)})) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order})"

    partition_cols = (
        [*keys, RANGE_BUCKET_COL] if RANGE_BUCKET_COL in df.columns else keys
    )
    with_adjacent = df.selectExpr(
        "*",
        f"{offset_expr('lag', partition_cols)} AS previous",
        f"{offset_expr('lead', partition_cols)} AS next",
    )
    if RANGE_BUCKET_COL not in df.columns:
        return with_adjacent
    boundary_rows = with_adjacent.filter("previous IS NULL OR next IS NULL").selectExpr(
        *df.columns,
        f"coalesce(previous, {offset_expr('lag', keys)}) AS previous",
        f"coalesce(next, {offset_expr('lead', keys)}) AS next",
    )
    return (
        with_adjacent.filter("previous IS NOT NULL AND next IS NOT NULL")
        .union(boundary_rows)
        .drop(RANGE_BUCKET_COL)
    )


def _get_bucket_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            shuffle_partitions, BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        MAX_BUCKETS,
    )


def _with_preceding_aggregate(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    partition_cols = [*keys, RANGE_BUCKET_COL]
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_prefixes = (
        bucketed.groupBy(*partition_cols)
        .agg(agg_fn(value).alias("_total"))
        .select(
            *partition_cols,
            agg_fn(F.col("_total")).over(preceding_buckets).alias("_carried"),
        )
    )
    return (
        bucketed.withColumn(output_col, agg_fn(value).over(preceding_rows))
        .join(bucket_prefixes, partition_cols, "left")
        .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carried")))
        .drop(RANGE_BUCKET_COL, "_carried")
    )
