"""Helpers for adding result columns to input DataFrames and cleaning up intermediate shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def row_key() -> Column:
    """Return a key that identifies documents even with null or duplicate ids. Rows with equal id and text share it."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any existing column of that name."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add its other columns, null for unmatched rows."""
    key_name = temp_column_name()
    value_name = temp_column_name()
    packed = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(value_name),
    )
    joined = df.join(packed, join_key == F.col(key_name), "left")
    return with_struct_fields(joined, F.col(value_name)).drop(key_name, value_name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job, for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
