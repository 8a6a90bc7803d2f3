"""Skew-tolerant lookup joins.

No broadcast hints are used. Spark broadcasts a side that it has measured to be small,
and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_UNLIMITED_PARTITIONS = 1 << 24


def lookup(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``dimension`` that is unique on the join key."""
    return df.join(prepare_for_skew_join(dimension), list(on), how)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return lookup(df, other.select(*on).distinct(), on, "left_semi").selectExpr(
        *df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or missing from ``other``."""
    return lookup(df, other.select(*on).distinct(), on, "left_anti").selectExpr(
        *df.columns
    )


def prepare_for_skew_join(dimension: DataFrame) -> DataFrame:
    """Make joins against ``dimension`` eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    dimension that was just grouped by the join key would keep its partitioning and prevent that.
    This coalesce moves no rows; it only hides the existing partitioning from the planner.
    """
    return dimension.coalesce(_UNLIMITED_PARTITIONS)
