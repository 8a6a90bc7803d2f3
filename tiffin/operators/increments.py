"""High-water mark helpers for incremental loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_literal

Position = int | datetime


def position_literal(position: Position) -> Column:
    """Convert a load position to a literal that Spark can push down to the source."""
    return (
        timestamp_literal(position)
        if isinstance(position, datetime)
        else F.lit(position)
    )


def filter_after_position(
    df: DataFrame, column: str, position: Position | None
) -> DataFrame:
    """Return the rows strictly after ``position``, or all rows if there is no position yet."""
    return (
        df
        if position is None
        else df.filter(F.col(column) > position_literal(position))
    )


def null_if_after(column: str, upper_bound: Position | None) -> Column:
    """Return ``column`` with values above ``upper_bound``, if given, replaced by null."""
    return (
        F.col(column)
        if upper_bound is None
        else F.when(F.col(column) <= position_literal(upper_bound), F.col(column))
    )


def get_high_water_mark(
    df: DataFrame, column: str, upper_bound: Position | None = None
) -> Position | None:
    """Return the maximum of ``column`` up to ``upper_bound``, or ``None`` if there is no such value."""
    return df.agg(F.max(null_if_after(column, upper_bound))).first()[0]
