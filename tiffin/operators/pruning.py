"""Pruning a large stored table to the keys of a much smaller batch without shuffling the table.

Matching always uses Spark's own semi join. The sizes of the two sides only determine the join strategy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.increments import position_literal
from tiffin.operators.lookups import semi_join
from tiffin.session import estimate_bytes_per_core

# Below this threshold, shuffling the table is faster than computing statistics for the batch.
LARGE_BYTES_PER_CORE = 8 << 20
# Broadcasts are rebuilt on the driver for every action, and a refresh has a dozen at a time.
MAX_BROADCAST_BYTES = 32 << 20
_HASH_ENTRY_BYTES = 64


def is_large(table_df: DataFrame) -> bool:
    """Return whether a stored table is large enough to be worth pruning before a join."""
    return estimate_bytes_per_core(table_df) > LARGE_BYTES_PER_CORE


@dataclass(frozen=True)
class BatchKeys:
    """The keys of a batch and their statistics, computed once and reused across lookups.

    ``in_range`` is pushed down to the scan, so where keys grow with time, as document ids and log positions tend to,
    Parquet skips the older row groups. ``few`` is true if the distinct keys fit within ``MAX_BROADCAST_BYTES``.
    """

    keys: DataFrame
    in_range: Column
    few: bool

    @classmethod
    def measured(cls, batch: DataFrame, on: Sequence[str]) -> "BatchKeys":
        """Compute the range and estimated size of the ``on`` keys in ``batch``."""
        keys = batch.select(*on).dropna()
        key_bytes = (
            sum(F.octet_length(F.col(name).cast("string")) for name in on)
            + _HASH_ENTRY_BYTES
        )
        distinct_bytes = F.approx_count_distinct(F.xxhash64(*on)) * F.avg(key_bytes)
        min_key, max_key, estimated_bytes = keys.agg(
            F.min(on[0]), F.max(on[0]), distinct_bytes
        ).first()
        in_range = F.col(on[0]).between(
            position_literal(min_key), position_literal(max_key)
        )
        return cls(keys, in_range, (estimated_bytes or 0) <= MAX_BROADCAST_BYTES)

    def found_in(self, table_df: DataFrame) -> DataFrame:
        """Semi join ``table_df`` to the distinct keys, broadcasting them if they fit and shuffling otherwise."""
        candidates = table_df.filter(self.in_range)
        on = self.keys.columns
        if not self.few:
            return semi_join(candidates, self.keys, on)
        return candidates.join(
            F.broadcast(self.keys.distinct()), on, "left_semi"
        ).select(*table_df.columns)


def filter_to_batch_keys(
    table_df: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the table rows whose key exists in ``batch``. For a large table, batch statistics are computed first."""
    return (
        BatchKeys.measured(batch, on).found_in(table_df)
        if is_large(table_df)
        else semi_join(table_df, batch, on)
    )


def prune_for_join(
    table_df: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prune a large table without changing its matches with ``batch``. Small tables are returned unchanged.

    If the keys are too large to broadcast, only the range filter applies: a semi join would need the very shuffle
    that pruning is meant to avoid.
    """
    if not is_large(table_df):
        return table_df
    batch_keys = BatchKeys.measured(batch, on)
    return (
        batch_keys.found_in(table_df)
        if batch_keys.few
        else table_df.filter(batch_keys.in_range)
    )
