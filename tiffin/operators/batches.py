"""Batching and pagination of an ordered backlog."""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import day, timestamp_literal
from tiffin.operators.lookups import lookup
from tiffin.operators.ordered import (
    RANGE_BUCKET_COL,
    with_preceding_sum,
    with_range_buckets,
)
from tiffin.session import materialize

BLOCK_FANOUT = 8
DEEP_PAGE_ABOVE = 100_000
_BITMAP_BITS = 32768


def get_oldest_batch(changes: DataFrame, ts_col: str, size: int) -> DataFrame:
    """Return the ``size`` oldest distinct rows plus ties, with the batch's last timestamp as ``next_cursor``.

    The cursor is exclusive, so ending a batch inside a tie would permanently skip the remaining tied rows.
    """
    cutoff_date = _estimate_cutoff_date(changes, ts_col, size)
    if cutoff_date is None:
        return changes.withColumn("next_cursor", F.col(ts_col))
    candidates = changes.filter(
        F.col(ts_col).cast("date") <= day(cutoff_date)
    ).distinct()
    cutoff_ts = (
        candidates.select(ts_col)
        .orderBy(ts_col)
        .limit(size)
        .agg(F.max(ts_col))
        .first()[0]
    )
    return (
        changes.filter(F.col(ts_col) <= timestamp_literal(cutoff_ts))
        .distinct()
        .withColumn("next_cursor", timestamp_literal(cutoff_ts))
    )


def get_page(rows: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Return one page of ``rows`` sorted by ``key``, with a zero-based ``position``.

    Rows that share a key must be exact duplicates. Only the keys are ranked; the full rows are joined back
    afterwards. Early pages use a top-N per task. For deep pages that would send too many keys to a single task,
    so the keys are range-partitioned and numbered in parallel.
    """
    keys_df = rows.select(key).distinct()
    if offset + limit <= DEEP_PAGE_ABOVE:
        position = F.row_number().over(Window.orderBy(key)).cast("bigint") + (
            offset - 1
        )
        keys_df = (
            keys_df.orderBy(key)
            .offset(offset)
            .limit(limit)
            .withColumn("position", position)
        )
    else:
        bucketed = materialize(
            keys_df.repartitionByRange(key).withColumn(
                RANGE_BUCKET_COL, F.spark_partition_id()
            )
        )
        numbered = with_preceding_sum(bucketed, [], [key], F.lit(1), "position")
        keys_df = numbered.filter(F.col("position").between(offset, offset + limit - 1))
    return (
        lookup(rows, keys_df, [key], "inner")
        .select("position", *rows.columns)
        .distinct()
        .orderBy("position")
    )


def with_batch_numbers(
    changes: DataFrame, ts_col: str, size: int, start: datetime
) -> DataFrame:
    """Deduplicate and add ``batch_no`` and ``cursor_before``, as if repeating ``get_oldest_batch`` from ``start``.

    Ties extend a batch and shift all later boundaries. Instead of one pass per batch, the timestamps
    are ranked once and the chain of batch boundaries is resolved block by block.
    """
    counts = with_range_buckets(
        changes.distinct().groupBy(ts_col).count(), ts_col, like=changes
    )
    ranked = with_preceding_sum(counts, [], [ts_col], F.col("count"), "earlier")
    ts_ranks = materialize(
        ranked.selectExpr(ts_col, "earlier", "earlier + count AS reach")
    )
    total = ts_ranks.agg(F.max("reach")).first()[0] or 0
    links = ts_ranks.selectExpr("reach", f"reach + {size} AS target", "1L AS batches")
    boundaries = _find_batch_boundaries(links, size, size * BLOCK_FANOUT, total).join(
        ts_ranks, "reach"
    )

    first_batch = _single_row_df(changes).select(
        F.lit(0).cast("bigint"), F.lit(1), timestamp_literal(start)
    )
    batches = first_batch.union(
        boundaries.selectExpr("reach", "int(before + 2)", ts_col)
    ).toDF("taken", "batch_no", "cursor_before")
    # A timestamp belongs to the batch whose rank range contains its first row. Bucketing ranks makes this an equi-join.
    bucketed = batches.selectExpr(
        "*", f"explode(array(taken DIV {size}, taken DIV {size} + 1)) AS bucket"
    )
    in_batch = F.expr(
        f"earlier DIV {size} = bucket AND taken <= earlier AND earlier < taken + {size}"
    )
    numbered = ts_ranks.join(bucketed, in_batch)
    return lookup(
        changes.distinct(),
        numbered.select(ts_col, "batch_no", "cursor_before"),
        [ts_col],
        "inner",
    )


def _estimate_cutoff_date(changes: DataFrame, ts_col: str, size: int) -> date | None:
    """Return a date by whose end there are at least ``size`` distinct rows, falling back to the last date.

    Distinct hashes imply distinct rows, so a daily bitmap of hashes gives a safe lower bound. This
    avoids shuffling the rest of the backlog to deduplicate it.
    """
    distinct_hashes = F.expr("bitmap_count(bitmap_construct_agg(bit)) AS at_least")
    hashed = changes.selectExpr(
        f"date({ts_col}) AS day", f"xxhash64(*) & {_BITMAP_BITS - 1} AS bit"
    )
    daily_counts = hashed.groupBy("day").agg(distinct_hashes)
    cutoff_date = None
    for cutoff_date, min_distinct_rows in sorted(daily_counts.collect()):
        size -= min_distinct_rows
        if size <= 0:
            break
    return cutoff_date


def _find_batch_boundaries(
    links: DataFrame, size: int, span: int, total: int
) -> DataFrame:
    """Return the end rank (``reach``) of each link that ends a batch, and the number of batches ``before`` it.

    A batch ends at the first link whose ``reach`` is at least the batch's target rank, and that link holds
    the next ``target``. The chain enters a block of ``span`` ranks within its first ``size`` links, so each
    block can be compressed to that many shortcut links. These form a smaller chain of the same kind, which
    is solved recursively to find each block's entry point.
    """

    def to_arrays(block: pa.Table) -> tuple[np.ndarray, ...]:
        end_ranks, targets, batch_counts = (
            block.sort_by("reach")[name].to_numpy()
            for name in ("reach", "target", "batches")
        )
        return end_ranks, targets, batch_counts, np.searchsorted(end_ranks, targets)

    def compress_block(block: pa.Table) -> pa.Table:
        end_ranks, targets, batch_counts, next_idx = to_arrays(block)
        idx = np.arange(min(size, len(end_ranks)))
        batch_totals = batch_counts[idx]
        while (in_block := next_idx[idx] < len(end_ranks)).any():
            idx = np.where(in_block, next_idx[idx], idx)
            batch_totals = batch_totals + in_block * batch_counts[idx]
        return pa.table(
            {
                "reach": end_ranks[: len(idx)],
                "target": targets[idx],
                "batches": batch_totals,
            }
        )

    def traverse_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        end_ranks, _, batch_counts, next_idx = to_arrays(block)
        boundaries = []
        for entry in block_entries.to_pylist():
            idx = np.searchsorted(end_ranks, entry["reach"])
            batches_before = entry["before"]
            while idx < len(end_ranks):
                boundaries.append((end_ranks[idx], batches_before))
                idx, batches_before = next_idx[idx], batches_before + batch_counts[idx]
        return pa.table(
            dict(
                zip(
                    ("reach", "before"),
                    np.array(boundaries, dtype=np.int64).reshape(-1, 2).T,
                )
            )
        )

    def group_by_block(rows: DataFrame):
        return rows.selectExpr("*", f"(reach - 1) DIV {span} AS block").groupBy("block")

    if total <= span:
        entry_points = _single_row_df(links).selectExpr(
            f"{size}L AS reach", "0L AS before"
        )
    else:
        compressed = materialize(
            group_by_block(links).applyInArrow(
                compress_block, "reach BIGINT, target BIGINT, batches BIGINT"
            )
        )
        entry_points = _find_batch_boundaries(
            compressed, size, span * BLOCK_FANOUT, total
        )
    return (
        group_by_block(links)
        .cogroup(group_by_block(entry_points))
        .applyInArrow(traverse_block, "reach BIGINT, before BIGINT")
    )


def _single_row_df(like: DataFrame) -> DataFrame:
    return like.sparkSession.range(0, 1, numPartitions=1)
