"""Key-based table updates that write only the affected rows."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.merge import select_change_side, detect_changes, new_rows
from tiffin.operators.pruning import (
    BatchKeys,
    is_large,
    prune_for_join,
    filter_to_batch_keys,
)
from tiffin.storage.warehouse import LoadTransaction, Table, TableReader


def collect_distinct_dates(table: Table, rows: DataFrame) -> list[date] | None:
    """Collect the distinct dates in ``rows`` (at most one per calendar day), or ``None`` for an unpartitioned table."""
    if table.dated_by is None:
        return None
    return rows.agg(F.collect_set(F.expr(table.dated_by).cast("date"))).first()[0]


def find_matching_rows(
    reader: TableReader, table: Table, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the table rows that match a row of ``batch`` on the join keys ``on``.

    For a large table, only the join keys and date are scanned first, to determine which partitions to read in full.
    """
    existing = reader.read(table)
    return (
        _lookup_with_partition_pruning(reader, table, BatchKeys.measured(batch, on))
        if is_large(existing)
        else filter_to_batch_keys(existing, batch, on)
    )


def rows_near(
    load: LoadTransaction, table: Table, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the lookup side of a join with ``batch``: the full table if small, else its materialized matching rows.

    If the batch has too many keys to broadcast, return all rows in its key range, so only the lookup shuffles them.
    """
    existing = load.read(table)
    if not is_large(existing):
        return existing
    keys = BatchKeys.measured(batch, on)
    return (
        load.hold(_lookup_with_partition_pruning(load, table, keys))
        if keys.few
        else existing.filter(keys.in_range)
    )


def _lookup_with_partition_pruning(
    reader: TableReader, table: Table, keys: BatchKeys
) -> DataFrame:
    return keys.found_in(
        reader.read(
            table, collect_distinct_dates(table, keys.found_in(reader.read(table)))
        )
    )


def reload(load: LoadTransaction, table: Table, rows: DataFrame) -> None:
    """Overwrite all rows while preserving the table's schema. Incompatible rows fail the load."""
    load.replace(table, rows.to(load.read(table).schema) if load.has(table) else rows)


def append_new(
    load: LoadTransaction, table: Table, batch: DataFrame, anywhere: bool = False
) -> DataFrame:
    """Append and return the rows whose key is not already in the table.

    Rows with the same key must be exact duplicates, so only the batch's dates are scanned. Set ``anywhere`` to scan
    all partitions if the source may resend an existing key with a different date.
    """
    if not load.has(table):
        load.append(table, batch.distinct())
        return load.read(table)
    existing = prune_for_join(
        load.read(table, None if anywhere else collect_distinct_dates(table, batch)),
        batch,
        table.key,
    )
    appended = load.append_if_any(table, new_rows(existing, batch, table.key))
    return batch.limit(0) if appended is None else appended


def upsert(
    load: LoadTransaction,
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    days: Collection[date] | None = None,
) -> None:
    """Replace the rows matching the batch's keys with ``merge_fn(existing, batch)``, which must operate per key.

    If the dates of the matching rows are known, pass them as ``days`` to prune the remaining partitions.
    """
    if not load.has(table):
        load.replace(table, merge_fn(batch.limit(0), batch))
        return
    if days is None:
        existing = load.hold(find_matching_rows(load, table, batch, table.key))
    else:
        existing = load.hold(
            filter_to_batch_keys(load.read(table, days), batch, table.key)
        )
    load.amend(table, existing, merge_fn(existing, batch))


def delete_rows(load: LoadTransaction, table: Table, rows: DataFrame) -> DataFrame:
    """Delete the given existing ``rows`` from the table and return them."""
    rows = load.hold(rows)
    load.amend(table, rows)
    return rows


def set_aside(
    load: LoadTransaction,
    table: Table,
    rows: DataFrame,
    retried: DataFrame | None = None,
) -> None:
    """Store rows that cannot be loaded, in place of the table's rows that were ``retried``.

    They are a small part of a large result, so they are gathered into a few files rather than one per task.
    """
    if retried is None:
        load.append(table, rows.hint("rebalance"))
    else:
        load.amend(table, retried, rows.hint("rebalance"))


def apply_changes(
    load: LoadTransaction,
    table: Table,
    before: DataFrame,
    after: DataFrame,
    complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Diff the existing rows ``before`` against ``after`` and write only the changes to the table and its change log.

    Derived columns need not be compared or logged: ``complete`` adds them to the rows written to the table.
    """
    changes = load.append_if_any(
        table.changes, detect_changes(before, after, table.key)
    )
    if changes is not None:
        load.amend(
            table,
            select_change_side(changes, "old"),
            complete(select_change_side(changes, "new")),
        )


def read_change_log(reader: TableReader, table: Table) -> DataFrame:
    """Read the change log written by ``apply_changes``, or return an empty DataFrame if there is none."""
    if reader.has(table.changes):
        return reader.read(table.changes)
    empty_df = reader.read(table, days=())
    return detect_changes(empty_df, empty_df, table.key)
