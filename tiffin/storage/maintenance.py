"""Table maintenance for a warehouse that is refreshed many times a day. Run it between refreshes, e.g. nightly."""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from tiffin.operators.pruning import filter_to_batch_keys
from tiffin.session import in_parallel
from tiffin.storage.manifest import DataFolder
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse


def compact(warehouse: Warehouse) -> None:
    """Compact each table up to the last write consumed by all its downstream jobs. Only transient tables lose rows.

    Partitions with tombstones are rewritten without the deleted rows, so reads no longer need a join. Elsewhere, small
    appended folders are merged, at most once. Consumed folders of transient tables, such as change logs, are released.
    """
    with warehouse.load("compaction") as load:
        jobs = [
            partial(
                _compact_table,
                load,
                table,
                _get_fully_consumed_folders(warehouse, table),
            )
            for table in warehouse.tables()
        ]
        in_parallel(warehouse.spark, *jobs)


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List data folders from earlier versions or failed runs that the current manifest does not reference.

    The library never deletes them, since a reader may still be using one; cleanup is left to a retention policy.
    """
    file_store = warehouse.files
    live_paths = {
        folder.path
        for table_manifest in warehouse.manifest.tables.values()
        for folder in table_manifest.folders
    }
    live_parent_paths = {path.rpartition("/")[0] for path in live_paths}
    candidate_paths = []
    for batch_path in file_store.paths("[a-z]*/*/[0-9]*"):
        candidate_paths += (
            file_store.paths(f"{batch_path}/period=*")
            if batch_path in live_parent_paths
            else [batch_path]
        )
    return [file_store.url(path) for path in candidate_paths if path not in live_paths]


def _compact_table(
    load: LoadTransaction, table: Table, settled: list[DataFolder]
) -> None:
    if not table.transient:
        _compact_partitions(load, table, settled)
    if obsolete_folders := [
        folder for folder in settled if folder.retracts or table.transient
    ]:
        load.release(table, obsolete_folders)


def _compact_partitions(
    load: LoadTransaction, table: Table, folders: list[DataFolder]
) -> None:
    modified_periods = _get_modified_partitions(load, table, folders)
    folders_by_period = defaultdict(list)
    for folder in folders:
        if not folder.retracts and (
            folder.period in modified_periods or not folder.merged
        ):
            folders_by_period[folder.period].append(folder)
    folders_to_merge = [
        folder
        for period, group in folders_by_period.items()
        if len(group) > 1 or period in modified_periods
        for folder in group
    ]
    if folders_to_merge:
        load.merge_folders(table, folders_to_merge)


def _get_modified_partitions(
    load: LoadTransaction, table: Table, folders: list[DataFolder]
) -> set[date | None]:
    periods = {folder.period for folder in folders if folder.retracts}
    if table.dated_by is None or None not in periods:
        return periods
    affected_rows = filter_to_batch_keys(
        load.read_with_retracted(table), load.retracted_keys(table, folders), table.key
    )
    return set(affected_rows.agg(F.collect_set(load.period_column(table))).first()[0])


def _get_fully_consumed_folders(warehouse: Warehouse, table: Table) -> list[DataFolder]:
    consumer_offsets = [
        job.seen[table.name]
        for job in warehouse.manifest.jobs.values()
        if table.name in job.seen
    ]
    min_offset = min(consumer_offsets, default=warehouse.writes(table))
    return [
        folder for folder in warehouse.folders(table) if folder.write_no <= min_offset
    ]
