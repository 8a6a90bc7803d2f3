"""Test warehouse commits, cursors, row-level updates and table maintenance."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import bag, create_df, get_physical_plan
from tiffin.operators.merge import merge_replace
from tiffin.plans.staging import stage_append_only
from tiffin.session import in_parallel
from tiffin.storage import manifest
from tiffin.storage.maintenance import compact, list_unreferenced_folders
from tiffin.storage.updates import (
    append_new,
    apply_changes,
    read_change_log,
    reload,
    upsert,
)
from tiffin.storage.warehouse import Table, Warehouse

LOG_TABLE = Table("stg", "log", ("id",))
PARTITIONED_TABLE = Table("dds", "dated", ("id",), dated_by="day")
JANUARY = date(2024, 1, 5)
LATE_JANUARY = date(2024, 1, 25)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id BIGINT, day DATE", values)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.files.root)


def test_failed_job_commits_neither_rows_nor_cursor(warehouse, rows):
    stage_append_only(warehouse, LOG_TABLE, rows((1, JANUARY)), "id")
    with pytest.raises(RuntimeError), warehouse.load(LOG_TABLE.name) as load:
        load.append(LOG_TABLE, load.take(rows((2, JANUARY)), "id"))
        assert load.read(LOG_TABLE).count() == 2
        raise RuntimeError
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert bag(reader.read(LOG_TABLE)) == bag([(1, JANUARY, 1)])
        assert reader.progress(LOG_TABLE.name).cursor == 1


def test_empty_run_creates_table_without_advancing_cursor(warehouse, rows):
    stage_append_only(warehouse, LOG_TABLE, rows((-5, JANUARY)), "id", start=-1)
    assert warehouse.read(LOG_TABLE).count() == 0
    assert warehouse.progress(LOG_TABLE.name).cursor is None
    for _ in range(2):
        stage_append_only(
            reopen_warehouse(warehouse),
            LOG_TABLE,
            rows((-5, JANUARY), (0, JANUARY)),
            "id",
            start=-1,
        )
    assert bag(reopen_warehouse(warehouse).read(LOG_TABLE)) == bag([(0, JANUARY, 2)])


def test_noop_run_writes_no_manifest(warehouse, rows):
    for _ in range(3):
        stage_append_only(warehouse, LOG_TABLE, rows((1, JANUARY)), "id")
    assert reopen_warehouse(warehouse).manifest.number == 1


def test_lookback_lower_bound_is_inclusive(warehouse, rows):
    stage_append_only(warehouse, LOG_TABLE, rows((8, JANUARY), (10, JANUARY)), "id")
    stage_append_only(
        warehouse,
        LOG_TABLE,
        rows(*[(row_id, JANUARY) for row_id in range(12)]),
        "id",
        lookback=3,
    )
    assert bag(warehouse.read(LOG_TABLE).select("id", "load_run")) == bag(
        [(7, 2), (8, 1), (9, 2), (10, 1), (11, 2)]
    )
    assert warehouse.progress(LOG_TABLE.name).cursor == 11


def test_concurrent_writer_is_rejected(warehouse, rows):
    second_writer = reopen_warehouse(warehouse)
    warehouse.store(LOG_TABLE, rows((1, JANUARY)))
    with pytest.raises(FileExistsError):
        second_writer.store(LOG_TABLE, rows((2, JANUARY)))
    assert bag(reopen_warehouse(warehouse).read(LOG_TABLE)) == bag([(1, JANUARY)])


def test_latest_manifest_lookup_spans_directories_and_ignores_drafts(
    monkeypatch, warehouse
):
    monkeypatch.setattr(manifest, "MANIFESTS_PER_SHELF", 2)
    for cursor in range(1, 6):
        with warehouse.load("count") as load:
            load.advance(cursor)
    warehouse.files.create_text("_manifests/000000003/000000000006.json.draft", "{")
    assert reopen_warehouse(warehouse).progress("count").cursor == 5


def test_parallel_jobs_all_commit(spark, warehouse, rows):
    tables = [Table("stg", f"table_{i}") for i in range(6)]
    in_parallel(
        spark,
        *[partial(warehouse.store, table, rows((1, JANUARY))) for table in tables],
    )
    assert all(reopen_warehouse(warehouse).read(table).count() == 1 for table in tables)


def test_job_cannot_overwrite_concurrent_commit(warehouse, rows):
    with pytest.raises(RuntimeError, match="log"), warehouse.load("slow") as load:
        load.append(LOG_TABLE, rows((1, JANUARY)))
        warehouse.store(LOG_TABLE, rows((2, JANUARY)))
    assert bag(warehouse.read(LOG_TABLE)) == bag([(2, JANUARY)])


def test_store_overwrites_schema_and_reload_preserves_it(spark, warehouse, rows):
    original_df = warehouse.store(LOG_TABLE, rows((1, JANUARY)))
    warehouse.store(LOG_TABLE, create_df(spark, "id BIGINT", [(2,)]))
    with warehouse.load("reload") as load:
        reload(load, LOG_TABLE, create_df(spark, "extra STRING, id INT", [("x", 3)]))
        with pytest.raises(AnalysisException):
            reload(load, LOG_TABLE, create_df(spark, "id DATE", [(JANUARY,)]))
    assert warehouse.read(LOG_TABLE).dtypes == [("id", "bigint")]
    assert bag(warehouse.read(LOG_TABLE)) == bag([(3,)])
    assert bag(original_df) == bag([(1, JANUARY)])


@pytest.mark.parametrize("grain", ["month", "day"])
def test_upsert_writes_only_changed_rows(spark, tmp_path, rows, grain):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    warehouse.store(
        PARTITIONED_TABLE, rows((1, JANUARY), (2, LATE_JANUARY), (3, FEBRUARY))
    )
    folders_before = set(warehouse.folders(PARTITIONED_TABLE))
    warehouse = reopen_warehouse(warehouse)
    with warehouse.load("move") as load:
        upsert(
            load,
            PARTITIONED_TABLE,
            rows((1, FEBRUARY), (4, MARCH)),
            partial(merge_replace, keys=["id"]),
        )
    assert bag(warehouse.read(PARTITIONED_TABLE)) == bag(
        [(1, FEBRUARY), (2, LATE_JANUARY), (3, FEBRUARY), (4, MARCH)]
    )
    assert folders_before < set(warehouse.folders(PARTITIONED_TABLE))
    assert warehouse.read_with_retracted(PARTITIONED_TABLE).count() == 5


def test_changes_are_logged_and_compaction_drops_empty_partitions(warehouse, rows):
    stored_df = warehouse.store(PARTITIONED_TABLE, rows((1, JANUARY), (2, FEBRUARY)))
    assert read_change_log(warehouse, PARTITIONED_TABLE).count() == 0
    with warehouse.load("change") as load:
        apply_changes(
            load, PARTITIONED_TABLE, stored_df, rows((2, FEBRUARY), (3, MARCH))
        )
    assert bag(read_change_log(warehouse, PARTITIONED_TABLE)) == bag(
        [(1, (JANUARY,), None), (3, None, (MARCH,))]
    )
    assert warehouse.read(PARTITIONED_TABLE, [JANUARY]).count() == 0
    assert "Join" not in get_physical_plan(
        warehouse.read(PARTITIONED_TABLE, [FEBRUARY, MARCH])
    )
    compact(warehouse)
    assert warehouse.periods(PARTITIONED_TABLE) == [date(2024, 2, 1), date(2024, 3, 1)]


@pytest.mark.parametrize(
    "table, anywhere",
    [(LOG_TABLE, False), (PARTITIONED_TABLE, False), (PARTITIONED_TABLE, True)],
)
def test_deleted_key_can_be_reinserted_and_compaction_applies_retractions(
    warehouse, rows, table, anywhere
):
    warehouse.store(table, rows((1, JANUARY), (2, JANUARY), (3, MARCH)))
    changes = [
        ([(1, JANUARY)], []),
        ([], [(1, FEBRUARY)]),
        ([(1, FEBRUARY), (2, JANUARY)], [(1, LATE_JANUARY)]),
    ]
    for old_rows, new_rows in changes:
        with warehouse.load("amend") as load:
            load.amend(table, rows(*old_rows), rows(*new_rows), anywhere)
    expected = bag([(1, LATE_JANUARY), (3, MARCH)])
    assert bag(reopen_warehouse(warehouse).read(table)) == expected
    unchanged_folders = {
        folder
        for folder in warehouse.folders(table)
        if folder.period == date(2024, 3, 1)
    }

    compact(reopen_warehouse(warehouse))
    compacted = reopen_warehouse(warehouse)
    assert (
        bag(compacted.read(table))
        == bag(compacted.read_with_retracted(table))
        == expected
    )
    assert not any(folder.retracts for folder in compacted.folders(table))
    assert unchanged_folders <= set(compacted.folders(table))


def test_append_supports_schema_evolution(spark, warehouse, rows):
    with warehouse.load("append") as load:
        load.append(LOG_TABLE, rows((1, JANUARY)))
        load.append(LOG_TABLE, create_df(spark, "note STRING, id BIGINT", [("new", 2)]))
    assert bag(warehouse.read(LOG_TABLE)) == bag([(1, JANUARY, None), (2, None, "new")])


def test_partitioned_table_rejects_null_partition_date(warehouse, rows):
    with pytest.raises(ValueError, match="have no day"):
        warehouse.store(PARTITIONED_TABLE, rows((1, JANUARY), (2, None)))


def test_append_new_skips_existing_key_in_any_partition(warehouse, rows):
    for day in (JANUARY, JANUARY, MARCH):
        with warehouse.load("append") as load:
            append_new(
                load, PARTITIONED_TABLE, rows((1, day), (1, day)), anywhere=day == MARCH
            )
    assert warehouse.writes(PARTITIONED_TABLE) == 1
    assert warehouse.read(PARTITIONED_TABLE).count() == 1


def test_temporary_files_are_deleted_when_job_ends(warehouse, rows):
    with warehouse.load("hold") as load:
        temp_file = Path(
            load.hold(rows((1, JANUARY))).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert not temp_file.exists()


def test_compaction_preserves_rows_and_consumer_offsets(warehouse, rows):
    def consume_new_ids():
        with warehouse.load("follower") as load:
            return sorted(row.id for row in load.unseen(LOG_TABLE).collect())

    for row_id in (1, 2):
        stage_append_only(warehouse, LOG_TABLE, rows((row_id, JANUARY)), "id")
    assert consume_new_ids() == [1, 2]
    stage_append_only(warehouse, LOG_TABLE, rows((3, JANUARY)), "id")
    rows_before = bag(warehouse.read(LOG_TABLE))
    superseded_paths = [
        str(Path(warehouse.files.url(folder.path)).parent)
        for folder in warehouse.folders(LOG_TABLE)[:2]
    ]

    compact(warehouse)
    assert len(warehouse.folders(LOG_TABLE)) == 2
    assert bag(reopen_warehouse(warehouse).read(LOG_TABLE)) == rows_before
    assert consume_new_ids() == [3]
    assert list_unreferenced_folders(warehouse) == superseded_paths


def test_overwritten_partition_is_listed_as_unreferenced(warehouse, rows):
    warehouse.store(PARTITIONED_TABLE, rows((1, JANUARY), (2, FEBRUARY)))
    january_path = warehouse.files.url(warehouse.folders(PARTITIONED_TABLE)[0].path)
    with warehouse.load("replace") as load:
        load.replace(PARTITIONED_TABLE, rows((3, JANUARY)), [JANUARY])
    assert list_unreferenced_folders(warehouse) == [january_path]
