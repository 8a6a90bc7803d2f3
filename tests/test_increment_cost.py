"""Check that incremental refresh I/O scales with the batch size, not the warehouse size."""

from collections import Counter
from datetime import date

import pyarrow.dataset as ds
import pytest

from tests.awkward_sources import generate_edge_case_tables
from tests.one_go import assert_matches_full_refresh
from tests.support import at, bag, create_df, write_sources
from tiffin.plans import tables
from tiffin.plans.change_feed import (
    TRACKED_TABLES,
    apply_change_feed,
    publish_changes,
    select_published_columns,
)
from tiffin.plans.integrity import build_pending_checks
from tiffin.plans.refresh import refresh_warehouse
from tiffin.plans.staging import stage_deliveries, stage_append_only
from tiffin.queries.common import TODAY
from tiffin.sources.tables import Sources
from tiffin.storage.maintenance import compact
from tiffin.storage.warehouse import LoadTransaction, Warehouse


@pytest.fixture(scope="module")
def three_changes(spark, awkward_folder, tmp_path_factory):
    """Build a warehouse, then refresh it after cancelling a closed order, renaming a customer and repricing a menu."""
    base_dir = tmp_path_factory.mktemp("three-changes")
    before = refresh_warehouse(
        Sources.in_folder(spark, awkward_folder), str(base_dir / "warehouse"), TODAY
    )
    publish_changes(before)
    sale = (
        before.read(tables.FACT_SALES)
        .filter("order_status = 'CLOSED'")
        .orderBy("order_ts", "order_key")
        .first()
    )
    source_rows = generate_edge_case_tables(seed=1)
    ts = at("2025-01-15 12:00")
    parent_refs = [{"id": sale.user_id}, {"id": sale.restaurant_id}]
    source_rows["order_docs"].append(
        (sale.order_key, sale.order_ts, ts, "CANCELLED", *parent_refs)
    )
    source_rows["user_docs"].append(("u3", "Renamed", None, ts))
    _, name, _, _ = max(
        (doc for doc in source_rows["restaurant_docs"] if doc[0] == "r1"),
        key=lambda doc: doc[2],
    )
    source_rows["restaurant_docs"].append(
        ("r1", name, ts, [{"_id": "p", "name": "soup", "price": 7}])
    )
    sources = Sources.in_folder(spark, write_sources(base_dir / "sources", source_rows))
    return before, refresh_warehouse(sources, before.files.root, TODAY), sources, sale


@pytest.fixture
def opened_periods(monkeypatch):
    """Record which of each table's own partitions are scanned when appending to it."""
    scanned_partitions = {}
    original_append = LoadTransaction.append_if_any

    def spy_append(load, table, rows):
        scanned_partitions[table] = {
            path.split("/")[-2]
            for path in rows.inputFiles()
            if f"/{table.name}/" in path
        }
        return original_append(load, table, rows)

    monkeypatch.setattr(LoadTransaction, "append_if_any", spy_append)
    return scanned_partitions


def test_small_batch_writes_only_changed_rows_without_rewriting_dimensions_or_facts(
    three_changes,
):
    before, after, sources, sale = three_changes
    rows_written = Counter()
    for table in after.tables():
        if table.layer != "cdm" and table not in (
            tables.STG_BONUS_RANKS,
            tables.STG_BONUS_USERS,
        ):
            assert set(before.folders(table)) <= set(after.folders(table)), table.name
        for folder in set(after.folders(table)) - set(before.folders(table)):
            rows_written[table] += (
                0
                if folder.retracts
                else ds.dataset(after.files.url(folder.path)).count_rows()
            )

    single_change_tables = (
        tables.DIM_USERS,
        tables.DIM_ORDERS,
        tables.STG_USERS,
        tables.STG_RESTAURANTS,
        tables.STG_ORDERS,
    )
    assert [rows_written[table] for table in single_change_tables] == [1] * 5
    assert (
        rows_written[tables.FACT_SALES]
        == before.read(tables.FACT_SALES)
        .filter(f"order_key = '{sale.order_key}'")
        .count()
    )
    active_product_count = (
        before.read(tables.DIM_PRODUCTS)
        .filter("restaurant_id = 'r1' AND year(active_to) = 2099")
        .count()
    )
    assert rows_written[tables.DIM_PRODUCTS] == active_product_count + 1
    replaced_folders = set(before.folders(tables.SETTLEMENT)) - set(
        after.folders(tables.SETTLEMENT)
    )
    assert {folder.period for folder in replaced_folders} == {sale.order_ts.date()}
    assert_matches_full_refresh(after, sources, TODAY)


def test_applying_change_feed_to_old_snapshot_reproduces_new_snapshot(three_changes):
    before, after, *_ = three_changes
    feed_df = after.read(tables.CHANGE_FEED)
    assert {"dim_users", "dim_products", "dim_orders", "settlement_report"} <= {
        row.table_name for row in feed_df.collect()
    }
    for table in TRACKED_TABLES:
        old_df, new_df = (
            select_published_columns(table, snapshot.read(table))
            for snapshot in (before, after)
        )
        assert bag(apply_change_feed(old_df, table, feed_df)) == bag(new_df), table.name


def test_compaction_leaves_change_feed_unchanged(spark, three_changes):
    warehouse = Warehouse(spark, three_changes[1].files.root)
    feed_before = bag(warehouse.read(tables.CHANGE_FEED))
    compact(warehouse)
    warehouse.store(tables.LEDGER, warehouse.read(tables.LEDGER))
    publish_changes(warehouse)
    assert bag(warehouse.read(tables.CHANGE_FEED)) == feed_before


def test_staging_deliveries_scans_only_affected_partitions(
    spark, tmp_path, opened_periods
):
    warehouse = Warehouse(spark, str(tmp_path), "day")
    rows = [
        ("o", at(f"2024-01-0{day}"), f"d{i}", *[None] * 6)
        for i, day in enumerate((1, 3, 2, 2))
    ]
    for batch in (rows[:3], rows[2:]):
        stage_deliveries(warehouse, create_df(spark, "deliveries", batch))
    assert opened_periods[tables.STG_DELIVERIES] == {"period=2024-01-02"}
    assert warehouse.read(tables.STG_DELIVERIES).count() == 4


def test_staging_scans_only_partitions_in_lookback_window(
    spark, tmp_path, opened_periods
):
    warehouse = Warehouse(spark, str(tmp_path), "day")
    docs_df = create_df(
        spark,
        "user_docs",
        [("u", None, None, at(f"2024-01-0{day}")) for day in (1, 5, 6)],
    )
    for _ in range(2):
        stage_append_only(
            warehouse,
            tables.USER_VERSIONS,
            docs_df,
            "update_ts",
            lookback=date(2024, 1, 6) - date(2024, 1, 4),
        )
    assert opened_periods[tables.USER_VERSIONS] == {
        "period=2024-01-05",
        "period=2024-01-06",
    }


def test_integrity_check_examines_only_rows_sharing_a_key_with_new_rows(
    spark, built, as_if_large
):
    warehouse = Warehouse(spark, built)
    with pytest.raises(InterruptedError), warehouse.load("integrity_check") as load:
        load.append(
            tables.DIM_ORDERS,
            load.read(tables.DIM_ORDERS).filter("courier_sk IS NOT NULL").limit(1),
        )
        checked_row_counts = [
            check_df.count()
            for check_df in build_pending_checks(warehouse, load).values()
        ]
        raise InterruptedError
    assert checked_row_counts == [2] * 5
