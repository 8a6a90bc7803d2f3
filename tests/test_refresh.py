"""Test that incremental, interrupted and repaired warehouse refreshes match a full refresh."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.awkward_sources import generate_edge_case_tables
from tests.one_go import assert_matches_full_refresh
from tests.support import at, bag, create_df, purchase_payload, write_sources
from tiffin.plans import tables
from tiffin.plans.integrity import IntegrityError, check_warehouse
from tiffin.plans.menus import PRODUCTS, RESTAURANTS, repair_history
from tiffin.plans.refresh import refresh_warehouse
from tiffin.plans.sales import with_product_details
from tiffin.plans.settlement import refresh_settlement
from tiffin.plans.staging import Lookback, stage_deliveries
from tiffin.plans.views import Views
from tiffin.queries.star import order_rejects
from tiffin.reports.sales import find_price_mismatches
from tiffin.session import in_parallel
from tiffin.sources.tables import Sources
from tiffin.storage.maintenance import compact
from tiffin.storage.warehouse import Warehouse

TODAY = date(2025, 1, 15)
TIME_COLUMN_INDEX = {
    "user_docs": 3,
    "restaurant_docs": 2,
    "order_docs": 2,
    "couriers": 2,
    "deliveries": 1,
}


class SimulatedCrash(Exception):
    pass


def visible(source_rows, cutoff):
    """Return the source rows up to and including the cutoff timestamp."""
    end_id = min(
        (event[0] for event in source_rows["bonus_outbox"] if event[1] > cutoff),
        default=float("inf"),
    )
    filtered_rows = {
        name: [row for row in source_rows[name] if row[ts_index] <= cutoff]
        for name, ts_index in TIME_COLUMN_INDEX.items()
    }
    return {
        **source_rows,
        **filtered_rows,
        "bonus_outbox": [
            event for event in source_rows["bonus_outbox"] if event[0] < end_id
        ],
    }


@pytest.mark.parametrize("seed, grain, large", [(2, "month", False), (3, "day", True)])
def test_incremental_runs_with_subsecond_cutoffs_match_full_refresh(
    request, spark, tmp_path, seed, grain, large
):
    if large:
        request.getfixturevalue("as_if_large")
    source_rows = generate_edge_case_tables(seed)
    for run_no, cutoff in enumerate(
        map(at, ("2024-11-01 00:00:00", "2024-12-10 00:00:00.000001", "2025-01-16"))
    ):
        sources = Sources.in_folder(
            spark,
            write_sources(tmp_path / f"sources-{run_no}", visible(source_rows, cutoff)),
        )
        warehouse = refresh_warehouse(
            sources, str(tmp_path / "warehouse"), cutoff.date(), grain=grain
        )
        assert_matches_full_refresh(warehouse, sources, cutoff.date())
        compact(warehouse)
    assert warehouse.read(tables.SETTLEMENT).count() > 10


def test_refresh_recovers_from_repeated_crashes(spark, tmp_path, awkward_folder):
    def inject_crash(failing_jobs, job, load):
        if job in failing_jobs:
            assert job in load.written
            raise SimulatedCrash

    sources = Sources.in_folder(spark, awkward_folder)
    root = str(tmp_path)
    last_run_date = date(2024, 12, 10)
    initial_settlement = bag(
        refresh_warehouse(sources.before(last_run_date), root, last_run_date).read(
            tables.SETTLEMENT
        )
    )
    for failing_jobs in (
        ["order_versions"],
        ["dim_products", "dim_orders"],
        ["fact_product_sales"],
        ["settlement_report"],
    ):
        with pytest.raises(SimulatedCrash):
            refresh_warehouse(
                sources, root, TODAY, before_publish=partial(inject_crash, failing_jobs)
            )
        assert bag(Warehouse(spark, root).read(tables.SETTLEMENT)) == initial_settlement
    assert_matches_full_refresh(refresh_warehouse(sources, root, TODAY), sources, TODAY)


@pytest.mark.usefixtures("as_if_large")
def test_sales_reflect_repaired_dimension_history_and_reassigned_accounts(
    spark, tmp_path, awkward_folder
):
    source_rows = generate_edge_case_tables(seed=1)
    swapped_accounts = [
        (account, {"u1": "u2", "u2": "u1"}.get(user, user))
        for account, user in source_rows["bonus_users"][:-6]
    ]
    corrupted_rows = {
        **source_rows,
        "restaurant_docs": source_rows["restaurant_docs"][::3],
        "bonus_users": [*swapped_accounts, (99, "u3")],
    }
    root = str(tmp_path / "warehouse")
    warehouse = refresh_warehouse(
        Sources.in_folder(spark, write_sources(tmp_path / "flawed", corrupted_rows)),
        root,
        TODAY,
    )

    sources = Sources.in_folder(spark, awkward_folder)
    missing_docs = [
        doc
        for doc in source_rows["restaurant_docs"]
        if doc not in corrupted_rows["restaurant_docs"]
    ]
    late_docs_df = create_df(spark, "restaurant_docs", missing_docs)
    for dimension in (RESTAURANTS, PRODUCTS):
        repair_history(warehouse, dimension, late_docs_df, sources["restaurant_docs"])
    assert_matches_full_refresh(refresh_warehouse(sources, root, TODAY), sources, TODAY)


def test_late_arriving_rows_within_lookback_are_loaded_exactly_once(
    spark, tmp_path, built
):
    source_rows = generate_edge_case_tables(seed=1)
    root = str(tmp_path / "warehouse")
    delayed_tables = (
        "user_docs",
        "restaurant_docs",
        "order_docs",
        "bonus_outbox",
        "deliveries",
    )
    partial_dir = write_sources(
        tmp_path / "partly",
        {**source_rows, **{name: source_rows[name][::2] for name in delayed_tables}},
    )
    refresh_warehouse(Sources.in_folder(spark, partial_dir), root, TODAY)

    sources = Sources.in_folder(spark, write_sources(tmp_path / "whole", source_rows))
    lookback = Lookback(
        documents=timedelta(days=1000), deliveries=timedelta(days=1000), events=10_000
    )
    backfilled = refresh_warehouse(sources, root, TODAY, lookback=lookback)
    assert_matches_full_refresh(backfilled, sources, TODAY)
    for table in (
        tables.STG_ORDERS,
        tables.STG_BONUS_EVENTS,
        tables.DIM_TIMESTAMPS,
        tables.REJECTED_MENUS,
    ):
        assert bag(backfilled.read(table).drop("load_run")) == bag(
            Warehouse(spark, built).read(table).drop("load_run")
        )

    rerun = refresh_warehouse(sources, root, TODAY, lookback=lookback)
    written_tables = {
        table
        for table in rerun.tables()
        if rerun.writes(table) > backfilled.writes(table)
    }
    assert written_tables == {tables.STG_BONUS_RANKS, tables.STG_BONUS_USERS}


def test_run_without_new_rows_writes_only_snapshots_and_preserves_cursors(
    spark, built, awkward_folder
):
    before = Warehouse(spark, built).manifest
    after = refresh_warehouse(
        Sources.in_folder(spark, awkward_folder), built, TODAY
    ).manifest
    assert {
        name for name in after.tables if after.tables[name] != before.tables.get(name)
    } == {
        tables.STG_BONUS_RANKS.name,
        tables.STG_BONUS_USERS.name,
    }
    assert all(
        job.cursor == before.jobs[name].cursor for name, job in after.jobs.items()
    )


def test_new_order_is_appended_and_only_ledger_partitions_are_rewritten(
    spark, tmp_path, awkward_folder
):
    root = str(tmp_path / "warehouse")
    before = refresh_warehouse(Sources.in_folder(spark, awkward_folder), root, TODAY)
    source_rows = generate_edge_case_tables(seed=1)
    ts = at("2025-01-15 12:00")
    source_rows["order_docs"].append(
        ("new", at("2025-01-14"), ts, "CLOSED", {"id": "u1"}, {"id": "r1"})
    )
    source_rows["bonus_outbox"].append(
        (10_000, ts, "bonus_transaction", purchase_payload("new"))
    )
    after = refresh_warehouse(
        Sources.in_folder(spark, write_sources(tmp_path / "more", source_rows)),
        root,
        TODAY,
    )

    def get_rewritten_partitions(table):
        return {
            folder.period
            for folder in before.folders(table)
            if folder not in after.folders(table)
        }

    partitioned_tables = [table for table in after.tables() if table.dated_by]
    assert {
        table: get_rewritten_partitions(table)
        for table in partitioned_tables
        if get_rewritten_partitions(table)
    } == {
        tables.LEDGER: {date(2024, 12, 1), date(2025, 1, 1)},
    }
    assert (
        after.read(tables.SETTLEMENT)
        .filter("settlement_date = '2025-01-14' AND restaurant_id = 'r1'")
        .count()
        == 1
    )
    assert (
        after.read(tables.FACT_SALES).count()
        == before.read(tables.FACT_SALES).count() + 1
    )


def test_report_on_stored_fact_table_matches_report_on_view(
    spark, built, awkward_folder
):
    warehouse = Warehouse(spark, built)
    stored_sales_df = with_product_details(
        warehouse.read(tables.FACT_SALES), warehouse.read(tables.DIM_PRODUCTS)
    )
    assert bag(find_price_mismatches(stored_sales_df)) == bag(
        find_price_mismatches(Views(Sources.in_folder(spark, awkward_folder)).sales)
    )


def test_invalid_transactions_are_quarantined_with_payload(spark, built):
    payloads = {
        event[0]: event[3]
        for event in generate_edge_case_tables(seed=1)["bonus_outbox"]
    }
    invalid_rows = Warehouse(spark, built).read(tables.INVALID_TRANSACTIONS).collect()
    assert all(payloads[row.event_id] == row.event_value for row in invalid_rows)
    assert {row.reason for row in invalid_rows} == {
        "not_object",
        "bad_field",
        "bad_payment",
    }


def test_settlement_refresh_rejects_earlier_run_date(spark, built):
    with pytest.raises(ValueError, match="already reaches"):
        refresh_settlement(Warehouse(spark, built), date(2025, 1, 14))


def test_integrity_check_detects_duplicate_keys_and_orphaned_foreign_keys(
    spark, built, warehouse
):
    valid_warehouse = Warehouse(spark, built)
    tables_to_copy = valid_warehouse.tables()
    in_parallel(
        spark,
        *[
            partial(warehouse.store, table, valid_warehouse.read(table))
            for table in tables_to_copy
        ],
    )
    with warehouse.load("damage") as load:
        load.append(
            tables.FACT_SALES,
            valid_warehouse.read(tables.FACT_SALES)
            .limit(1)
            .withColumn("product_sk", F.lit("none")),
        )
    with pytest.raises(
        IntegrityError,
        match="repeated or null key: 2 rows.*product_sk does not resolve: 1 rows",
    ):
        check_warehouse(warehouse)


def test_strict_mode_fails_on_any_rejected_order(spark, awkward_folder):
    with pytest.raises(IntegrityError, match="cannot be loaded"):
        order_rejects(spark, awkward_folder, strict=True)


@pytest.mark.parametrize(
    "lookback, staged",
    [
        (None, {"first", "tied", "late", "last month"}),
        (timedelta(days=2), {"first", "tied", "late"}),
        (timedelta(0), {"first", "tied"}),
    ],
)
def test_deliveries_at_cursor_or_within_lookback_are_staged(
    spark, warehouse, lookback, staged
):
    dates_by_id = {
        "first": "2024-01-03",
        "tied": "2024-01-03",
        "late": "2024-01-02",
        "last month": "2023-12-01",
    }
    rows = [
        ("o", at(day), delivery_id, *[None] * 6)
        for delivery_id, day in dates_by_id.items()
    ]
    for count in (1, 4):
        stage_deliveries(
            warehouse, create_df(spark, "deliveries", rows[:count]), lookback
        )
    assert bag(warehouse.read(tables.STG_DELIVERIES).select("delivery_id")) == bag(
        (delivery_id,) for delivery_id in staged
    )
