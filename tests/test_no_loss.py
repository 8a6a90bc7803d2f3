"""Check that rows are loaded exactly once, regardless of column types, clock skew or ingestion path."""

from datetime import date
from functools import partial

import pytest

from tests.awkward_sources import generate_edge_case_tables
from tests.one_go import assert_matches_full_refresh
from tests.support import at, bag, create_df, purchase_payload, write_sources
from tiffin.plans import tables
from tiffin.plans.dimensions import load_users
from tiffin.plans.integrity import IntegrityError
from tiffin.plans.ledger import first_open_month, restate_ledger, get_restatement_start
from tiffin.plans.staging import stage_deliveries, stage_documents, stage_append_only
from tiffin.plans.views import Views
from tiffin.queries.common import LAST_RUN, TODAY, build_refreshed_warehouse
from tiffin.queries.star import load_fact
from tiffin.sources.tables import Sources
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.matching import keep_sales
from tiffin.streaming.replay import replay


@pytest.mark.parametrize("large", [False, True])
def test_narrower_account_id_type_produces_same_fact_table(
    request, spark, warehouse, awkward_folder, large
):
    if large:
        request.getfixturevalue("as_if_large")
    bigint_sources = Sources.in_folder(spark, awkward_folder)
    accounts_df = bigint_sources["bonus_users"].selectExpr(
        "int(id) AS id", "order_user_id"
    )
    int_sources = Sources(
        spark,
        lambda name: accounts_df if name == "bonus_users" else bigint_sources[name],
    )
    for sources in (int_sources.before(LAST_RUN), int_sources):
        load_fact(warehouse, sources)
    fact_df = warehouse.read(tables.FACT_SALES)
    assert bag(fact_df) == bag(Views(bigint_sources).sales.select(*fact_df.columns))


def test_streaming_between_batch_refreshes_creates_no_duplicates(
    spark, tmp_path, awkward_folder
):
    sources = Sources.in_folder(spark, awkward_folder)
    root = str(tmp_path)
    warehouse = build_refreshed_warehouse(sources.before(LAST_RUN), LAST_RUN, root)
    replay(
        partial(keep_sales, warehouse),
        [sources["bonus_outbox"].filter("id % 2 = 0")],
        [sources["order_docs"]],
    )
    warehouse = build_refreshed_warehouse(sources, TODAY, root)
    assert_matches_full_refresh(warehouse, sources, TODAY)
    assert set(
        bag(warehouse.read(tables.INVALID_TRANSACTIONS).select("event_id")).values()
    ) == {1}


def test_load_with_duplicate_sale_fails_without_committing(spark, warehouse, tmp_path):
    ts = at("2024-01-01")
    source_rows = {
        "bonus_users": [(1, "u")],
        "user_docs": [("u", None, None, ts)],
        "restaurant_docs": [("r", None, ts, [{"_id": "p"}])],
        "order_docs": [("o", ts, ts, "CLOSED", {"id": "u"}, {"id": "r"})],
        "bonus_outbox": [(1, ts, "bonus_transaction", purchase_payload("o"))] * 2,
    }
    with pytest.raises(IntegrityError, match="repeated or null key"):
        load_fact(
            warehouse,
            Sources.in_folder(spark, write_sources(tmp_path / "sources", source_rows)),
        )
    committed = Warehouse(spark, warehouse.files.root)
    assert not committed.has(tables.FACT_SALES) and not committed.has(
        tables.RESOLVED_EVENTS
    )
    assert committed.progress(tables.FACT_SALES.name).cursor is None


def test_incremental_polling_stages_every_payable_delivery_once(spark, warehouse):
    deliveries = generate_edge_case_tables(seed=1)["deliveries"]
    payable_ids = set()
    for now in map(
        at, ("2024-10-02", "2024-11-02", "2024-12-01 12:00", "2024-12-31", "2025-01-16")
    ):
        arrived_rows = [
            row for row in deliveries if max(row[1], row[5] or row[1]) < now
        ]
        payable_ids |= {
            row[2]
            for row in arrived_rows
            if row[1].date() >= first_open_month(now.date())
        }
        stage_deliveries(
            warehouse, create_df(spark, "deliveries", arrived_rows), now=now
        )
    staged_ids = [
        row.delivery_id for row in warehouse.read(tables.STG_DELIVERIES).collect()
    ]
    assert len(staged_ids) == len(set(staged_ids)) and payable_ids <= set(staged_ids)


def test_future_dated_document_is_staged_once_without_advancing_cursor(
    spark, warehouse
):
    dates_by_key = {
        "first": "2024-01-01",
        "wrong clock": "2099-01-01",
        "later": "2024-01-03",
    }
    docs = [(key, None, None, at(day)) for key, day in dates_by_key.items()]
    for count, now in ((2, "2024-01-02"), (3, "2024-01-04"), (3, "2024-01-05")):
        stage_append_only(
            warehouse,
            tables.USER_VERSIONS,
            create_df(spark, "user_docs", docs[:count]),
            "update_ts",
            now=at(now),
        )
        load_users(warehouse, tables.USER_VERSIONS)
        stage_documents(warehouse, tables.STG_USERS, tables.USER_VERSIONS)
    for table in (tables.USER_VERSIONS, tables.DIM_USERS, tables.STG_USERS):
        assert bag(warehouse.read(table).select(table.key[0])) == bag(
            (key,) for key in dates_by_key
        )
    assert warehouse.progress(tables.USER_VERSIONS.name).cursor == at("2024-01-03")


def test_future_dated_delivery_does_not_block_later_arrivals(spark, warehouse):
    rows = [
        ("o", at(day), day, *[None] * 6)
        for day in ("2024-01-01", "2099-01-01", "2024-01-03")
    ]
    for count, now in ((2, "2024-01-02"), (3, "2024-01-04")):
        stage_deliveries(
            warehouse, create_df(spark, "deliveries", rows[:count]), now=at(now)
        )
    assert warehouse.read(tables.STG_DELIVERIES).count() == 3


def test_ledger_backfills_months_missed_during_outage(spark, warehouse):
    schema = "courier_id STRING, order_ts TIMESTAMP_NTZ, rate INT, sum DECIMAL(14,2), tip_sum DECIMAL(14,2)"
    days = [
        "2024-07-05",
        "2024-09-05",
        "2024-07-06",
        "2024-09-25",
        "2024-10-05",
        "2024-11-05",
        "2025-01-05",
    ]
    couriers_df = create_df(spark, "courier_id STRING, name STRING", [("c", None)])
    for count, today in ((2, date(2024, 9, 20)), (7, TODAY)):
        with warehouse.load(tables.LEDGER.name) as load:
            restate_ledger(
                load,
                create_df(
                    spark, schema, [("c", at(day), 5, 100, 0) for day in days[:count]]
                ),
                couriers_df,
                today,
            )
    monthly_counts_df = warehouse.read(tables.LEDGER).select(
        "settlement_month", "orders_count"
    )
    assert bag(monthly_counts_df) == bag([(7, 1), (9, 2), (10, 1), (11, 1), (1, 1)])


@pytest.mark.parametrize(
    "last_run, first_restated",
    [
        ("2025-03-01", "2025-02-01"),
        ("2025-01-14", "2024-12-01"),
        ("2024-12-01", "2024-12-01"),
        ("2024-11-30", "2024-10-01"),
    ],
)
def test_closed_months_reopen_only_after_a_full_month_without_a_run(
    last_run, first_restated
):
    cursor = at(str(first_open_month(at(last_run).date())))
    assert get_restatement_start(cursor, TODAY) == at(first_restated).date()
