"""Test streams with replayed batches, out-of-order and late data. Final results are also compared with SQL."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, bag, create_df, purchase_payload
from tiffin.plans.menus import PRODUCTS
from tiffin.plans.tables import DIM_PRODUCTS, FACT_SALES, LEDGER
from tiffin.plans.views import Views
from tiffin.queries.star import order_parent_jobs, sale_parent_jobs
from tiffin.session import in_parallel
from tiffin.sources.tables import Sources, read_table
from tiffin.storage.maintenance import compact
from tiffin.storage.warehouse import Table, Warehouse
from tiffin.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    start_foreach_batch,
    start_exactly_once_load,
)
from tiffin.streaming.dimensions import keep_history
from tiffin.streaming.marts import (
    BONUS_FLOW,
    DAILY_TOTALS,
    keep_ledger,
    get_late_bonus_flow,
    publish_bonus_flow,
    publish_daily_totals,
)
from tiffin.streaming.matching import keep_sales
from tiffin.streaming.replay import in_any_order, in_order, replay

# The SQL comparison tests cover the small-table code path, so these tests force the large-table path.
pytestmark = pytest.mark.usefixtures("as_if_large")

COPY_TABLE = Table("stg", "copy")
ORDERS_SCHEMA = "order_key STRING, order_ts TIMESTAMP_NTZ"


@pytest.mark.parametrize("cut", [in_any_order, partial(in_order, order="update_ts")])
def test_replay_batches_contain_each_row_exactly_once(spark, awkward_folder, cut):
    docs_df = read_table(spark, awkward_folder, "order_docs")
    batches = [bag(batch_df) for batch_df in cut(docs_df)]
    assert len(batches) == 3 and all(batches)
    assert batches[0] + batches[1] + batches[2] == bag(docs_df)


def test_batch_committed_before_crash_is_not_reapplied(spark, warehouse, tmp_path):
    def append_batch(load, batch_df):
        load.append(COPY_TABLE, batch_df)

    def commit_and_crash(batch_df, batch_id):
        warehouse.load_once(
            COPY_TABLE.name, batch_id, lambda load: append_batch(load, batch_df)
        )
        raise RuntimeError

    input_dir = str(tmp_path / "inbox")
    spark.range(3).write.parquet(input_dir)
    stream_df = spark.readStream.schema("id BIGINT").parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        start_foreach_batch(
            warehouse,
            COPY_TABLE.name,
            stream_df,
            commit_and_crash,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    spark.range(3, 5).write.mode("append").parquet(input_dir)
    restarted = Warehouse(spark, warehouse.files.root)
    start_exactly_once_load(
        restarted, COPY_TABLE.name, stream_df, append_batch, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert bag(restarted.read(COPY_TABLE)) == bag(spark.range(5))


def test_dimension_history_handles_out_of_order_menus(spark, warehouse, awkward_folder):
    docs_df = read_table(spark, awkward_folder, "restaurant_docs")
    replay(partial(keep_history, warehouse, dimension=PRODUCTS), in_any_order(docs_df))
    assert bag(warehouse.read(DIM_PRODUCTS)) == bag(
        PRODUCTS.versions(docs_df, crowded=False)
    )


def test_sales_stream_handles_early_transactions_and_orders_arriving_newest_first(
    spark, warehouse, awkward_folder
):
    sources = Sources.in_folder(spark, awkward_folder)
    in_parallel(
        spark,
        *order_parent_jobs(warehouse, sources),
        *sale_parent_jobs(warehouse, sources),
    )
    events_df = sources["bonus_outbox"]
    docs_df = sources["order_docs"]
    older_df, newer_df = in_order(docs_df, "update_ts", waves=2)
    replay(
        partial(keep_sales, warehouse),
        [events_df, events_df.limit(0), events_df.limit(0)],
        [docs_df.limit(0), newer_df, older_df],
    )
    stored_df = warehouse.read(FACT_SALES)
    assert bag(stored_df) == bag(Views(sources).sales.select(*stored_df.columns))


def test_daily_totals_are_finalized_when_any_event_passes_end_of_day(spark, warehouse):
    def create_events(*timestamps, event_type="bonus_transaction"):
        rows = [
            (event_id, at(ts), event_type, purchase_payload("o"))
            for event_id, ts in enumerate(timestamps)
        ]
        return create_df(spark, "bonus_outbox", rows)

    def start_query(stream_df):
        published_counts.append(
            warehouse.read(DAILY_TOTALS).count() if warehouse.has(DAILY_TOTALS) else 0
        )
        return publish_daily_totals(warehouse, stream_df, orders_df)

    orders_df = create_df(
        spark,
        f"{ORDERS_SCHEMA}, restaurant_id STRING",
        [("o", at("2024-01-02 12:00"), "r")],
    )
    published_counts = []
    early_df = create_events("2024-01-01")
    on_time_df = create_events("2024-01-02 23:59:59.999999")
    late_df = create_events("2024-01-02", "2024-01-03")
    replay(
        start_query,
        [
            early_df,
            on_time_df,
            create_events("2024-01-03", event_type="rank_changed"),
            late_df,
        ],
    )
    assert published_counts == [0, 0, 0, 1]
    assert bag(warehouse.read(DAILY_TOTALS)) == bag(
        [("r", date(2024, 1, 2), 2, 200, 10, 140)]
    )


def test_late_bonus_events_are_reported_and_stream_tables_are_compacted(
    spark, warehouse
):
    def create_events(*days):
        return create_df(
            spark,
            "bonus_outbox",
            [
                (day, at(f"2024-01-{day}"), "bonus_transaction", purchase_payload("o"))
                for day in days
            ],
        )

    batches = [create_events(10, 10, 12, 20), create_events(10, 11, 19, 30)]
    replay(partial(publish_bonus_flow, warehouse, lateness=timedelta(days=2)), batches)
    compact(warehouse)
    expected_counts = {10: 2, 12: 1, 19: 1, 20: 1}
    assert bag(warehouse.read(BONUS_FLOW)) == bag(
        (date(2024, 1, day), n, 5 * n, 0) for day, n in expected_counts.items()
    )
    assert bag(get_late_bonus_flow(warehouse)) == bag(
        (date(2024, 1, day), 1, 5, 0) for day in (10, 11)
    )
    assert len(warehouse.folders(BONUS_FLOW)) == 1


@pytest.mark.parametrize("grain", ["month", "day"])
def test_redelivery_reassigns_order_until_month_is_finalized(spark, tmp_path, grain):
    def create_delivery(order_id, courier_id, delivered_at):
        return create_df(
            spark,
            "deliveries",
            [
                (
                    order_id,
                    at("2024-01-09"),
                    delivered_at,
                    courier_id,
                    None,
                    at(delivered_at),
                    5,
                    100,
                    0,
                )
            ],
        )

    warehouse = Warehouse(spark, str(tmp_path), grain)
    orders_df = create_df(
        spark, ORDERS_SCHEMA, [("o1", at("2024-01-09")), ("o2", at("2024-01-20"))]
    )
    couriers_df = create_df(
        spark,
        "courier_id STRING, name STRING",
        [(courier_id, None) for courier_id in "abc"],
    )
    batches = [
        create_delivery("o1", "a", "2024-01-10").union(
            create_delivery("o2", "b", "2024-01-21")
        ),
        create_delivery("o1", "b", "2024-02-29 23:59:59"),
        create_delivery("o1", "c", "2024-03-01"),
    ]
    replay(
        partial(keep_ledger, warehouse, orders=orders_df, couriers=couriers_df), batches
    )
    assert bag(warehouse.read(LEDGER).select("courier_id", "orders_count")) == bag(
        [("b", 2)]
    )
