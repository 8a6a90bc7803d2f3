"""Streaming queries. Each replays its sources in three batches, stopping and restarting the job between them."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans import tables
from tiffin.plans.menus import PRODUCTS
from tiffin.plans.orders import ARRIVAL_TS_EXPR, is_closed
from tiffin.plans.sales import SALES_VIEW_COLUMNS
from tiffin.queries.common import create_scratch_warehouse, load_views
from tiffin.queries.star import order_parent_jobs, sale_parent_jobs
from tiffin.session import in_parallel, materialize, make_scratch_path
from tiffin.sources.tables import Sources, read_table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import dimensions, marts, matching, staging
from tiffin.streaming.replay import in_any_order, in_order, replay


def stream_outbox_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each outbox event to an event log exactly once and return the log."""
    target_path = make_scratch_path(spark, "events")
    replay(
        partial(staging.copy_events, target_path),
        in_order(read_table(spark, folder, "bonus_outbox"), "id"),
    )
    return staging.read_copied_events(spark, target_path)


def stream_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest state from a stream of out-of-order versions."""
    docs = in_any_order(read_table(spark, folder, "order_docs"))
    warehouse = _run_stream_job(
        create_scratch_warehouse(spark), staging.keep_latest_orders, docs
    )
    return warehouse.read(staging.LATEST_ORDERS).withColumnRenamed(
        "order_status", "final_status"
    )


def stream_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from a stream of out-of-order documents."""
    docs = in_any_order(read_table(spark, folder, "user_docs"))
    return _run_stream_job(
        create_scratch_warehouse(spark), dimensions.keep_users, docs
    ).read(tables.DIM_USERS)


def stream_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history from menus streamed in timestamp order."""
    docs = in_order(read_table(spark, folder, "restaurant_docs"), "update_ts")
    warehouse = _run_stream_job(
        create_scratch_warehouse(spark),
        partial(dimensions.keep_history, dimension=PRODUCTS),
        docs,
    )
    return warehouse.read(tables.DIM_PRODUCTS).drop("id")


def stream_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed deliveries across micro-batches."""
    deliveries = in_any_order(read_table(spark, folder, "deliveries"))
    return _run_stream_job(
        create_scratch_warehouse(spark), staging.append_new_deliveries, deliveries
    ).read(tables.STG_DELIVERIES)


def stream_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Join each final order version to every delivery of that order, regardless of arrival order."""
    inputs = [
        in_any_order(read_table(spark, folder, name))
        for name in ("order_docs", "deliveries")
    ]
    return _run_stream_job(
        create_scratch_warehouse(spark), matching.match_deliveries, *inputs
    ).read(matching.ORDER_DELIVERIES)


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales fact table from the transaction and order version streams."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    in_parallel(
        spark,
        *order_parent_jobs(warehouse, sources),
        *sale_parent_jobs(warehouse, sources)
    )
    events = in_order(sources["bonus_outbox"], "id")
    docs = in_order(sources["order_docs"], "update_ts")
    return (
        _run_stream_job(warehouse, matching.keep_sales, events, docs)
        .read(tables.FACT_SALES)
        .select(*SALES_VIEW_COLUMNS)
    )


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per restaurant, as published when the transaction stream passed the end of each day."""
    views = load_views(spark, folder)
    closed_orders = materialize(
        views.latest_orders.filter(is_closed()).select(
            "order_key", "restaurant_id", "order_ts"
        )
    )
    job = partial(marts.publish_daily_totals, closed_orders=closed_orders)
    return _run_stream_job(
        create_scratch_warehouse(spark),
        job,
        in_order(views.sources["bonus_outbox"], "event_ts"),
    ).read(marts.DAILY_TOTALS)


def stream_bonus_flow(
    spark: SparkSession, folder: str, lateness: timedelta = timedelta(days=10)
) -> DataFrame:
    """Return bonus spent and granted per day, for the days the watermark has passed."""
    # Use few shuffle partitions: Spark opens a state store for each, and the state is only one row per open day.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    events = in_order(read_table(session, folder, "bonus_outbox"), "event_ts")
    job = partial(marts.publish_bonus_flow, lateness=lateness)
    return _run_stream_job(create_scratch_warehouse(session), job, events).read(
        marts.BONUS_FLOW
    )


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the courier ledger from deliveries in arrival order, ignoring deliveries for frozen months."""
    views = load_views(spark, folder)
    orders = views.orders.select("order_key", "order_ts")
    couriers = views.couriers
    orders, couriers = in_parallel(
        spark, partial(materialize, orders), partial(materialize, couriers)
    )
    job = partial(marts.keep_ledger, orders=orders, couriers=couriers)
    return _run_stream_job(
        create_scratch_warehouse(spark),
        job,
        in_order(views.sources["deliveries"], ARRIVAL_TS_EXPR),
    ).read(tables.LEDGER)


def _run_stream_job(
    warehouse: Warehouse,
    job: Callable[..., StreamingQuery],
    *inputs: Sequence[DataFrame]
) -> Warehouse:
    """Replay ``inputs`` through ``job``, reopening the warehouse on each restart so only persisted state survives."""
    reopen_warehouse = partial(Warehouse, warehouse.spark, warehouse.files.root)
    replay(lambda *streams: job(reopen_warehouse(), *streams), *inputs)
    return reopen_warehouse()
