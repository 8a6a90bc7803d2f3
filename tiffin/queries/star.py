"""Queries that load the dimensions, the sales fact table and the two data marts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.merge import join_before_after
from tiffin.plans import tables
from tiffin.plans.dimensions import load_calendar, load_couriers, load_users
from tiffin.plans.ledger import restate_ledger
from tiffin.plans.menus import load_products, load_restaurants
from tiffin.plans.orders import (
    ORDER_VIEW_COLUMNS,
    load_orders,
    fail_on_rejects,
    build_reject_rows,
)
from tiffin.plans.sales import (
    SALES_VIEW_COLUMNS,
    invalid_transactions,
    load_sales,
    payment_lines,
)
from tiffin.plans.staging import NO_LOOKBACK, stage_accounts, stage_deliveries
from tiffin.queries.common import (
    TODAY,
    create_scratch_warehouse,
    load_previous_and_current_sources,
    load_views,
)
from tiffin.reports import operations
from tiffin.session import in_parallel, materialize
from tiffin.sources.tables import Sources
from tiffin.storage.updates import set_aside
from tiffin.storage.warehouse import Table, Warehouse


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after two runs, marking rows as inserted, updated or unchanged by the second."""
    before_df, after_df = _load_and_replay(
        spark, folder, load_users, "user_docs", tables.DIM_USERS
    )
    joined_df = join_before_after(
        before_df, after_df.drop("update_ts"), tables.DIM_USERS.key
    )
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged' ELSE 'updated' END"
    return joined_df.selectExpr(
        "new.id",
        "user_id",
        "new.user_name",
        "new.user_login",
        f"{action_expr} AS last_action",
    )


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of restaurant names after two runs."""
    return _load_and_replay(
        spark, folder, load_restaurants, "restaurant_docs", tables.DIM_RESTAURANTS
    )[-1]


def dim_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension after two runs, with one row per second in which a finished order was placed."""
    return _load_and_replay(
        spark, folder, load_calendar, "order_docs", tables.DIM_TIMESTAMPS
    )[-1]


def dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courier dimension after two runs: every courier ever listed, with their latest name."""
    return _load_and_replay(
        spark, folder, load_couriers, "couriers", tables.DIM_COURIERS
    )[-1]


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of product names and prices after two runs."""
    return _load_and_replay(
        spark, folder, load_products, "restaurant_docs", tables.DIM_PRODUCTS
    )[-1]


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored order dimension after a load and a replay of the same documents."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    load_delivered_orders(warehouse, sources)
    load_orders(warehouse, sources["order_docs"])
    return warehouse.read(tables.DIM_ORDERS).select(*ORDER_VIEW_COLUMNS)


def order_rejects(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return finished orders with a missing or unknown date, customer or restaurant; raise on any if ``strict``."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load(tables.REJECTED_ORDERS.name) as load:
        set_aside(
            load,
            tables.REJECTED_ORDERS,
            build_reject_rows(load_views(spark, folder).resolved_orders),
        )
        if strict:
            fail_on_rejects(load)
    return warehouse.read(tables.REJECTED_ORDERS)


def bonus_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid bonus transactions and return the typed payment lines of the valid ones."""
    transactions = materialize(load_views(spark, folder).transactions)
    create_scratch_warehouse(spark).store(
        tables.INVALID_TRANSACTIONS, invalid_transactions(transactions)
    )
    return payment_lines(transactions)


def fact_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sales fact table after a load and a replay of the same events."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    load_fact(warehouse, sources)
    load_sales(warehouse, sources["bonus_outbox"])
    return warehouse.read(tables.FACT_SALES).select(*SALES_VIEW_COLUMNS)


def set_aside_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders and sales, then summarize pending and quarantined rows by table and reason."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    in_parallel(spark, *delivery_jobs(warehouse, sources))
    load_fact(warehouse, sources)
    return operations.summarize_pending_and_quarantined(warehouse)


def settlement_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Build and return the settlement mart: the amount owed to each restaurant for each day before ``today``."""
    return create_scratch_warehouse(spark).store(
        tables.SETTLEMENT, load_views(spark, folder).settlement(today)
    )


def courier_ledger(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return the ledger mart after its initial load: the amount owed to each courier per month."""
    warehouse = create_scratch_warehouse(spark)
    views = load_views(spark, folder)
    with warehouse.load(tables.LEDGER.name) as load:
        restate_ledger(load, views.delivered_orders, views.couriers, today)
    return warehouse.read(tables.LEDGER)


def load_delivered_orders(warehouse: Warehouse, sources: Sources) -> None:
    """Load only the order dimension and its upstream tables, directly from the sources."""
    in_parallel(
        warehouse.spark,
        *order_parent_jobs(warehouse, sources),
        *delivery_jobs(warehouse, sources),
    )
    load_orders(warehouse, sources["order_docs"])


def load_fact(warehouse: Warehouse, sources: Sources) -> None:
    """Load only the sales fact table and its upstream tables, directly from the sources."""

    def load_order_dimension() -> None:
        in_parallel(warehouse.spark, *order_parent_jobs(warehouse, sources))
        load_orders(warehouse, sources["order_docs"])

    in_parallel(
        warehouse.spark, load_order_dimension, *sale_parent_jobs(warehouse, sources)
    )
    load_sales(warehouse, sources["bonus_outbox"])


def order_parent_jobs(
    warehouse: Warehouse, sources: Sources
) -> list[Callable[[], None]]:
    """Return the jobs that load customers and restaurants."""
    return [
        partial(load_users, warehouse, sources["user_docs"]),
        partial(load_restaurants, warehouse, sources["restaurant_docs"]),
    ]


def delivery_jobs(warehouse: Warehouse, sources: Sources) -> list[Callable[[], None]]:
    """Return the jobs that load couriers and deliveries."""
    return [
        partial(load_couriers, warehouse, sources["couriers"]),
        partial(
            stage_deliveries, warehouse, sources["deliveries"], NO_LOOKBACK.deliveries
        ),
    ]


def sale_parent_jobs(
    warehouse: Warehouse, sources: Sources
) -> list[Callable[[], None]]:
    """Return the jobs that load loyalty accounts and products."""
    return [
        partial(stage_accounts, warehouse, sources["bonus_users"]),
        partial(load_products, warehouse, sources["restaurant_docs"]),
    ]


def _load_and_replay(
    spark: SparkSession, folder: str, job: Callable, source: str, table: Table
) -> list[DataFrame]:
    """Return two snapshots of the table: after the previous run, and after the current run and its replay."""
    warehouse = create_scratch_warehouse(spark)
    previous_sources, current_sources = load_previous_and_current_sources(spark, folder)
    job(warehouse, previous_sources[source])
    before_df = warehouse.read(table)
    for _ in range(2):
        job(warehouse, current_sources[source])
    return [before_df, warehouse.read(table)]
