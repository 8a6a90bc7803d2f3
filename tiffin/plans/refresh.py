"""Single entry point for the warehouse's initial build, incremental refresh and recovery after a failure."""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.plans import staging, tables
from tiffin.plans.change_feed import publish_changes
from tiffin.plans.dimensions import load_calendar, load_couriers, load_users
from tiffin.plans.extract import stage_sources
from tiffin.plans.integrity import check_warehouse
from tiffin.plans.ledger import refresh_ledger
from tiffin.plans.menus import load_products, load_restaurants
from tiffin.plans.orders import load_orders
from tiffin.plans.sales import load_sales
from tiffin.plans.settlement import refresh_settlement
from tiffin.schemas import AMOUNT_TYPE
from tiffin.session import in_parallel
from tiffin.sources.tables import Sources
from tiffin.storage.warehouse import LoadTransaction, Warehouse
from tiffin.tariff import STANDARD_TARIFF, Tariff


def refresh_warehouse(
    sources: Sources,
    folder: str,
    today: date,
    *,
    tariff: Tariff = STANDARD_TARIFF,
    grain: str = "day",
    lookback: staging.Lookback = staging.DEFAULT_LOOKBACK,
    strict: bool = False,
    before_publish: Callable[[str, LoadTransaction], None] | None = None,
) -> Warehouse:
    """Refresh the warehouse in ``folder`` from ``sources`` and return it.

    Every job resumes from its own published cursor, so the same call runs the initial build, loads an
    increment, resumes an interrupted refresh, or is a no-op if the warehouse is up to date.
    """
    warehouse = Warehouse(sources.spark, folder, grain, before_publish)
    stage_sources(warehouse, sources, datetime.combine(today, time()), lookback)
    transform(warehouse, today, tariff, strict)
    return warehouse


def transform(
    warehouse: Warehouse,
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
) -> None:
    """Propagate newly staged data through the dimensions and the fact table to the marts.

    Each job waits only for its upstream jobs. Marts are updated only if the star schema passes its integrity checks.
    If a change feed exists, it is updated last.
    """
    run_parallel = partial(in_parallel, warehouse.spark)

    def build_orders() -> None:
        run_parallel(
            partial(load_users, warehouse, tables.USER_VERSIONS),
            partial(load_restaurants, warehouse, tables.RESTAURANT_VERSIONS),
            partial(load_couriers, warehouse, tables.COURIER_POLLS),
        )
        load_orders(warehouse, tables.ORDER_VERSIONS, strict)

    def build_marts() -> None:
        run_parallel(
            build_orders,
            partial(load_products, warehouse, tables.RESTAURANT_VERSIONS),
            partial(load_calendar, warehouse, tables.ORDER_VERSIONS),
        )
        # The fact job validates its own rows. The second check records that, or validates rows written by another job.
        run_parallel(
            partial(load_sales, warehouse, tables.STG_BONUS_EVENTS),
            partial(check_warehouse, warehouse),
        )
        check_warehouse(warehouse)
        run_parallel(
            *[
                partial(job, warehouse, today, tariff)
                for job in (refresh_settlement, refresh_ledger)
            ]
        )

    def stage_latest_documents() -> None:
        staging.stage_documents(warehouse, tables.STG_USERS, tables.USER_VERSIONS)
        staging.stage_documents(
            warehouse, tables.STG_RESTAURANTS, tables.RESTAURANT_VERSIONS
        )
        staging.stage_documents(warehouse, tables.STG_ORDERS, tables.ORDER_VERSIONS)
        staging.stage_courier_roster(warehouse, tables.COURIER_POLLS)

    run_parallel(build_marts, stage_latest_documents)
    if warehouse.has(tables.CHANGE_FEED):
        publish_changes(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control amount total of each main table, computed from the stored data."""
    null_amount = F.lit(None).cast(AMOUNT_TYPE)
    table_names = F.explode(F.lit([table.name for table in tables.CONTROL_AMOUNTS]))
    # Add a zero-count placeholder row per table so that empty tables are reported too.
    dfs = [
        warehouse.spark.range(0, 1, numPartitions=1).select(
            table_names, F.lit(0), null_amount
        )
    ]
    for table, column in tables.CONTROL_AMOUNTS.items():
        amount = F.col(column).cast(AMOUNT_TYPE) if column else null_amount
        dfs.append(warehouse.read(table).select(F.lit(table.name), F.lit(1), amount))
    combined = reduce(DataFrame.union, dfs).toDF("table_name", "rows", "amount")
    return combined.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), sum_amount("amount").alias("amount")
    )
