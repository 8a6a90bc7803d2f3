"""Queries for warehouse corrections (new snapshots, dump backfills, missed records) and the change feed."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.plans import tables
from tiffin.plans.change_feed import publish_changes
from tiffin.plans.dumps import backfill_versions
from tiffin.plans.ledger import build_ledger_rows, refresh_ledger
from tiffin.plans.orders import load_orders
from tiffin.plans.refresh import compute_control_totals, transform
from tiffin.plans.sales import load_sales
from tiffin.plans.settlement import refresh_settlement
from tiffin.plans.staging import recover_deliveries, stage_accounts
from tiffin.queries.common import (
    TODAY,
    create_scratch_warehouse,
    build_refreshed_warehouse,
)
from tiffin.queries.star import load_delivered_orders, load_fact
from tiffin.reports.corrections import back_pay, find_reassigned_sales, with_missed_flag
from tiffin.schemas import SOURCE_TABLE_SCHEMAS
from tiffin.sources.tables import Sources
from tiffin.storage.updates import find_matching_rows
from tiffin.storage.warehouse import Table

_LATEST_DOCUMENTS = {
    "user_docs": tables.STG_USERS,
    "restaurant_docs": tables.STG_RESTAURANTS,
    "order_docs": tables.STG_ORDERS,
}


def account_reassignment(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Load a later loyalty account snapshot twice and return the sales added to or removed from the fact table."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    load_fact(warehouse, sources)
    refresh_settlement(warehouse, today)
    warehouse_versions = (warehouse.as_of(warehouse.manifest.number), warehouse)
    for _ in range(2):
        stage_accounts(warehouse, sources["bonus_users_later"])
        load_sales(warehouse, sources["bonus_outbox"])
        refresh_settlement(warehouse, today)

    accounts = tuple(
        version.read(tables.STG_BONUS_USERS) for version in warehouse_versions
    )
    changed_accounts = accounts[0].selectExpr("id AS bonus_user_id").limit(0)
    if warehouse.has(tables.STG_BONUS_USERS.changes):
        changed_accounts = warehouse.read(tables.STG_BONUS_USERS.changes)
    sales = tuple(
        find_matching_rows(
            version, tables.FACT_SALES, changed_accounts, ["bonus_user_id"]
        )
        for version in warehouse_versions
    )
    return find_reassigned_sales(sales, accounts, today)


def dump_backfill(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Backfill from dumps and return control totals, with counts of staged documents that have undeclared fields."""
    sources = Sources.in_folder(spark, folder)
    warehouse = build_refreshed_warehouse(sources, today)
    for _ in range(2):
        backfill_versions(warehouse, sources["doc_exports"])
        transform(warehouse, today)

    def count_docs_with_extra_fields(source: str, table: Table) -> DataFrame:
        schema_fields = StructType.fromDDL(SOURCE_TABLE_SCHEMAS[source]).names
        extra_fields = F.array_except(
            F.json_object_keys("object_value"), F.lit(schema_fields)
        )
        return warehouse.read(table).agg(
            F.lit(table.name), F.count_if(F.size(extra_fields) > 0)
        )

    counts = reduce(
        DataFrame.union,
        [count_docs_with_extra_fields(*pair) for pair in _LATEST_DOCUMENTS.items()],
    )
    return compute_control_totals(warehouse).join(
        counts.toDF("table_name", "extended_docs"), "table_name", "left"
    )


def missed_delivery_recovery(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Recover deliveries skipped by a strict order-time cursor and return back pay per courier and month."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, folder)
    ingested_deliveries = (
        with_missed_flag(sources["deliveries"]).filter("NOT missed").drop("missed")
    )
    load_delivered_orders(
        warehouse,
        Sources(
            spark,
            lambda name: ingested_deliveries if name == "deliveries" else sources[name],
        ),
    )
    refresh_ledger(warehouse, today)
    paid_ledger = warehouse.read(tables.LEDGER)
    for _ in range(2):
        recover_deliveries(warehouse, sources["deliveries"])
        load_orders(warehouse, sources["order_docs"])
        refresh_ledger(warehouse, today)
    return back_pay(
        paid_ledger,
        build_ledger_rows(
            warehouse.read(tables.DIM_ORDERS), warehouse.read(tables.DIM_COURIERS)
        ),
    )


def warehouse_change_feed(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Run today's refresh twice on yesterday's warehouse and return the inserted, updated and deleted rows."""
    sources = Sources.in_folder(spark, folder)
    yesterday = today - timedelta(days=1)
    warehouse = build_refreshed_warehouse(sources.before(yesterday), yesterday)
    publish_changes(warehouse)
    for _ in range(2):
        warehouse = build_refreshed_warehouse(sources, today, warehouse.files.root)
    return warehouse.read(tables.CHANGE_FEED).drop("new_row", "feed_no")
