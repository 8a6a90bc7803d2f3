"""Streaming jobs that load the staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.merge import upsert_latest
from tiffin.plans.orders import order_states
from tiffin.plans.staging import append_deliveries
from tiffin.plans.tables import STG_DELIVERIES
from tiffin.schemas import SOURCE_TABLE_SCHEMAS
from tiffin.storage.updates import upsert
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse
from tiffin.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_exactly_once_load,
)

LATEST_ORDERS = Table("stg", "latest_orders", ("order_key",), dated_by="update_ts")


def copy_events(
    folder: str, outbox: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append every event and its date to ``<folder>/rows``. Spark's file sink guarantees exactly-once writes."""
    writer = outbox.selectExpr("*", "date(event_ts) AS event_date").writeStream.format(
        "parquet"
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start(f"{folder}/rows")
    )


def read_copied_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by ``copy_events``."""
    return spark.read.schema(
        f"{SOURCE_TABLE_SCHEMAS['bonus_outbox']}, event_date DATE"
    ).parquet(f"{folder}/rows")


def keep_latest_orders(
    warehouse: Warehouse, docs: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest state of each order, even if its versions arrive out of order."""

    def upsert_batch(txn: LoadTransaction, states_df: DataFrame) -> None:
        upsert(
            txn,
            LATEST_ORDERS,
            states_df,
            partial(upsert_latest, keys=LATEST_ORDERS.key, version=["update_ts"]),
        )

    return start_exactly_once_load(
        warehouse, LATEST_ORDERS.name, order_states(docs), upsert_batch, trigger
    )


def append_new_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append deliveries to staging, deduplicating them no matter how often or how late the feed sends them."""
    return start_exactly_once_load(
        warehouse, STG_DELIVERIES.name, deliveries, append_deliveries, trigger
    )
