"""Loads for the non-versioned dimensions: customers, couriers and the order timestamp calendar."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.keys import surrogate_key
from tiffin.functions.times import truncate_to_second
from tiffin.operators.merge import latest_per_key, merge_replace, upsert_latest
from tiffin.operators.payloads import with_column_computed_once
from tiffin.plans.tables import DIM_COURIERS, DIM_TIMESTAMPS, DIM_USERS
from tiffin.schemas import FINAL_STATUSES
from tiffin.storage.updates import append_new, upsert
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse


def user_rows(docs: DataFrame) -> DataFrame:
    """Return one dimension row per customer, built from their latest document."""
    versions = docs.selectExpr(
        "_id AS user_id", "name AS user_name", "login AS user_login", "update_ts"
    )
    return latest_per_key(versions, ["user_id"], ["update_ts"]).select(
        surrogate_key("user_id").alias("id"), "*"
    )


def merge_users(load: LoadTransaction, docs: DataFrame) -> None:
    """Upsert customers, ignoring documents older than the stored row."""
    upsert(
        load,
        DIM_USERS,
        user_rows(docs),
        partial(upsert_latest, keys=DIM_USERS.key, version=["update_ts"]),
    )


def load_users(warehouse: Warehouse, docs: DataFrame | Table) -> None:
    """Merge customer documents after the stored cursor into the dimension."""
    warehouse.load_increment(DIM_USERS.name, docs, "update_ts", merge_users)


def build_courier_dimension(polls: DataFrame) -> DataFrame:
    """Return one row per courier with the name from their latest snapshot, breaking ties by greatest name."""
    snapshots = polls.selectExpr("_id AS courier_id", "name", "polled_ts")
    latest = latest_per_key(snapshots, ["courier_id"], ["polled_ts", "name"])
    return latest.select(surrogate_key("courier_id").alias("id"), "courier_id", "name")


def load_couriers(warehouse: Warehouse, polls: DataFrame | Table) -> None:
    """Upsert snapshots after the stored cursor. Couriers no longer listed are kept, as they may still be owed pay."""

    def merge_batch(load: LoadTransaction, batch: DataFrame) -> None:
        upsert(
            load,
            DIM_COURIERS,
            build_courier_dimension(batch),
            partial(merge_replace, keys=DIM_COURIERS.key),
        )

    warehouse.load_increment(DIM_COURIERS.name, polls, "polled_ts", merge_batch)


def calendar_columns(ts_col: str) -> list[str]:
    """Return SQL expressions for the calendar attributes of a timestamp column, with the time as HH:MM:SS."""
    return [
        f"year({ts_col}) AS year",
        f"month({ts_col}) AS month",
        f"day({ts_col}) AS day",
        f"substring(string({ts_col}), 12, 8) AS time",
        f"date({ts_col}) AS date",
    ]


def calendar_rows(order_docs: DataFrame) -> DataFrame:
    """Return one calendar row for each distinct second in which a finalized order was placed."""
    final_orders = order_docs.filter(
        F.col("final_status").isin(*FINAL_STATUSES) & F.col("date").isNotNull()
    )
    timestamps = final_orders.select(truncate_to_second("date").alias("ts")).distinct()
    # With a plain withColumn, the optimizer would collapse this distinct into a later one and shuffle full rows.
    return with_column_computed_once(timestamps, "id", surrogate_key("ts")).selectExpr(
        "id", "ts", *calendar_columns("ts")
    )


def load_calendar(warehouse: Warehouse, order_docs: DataFrame | Table) -> None:
    """Append new timestamps to the calendar from the order documents after the stored cursor."""

    def append_batch(load: LoadTransaction, batch: DataFrame) -> None:
        append_new(load, DIM_TIMESTAMPS, calendar_rows(batch))

    warehouse.load_increment(DIM_TIMESTAMPS.name, order_docs, "update_ts", append_batch)
