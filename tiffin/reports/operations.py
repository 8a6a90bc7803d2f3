"""Operational reports for monitoring the warehouse after each refresh."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.plans import tables
from tiffin.plans.orders import is_final
from tiffin.schemas import MONEY_TYPE
from tiffin.storage.warehouse import TableReader


def summarize_pending_and_quarantined(warehouse: TableReader) -> DataFrame:
    """Return the count, oldest timestamp and blocked sales amount of pending and quarantined rows by table and reason.

    A finalized order is pending only if its courier is unknown; other missing data is reported under rejected orders.
    """
    pending_reason = F.when(~is_final().eqNullSafe(True), "not_final").when(
        F.col("awaited_courier_id").isNotNull(), "unknown_courier"
    )
    null_amount = F.lit(None).cast(MONEY_TYPE)
    columns_by_table = {
        tables.WAITING_ORDERS: (pending_reason, "update_ts", null_amount),
        tables.REJECTED_ORDERS: ("reason", "update_ts", null_amount),
        tables.REJECTED_MENUS: ("reason", "update_ts", null_amount),
        tables.INVALID_TRANSACTIONS: ("reason", "event_ts", null_amount),
        tables.PENDING_SALES: ("outcome", "event_ts", "total_sum"),
        tables.REJECTED_SALES: ("outcome", "event_ts", "total_sum"),
    }
    table_dfs = [
        warehouse.read(table).select(F.lit(table.name), *cols)
        for table, cols in columns_by_table.items()
    ]
    union_df = (
        reduce(DataFrame.union, table_dfs)
        .toDF("table_name", "reason", "ts", "amount")
        .dropna(subset="reason")
    )
    return union_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("oldest_ts"),
        sum_amount("amount").alias("held_back_sum"),
    )
