"""Stream-stream joins with no bound on the delay between matching rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.pairs import block_join
from tiffin.plans.orders import merge_orders
from tiffin.plans.sales import merge_sales
from tiffin.plans.tables import DIM_ORDERS, FACT_SALES
from tiffin.schemas import FINAL_STATUSES
from tiffin.session import in_parallel
from tiffin.storage.updates import append_new, find_matching_rows
from tiffin.storage.warehouse import LoadTransaction, Table, TableReader, Warehouse
from tiffin.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    multiplex_streams,
    start_foreach_batch,
    start_exactly_once_load,
    demultiplex_batch,
)

FINAL_ORDER_VERSIONS = Table(
    "stg", "final_order_versions", ("order_key", "update_ts"), dated_by="update_ts"
)
DELIVERY_ARRIVALS = Table(
    "stg", "delivery_arrivals", ("delivery_id",), dated_by="order_ts"
)
ORDER_DELIVERIES = Table(
    "dds", "order_deliveries", ("order_key", "update_ts", "delivery_id")
)


def match_deliveries(
    warehouse: Warehouse,
    order_docs: DataFrame,
    deliveries: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Join final order versions to their deliveries, appending each match once when both sides have arrived."""
    versions_df = order_docs.filter(
        F.col("final_status").isin(*FINAL_STATUSES)
    ).selectExpr(
        "_id AS order_key",
        "update_ts",
        "final_status",
        "restaurant.id AS restaurant_id",
    )
    deliveries_df = deliveries.filter("order_id IS NOT NULL").selectExpr(
        "order_id AS order_key",
        "delivery_id",
        "courier_id",
        "delivery_ts",
        "rate",
        "order_ts",
    )

    def join_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_versions_df, new_deliveries_df = in_parallel(
            txn.spark,
            lambda: append_new(
                txn, FINAL_ORDER_VERSIONS, demultiplex_batch(batch_df, "version")
            ),
            lambda: append_new(
                txn, DELIVERY_ARRIVALS, demultiplex_batch(batch_df, "trip")
            ),
        )

        def join_with_table(
            new_df: DataFrame, reader: TableReader, table: Table
        ) -> DataFrame:
            return block_join(
                new_df,
                txn.hold(find_matching_rows(reader, table, new_df, ["order_key"])),
                ["order_key"],
            )

        join_tasks = [partial(join_with_table, new_versions_df, txn, DELIVERY_ARRIVALS)]
        if warehouse.has(FINAL_ORDER_VERSIONS):
            # The published table does not include this batch's versions yet, so the two joins cannot emit the same match.
            join_tasks.append(
                partial(
                    join_with_table, new_deliveries_df, warehouse, FINAL_ORDER_VERSIONS
                )
            )
        matched_df = reduce(DataFrame.unionByName, in_parallel(txn.spark, *join_tasks))
        txn.append(ORDER_DELIVERIES, matched_df.drop("order_ts"))

    return start_exactly_once_load(
        warehouse,
        ORDER_DELIVERIES.name,
        multiplex_streams(version=versions_df, trip=deliveries_df),
        join_batch,
        trigger,
    )


def keep_sales(
    warehouse: Warehouse,
    outbox: DataFrame,
    order_docs: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the order dimension and the sales fact table. Accounts and the other dimensions must already be loaded.

    A transaction stays pending until its order is final, and its line items are updated on every later order correction.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        warehouse.load_once(
            DIM_ORDERS.name,
            batch_no,
            lambda txn: merge_orders(txn, demultiplex_batch(batch_df, "document")),
        )
        warehouse.load_once(
            FACT_SALES.name,
            batch_no,
            lambda txn: merge_sales(txn, demultiplex_batch(batch_df, "event")),
        )

    return start_foreach_batch(
        warehouse,
        FACT_SALES.name,
        multiplex_streams(event=outbox, document=order_docs),
        process_batch,
        trigger,
    )
