"""Streaming jobs that update dimension tables from source documents."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.dimensions import merge_users
from tiffin.plans.menus import VersionedDimension
from tiffin.plans.tables import DIM_USERS
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse
from tiffin.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_exactly_once_load,
)


def keep_users(
    warehouse: Warehouse, docs: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Merge customer documents into the user dimension, regardless of arrival order."""
    return start_exactly_once_load(
        warehouse, DIM_USERS.name, docs, merge_users, trigger
    )


def keep_history(
    warehouse: Warehouse,
    docs: DataFrame,
    dimension: VersionedDimension,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain an SCD Type 2 dimension from a stream of restaurant documents.

    The documents are also staged, so that late-arriving ones can be replayed in event-time order.
    """
    staging_table = Table(
        "stg", f"{dimension.table.name}_documents", dated_by="update_ts"
    )

    def update_dimension(txn: LoadTransaction, batch_df: DataFrame) -> None:
        txn.append(staging_table, batch_df)
        if (staged_df := txn.take(staging_table, "update_ts")) is not None:
            dimension.extend(txn, staged_df, staging_table)

    return start_exactly_once_load(
        warehouse, dimension.table.name, docs, update_dimension, trigger
    )
