"""A change data capture (CDC) feed of each refresh's inserts, updates and deletes, so replicas sync incrementally.

Data folders are immutable, so diffing two manifests shows where a table changed. Only those folders are compared.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookups import anti_join
from tiffin.operators.merge import classify_change, detect_changes, latest_per_key
from tiffin.operators.pruning import filter_to_batch_keys
from tiffin.plans import tables
from tiffin.plans.orders import ORDER_VIEW_COLUMNS
from tiffin.plans.sales import SALES_VIEW_COLUMNS
from tiffin.schemas import AMOUNT_TYPE
from tiffin.storage.warehouse import Table, TableReader, Warehouse

FEED_KEY = ("key_1", "key_2", "key_3")

TRACKED_TABLES = (
    tables.DIM_USERS,
    tables.DIM_RESTAURANTS,
    tables.DIM_TIMESTAMPS,
    tables.DIM_COURIERS,
    tables.DIM_PRODUCTS,
    tables.DIM_ORDERS,
    tables.FACT_SALES,
    tables.SETTLEMENT,
    tables.LEDGER,
)


def select_published_columns(table: Table, df: DataFrame) -> DataFrame:
    """Select the columns exposed in the feed, excluding surrogate keys and internal load columns."""
    view_columns = {
        tables.DIM_ORDERS: ORDER_VIEW_COLUMNS,
        tables.FACT_SALES: SALES_VIEW_COLUMNS,
    }
    return (
        df.select(*view_columns[table])
        if table in view_columns
        else df.drop("id", "update_ts")
    )


def publish_changes(warehouse: Warehouse) -> None:
    """Append the tracked tables' changes since the previous call to the feed, under the next ``feed_no``.

    The first call initialises an empty feed with the current tables as its baseline; every refresh then extends it.
    Each change has the table's key as strings, the full ``new_row`` as JSON (null for deletes), and the table's
    control amount before and after. The job's cursor is the number of the last manifest processed.
    """
    with warehouse.load(tables.CHANGE_FEED.name) as load:
        manifest_number = warehouse.manifest.number
        if load.is_behind(*TRACKED_TABLES):
            before = load if load.cursor is None else warehouse.as_of(load.cursor)
            changes = reduce(
                DataFrame.union,
                [_build_feed_rows(before, load, table) for table in TRACKED_TABLES],
            )
            load.append(
                tables.CHANGE_FEED, changes.withColumn("feed_no", F.lit(load.run))
            )
        for table in TRACKED_TABLES:
            load.catch_up(table)
        load.advance(manifest_number)


def apply_change_feed(replica: DataFrame, table: Table, feed: DataFrame) -> DataFrame:
    """Apply the changes in ``feed`` to a replica of a table's published columns. This is idempotent."""
    latest_changes = latest_per_key(
        feed.filter(F.col("table_name") == table.name), FEED_KEY, ["feed_no"]
    )
    unchanged = anti_join(
        replica.select("*", *_key_string_columns(table)), latest_changes, FEED_KEY
    ).drop(*FEED_KEY)
    upserts = latest_changes.filter("new_row IS NOT NULL").select(
        F.from_json("new_row", replica.schema).alias("row")
    )
    return unchanged.union(upserts.select("row.*"))


def _build_feed_rows(
    before: TableReader, after: TableReader, table: Table
) -> DataFrame:
    old, new = (
        select_published_columns(table, df)
        for df in _get_removed_and_added_rows(before, after, table)
    )
    amount_col = tables.CONTROL_AMOUNTS[table]
    amounts = {
        side: F.col(f"{side}.{amount_col}") if amount_col else F.lit(None)
        for side in ("old", "new")
    }
    row_json = F.to_json(F.struct(*table.key, "new.*"), {"ignoreNullFields": "false"})
    return detect_changes(old, new, table.key).select(
        F.lit(table.name).alias("table_name"),
        *_key_string_columns(table),
        classify_change("inserted", "deleted", "updated").alias("change"),
        *(
            value.cast(AMOUNT_TYPE).alias(f"{side}_amount")
            for side, value in amounts.items()
        ),
        F.when(F.col("new").isNotNull(), row_json).alias("new_row"),
    )


def _get_removed_and_added_rows(
    before: TableReader, after: TableReader, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the rows removed from the table (retracted or in a dropped folder) and the rows added to it."""
    old_folders = set(before.folders(table))
    new_folders = set(after.folders(table))
    added_folders = [
        folder for folder in after.folders(table) if folder not in old_folders
    ]
    removed_df = before.read_folders(
        table, [folder for folder in before.folders(table) if folder not in new_folders]
    )
    if amended_periods := {
        folder.period for folder in added_folders if folder.retracts
    }:
        affected_folders = [
            folder
            for folder in before.folders(table)
            if folder in new_folders and {folder.period, None} & amended_periods
        ]
        removed_df = removed_df.union(
            filter_to_batch_keys(
                before.read_folders(table, affected_folders),
                after.retracted_keys(table, added_folders),
                table.key,
            )
        )
    return removed_df, after.read_folders(table, added_folders)


def _key_string_columns(table: Table) -> list:
    key_parts = [
        *(F.col(name).cast("string") for name in table.key),
        *[F.lit("")] * (len(FEED_KEY) - len(table.key)),
    ]
    return [part.alias(name) for part, name in zip(key_parts, FEED_KEY, strict=True)]
