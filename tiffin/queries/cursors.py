"""Queries for incremental load cursors, backlogs and batching."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_literal
from tiffin.operators.batches import get_oldest_batch, get_page, with_batch_numbers
from tiffin.operators.increments import filter_after_position
from tiffin.plans import cursors
from tiffin.plans.staging import INITIAL_DOCUMENT_CURSOR, DELIVERY_FEED_START
from tiffin.plans.tables import LOAD_CURSORS
from tiffin.queries.common import TODAY, create_scratch_warehouse, load_views
from tiffin.schemas import COLLECTIONS
from tiffin.session import in_parallel, materialize
from tiffin.sources.pages import PAGE_SIZE
from tiffin.sources.tables import Sources, read_table

DOCUMENTS_PER_BATCH = 10_000


def oldest_changes_batch(
    spark: SparkSession, folder: str, batch_size: int = DOCUMENTS_PER_BATCH
) -> DataFrame:
    """Return each collection's next load batch: the oldest ``batch_size`` changes, including ties."""

    def get_next_batch(source: str, collection: str) -> DataFrame:
        batch = get_oldest_batch(
            _changes(spark, folder, source), "update_ts", batch_size
        )
        return batch.selectExpr(
            f"'{collection}' AS collection",
            "_id AS object_id",
            "update_ts",
            "next_cursor",
        )

    return reduce(
        DataFrame.union,
        in_parallel(
            spark, *[partial(get_next_batch, *names) for names in COLLECTIONS.items()]
        ),
    )


def catchup_batches(
    spark: SparkSession, folder: str, batch_size: int = DOCUMENTS_PER_BATCH
) -> DataFrame:
    """Split the full backlog of order changes into batches and return each batch's cursor range and counts."""
    changes = _changes(spark, folder, "order_docs")
    batched_changes = with_batch_numbers(
        changes, "update_ts", batch_size, INITIAL_DOCUMENT_CURSOR
    )
    return batched_changes.groupBy("batch_no", "cursor_before").agg(
        F.max("update_ts").alias("cursor_after"),
        F.count("*").alias("change_count"),
        F.count_distinct("_id").alias("order_count"),
    )


def delivery_page_slice(
    spark: SparkSession, folder: str, offset: int = 200, today: date = TODAY
) -> DataFrame:
    """Return one page of the deliveries ordered between the feed's start and ``today``, sorted by id."""
    in_window = (F.col("order_ts") >= timestamp_literal(DELIVERY_FEED_START)) & (
        F.col("order_ts") < timestamp_literal(today)
    )
    return get_page(
        read_table(spark, folder, "deliveries").filter(in_window),
        "delivery_id",
        offset,
        PAGE_SIZE,
    )


def staging_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each warehouse job's backlog of staged rows newer than its stored cursor."""
    sources = Sources.in_folder(spark, folder)
    return cursors.job_backlog(sources["load_cursors"], sources)


def advance_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each source's cursor to its latest row and return the cursors with their new row counts."""
    sources = Sources.in_folder(spark, folder)
    cursor_updates = materialize(
        cursors.advanced_positions(sources["load_cursors"], sources)
    )
    stored_cursors = create_scratch_warehouse(spark).store(
        LOAD_CURSORS, cursors.upsert_cursors(sources["load_cursors"], cursor_updates)
    )
    positions = cursors.typed_cursors(stored_cursors).join(
        cursor_updates.select("workflow_key", "new_rows"), "workflow_key"
    )
    return positions.selectExpr(
        "workflow_key", "last_id", "coalesce(last_date, last_ts) AS last_ts", "new_rows"
    )


def settlement_cutoff(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the stored settlement cursor and the next cutoff, with the closed orders due for settlement."""
    views = load_views(spark, folder)
    return cursors.next_settlement_range(
        views.sources["load_cursors"], views.latest_orders, today
    )


def _changes(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return filter_after_position(
        read_table(spark, folder, source), "update_ts", INITIAL_DOCUMENT_CURSOR
    ).select("_id", "update_ts")
