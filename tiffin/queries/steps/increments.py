"""Diagnostic queries that preview the next run's incremental reads and merge results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.functions.times import day, timestamp_literal, month_start
from tiffin.operators import merge
from tiffin.operators.batches import get_oldest_batch, get_page
from tiffin.operators.history import (
    has_skewed_keys,
    is_current_version,
    truncate_versions,
    find_affected_versions,
)
from tiffin.operators.increments import Position, filter_after_position
from tiffin.operators.lookups import semi_join, anti_join
from tiffin.plans.cursors import source_positions
from tiffin.plans.dimensions import calendar_rows, build_courier_dimension, user_rows
from tiffin.plans.feeds import delivery_records, stage_courier_pages
from tiffin.plans.ledger import first_open_month
from tiffin.plans.menus import PRODUCT_KEY, RESTAURANT_KEY, RESTAURANTS, name_snapshots
from tiffin.plans.orders import is_closed, get_latest_states, order_states
from tiffin.plans.staging import build_document_envelopes, stage_deliveries
from tiffin.plans.tables import LEDGER, STG_COURIERS, STG_DELIVERIES
from tiffin.plans.views import Views
from tiffin.queries.common import (
    LAST_RUN,
    TODAY,
    create_scratch_warehouse,
    load_previous_and_current_sources,
    load_views,
)
from tiffin.queries.cursors import DOCUMENTS_PER_BATCH
from tiffin.sources.pages import PAGE_SIZE
from tiffin.sources.tables import read_table
from tiffin.storage.updates import append_new


def unread_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox rows after the stored id cursor."""
    return filter_after_position(
        read_table(spark, folder, "bonus_outbox"),
        "id",
        _position(spark, folder, "bonus_outbox"),
    )


def next_order_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging rows for the next batch of order documents after the stored cursor."""
    docs = filter_after_position(
        read_table(spark, folder, "order_docs"),
        "update_ts",
        _position(spark, folder, "order_docs"),
    )
    return build_document_envelopes(
        get_oldest_batch(docs, "update_ts", DOCUMENTS_PER_BATCH).drop("next_cursor")
    )


def oldest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oldest batch of deliveries by order time, including ties."""
    deliveries = read_table(spark, folder, "deliveries").select(
        "delivery_id", "order_ts"
    )
    return get_oldest_batch(deliveries, "order_ts", DOCUMENTS_PER_BATCH)


def first_courier_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of couriers, sorted by id."""
    return get_page(
        load_views(spark, folder).couriers.drop("id"), "courier_id", 0, PAGE_SIZE
    )


def paged_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the courier snapshot from the saved API pages, reading each poll up to its first empty page."""
    warehouse = create_scratch_warehouse(spark)
    stage_courier_pages(warehouse, read_table(spark, folder, "api_pages"))
    return warehouse.read(STG_COURIERS)


def paged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage deliveries up to the stored cursor, then append and return new API page records at or after it."""
    warehouse = create_scratch_warehouse(spark)
    cursor = timestamp_literal(_position(spark, folder, "deliveries"))
    stage_deliveries(
        warehouse,
        read_table(spark, folder, "deliveries").filter(F.col("order_ts") <= cursor),
    )
    with warehouse.load(STG_DELIVERIES.name) as load:
        records = delivery_records(load, read_table(spark, folder, "api_pages"))
        appended_df = append_new(
            load,
            STG_DELIVERIES,
            records.filter(F.col("order_ts") >= cursor),
            anywhere=True,
        )
    return appended_df


def outbox_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox high-water marks (maximum id and event timestamp) as a single row."""
    return read_table(spark, folder, "bonus_outbox").selectExpr(
        "max(id) AS last_id", "max(event_ts) AS last_ts"
    )


def unstaged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries at or after the cursor truncated to the second, excluding those already staged."""
    deliveries = read_table(spark, folder, "deliveries")
    cursor = _position(spark, folder, "deliveries")
    staged_df = deliveries.filter(F.col("order_ts") <= timestamp_literal(cursor))
    polled_df = deliveries.filter(
        F.col("order_ts") >= timestamp_literal(cursor.replace(microsecond=0))
    )
    return merge.new_rows(staged_df, polled_df, ["delivery_id"])


def new_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new time dimension rows from order documents updated since the last run."""
    return merge.new_rows(
        *map(
            calendar_rows, _split_at_last_run(spark, folder, "order_docs", "update_ts")
        ),
        ["ts"]
    )


def upserted_order_states(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer order versions into the last run's order states."""
    previous_states, new_states = map(
        order_states, _split_at_last_run(spark, folder, "order_docs", "update_ts")
    )
    return merge.upsert_latest(
        get_latest_states(previous_states), new_states, ["order_key"], ["update_ts"]
    )


def overwritten_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer customer documents into the last run's customers, overwriting matching rows."""
    return merge.merge_replace(
        *map(user_rows, _split_at_last_run(spark, folder, "user_docs", "update_ts")),
        ["user_id"]
    )


def changed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers who were added, or whose name or login changed, since the last run."""
    before_df, after_df = [
        Views(sources).users.drop("update_ts")
        for sources in load_previous_and_current_sources(spark, folder)
    ]
    changes = merge.detect_changes(before_df, after_df, ["user_id"])
    return changes.selectExpr(
        "user_id", "old IS NULL AS is_new", "new.user_name", "new.user_login"
    )


def known_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the couriers that appear in polls both before and since the last run."""
    previous_polls, new_polls = _split_at_last_run(
        spark, folder, "couriers", "polled_ts"
    )
    return build_courier_dimension(semi_join(new_polls, previous_polls, ["_id"]))


def vanished_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the couriers that were polled before the last run but are missing from every poll since."""
    previous_polls, new_polls = _split_at_last_run(
        spark, folder, "couriers", "polled_ts"
    )
    return build_courier_dimension(anti_join(previous_polls, new_polls, ["_id"]))


def extended_restaurant_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 restaurant versions closed, confirmed or opened by documents since the last run."""
    is_skewed = has_skewed_keys(read_table(spark, folder, "restaurant_docs"), ["_id"])
    previous_docs, new_docs = _split_at_last_run(
        spark, folder, "restaurant_docs", "update_ts"
    )
    affected_versions = find_affected_versions(
        RESTAURANTS.versions(previous_docs, is_skewed),
        name_snapshots(new_docs),
        RESTAURANT_KEY,
        "update_ts",
    )
    return RESTAURANTS.versions(
        new_docs, is_skewed, truncate_versions(affected_versions)
    )


def delistings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product versions closed by removal from a menu rather than by an update."""
    versions = load_views(spark, folder).products.versions.drop("id")
    successors = versions.selectExpr(*PRODUCT_KEY, "active_from AS active_to")
    return anti_join(
        versions.filter(~is_current_version()), successors, [*PRODUCT_KEY, "active_to"]
    )


def accumulated_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery counts and tip totals per courier by adding the new increment to the last run's totals."""

    def aggregate_by_courier(deliveries: DataFrame) -> DataFrame:
        deduplicated_df = deliveries.select(
            "delivery_id", "courier_id", "tip_sum"
        ).distinct()
        return deduplicated_df.groupBy("courier_id").agg(
            F.count("*").alias("deliveries"), sum_amount("tip_sum").alias("tips_sum")
        )

    previous_totals, delta_totals = map(
        aggregate_by_courier,
        _split_at_last_run(spark, folder, "deliveries", "order_ts"),
    )
    return merge.merge_additive(
        previous_totals, delta_totals, ["courier_id"], ["deliveries", "tips_sum"]
    )


def overlaid_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current ledger into the last run's by courier and month, without freezing or deleting any rows."""
    return merge.merge_replace(
        *[
            Views(sources).ledger
            for sources in load_previous_and_current_sources(spark, folder)
        ],
        LEDGER.key
    )


def restated_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed orders per restaurant and month, recomputing open months and keeping the rest from the last run."""
    closed_order_dfs = [
        Views(sources).latest_orders.filter(is_closed())
        for sources in load_previous_and_current_sources(spark, folder)
    ]
    month = month_start("order_ts").alias("month")
    previous_counts, current_counts = [
        orders.groupBy("restaurant_id", month).count() for orders in closed_order_dfs
    ]
    is_open_month = F.col("month") >= day(first_open_month(TODAY))
    return merge.replace_range(
        previous_counts, current_counts.filter(is_open_month), is_open_month
    ).withColumnRenamed("count", "orders")


def _position(spark: SparkSession, folder: str, source: str) -> Position:
    return source_positions(read_table(spark, folder, "load_cursors"))[source]


def _split_at_last_run(
    spark: SparkSession, folder: str, source: str, ts_col: str
) -> tuple[DataFrame, DataFrame]:
    df = read_table(spark, folder, source)
    is_before_last_run = F.col(ts_col) < timestamp_literal(LAST_RUN)
    return df.filter(is_before_last_run), df.filter(~is_before_last_run)
