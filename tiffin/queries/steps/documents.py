"""Diagnostic queries for encoding, parsing and flattening documents and their timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.documents import encode_document
from tiffin.functions.keys import surrogate_key
from tiffin.functions.times import truncate_to_second
from tiffin.operators.payloads import repartition_small_scan
from tiffin.plans.dimensions import calendar_columns
from tiffin.plans.dumps import parse_dump_lines
from tiffin.plans.menus import menu_entries, menu_snapshots, name_snapshots
from tiffin.plans.staging import build_document_envelopes
from tiffin.queries.common import load_views
from tiffin.sources.dumps import parse_and_validate_lines
from tiffin.sources.tables import read_table


def user_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest document as a key, JSON payload and update timestamp."""
    return build_document_envelopes(read_table(spark, folder, "user_docs"))


def encoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each order document to JSON with sorted keys."""
    docs = read_table(spark, folder, "order_docs")
    return docs.select(
        "_id", "update_ts", encode_document(F.struct("*"), docs.schema).alias("json")
    )


def unwrapped_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid dump lines with their ids and timestamps unwrapped to plain JSON values."""
    envelopes = parse_dump_lines(read_table(spark, folder, "doc_exports"))
    return envelopes.filter("reason IS NULL").select("line_id", "object_value")


def dump_line_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dump line's parsed update timestamp and its string form, or null if missing or invalid."""
    lines = parse_and_validate_lines(
        repartition_small_scan(read_table(spark, folder, "doc_exports"), "line_id")
    )
    return lines.selectExpr(
        "line_id", "document.update_ts", "string(document.update_ts) AS time_text"
    )


def transaction_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bonus transaction's account, order and payment count, or nulls if the transaction is invalid."""
    transactions = load_views(spark, folder).transactions
    return transactions.selectExpr(
        "event_id", "bonus_user_id", "order_key", "array_size(payments) AS payments"
    )


def flat_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order document with its nested ids flattened into columns."""
    return load_views(spark, folder).order_states


def restaurant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name snapshot from each restaurant document, using the warehouse column names."""
    return name_snapshots(read_table(spark, folder, "restaurant_docs"))


def listed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each menu into one row per product."""
    return menu_entries(menu_snapshots(read_table(spark, folder, "restaurant_docs")))


def menu_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each menu's product ids as a comma-separated string, in menu order."""
    menus = menu_snapshots(read_table(spark, folder, "restaurant_docs"))
    return menus.selectExpr(
        "restaurant_id", "update_ts", "array_join(menu._id, ',') AS product_ids"
    )


def event_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the date and time parts of each event timestamp."""
    return read_table(spark, folder, "bonus_outbox").selectExpr(
        "id", *calendar_columns("event_ts")
    )


def event_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each event timestamp to the second."""
    return read_table(spark, folder, "bonus_outbox").select(
        "id", truncate_to_second("event_ts").alias("event_second")
    )


def order_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a surrogate key for each order version."""
    versions = (
        load_views(spark, folder)
        .order_states.select("order_key", "update_ts")
        .distinct()
    )
    return versions.select(surrogate_key("order_key", "update_ts").alias("id"), "*")
