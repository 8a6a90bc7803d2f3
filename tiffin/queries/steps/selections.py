"""Filter and join steps used by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import day, timestamp_literal
from tiffin.operators.history import is_current_version
from tiffin.operators.lookups import anti_join, lookup
from tiffin.plans.dimensions import calendar_rows
from tiffin.plans.ledger import get_payable_orders, first_open_month, ledger_month
from tiffin.plans.menus import RESTAURANT_KEY
from tiffin.plans.orders import (
    DELIVERY_COLUMNS,
    deduplicate_deliveries,
    is_closed,
    is_final,
    with_delivery,
)
from tiffin.plans.sales import resolve_account_owners
from tiffin.plans.tables import LEDGER
from tiffin.queries.common import LAST_RUN, TODAY, load_views
from tiffin.schemas import TRANSACTION_EVENT
from tiffin.sources.tables import read_table


def finished_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose latest version is closed or cancelled."""
    return load_views(spark, folder).latest_orders.filter(is_final())


def transaction_events(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the outbox to bonus transaction events."""
    return read_table(spark, folder, "bonus_outbox").filter(
        F.col("event_type") == TRANSACTION_EVENT
    )


def events_in_writing_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return all outbox events without their payloads, sorted by id."""
    return read_table(spark, folder, "bonus_outbox").drop("event_value").orderBy("id")


def open_restaurant_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each restaurant."""
    return load_views(spark, folder).restaurants.versions.filter(is_current_version())


def orders_to_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed orders placed on the days completed since the last run."""
    in_settlement_window = (F.col("order_ts") >= timestamp_literal(LAST_RUN)) & (
        F.col("order_ts") < timestamp_literal(TODAY)
    )
    return load_views(spark, folder).latest_orders.filter(
        is_closed() & in_settlement_window
    )


def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order key and ledger key of each order that has a courier."""
    return get_payable_orders(load_views(spark, folder).delivered_orders).select(
        "order_key", *LEDGER.key
    )


def open_ledger_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger rows from the previous month onward, including across a year boundary."""
    return load_views(spark, folder).ledger.filter(
        ledger_month() >= day(first_open_month(TODAY))
    )


def counted_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries to one per order."""
    return deduplicate_deliveries(read_table(spark, folder, "deliveries"))


def order_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's customer, restaurant version and timestamp surrogate keys, null if unmatched."""
    views = load_views(spark, folder)
    timestamp_keys = calendar_rows(views.sources["order_docs"]).selectExpr(
        "ts AS order_ts", "id AS timestamp_sk"
    )
    keyed_orders = lookup(
        views.resolved_orders.drop("timestamp_sk"), timestamp_keys, ["order_ts"]
    )
    return keyed_orders.select("order_key", "user_sk", "restaurant_sk", "timestamp_sk")


def transaction_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Join valid transactions to known customers through their loyalty accounts."""
    views = load_views(spark, folder)
    owners = resolve_account_owners(views.sources["bonus_users"], views.users).filter(
        "owner_known"
    )
    joined = lookup(views.transactions, owners, ["bonus_user_id"], "inner")
    return joined.selectExpr("event_id", "bonus_user_id", "owner_id AS user_id")


def transaction_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose order is loaded and belongs to the loyalty account's owner."""
    matched = load_views(spark, folder).matched_transactions.filter(
        "order_ts IS NOT NULL"
    )
    return matched.select("event_id", "order_key", "user_id", "restaurant_id")


def customer_restaurant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer and restaurant pairs in the order documents."""
    return (
        load_views(spark, folder)
        .order_states.select("user_id", "restaurant_id")
        .distinct()
    )


def orders_with_current_name(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its restaurant's current name."""
    views = load_views(spark, folder)
    enriched = lookup(
        views.latest_orders,
        views.restaurants.versions.filter(is_current_version()),
        RESTAURANT_KEY,
    )
    return enriched.select("order_key", "restaurant_id", "restaurant_name")


def orders_with_name_then(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its restaurant's name as of the order timestamp."""
    views = load_views(spark, folder)
    enriched = views.restaurants.as_of(
        views.latest_orders, "order_ts", {"restaurant_name": "restaurant_name"}
    )
    return enriched.select("order_key", "restaurant_id", "restaurant_name")


def orders_with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its courier, rating, amount and tip, or the reason they are missing."""
    views = load_views(spark, folder)
    enriched = with_delivery(
        views.latest_orders, views.sources["deliveries"], views.couriers
    )
    return enriched.select("order_key", "delivery_state", *DELIVERY_COLUMNS)


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries whose order id is null or matches no order."""
    deliveries = read_table(spark, folder, "deliveries").select(
        "delivery_id", "order_id"
    )
    orders = read_table(spark, folder, "order_docs").selectExpr("_id AS order_id")
    return anti_join(deliveries, orders, ["order_id"]).distinct()


def sales_with_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settlement input: sales lines with their order status, order date and restaurant name."""
    views = load_views(spark, folder)
    restaurant_names = views.restaurants.versions.selectExpr(
        "restaurant_id", "active_from AS restaurant_from", "restaurant_name"
    )
    enriched = lookup(
        views.sold_lines, restaurant_names, ["restaurant_id", "restaurant_from"]
    )
    with_order_date = enriched.withColumn("order_date", F.to_date("order_ts"))
    return with_order_date.select(
        "event_id",
        "line_no",
        "order_status",
        "order_date",
        "restaurant_name",
        "total_sum",
    )


def orders_with_courier_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger input: orders that have a courier, with the courier name and ledger month."""
    views = load_views(spark, folder)
    enriched = lookup(
        get_payable_orders(views.delivered_orders),
        views.couriers.drop("id"),
        ["courier_id"],
        "inner",
    )
    return enriched.selectExpr(
        "order_key", *LEDGER.key, "name AS courier_name", "rate", "sum", "tip_sum"
    )
