"""Aggregations and calculations used by the two data marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount, platform_fee, restaurant_reward
from tiffin.functions.times import month_start
from tiffin.plans.ledger import aggregate_courier_months
from tiffin.plans.orders import deduplicate_deliveries, is_closed
from tiffin.plans.sales import sum_payments
from tiffin.plans.tables import LEDGER
from tiffin.queries.common import load_views
from tiffin.reports.courier_pay import compute_order_payouts, with_month_rating
from tiffin.sources.tables import read_table
from tiffin.tariff import STANDARD_TARIFF


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales, bonus spent and bonus earned per product and transaction month."""
    by_product_month = load_views(spark, folder).payment_lines.groupBy(
        "product_id", month_start("event_ts").alias("month")
    )
    return by_product_month.agg(
        *[
            sum_amount(name).alias(name)
            for name in ("total_sum", "bonus_payment", "bonus_grant")
        ]
    )


def orders_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count of distinct orders with a payment line for each product."""
    lines = load_views(spark, folder).payment_lines
    return lines.groupBy("product_id").agg(
        F.count_distinct("order_key").alias("orders")
    )


def orders_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per restaurant and current status."""
    orders = load_views(spark, folder).latest_orders
    return orders.groupBy("restaurant_id", "order_status").agg(
        F.count("*").alias("orders")
    )


def courier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each courier's average rating over deduplicated deliveries, ignoring unrated ones."""
    deliveries = deduplicate_deliveries(read_table(spark, folder, "deliveries"))
    return deliveries.groupBy("courier_id").agg(F.avg("rate").alias("rate_avg"))


def orders_with_month_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's rating alongside its courier's monthly average."""
    rated_orders = with_month_rating(load_views(spark, folder).delivered_orders)
    return rated_orders.select("order_key", "courier_id", "rate", "rate_avg")


def monthly_order_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating tier and the order pay at that tier per courier and month."""
    courier_months = aggregate_courier_months(
        load_views(spark, folder).delivered_orders, STANDARD_TARIFF
    )
    return courier_months.select(*LEDGER.key, "tier", "courier_order_sum")


def pay_per_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders and sum payouts by month, tier and whether the payout floor applied."""
    grouped_payouts = compute_order_payouts(
        load_views(spark, folder).delivered_orders
    ).groupBy("month", "tier", "floor_applied")
    return grouped_payouts.agg(
        F.count("*").alias("orders"), sum_amount("payout").alias("payout_sum")
    )


def transaction_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each valid transaction's total into platform fee, bonus payments and restaurant reward."""
    totals = (
        load_views(spark, folder)
        .transactions.filter("size(payments) > 0")
        .select(
            "event_id",
            sum_payments("product_cost").alias("total_sum"),
            sum_payments("bonus_payment").alias("bonus_payment"),
        )
    )
    total = F.col("total_sum")
    bonus = F.col("bonus_payment")
    fee = platform_fee(total, STANDARD_TARIFF)
    reward = restaurant_reward(total, bonus, STANDARD_TARIFF)
    return totals.withColumns({"fee": fee, "reward": reward})


def daily_orders_and_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed orders and distinct deliveries per order date, keeping only dates that have both."""
    views = load_views(spark, folder)
    order_date = F.expr("date(order_ts) AS order_date")
    order_counts = (
        views.latest_orders.filter(is_closed())
        .groupBy(order_date)
        .agg(F.count("*").alias("closed_orders"))
    )
    delivery_counts = (
        views.sources["deliveries"]
        .groupBy(order_date)
        .agg(F.count_distinct("delivery_id").alias("deliveries"))
    )
    return order_counts.join(delivery_counts, "order_date")


def versions_behind_freeze(spark: SparkSession, folder: str) -> DataFrame:
    """Return late order versions whose order month was frozen (older than the previous month) at update time."""
    versions = load_views(spark, folder).order_states.withColumns(
        {
            "order_month": month_start("order_ts"),
            "first_open_month": F.add_months(month_start("update_ts"), -1),
        }
    )
    late_versions = versions.filter("order_month < first_open_month")
    return late_versions.select(
        "order_key", "update_ts", "order_month", "first_open_month"
    ).distinct()
