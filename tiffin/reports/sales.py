"""Reports on sales line items. ``sales`` is the fact table with product attributes, as returned by ``Views.sales``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.functions.times import month_start
from tiffin.operators.history import is_current_version
from tiffin.operators.lookups import lookup
from tiffin.operators.merge import latest_per_key
from tiffin.plans.menus import PRODUCT_KEY
from tiffin.plans.orders import is_closed
from tiffin.storage.layout import repartition_for_write


def join_current_product_version(
    payment_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Join matched payment lines to the current product version, regardless of order time."""
    latest_products = latest_per_key(products, PRODUCT_KEY, ["active_from"]).select(
        *PRODUCT_KEY,
        F.when(is_current_version(), "bound").otherwise("delisted").alias("state"),
        F.when(
            is_current_version(),
            F.struct("active_from", "product_name", "product_price"),
        ).alias("version"),
    )
    return lookup(payment_lines, latest_products, PRODUCT_KEY).selectExpr(
        "event_id",
        "line_no",
        "order_key",
        *PRODUCT_KEY,
        "total_sum",
        "coalesce(state, 'unknown') AS outcome",
        "version.active_from AS product_from",
        "version.product_name",
        "version.product_price AS current_price",
    )


def find_price_mismatches(sales: DataFrame) -> DataFrame:
    """Return line items that do not match the menu as of order time, or whose total is not price times quantity."""
    return sales.selectExpr(
        "event_id",
        "line_no",
        *PRODUCT_KEY,
        "price",
        "menu_price",
        "total_sum",
        "order_ts < product_from OR order_ts >= product_to AS off_menu",
        "NOT price <=> menu_price AS price_differs",
        "total_sum <> count * price AS total_differs",
    ).filter("off_menu OR price_differs OR total_differs")


def get_top_products(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products per restaurant and month, ranked by revenue from closed orders."""
    totals = (
        sales.filter(is_closed())
        .groupBy(
            "restaurant_id",
            month_start("order_ts").alias("month"),
            "product_id",
            "product_from",
            "product_name",
        )
        .agg(
            F.sum("total_sum").alias("revenue"),
            F.sum("count").alias("units"),
            F.count_distinct("order_key").alias("orders"),
        )
        # All lines for a given order and product share a version, so distinct order counts are additive across versions.
        .groupBy("restaurant_id", "month", "product_id")
        .agg(
            F.max_by("product_name", "product_from").alias("product_name"),
            sum_amount("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("orders").alias("orders"),
        )
    )
    # Spark applies the top-N limit to each group before the shuffle, so this window never processes a full group.
    rank_window = Window.partitionBy("restaurant_id", "month").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = totals.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )
    return ranked.select("restaurant_id", "month", "position", *totals.columns[2:])


def denormalize_sales(
    sales: DataFrame,
    order_couriers: DataFrame,
    restaurants: DataFrame,
    users: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Return line items with point-in-time restaurant and product names and current customer and courier names."""
    restaurant_names = restaurants.selectExpr(
        "restaurant_id", "active_from AS restaurant_from", "restaurant_name"
    )
    enriched = lookup(
        sales, order_couriers.select("order_key", "courier_id"), ["order_key"]
    )
    enriched = lookup(enriched, restaurant_names, ["restaurant_id", "restaurant_from"])
    enriched = lookup(enriched, users.select("user_id", "user_name"), ["user_id"])
    enriched = lookup(
        enriched,
        couriers.selectExpr("courier_id", "name AS courier_name"),
        ["courier_id"],
    )
    return enriched.selectExpr(
        "event_id",
        "line_no",
        "order_key",
        "order_status",
        "date(order_ts) AS order_date",
        "restaurant_id",
        "restaurant_name",
        "product_name",
        "user_name",
        "courier_name",
        "count",
        "total_sum",
    )


def export_by_month(denormalized_sales: DataFrame, path: str) -> DataFrame:
    """Export ``denormalize_sales`` output to a new path, partitioned by month and sorted by restaurant and date, and read it back."""
    with_month = denormalized_sales.withColumn("order_month", month_start("order_date"))
    sorted_df = repartition_for_write(with_month, "order_month").sortWithinPartitions(
        "order_month", "restaurant_id", "order_date"
    )
    sorted_df.write.partitionBy("order_month").parquet(path)
    return (
        denormalized_sales.sparkSession.read.schema(with_month.schema)
        .parquet(path)
        .drop("order_month")
    )
