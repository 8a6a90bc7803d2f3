"""Approximate aggregations using mergeable sketches, which avoid shuffling or storing raw values."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import minutes_between, month_start
from tiffin.reports.finance import restaurant_month_cube
from tiffin.storage.warehouse import Table

CUSTOMER_SKETCHES = Table("cdm", "customer_sketches", ("restaurant_id", "month"))

# 2^13 registers give a standard error of about 1.2%.
HLL_PRECISION = 13
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A frequent-items sketch that tracks n items overcounts by less than FREQUENT_ITEMS_ERROR / n of the total row count.
FREQUENT_ITEMS_ERROR = 3
SUMMARY_MERGE_PARTITIONS = 256


def customer_sketches(order_states: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per restaurant and month. Adding a customer is idempotent."""
    valid_orders = order_states.dropna(subset=["order_ts", "user_id", "restaurant_id"])
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION)
    return valid_orders.groupBy(
        "restaurant_id", month_start("order_ts").alias("month")
    ).agg(sketch.alias("sketch"))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per restaurant and month, with subtotals, using only ``customer_sketches`` output."""
    return restaurant_month_cube(
        sketches, F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )


def estimate_delivery_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time per order month and hour."""
    valid_deliveries = (
        deliveries.filter("delivery_ts > order_ts")
        .select("delivery_id", "order_ts", "delivery_ts")
        .distinct()
    )
    delivery_minutes = minutes_between("order_ts", "delivery_ts")
    hourly_stats = valid_deliveries.groupBy(
        month_start("order_ts").alias("month"), F.hour("order_ts").alias("order_hour")
    ).agg(
        F.count("*").alias("delivery_count"),
        F.percentile_approx(
            delivery_minutes, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
        ).alias("at"),
    )
    return hourly_stats.selectExpr(
        "*", "at[0] AS p50_minutes", "at[1] AS p90_minutes", "at[2] AS p99_minutes"
    ).drop("at")


def find_frequent_products(
    payment_lines: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the products that account for at least ``min_share`` of all payment lines, in a single pass.

    Counts are never underestimated, and are overestimated by less than half of ``min_share`` times the total. So there
    are no false negatives, and no product with a share below half of ``min_share`` is reported.
    """
    max_items_tracked = ceil(2 * FREQUENT_ITEMS_ERROR / min_share)
    # Aggregate in two stages so that no single task has to merge the sketches of all other tasks.
    partial_sketches = (
        payment_lines.withColumn(
            "merger", F.spark_partition_id() % SUMMARY_MERGE_PARTITIONS
        )
        .groupBy("merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS summary"
            ),
            F.expr("count(*) AS lines"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        F.expr("sum(lines) AS total_lines"),
    )
    top_items_expr = f"inline(approx_top_k_estimate(summary, {max_items_tracked})) AS (product_id, estimated_lines)"
    estimates = merged_sketch.selectExpr(top_items_expr, "total_lines")
    return estimates.filter(f"estimated_lines >= {min_share} * total_lines")
