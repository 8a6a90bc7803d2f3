"""Reports that depend only on the order documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import month_start, calendar_months_between
from tiffin.plans.ledger import MONTHS_UNTIL_FREEZE
from tiffin.plans.orders import is_closed, is_final
from tiffin.schemas import CANCELLED, CLOSED


def compute_rolling_order_metrics(latest_orders: DataFrame) -> DataFrame:
    """Count finalized orders per restaurant and day, with rolling totals and cancellation rate over 7 calendar days."""
    daily_counts = (
        latest_orders.filter(is_final())
        .dropna(subset=["order_ts", "restaurant_id"])
        .groupBy("restaurant_id", F.expr("date(order_ts) AS order_date"))
        .agg(
            F.count_if(is_closed()).alias("closed_orders"),
            F.count_if(~is_closed()).alias("cancelled_orders"),
        )
    )
    window_7d = (
        Window.partitionBy("restaurant_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    rolling_counts = daily_counts.withColumns(
        {
            "closed_7d": F.sum("closed_orders").over(window_7d),
            "cancelled_7d": F.sum("cancelled_orders").over(window_7d),
        }
    )
    return rolling_counts.selectExpr(
        "*", "cancelled_7d / (closed_7d + cancelled_7d) AS cancel_rate_7d"
    )


def profile_order_lateness(order_states: DataFrame) -> DataFrame:
    """Report, per order date, how late orders were first finalized and how many changed status afterwards.

    An order changed status if its latest version with any other status is newer than its first final version.
    This takes a single aggregation per order and avoids sorting its versions.
    """
    orders = order_states.groupBy("order_key").agg(
        F.min(
            F.when(is_final(), F.struct("update_ts", "order_status", "order_ts"))
        ).alias("final"),
        F.expr(
            f"max(update_ts) FILTER (WHERE NOT order_status <=> '{CLOSED}') AS last_not_closed"
        ),
        F.expr(
            f"max(update_ts) FILTER (WHERE NOT order_status <=> '{CANCELLED}') AS last_not_cancelled"
        ),
    )
    finalized_orders = orders.select("*", "final.*").filter("order_ts IS NOT NULL")
    delay_days = F.datediff("update_ts", "order_ts")
    last_other_status_ts = F.when(is_closed(), F.col("last_not_closed")).otherwise(
        F.col("last_not_cancelled")
    )
    return finalized_orders.groupBy(F.expr("date(order_ts) AS order_date")).agg(
        F.count("*").alias("orders"),
        F.count_if(delay_days > 0).alias("after_day_end"),
        F.count_if(
            calendar_months_between("order_ts", "update_ts") >= MONTHS_UNTIL_FREEZE
        ).alias("after_ledger_freeze"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if(last_other_status_ts > F.col("update_ts")).alias("changed_later"),
    )


def compute_customer_cohorts(latest_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of each customer's first closed order."""
    monthly_activity = (
        latest_orders.filter(is_closed())
        .dropna(subset=["order_ts", "user_id"])
        .groupBy("user_id", month_start("order_ts").alias("month"))
        .count()
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
    )
    cohorts = monthly_activity.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(F.count("*").alias("active_users"), F.sum("count").alias("orders"))
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    cohorts_with_size = cohorts.withColumn("cohort_size", cohort_size)
    return cohorts_with_size.selectExpr("*", "active_users / cohort_size AS retention")
