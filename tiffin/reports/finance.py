"""Financial statements, adjustments and margins derived from the data marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount, coalesce_zero
from tiffin.functions.times import month_start
from tiffin.operators.merge import join_before_after
from tiffin.plans.ledger import aggregate_courier_months, ledger_month, order_pay
from tiffin.plans.orders import is_closed
from tiffin.plans.tables import SETTLEMENT
from tiffin.schemas import AMOUNT_TYPE, CANCELLED
from tiffin.tariff import STANDARD_TARIFF, Tariff


def restaurant_month_cube(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` over a cube of restaurant and month; ``level`` identifies the grouping set."""
    level = F.get(
        F.lit(["restaurant_month", "restaurant", "month", "all"]),
        F.grouping_id().cast("int"),
    ).alias("level")
    totals = df.cube("restaurant_id", "month").agg(*measures, level)
    return totals.select("level", *totals.columns[:-1])


def settlement_rollup(settlement: DataFrame) -> DataFrame:
    """Build monthly restaurant statements with subtotals and a grand total."""
    return restaurant_month_cube(
        settlement.withColumn("month", month_start("settlement_date")),
        F.count("*").alias("restaurant_days"),
        F.sum("orders_count").alias("orders_count"),
        sum_amount("orders_total_sum").alias("orders_total_sum"),
        sum_amount("order_processing_fee").alias("order_processing_fee"),
        sum_amount("restaurant_reward_sum").alias("restaurant_reward_sum"),
    )


def compute_settlement_adjustments(paid: DataFrame, current: DataFrame) -> DataFrame:
    """Compute credits and debits per restaurant where the ``current`` and ``paid`` settlements differ."""
    daily_differences = join_before_after(
        paid, current.select(*SETTLEMENT.key, "restaurant_reward_sum"), SETTLEMENT.key
    ).selectExpr(
        *SETTLEMENT.key,
        "zeroifnull(new.restaurant_reward_sum) - zeroifnull(old.restaurant_reward_sum) AS difference",
    )
    return (
        daily_differences.filter("difference <> 0")
        .groupBy("restaurant_id")
        .agg(
            F.count("*").alias("days_adjusted"),
            F.min("settlement_date").alias("first_day"),
            F.max("settlement_date").alias("last_day"),
            sum_amount(F.expr("greatest(difference, 0)")).alias("credit_sum"),
            sum_amount(F.expr("least(difference, 0)")).alias("debit_sum"),
            sum_amount("difference").alias("net_adjustment"),
        )
    )


def compute_monthly_margin(
    settlement: DataFrame, orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the platform's monthly margin: fees plus retained tips, minus courier pay."""
    income = settlement.groupBy(month_start("settlement_date").alias("month")).agg(
        F.sum("orders_total_sum").alias("sales_sum"),
        F.sum("order_processing_fee").alias("fee_sum"),
        F.sum("orders_bonus_granted_sum").alias("bonus_granted_sum"),
    )
    cancelled_pay = order_pay(
        F.when(F.col("order_status") == CANCELLED, F.col("sum")), tariff
    ).alias("cancelled_pay")
    costs = (
        aggregate_courier_months(orders, tariff, cancelled_pay)
        .groupBy(ledger_month().alias("month"))
        .agg(
            F.sum("courier_order_sum").alias("courier_pay_sum"),
            F.sum("cancelled_pay").alias("cancelled_pay_sum"),
            (F.sum("courier_tips_sum") * F.lit(1 - tariff.tip_share)).alias(
                "tips_kept_sum"
            ),
        )
    )
    joined = income.join(costs, "month", "full")
    monthly_totals = joined.select(
        "month",
        *[coalesce_zero(F.col(name)).alias(name) for name in joined.columns[1:]],
    )
    return monthly_totals.withColumn(
        "margin", F.expr("fee_sum + tips_kept_sum - courier_pay_sum").cast(AMOUNT_TYPE)
    )


def find_amount_mismatches(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return closed orders whose sales total and delivery amount differ, or where either is missing."""
    sales_totals = sales.groupBy("order_key").agg(
        F.count_distinct("event_id").alias("events"),
        sum_amount("total_sum").alias("sales_total"),
    )
    mismatches = (
        orders.filter(is_closed())
        .join(sales_totals, "order_key", "left")
        .filter("(sales_total = sum) IS NOT TRUE")
    )
    return mismatches.selectExpr(
        "order_key",
        "restaurant_id",
        """CASE WHEN sales_total IS NULL AND sum IS NULL THEN 'neither'
                WHEN sales_total IS NULL THEN 'no_sales'
                WHEN sum IS NULL THEN 'no_delivery_sum' ELSE 'differs' END AS finding""",
        "coalesce(events, 0) AS events",
        "sales_total",
        "sum AS delivery_sum",
        f"cast(sales_total - sum AS {AMOUNT_TYPE.simpleString()}) AS difference",
    )
