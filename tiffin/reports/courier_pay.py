"""Payout breakdowns and reconciliation reports for the courier ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.pay import (
    sum_amount,
    courier_reward,
    select_by_tier,
    payout,
    rating_tier,
)
from tiffin.operators.lookups import lookup
from tiffin.operators.merge import detect_changes
from tiffin.plans.ledger import (
    aggregate_courier_months,
    get_payable_orders,
    ledger_month,
)
from tiffin.plans.tables import LEDGER
from tiffin.schemas import AMOUNT_TYPE
from tiffin.session import materialize
from tiffin.tariff import STANDARD_TARIFF, Tariff

# The legacy payout rule applied the tier 3 floor only to orders whose share was below LEGACY_GAP_START.
# Orders with a share between that threshold and the floor were paid nothing.
LEGACY_GAP_TIER = 3
LEGACY_GAP_START = Decimal("150")


def with_month_rating(orders: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return orders that have a courier, with that courier's monthly ``rate_avg`` and ``tier``."""
    payable_orders = materialize(
        get_payable_orders(orders).select("order_key", *LEDGER.key, "rate", "sum")
    )
    tier = rating_tier(F.col("rate"), tariff)
    monthly_ratings = payable_orders.groupBy(*LEDGER.key).agg(
        F.avg("rate").alias("rate_avg"), tier.alias("tier")
    )
    return lookup(payable_orders, monthly_ratings, LEDGER.key)


def compute_order_payouts(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each order's payout and flag whether the tier's floor applied instead of its share."""
    amount, tier_no = F.col("sum"), F.col("tier")
    payouts = [payout(amount, tier).cast(AMOUNT_TYPE) for tier in tariff.tiers]
    below_floor = [
        amount * F.lit(tier.share) < F.lit(tier.floor) for tier in tariff.tiers
    ]
    return with_month_rating(orders, tariff).select(
        "order_key",
        "courier_id",
        ledger_month().alias("month"),
        "sum",
        "rate_avg",
        "tier",
        select_by_tier(tier_no, payouts).alias("payout"),
        select_by_tier(tier_no, below_floor).alias("floor_applied"),
    )


def find_legacy_underpayments(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return courier months underpaid by the legacy payout rule, with pay under the legacy and current rules."""
    tier = tariff.tiers[LEGACY_GAP_TIER - 1]
    share = F.col("sum") * F.lit(tier.share)
    in_gap = (share >= F.lit(LEGACY_GAP_START)) & (share < F.lit(tier.floor))
    legacy_pay = sum_amount(payout(F.when(~in_gap, F.col("sum")), tier)).alias(
        "legacy_order_sum"
    )
    courier_months = aggregate_courier_months(
        orders, tariff, F.count_if(in_gap).alias("gap_orders"), legacy_pay
    )
    return courier_months.filter(
        (F.col("tier") == LEGACY_GAP_TIER) & (F.col("gap_orders") > 0)
    ).select(
        *LEDGER.key,
        "gap_orders",
        "courier_order_sum",
        "legacy_order_sum",
        "courier_reward_sum",
        courier_reward(
            F.col("legacy_order_sum"), F.col("courier_tips_sum"), tariff
        ).alias("legacy_reward_sum"),
        (F.col("gap_orders") * F.lit(tier.floor))
        .cast(AMOUNT_TYPE)
        .alias("underpaid_sum"),
    )


def find_ledger_drift(frozen_ledger: DataFrame, current_ledger: DataFrame) -> DataFrame:
    """Return courier months whose order count or reward differs between the frozen and current ledgers."""
    current_totals = current_ledger.select(
        *LEDGER.key, "orders_count", "courier_reward_sum"
    )
    drift = detect_changes(frozen_ledger, current_totals, LEDGER.key).selectExpr(
        *LEDGER.key,
        "old.orders_count AS frozen_orders",
        "new.orders_count AS current_orders",
        "old.courier_reward_sum AS frozen_reward",
        "new.courier_reward_sum AS current_reward",
    )
    difference = F.zeroifnull("current_reward") - F.zeroifnull("frozen_reward")
    return drift.withColumn("reward_difference", difference.cast(AMOUNT_TYPE))


def count_tier_transitions(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count couriers and sum their rewards for each month-over-month pay tier transition."""
    courier_months = aggregate_courier_months(orders, tariff).withColumns(
        {"month": ledger_month(), "to_tier": F.expr("coalesce('t' || tier, 'unrated')")}
    )
    previous_row = F.lag(F.struct("month", "to_tier")).over(
        Window.partitionBy("courier_id").orderBy("month")
    )
    from_tier = F.expr(
        "IF(add_months(last.month, 1) = month, last.to_tier, 'absent')"
    ).alias("from_tier")
    return (
        courier_months.withColumn("last", previous_row)
        .groupBy("month", from_tier, "to_tier")
        .agg(
            F.count("*").alias("courier_count"),
            sum_amount("courier_reward_sum").alias("reward_sum"),
        )
    )
