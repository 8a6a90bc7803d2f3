"""Fee and courier pay calculations using exact decimal arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schemas import AMOUNT_TYPE
from tiffin.tariff import Tariff, TariffTier


def sum_amount(value: Column | str) -> Column:
    """Sum ``value`` and cast to ``AMOUNT_TYPE``, returning null if there are no non-null values."""
    return F.sum(value).cast(AMOUNT_TYPE)


def coalesce_zero(amount: Column) -> Column:
    """Replace null with zero and cast to ``AMOUNT_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def platform_fee(total: Column, tariff: Tariff) -> Column:
    """Return the platform's fee on ``total``."""
    return (total * F.lit(tariff.fee_share)).cast(AMOUNT_TYPE)


def restaurant_reward(total: Column, bonus_payments: Column, tariff: Tariff) -> Column:
    """Return the restaurant payout: the total minus the platform fee and bonus point payments. May be negative."""
    return (total - platform_fee(total, tariff) - bonus_payments).cast(AMOUNT_TYPE)


def courier_reward(order_pay: Column, tips: Column, tariff: Tariff) -> Column:
    """Return order pay plus the courier's share of tips, or null if either is null."""
    return (order_pay + tips * F.lit(tariff.tip_share)).cast(AMOUNT_TYPE)


def rating_tier(rating: Column, tariff: Tariff) -> Column:
    """Aggregate ``rating`` into the 1-based tier for its mean, or null if there are no ratings.

    Compares the sum with threshold * count, so rounding in a division cannot push the mean across a threshold.
    """
    rating_count = F.count(rating)
    tier_number = F.lit(1)
    for tier in tariff.tiers[1:]:
        tier_number += (F.sum(rating) >= rating_count * F.lit(tier.min_rating)).cast(
            "int"
        )
    return F.when(rating_count > 0, tier_number)


def payout(amount: Column, tier: TariffTier) -> Column:
    """Return the courier pay for one order under ``tier``. A null amount returns null, not the tier's minimum pay."""
    return F.when(
        amount.isNotNull(), F.greatest(amount * F.lit(tier.share), F.lit(tier.floor))
    )


def select_by_tier(tier_number: Column, choices: Sequence[Column]) -> Column:
    """Select the element of ``choices`` for a 1-based tier number, or null if the tier number is null."""
    return F.element_at(F.array(*choices), tier_number)
