"""The restaurant settlement: the amount owed to each restaurant for each completed day."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount, platform_fee, restaurant_reward
from tiffin.functions.times import timestamp_literal, is_on_dates
from tiffin.operators.lookups import semi_join, lookup
from tiffin.operators.merge import any_column_changed, merge_additive, replace_range
from tiffin.plans.orders import is_closed
from tiffin.plans.tables import (
    DIM_RESTAURANTS,
    FACT_SALES,
    SETTLEMENT,
    AFFECTED_SALES_DAYS,
)
from tiffin.storage.updates import collect_distinct_dates, upsert
from tiffin.storage.warehouse import LoadTransaction, Warehouse
from tiffin.tariff import STANDARD_TARIFF, Tariff

# The sales fact columns that the settlement reads.
SETTLED_COLUMNS = (
    "order_key",
    "order_status",
    "order_ts",
    "restaurant_id",
    "restaurant_from",
    "total_sum",
    "bonus_payment",
    "bonus_grant",
)

MEASURES = (
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)


def compute_settlement(
    sales: DataFrame,
    restaurants: DataFrame,
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate the sales lines of closed orders per restaurant and day, for the days before ``today``.

    A restaurant renamed mid-day still gets one row, named after the latest version its orders reference.
    """
    total = F.sum("total_sum")
    bonus_payments = F.sum("bonus_payment")
    daily_totals = (
        sales.filter(is_closed() & (F.col("order_ts") < timestamp_literal(today)))
        .groupBy(
            "restaurant_id", F.col("order_ts").cast("date").alias("settlement_date")
        )
        .agg(
            F.max("restaurant_from").alias("active_from"),
            F.count_distinct("order_key").alias("orders_count"),
            sum_amount("total_sum").alias("orders_total_sum"),
            sum_amount("bonus_payment").alias("orders_bonus_payment_sum"),
            sum_amount("bonus_grant").alias("orders_bonus_granted_sum"),
            platform_fee(total, tariff).alias("order_processing_fee"),
            restaurant_reward(total, bonus_payments, tariff).alias(
                "restaurant_reward_sum"
            ),
        )
    )
    with_names = lookup(
        daily_totals,
        restaurants.select(*DIM_RESTAURANTS.key, "restaurant_name"),
        DIM_RESTAURANTS.key,
    )
    return with_names.select(
        "restaurant_id", "restaurant_name", "settlement_date", *MEASURES
    )


def refresh_settlement(
    warehouse: Warehouse, today: date, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Settle the days completed since the stored cutoff, and recompute the days affected by changed sales."""
    cutoff = datetime.combine(today, time())
    with warehouse.load(SETTLEMENT.name) as load:
        if load.cursor is not None and cutoff < load.cursor:
            raise ValueError(
                f"the settlement already reaches up to {load.cursor.date()}, which is after {today}"
            )
        restaurants = load.read(DIM_RESTAURANTS)
        if load.cursor is None:
            load.replace(
                SETTLEMENT,
                compute_settlement(load.read(FACT_SALES), restaurants, today, tariff),
            )
            load.catch_up(AFFECTED_SALES_DAYS)
            load.catch_up(DIM_RESTAURANTS.changes)
        else:
            completed_days = {
                load.cursor.date() + timedelta(days=n)
                for n in range((cutoff - load.cursor).days)
            }
            days = completed_days | {
                day for day in _get_affected_days(load) if day < today
            }
            if days:
                recomputed = compute_settlement(
                    load.read(FACT_SALES, days).filter(is_on_dates("order_ts", days)),
                    restaurants,
                    today,
                    tariff,
                )
                stored = load.read(SETTLEMENT, days)
                load.replace(
                    SETTLEMENT,
                    replace_range(
                        stored, recomputed, is_on_dates("settlement_date", days)
                    ),
                    days,
                )
        load.cursor = cutoff


def add_to_settlement(warehouse: Warehouse, batch_id: int, totals: DataFrame) -> None:
    """Add a batch's ``totals`` to the stored rows. ``batches`` counts the batches that contributed to each row.

    This avoids reading historical sales, but is correct only if no order spans two batches. A batch id that
    was already applied is skipped.
    """
    merge_totals = partial(
        merge_additive, keys=SETTLEMENT.key, measures=(*MEASURES, "batches")
    )
    with_batch_count = totals.withColumn("batches", F.lit(1))
    warehouse.load_once(
        "settlement_batches",
        batch_id,
        lambda load: upsert(load, SETTLEMENT, with_batch_count, merge_totals),
    )


def _get_affected_days(load: LoadTransaction) -> set[date]:
    """Return the days whose sales changed, plus the settled days of restaurants whose version was renamed in place."""
    days = set()
    if (affected_sales_days := load.unseen(AFFECTED_SALES_DAYS)) is not None:
        days.update(affected_sales_days.agg(F.collect_set("order_date")).first()[0])
    if (restaurant_changes := load.unseen(DIM_RESTAURANTS.changes)) is not None:
        renamed = restaurant_changes.filter(
            "old IS NOT NULL AND new IS NOT NULL"
        ).filter(any_column_changed(["restaurant_name"]))
        if not renamed.isEmpty():
            days.update(
                collect_distinct_dates(
                    SETTLEMENT,
                    semi_join(load.read(SETTLEMENT), renamed, ["restaurant_id"]),
                )
            )
    return days
