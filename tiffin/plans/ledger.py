"""Build the courier ledger: the monthly amount owed to each courier."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import (
    sum_amount,
    courier_reward,
    select_by_tier,
    payout,
    platform_fee,
    rating_tier,
)
from tiffin.functions.times import timestamp_literal
from tiffin.plans.tables import DIM_COURIERS, DIM_ORDERS, LEDGER
from tiffin.storage.warehouse import LoadTransaction, Warehouse
from tiffin.tariff import STANDARD_TARIFF, Tariff

# A ledger month stays open for restatement until the end of the following month.
MONTHS_UNTIL_FREEZE = 2


def ledger_month() -> Column:
    """Return an expression for the first day of a ledger row's month."""
    return F.expr(LEDGER.dated_by)


def first_open_month(today: date) -> date:
    """Return the first day of the previous month. Earlier ledger months are frozen."""
    return (today.replace(day=1) - timedelta(days=1)).replace(day=1)


def get_payable_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have a courier, including cancelled ones, with the year and month they were placed."""
    return orders.filter(F.col("courier_id").isNotNull()).withColumns(
        {"settlement_year": F.year("order_ts"), "settlement_month": F.month("order_ts")}
    )


def order_pay(amount: Column, tariff: Tariff) -> Column:
    """Return an aggregate expression for a courier's monthly pay on orders of ``amount``, at their rating tier.

    The tier depends on the whole month's ratings, but its minimum payout applies per order. Summing the
    month under every tier and then selecting one avoids both a window and a second pass, so even a
    skewed key, such as a fleet with a third of all orders, is aggregated in parallel.
    """
    return select_by_tier(
        rating_tier(F.col("rate"), tariff),
        [sum_amount(payout(amount, tier)) for tier in tariff.tiers],
    )


def aggregate_courier_months(
    orders: DataFrame, tariff: Tariff, *extra_aggs: Column
) -> DataFrame:
    """Aggregate orders by courier and month into the ledger measures, followed by ``tier`` and any ``extra_aggs``."""
    pay = order_pay(F.col("sum"), tariff)
    return (
        get_payable_orders(orders)
        .groupBy(*LEDGER.key)
        .agg(
            F.count("*").alias("orders_count"),
            sum_amount("sum").alias("orders_total_sum"),
            F.avg("rate").alias("rate_avg"),
            platform_fee(F.sum("sum"), tariff).alias("order_processing_fee"),
            pay.alias("courier_order_sum"),
            sum_amount("tip_sum").alias("courier_tips_sum"),
            courier_reward(pay, F.sum("tip_sum"), tariff).alias("courier_reward_sum"),
            rating_tier(F.col("rate"), tariff).alias("tier"),
            *extra_aggs,
        )
    )


def build_ledger_rows(
    orders: DataFrame, couriers: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return one ledger row per courier and month, with the courier's current name."""
    monthly_totals = aggregate_courier_months(orders, tariff).drop("tier")
    courier_names = couriers.select("courier_id", F.col("name").alias("courier_name"))
    return monthly_totals.join(courier_names, "courier_id", "left").select(
        "courier_id", "courier_name", *monthly_totals.columns[1:]
    )


def restate_ledger(
    load: LoadTransaction,
    orders: DataFrame,
    couriers: DataFrame,
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> None:
    """Build the full ledger on the first run; on later runs, overwrite months from ``get_restatement_start`` onward.

    The job's cursor is the start of the first open month. A non-null cursor marks the full build as complete.
    """
    start = get_restatement_start(load.cursor, today)
    load.advance(datetime.combine(first_open_month(today), time()))
    if start is None:
        load.replace(LEDGER, build_ledger_rows(orders, couriers, tariff))
    else:
        recent_orders = orders.filter(F.col("order_ts") >= timestamp_literal(start))
        load.replace(
            LEDGER,
            build_ledger_rows(recent_orders, couriers, tariff),
            load.periods(LEDGER, start),
        )


def get_restatement_start(cursor: datetime | None, today: date) -> date | None:
    """Return the first month to restate, or None for the initial build.

    This is normally the first open month. If a whole month passed without a run, the months left open by the last run
    and those after them missed their final restatement, so they are included too.
    """
    if cursor is None:
        return None
    previous_start = cursor.date()
    current_start = first_open_month(today)
    return (
        previous_start
        if previous_start < first_open_month(current_start)
        else max(previous_start, current_start)
    )


def refresh_ledger(
    warehouse: Warehouse, today: date, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Restate the ledger if the stored dimensions changed, reading only the required order partitions."""
    with warehouse.load(LEDGER.name) as load:
        if load.is_behind(DIM_ORDERS, DIM_COURIERS):
            load.catch_up(DIM_ORDERS)
            load.catch_up(DIM_COURIERS)
            start = get_restatement_start(load.cursor, today)
            periods = None if start is None else load.periods(DIM_ORDERS, start)
            restate_ledger(
                load,
                load.read(DIM_ORDERS, periods),
                load.read(DIM_COURIERS),
                today,
                tariff,
            )
        elif load.cursor is not None:
            load.advance(datetime.combine(first_open_month(today), time()))
