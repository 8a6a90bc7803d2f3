"""Streaming aggregations for the data marts, with periods finalized by event time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.pay import sum_amount, restaurant_reward
from tiffin.functions.times import day, epoch_micros, calendar_months_between
from tiffin.operators.increments import get_high_water_mark
from tiffin.operators.lookups import semi_join, lookup
from tiffin.operators.merge import merge_additive, upsert_latest
from tiffin.operators.pruning import prune_for_join
from tiffin.plans.ledger import MONTHS_UNTIL_FREEZE, build_ledger_rows
from tiffin.plans.orders import ARRIVAL_TS_EXPR, DELIVERY_COLUMNS, DELIVERY_SORT_COLUMNS
from tiffin.plans.sales import parse_transactions, sum_payments
from tiffin.plans.tables import LEDGER
from tiffin.session import in_parallel
from tiffin.storage.updates import collect_distinct_dates, upsert
from tiffin.storage.warehouse import LoadTransaction, Table, TableReader, Warehouse
from tiffin.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    multiplex_streams,
    start_exactly_once_load,
    demultiplex_batch,
)
from tiffin.tariff import STANDARD_TARIFF, Tariff

BONUS_FLOW = Table("cdm", "daily_bonus_flow", ("event_date",))
RECEIVED_BONUS_FLOW = Table("dds", "received_bonus_flow")
DAILY_TOTALS = Table("cdm", "daily_totals", ("restaurant_id", "sales_date"))
OPEN_DAILY_TOTALS = Table("dds", "open_daily_totals", ("restaurant_id", "sales_date"))
PAID_DELIVERIES = Table("dds", "paid_deliveries", ("order_key",), dated_by="order_ts")


def publish_bonus_flow(
    warehouse: Warehouse,
    outbox: DataFrame,
    lateness: timedelta,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each day's bonus spent and granted once, when event time is ``lateness`` past the end of that day.

    Totals are grouped by event date, so a watermarked window holds the open days. Data behind the watermark is not
    published, but each batch also stores its own daily totals, and ``get_late_bonus_flow`` reports the difference.
    """
    payments_df = (
        parse_transactions(outbox)
        .filter("size(payments) > 0")
        .select(
            "event_ts",
            F.expr("1L AS transactions"),
            sum_payments("bonus_payment").alias("bonus_spent"),
            sum_payments("bonus_grant").alias("bonus_granted"),
        )
    )
    # Watermarks require a TIMESTAMP column. Treating wall-clock time as UTC aligns the windows with local midnight.
    daily_df = (
        payments_df.withColumn("instant", F.timestamp_micros(epoch_micros("event_ts")))
        .withWatermark("instant", f"{lateness.total_seconds()} seconds")
        .groupBy(F.window("instant", "1 day"))
        .agg(*_build_bonus_flow_aggregates())
        .selectExpr(
            "date_from_unix_date(int(unix_seconds(window.start) DIV 86400)) AS event_date",
            "*",
        )
        .drop("window")
    )

    def write_bonus_flow(txn: LoadTransaction, batch_df: DataFrame) -> None:
        batch_df = txn.hold(batch_df)
        received_df = (
            demultiplex_batch(batch_df, "paid")
            .groupBy(F.expr("date(event_ts) AS event_date"))
            .agg(*_build_bonus_flow_aggregates())
        )
        in_parallel(
            txn.spark,
            partial(txn.append, BONUS_FLOW, demultiplex_batch(batch_df, "closed")),
            partial(txn.append, RECEIVED_BONUS_FLOW, received_df),
        )

    return start_exactly_once_load(
        warehouse,
        BONUS_FLOW.name,
        multiplex_streams(closed=daily_df, paid=payments_df),
        write_bonus_flow,
        trigger,
    )


def get_late_bonus_flow(reader: TableReader) -> DataFrame:
    """Return daily totals of the transactions and bonus dropped as late, up to the last day ``publish_bonus_flow`` finalized."""
    published_df = reader.read(BONUS_FLOW)
    received_df = reader.read(RECEIVED_BONUS_FLOW).filter(
        F.col("event_date") <= get_high_water_mark(published_df, "event_date")
    )
    negated_df = published_df.selectExpr(
        "event_date", "-transactions", "-bonus_spent", "-bonus_granted"
    )
    return (
        received_df.union(negated_df)
        .groupBy("event_date")
        .agg(*_build_bonus_flow_aggregates())
        .filter("transactions > 0")
    )


def _build_bonus_flow_aggregates() -> list[Column]:
    amount_cols = [
        sum_amount(name).alias(name) for name in ("bonus_spent", "bonus_granted")
    ]
    return [F.sum("transactions").alias("transactions"), *amount_cols]


def publish_daily_totals(
    warehouse: Warehouse,
    outbox: DataFrame,
    closed_orders: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each restaurant's daily totals once, as soon as any event with a later date arrives.

    A transaction is attributed to its order date, and is dropped if its event date is later than that.
    A watermarked window cannot be used because the order date is not the event time, so open days are kept in a state table.
    """
    order_dates_df = closed_orders.selectExpr(
        "order_key", "restaurant_id", "date(order_ts) AS sales_date"
    ).dropna()

    def write_daily_totals(txn: LoadTransaction, events_df: DataFrame) -> None:
        amount_cols = [
            sum_payments(field).alias(field)
            for field in ("product_cost", "bonus_payment")
        ]
        payments_df = parse_transactions(events_df).filter("size(payments) > 0")
        payments_df = txn.hold(
            payments_df.select("order_key", "event_ts", *amount_cols)
        )
        sales_df = lookup(
            payments_df,
            prune_for_join(order_dates_df, payments_df, ["order_key"]),
            ["order_key"],
            "inner",
        )
        totals_df = (
            sales_df.filter("date(event_ts) <= sales_date")
            .groupBy(*OPEN_DAILY_TOTALS.key)
            .agg(
                F.count("*").alias("transactions"),
                sum_amount("product_cost").alias("total_sum"),
                sum_amount("bonus_payment").alias("bonus_payment_sum"),
            )
        )
        if txn.cursor is not None:
            open_totals_df = totals_df.filter(
                F.col("sales_date") >= day(txn.cursor.date())
            )
            totals_df = merge_additive(
                txn.read(OPEN_DAILY_TOTALS),
                open_totals_df,
                OPEN_DAILY_TOTALS.key,
                totals_df.columns[2:],
            )
        totals_df = txn.hold(totals_df)
        txn.advance(get_high_water_mark(events_df, "event_ts"))
        is_closed = (
            F.lit(False)
            if txn.cursor is None
            else F.col("sales_date") < day(txn.cursor.date())
        )
        reward = restaurant_reward(
            F.col("total_sum"), F.col("bonus_payment_sum"), tariff
        )
        in_parallel(
            txn.spark,
            partial(
                txn.append,
                DAILY_TOTALS,
                totals_df.filter(is_closed).withColumn("reward_sum", reward),
            ),
            partial(txn.replace, OPEN_DAILY_TOTALS, totals_df.filter(~is_closed)),
        )

    return start_exactly_once_load(
        warehouse, DAILY_TOTALS.name, outbox, write_daily_totals, trigger
    )


def keep_ledger(
    warehouse: Warehouse,
    deliveries: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Recompute the ledger months affected by each micro-batch of deliveries.

    A month is frozen once the following month ends, and records that arrive after that are ignored.
    Lateness is based on the record's own timestamps rather than processing time, so replays are deterministic.
    """
    records_df = deliveries.selectExpr(
        "order_id AS order_key",
        *DELIVERY_SORT_COLUMNS,
        *DELIVERY_COLUMNS,
        f"{ARRIVAL_TS_EXPR} AS arrival",
    )

    def update_ledger(txn: LoadTransaction, batch_df: DataFrame) -> None:
        order_times_df = prune_for_join(
            orders.select("order_key", "order_ts"), batch_df, ["order_key"]
        )
        enriched_df = lookup(batch_df, order_times_df, ["order_key"], "inner")
        is_on_time = (
            calendar_months_between("order_ts", "arrival") < MONTHS_UNTIL_FREEZE
        )
        accepted_df = txn.hold(enriched_df.filter(is_on_time).drop("arrival"))
        affected_dates = collect_distinct_dates(PAID_DELIVERIES, accepted_df)
        merge_fn = partial(
            upsert_latest, keys=PAID_DELIVERIES.key, version=DELIVERY_SORT_COLUMNS
        )
        upsert(txn, PAID_DELIVERIES, accepted_df, merge_fn, affected_dates)

        affected_months = {order_date.replace(day=1) for order_date in affected_dates}
        affected_periods = [
            period
            for period in txn.periods(PAID_DELIVERIES)
            if period.replace(day=1) in affected_months
        ]
        paid_deliveries_df = semi_join(
            txn.read(PAID_DELIVERIES, affected_periods), couriers, ["courier_id"]
        )
        txn.replace(
            LEDGER,
            build_ledger_rows(paid_deliveries_df, couriers, tariff),
            affected_months,
        )

    return start_exactly_once_load(
        warehouse, LEDGER.name, records_df, update_ledger, trigger
    )
