"""Reports on how warehouse corrections affect restaurant and courier payouts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import coalesce_zero, restaurant_reward
from tiffin.functions.times import epoch_micros, timestamp_literal
from tiffin.operators.lookups import lookup
from tiffin.operators.merge import classify_change, detect_changes, join_before_after
from tiffin.operators.ordered import with_preceding_max, with_range_buckets
from tiffin.plans.orders import ARRIVAL_TS_EXPR, is_closed
from tiffin.plans.tables import FACT_SALES, LEDGER
from tiffin.schemas import AMOUNT_TYPE
from tiffin.session import materialize
from tiffin.tariff import STANDARD_TARIFF, Tariff


def find_reassigned_sales(
    sales: tuple[DataFrame, DataFrame],
    accounts: tuple[DataFrame, DataFrame],
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return sales fact lines added or removed by account changes, with their effect on restaurant rewards.

    ``sales`` and ``accounts`` are (before, after) snapshots. Lines of unsettled orders have a zero reward change.
    """
    output_columns = (
        "order_key",
        "restaurant_id",
        "product_id",
        "product_from",
        "total_sum",
    )
    required_columns = (
        *FACT_SALES.key,
        *output_columns,
        "bonus_user_id",
        "bonus_payment",
        "order_status",
        "order_ts",
    )
    unmatched_lines = join_before_after(
        *(fact.select(*required_columns) for fact in sales), FACT_SALES.key
    ).filter("old IS NULL OR new IS NULL")
    line_changes = unmatched_lines.withColumns(
        {
            "change": classify_change("loaded", "withdrawn", None),
            "line": F.coalesce("new", "old"),
        }
    )
    account_changes = detect_changes(*accounts, ["id"]).select(
        F.col("id").alias("bonus_user_id"),
        classify_change("added", "removed", "reassigned").alias("account_change"),
        F.col("old.order_user_id").alias("old_user_id"),
        F.col("new.order_user_id").alias("new_user_id"),
    )
    reward = restaurant_reward(F.col("total_sum"), F.col("bonus_payment"), tariff)
    reward_delta = F.when(F.col("change") == "loaded", reward).otherwise(-reward)
    return lookup(
        line_changes.select(*FACT_SALES.key, "change", "line.*"),
        account_changes,
        ["bonus_user_id"],
    ).select(
        *FACT_SALES.key,
        "change",
        *account_changes.columns,
        *output_columns,
        coalesce_zero(
            F.when(
                is_closed() & (F.col("order_ts") < timestamp_literal(today)),
                reward_delta,
            )
        ).alias("reward_change"),
    )


def with_missed_flag(
    deliveries: DataFrame, interval: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Add a ``missed`` flag for records skipped by polling every ``interval`` with an exclusive ``order_ts`` cursor.

    A record is assigned to the first poll after its arrival, and is skipped if an earlier poll saw an equal or
    later ``order_ts``.
    """
    arrival_micros = epoch_micros(ARRIVAL_TS_EXPR)
    interval_micros = interval // timedelta(microseconds=1)
    with_poll = deliveries.withColumn(
        "poll", arrival_micros - F.pmod(arrival_micros, F.lit(interval_micros))
    )
    polls = materialize(
        with_poll.groupBy("poll").agg(F.max("order_ts").alias("newest"))
    )
    # Materialize the cursors so the planner knows their small size and can join without shuffling the deliveries.
    cursors = materialize(
        with_preceding_max(
            with_range_buckets(polls, "poll"), [], ["poll"], F.col("newest"), "cursor"
        )
    )
    return lookup(with_poll, cursors, ["poll"]).selectExpr(
        *deliveries.columns, "(order_ts <= cursor) IS TRUE AS missed"
    )


def back_pay(paid_ledger: DataFrame, due_ledger: DataFrame) -> DataFrame:
    """Compute back pay for courier months whose order count or reward differs; negative means overpaid."""
    ledgers = (
        ledger.select(*LEDGER.key, "orders_count", "courier_reward_sum")
        for ledger in (paid_ledger, due_ledger)
    )
    changed_months = detect_changes(*ledgers, LEDGER.key).selectExpr(
        *LEDGER.key,
        "old.orders_count AS paid_orders",
        "new.orders_count AS due_orders",
        "old.courier_reward_sum AS paid_reward",
        "new.courier_reward_sum AS due_reward",
    )
    return changed_months.withColumn(
        "back_pay",
        (coalesce_zero(F.col("due_reward")) - coalesce_zero(F.col("paid_reward"))).cast(
            AMOUNT_TYPE
        ),
    )
