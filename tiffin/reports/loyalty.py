"""Loyalty programme statements and audits, built from parsed bonus transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import coalesce_zero
from tiffin.operators.lookups import lookup, prepare_for_skew_join
from tiffin.operators.merge import latest_per_key
from tiffin.operators.ordered import with_preceding_sum, with_range_buckets
from tiffin.plans.sales import PENDING_OUTCOMES, sum_payments
from tiffin.schemas import AMOUNT_TYPE
from tiffin.session import in_parallel, materialize
from tiffin.storage.warehouse import Table, Warehouse

EVENT_OUTCOMES = Table("audit", "event_outcomes", ("event_id",))
PENDING_EVENTS = Table("audit", "pending_events", ("event_id",))
REJECTED_EVENTS = Table("audit", "rejected_events", ("event_id",))

_MAX_MAGNITUDE = 64


def store_event_outcomes(
    warehouse: Warehouse, resolved_lines: DataFrame, outbox: DataFrame
) -> None:
    """Write each transaction's load outcome, plus separate tables of pending and rejected events with payloads."""
    outcomes = resolved_lines.groupBy("event_id", "order_key").agg(
        F.expr(
            "coalesce(max(outcome) FILTER (WHERE outcome <> 'loaded'), 'loaded') AS outcome"
        ),
        F.expr("IF(order_key IS NULL, NULL, int(count(line_no))) AS line_count"),
        F.expr("int(count(product_from)) AS loaded_lines"),
    )
    with warehouse.load(EVENT_OUTCOMES.name) as load:
        load.replace(EVENT_OUTCOMES, outcomes)
        payloads = outbox.selectExpr("id AS event_id", "event_ts", "event_value")
        quarantined_events = payloads.join(
            load.read(EVENT_OUTCOMES).filter("outcome <> 'loaded'"), "event_id"
        )
        is_pending = F.col("outcome").isin(*PENDING_OUTCOMES)
        in_parallel(
            load.spark,
            lambda: load.replace(PENDING_EVENTS, quarantined_events.filter(is_pending)),
            lambda: load.replace(
                REJECTED_EVENTS, quarantined_events.filter(~is_pending)
            ),
        )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with the same account, order and payment lines as one with a lower event id.

    Transactions are compared by a SHA-256 digest of their parsed content to avoid shuffling the payment lines.
    """
    events = materialize(
        transactions.filter("size(payments) > 0").select(
            "event_id",
            "event_ts",
            "order_key",
            F.expr(
                "unhex(sha2(to_json(struct(bonus_user_id, order_key, payments)), 256)) AS content"
            ),
            F.size("payments").alias("line_count"),
            sum_payments("product_cost").alias("repeated_sum"),
        )
    )
    originals = events.groupBy("content").agg(
        F.count("*").alias("copies"),
        F.min("event_id").alias("original_id"),
        F.min_by("event_ts", "event_id").alias("original_ts"),
    )
    duplicates = lookup(
        events, originals.filter("copies > 1"), ["content"], "inner"
    ).filter("event_id > original_id")
    return duplicates.select(
        "event_id",
        "original_id",
        "order_key",
        "line_count",
        "repeated_sum",
        "event_ts",
        "original_ts",
    )


def compute_running_balances(transactions: DataFrame) -> DataFrame:
    """Compute bonus earned and spent per transaction and each account's running balance, in event id order."""
    events = materialize(
        transactions.filter("size(payments) > 0").select(
            "event_id",
            "bonus_user_id",
            "event_ts",
            sum_payments("bonus_grant").alias("granted"),
            sum_payments("bonus_payment").alias("spent"),
        )
    )
    bucketed = with_range_buckets(events, "event_id")
    with_prior_balance = with_preceding_sum(
        bucketed, ["bonus_user_id"], ["event_id"], F.expr("granted - spent"), "before"
    )
    return with_prior_balance.select(
        *events.columns,
        F.expr("before + granted - spent").cast(AMOUNT_TYPE).alias("balance"),
        F.expr("spent > 0 AND spent > before AS overdrawn"),
    )


def compute_account_ranks(
    accounts: DataFrame, ranks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each account's total spending, its loyalty rank, and the amount needed to reach the next rank."""
    spending = transactions.groupBy("bonus_user_id").agg(
        F.sum(sum_payments("product_cost")).alias("spent_sum")
    )
    account_spending = accounts.selectExpr("id AS bonus_user_id").join(
        spending, "bonus_user_id", "left"
    )
    account_spending = account_spending.withColumn(
        "spent_sum", coalesce_zero(F.col("spent_sum"))
    )

    # Adding the magnitude bucket as a join key turns the range join into an equi-join.
    join_conditions = [
        _signed_log_bucket("spent_sum") == F.col("magnitude"),
        F.expr(
            "(min_payment <= spent_sum) IS NOT FALSE AND (spent_sum < next_payment) IS NOT FALSE"
        ),
    ]
    return account_spending.join(
        prepare_for_skew_join(_build_rank_ranges(ranks)), join_conditions, "left"
    ).select(
        "bonus_user_id",
        "spent_sum",
        F.col("id").alias("rank_id"),
        F.col("name").alias("rank_name"),
        "bonus_percent",
        F.expr("next_payment - spent_sum").cast(AMOUNT_TYPE).alias("to_next_rank"),
    )


def _build_rank_ranges(ranks: DataFrame) -> DataFrame:
    """Build each rank's spending range and an unranked range below them, with one row per magnitude bucket covered."""
    thresholds = latest_per_key(
        ranks.filter("min_payment IS NOT NULL"), ["min_payment"], ["-id"]
    )
    unranked = ranks.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "bigint(NULL) AS id"
    )
    ranges = thresholds.unionByName(unranked, allowMissingColumns=True).selectExpr(
        "*", "lead(min_payment) OVER (ORDER BY min_payment NULLS FIRST) AS next_payment"
    )
    min_bucket = F.coalesce(_signed_log_bucket("min_payment"), F.lit(-_MAX_MAGNITUDE))
    max_bucket = F.coalesce(_signed_log_bucket("next_payment"), F.lit(_MAX_MAGNITUDE))
    return ranges.withColumn("magnitude", F.explode(F.sequence(min_bucket, max_bucket)))


def _signed_log_bucket(amount_col: str) -> Column:
    return F.expr(f"int(sign({amount_col}) * log2(abs({amount_col}) + 1))")
