"""Reports on the courier roster, delivery coverage, shifts and workload."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.functions.times import epoch_micros, micros_between
from tiffin.operators.lookups import lookup
from tiffin.operators.ordered import with_preceding_sum, with_range_buckets
from tiffin.plans.orders import DELIVERY_COLUMNS, DELIVERY_SORT_COLUMNS


def detect_roster_changes(polls: DataFrame) -> DataFrame:
    """Detect couriers who joined, left, returned or were renamed between consecutive snapshots.

    Each window partition holds at most one row per snapshot, so its size is bounded by the number of polls.
    """
    next_poll = F.lead("polled_ts").over(Window.orderBy("polled_ts"))
    snapshots = polls.select("polled_ts").distinct().withColumn("next_poll", next_poll)
    roster = lookup(
        polls.groupBy("_id", "polled_ts").agg(F.max("name").alias("name")),
        snapshots,
        ["polled_ts"],
    )
    courier_window = Window.partitionBy("_id").orderBy("polled_ts")
    with_adjacent_polls = roster.withColumns(
        {
            "last": F.lag(F.struct("next_poll", "name")).over(courier_window),
            "next_listed": F.lead("polled_ts").over(courier_window),
        }
    )
    change_type_expr = """
        CASE WHEN last IS NULL THEN 'joined'
             WHEN last.next_poll < polled_ts THEN 'returned'
             WHEN NOT last.name <=> name THEN 'renamed' END"""
    events_expr = f"""
        stack(2, polled_ts, {change_type_expr}, IF(last.next_poll = polled_ts, last.name, NULL), name,
                 next_poll, IF(next_listed <=> next_poll, NULL, 'left'), name, NULL)
        AS (polled_ts, change, old_name, new_name)"""
    return with_adjacent_polls.selectExpr("_id AS courier_id", events_expr).filter(
        "change IS NOT NULL"
    )


def compute_delivery_coverage(
    orders: DataFrame, staged_deliveries: DataFrame
) -> DataFrame:
    """Return each stored order's delivery count, the delivery kept by deduplication, and its match state."""
    delivery_stats = staged_deliveries.groupBy(
        F.col("order_id").alias("order_key")
    ).agg(
        F.count("*").alias("deliveries"),
        F.max_by("delivery_id", F.struct(*DELIVERY_SORT_COLUMNS)).alias("delivery_id"),
    )
    state_expr = """CASE WHEN courier_id IS NOT NULL THEN 'filled'
                    WHEN deliveries > 0 THEN 'unknown_courier' ELSE 'no_delivery' END"""
    return orders.join(delivery_stats, "order_key", "left").selectExpr(
        "order_key",
        f"{state_expr} AS state",
        "coalesce(deliveries, 0) AS delivery_count",
        "delivery_id",
        *DELIVERY_COLUMNS,
    )


def shifts(deliveries: DataFrame, max_gap: timedelta = timedelta(hours=4)) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps longer than ``max_gap``.

    Deliveries are pre-aggregated into time buckets of that length, which cannot contain such a gap. The window
    that detects gaps then processes only a few rows per courier and day, regardless of delivery volume.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    valid_deliveries = deliveries.filter(
        "courier_id IS NOT NULL AND delivery_ts IS NOT NULL"
    )
    unique_deliveries = valid_deliveries.select(
        "delivery_id", "courier_id", "delivery_ts", "rate", "tip_sum"
    ).distinct()
    time_buckets = unique_deliveries.groupBy(
        "courier_id", F.floor(epoch_micros("delivery_ts") / max_gap_micros)
    ).agg(
        F.min("delivery_ts").alias("first_ts"),
        F.max("delivery_ts").alias("last_ts"),
        F.count("*").alias("deliveries"),
        F.sum("tip_sum").alias("tips"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rated"),
    )
    courier_window = Window.partitionBy("courier_id").orderBy("first_ts")
    is_new_shift = micros_between("idle_since", "first_ts") > max_gap_micros
    with_idle_since = time_buckets.withColumn(
        "idle_since", F.lag("last_ts").over(courier_window)
    )
    with_shift_no = with_idle_since.withColumn(
        "shift_no", F.count_if(is_new_shift).over(courier_window)
    )
    return (
        with_shift_no.groupBy("courier_id", "shift_no")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("deliveries").alias("delivery_count"),
            sum_amount("tips").alias("tips_sum"),
            F.try_divide(F.sum("rate_sum"), F.sum("rated")).alias("rate_avg"),
        )
        .drop("shift_no")
    )


def peak_load(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's peak number of concurrent deliveries, when it first occurred, and total busy time."""
    valid_deliveries = deliveries.filter(
        "courier_id IS NOT NULL AND delivery_ts > order_ts"
    )
    intervals = valid_deliveries.select(
        "delivery_id", "courier_id", "order_ts", "delivery_ts"
    ).distinct()
    load_deltas = (
        intervals.selectExpr(
            "courier_id", "stack(2, order_ts, 1, delivery_ts, -1) AS (ts, step)"
        )
        .groupBy("courier_id", "ts")
        .agg(F.expr("sum(step) AS step"), F.expr("count_if(step > 0) AS started"))
    )
    bucketed = with_range_buckets(
        load_deltas, "ts", like=valid_deliveries.selectExpr("order_ts AS ts")
    )
    with_prior_load = with_preceding_sum(
        bucketed, ["courier_id"], ["ts"], F.col("step"), "before"
    )
    loads = with_prior_load.selectExpr("*", "before + step AS load")
    # Busy time is the sum of the busy periods' end timestamps minus the sum of their start timestamps.
    signed_boundary_micros = F.expr("int(load = 0) - int(before = 0)") * epoch_micros(
        "ts"
    ).cast("decimal(28,0)")
    return loads.groupBy("courier_id").agg(
        F.sum("started").alias("delivery_count"),
        F.max("load").alias("peak_load"),
        F.expr("min_by(ts, struct(-load, ts)) AS peak_ts"),
        F.sum(signed_boundary_micros).cast("bigint").alias("busy_micros"),
    )
