"""Data quality profiles of the raw sources, for detecting problems before they affect a load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_values import json_type
from tiffin.functions.times import micros_between, month_start
from tiffin.operators.lookups import lookup
from tiffin.operators.ordered import with_preceding_max, with_range_buckets
from tiffin.operators.payloads import (
    repartition_small_scan,
    with_column_computed_once,
    with_json_variant,
)
from tiffin.session import materialize
from tiffin.sources.tables import Sources

# Each entry is (source table, foreign key column, referenced table). The referenced column is always _id.
SOURCE_FOREIGN_KEYS = (
    ("order_docs", "user.id", "user_docs"),
    ("order_docs", "restaurant.id", "restaurant_docs"),
    ("bonus_users", "order_user_id", "user_docs"),
    ("deliveries", "order_id", "order_docs"),
    ("deliveries", "courier_id", "couriers"),
)


def profile_foreign_keys(sources: Sources) -> DataFrame:
    """Report nulls, distinct values, the most frequent value and dangling references for each foreign key."""
    key_dfs = []
    for table, column, referenced_table in SOURCE_FOREIGN_KEYS:
        link_expr = f"'{table}.{column}' AS link"
        key_dfs += [
            sources[table].selectExpr(
                link_expr, f"{column} AS value", "1 AS uses", "false AS known"
            ),
            sources[referenced_table].selectExpr(link_expr, "_id", "0", "true"),
            # Add a zero-count placeholder row so the foreign key is reported even when both tables are empty.
            sources.spark.range(0, 1, numPartitions=1).selectExpr(
                link_expr, "NULL", "0", "false"
            ),
        ]
    all_keys = reduce(DataFrame.union, key_dfs)
    value_counts = all_keys.groupBy("link", "value").agg(
        F.expr("sum(uses) AS uses"), F.expr("any(known) AS known")
    )
    flagged_counts = value_counts.selectExpr(
        "*", "value IS NOT NULL AND uses > 0 AS used"
    )
    return flagged_counts.groupBy("link").agg(
        F.expr("sum(uses) AS row_count"),
        F.expr("sum(IF(value IS NULL, uses, 0)) AS null_rows"),
        F.expr("count_if(used) AS distinct_values"),
        F.expr("min_by(value, struct(-uses, value)) FILTER (WHERE used) AS top_value"),
        F.expr("max(IF(used, uses, 0)) AS top_rows"),
        F.expr("sum(IF(used AND NOT known, uses, 0)) AS dangling_rows"),
        F.expr("count_if(used AND NOT known) AS dangling_values"),
    )


def profile_payload_schema_drift(outbox: DataFrame) -> DataFrame:
    """Report the frequency of each top-level payload key and its JSON type, per event type and month."""
    parsed = with_json_variant(
        repartition_small_scan(outbox, "id"), "event_value", "payload"
    )
    with_members = with_column_computed_once(
        parsed, "members", F.expr("try_cast(payload AS map<string, variant>)")
    )
    exploded = with_members.filter("members IS NOT NULL").selectExpr(
        "id",
        "event_type",
        "event_ts",
        "posexplode_outer(members) AS (position, payload_key, value)",
    )
    key_stats = exploded.groupBy(
        "event_type",
        month_start("event_ts").alias("month"),
        "payload_key",
        json_type("value").alias("json_type"),
    ).agg(
        F.expr("count(*) AS events"),
        # Count each payload once: at its first key, or at the null position if the payload is empty.
        F.expr("count_if(coalesce(position, 0) = 0) AS payloads"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
    )
    key_stats = materialize(key_stats)
    totals = key_stats.groupBy("event_type", "month").agg(
        F.expr("sum(payloads) AS total")
    )
    with_totals = lookup(
        key_stats.filter("payload_key IS NOT NULL"), totals, ["event_type", "month"]
    )
    return with_totals.selectExpr(
        "event_type",
        "month",
        "payload_key",
        "json_type",
        "events",
        "events / total AS share",
        "first_id",
        "last_id",
    )


def find_late_events(outbox: DataFrame) -> DataFrame:
    """Return events at or below the high-water mark of preceding events, which an event-time cursor would skip."""
    events = with_range_buckets(
        outbox.selectExpr("id AS event_id", "event_type", "event_ts"), "event_id"
    )
    with_high_water_mark = with_preceding_max(
        events, [], ["event_id"], F.col("event_ts"), "high_water_ts"
    )
    lag_micros = micros_between("event_ts", "high_water_ts")
    return with_high_water_mark.filter("event_ts <= high_water_ts").withColumn(
        "behind_micros", lag_micros
    )
