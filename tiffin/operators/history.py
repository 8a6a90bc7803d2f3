"""SCD Type 2 history: versions valid over ``[active_from, active_to)``, and point-in-time lookups.

Most keys have a handful of versions, for which a single window or range join is fastest. For a skewed
key the window would run in one task and the range join would be quadratic, so skew is detected up
front and handled by a separate code path, selected by the ``crowded`` flag.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import MIN_TIMESTAMP_SQL, truncate_to_second
from tiffin.operators.lookups import anti_join, lookup, prepare_for_skew_join
from tiffin.operators.merge import latest_per_key
from tiffin.operators.ordered import with_lag_lead, with_range_buckets
from tiffin.operators.pruning import prune_for_join, filter_to_batch_keys
from tiffin.session import materialize

OPEN_END = "TIMESTAMP_NTZ '2099-12-31'"
CROWDED_ABOVE = 512

# Persists a DataFrame that is read twice. Jobs pass their own so that the data is cleaned up when they finish.
PersistFn = Callable[[DataFrame], DataFrame]


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for a single window or a range join."""
    return rows.groupBy(*keys).count().filter(f"count > {CROWDED_ABOVE}").drop("count")


def has_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``find_skewed_keys`` finds any keys."""
    return not find_skewed_keys(rows, keys).isEmpty()


def is_current_version() -> Column:
    """Return a predicate that matches current versions."""
    return F.expr(f"active_to = {OPEN_END}")


def snapshots_to_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    crowded: bool,
    hold: PersistFn = materialize,
) -> DataFrame:
    """Give each snapshot a validity interval that ends at the key's next snapshot.

    Intervals start on whole seconds. Only the latest snapshot within each second is kept.
    """
    with_start = snapshots.withColumn("active_from", truncate_to_second(ts_col))
    if not crowded:
        # Repartition once so that every aggregate and window whose keys include these reuses the shuffle.
        with_start = with_start.repartition(*keys)
    deduplicated = latest_per_key(with_start, [*keys, "active_from"], [ts_col]).drop(
        ts_col
    )
    return _with_adjacent_intervals(
        deduplicated, keys, ["active_from"], crowded, hold
    ).selectExpr(
        *deduplicated.columns, f"coalesce(next.active_from, {OPEN_END}) AS active_to"
    )


def merge_intervals(
    spans: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    crowded: bool,
    hold: PersistFn = materialize,
) -> DataFrame:
    """Merge contiguous intervals with equal ``tracked_cols`` (null-safe) into versions.

    A gap between intervals ends a version, so a key that disappears and returns unchanged opens a new one.
    """

    def same_version_expr(side: str, contiguous_expr: str) -> str:
        return " AND ".join(
            [contiguous_expr, *[f"{side}.{name} <=> {name}" for name in tracked_cols]]
        )

    columns = [*tracked_cols, "active_from", "active_to"]
    flagged = _with_adjacent_intervals(
        spans.selectExpr(*keys, *columns), keys, columns, crowded, hold
    ).selectExpr(
        *keys,
        *columns,
        f"NOT ({same_version_expr('previous', 'previous.active_to <=> active_from')}) AS _opens",
        f"NOT ({same_version_expr('next', 'next.active_from <=> active_to')}) AS _closes",
    )
    # Keep only the first and last interval of each run, so a run ends in either the current row or the next.
    boundaries = _with_adjacent_intervals(
        flagged.filter("_opens OR _closes"), keys, ["active_to"], crowded, hold
    )
    active_to = "IF(_closes, active_to, next.active_to) AS active_to"
    return boundaries.filter("_opens").selectExpr(
        *keys, *tracked_cols, "active_from", active_to
    )


def find_affected_versions(
    versions: DataFrame, snapshots: DataFrame, entity_keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Return the versions that new ``snapshots`` of the same entity may change.

    The added ``since`` column is the time of the entity's first new snapshot, truncated to the second.
    """
    first_snapshots = snapshots.groupBy(*entity_keys).agg(
        truncate_to_second(f"min({ts_col})").alias("since")
    )
    candidates = lookup(
        prune_for_join(versions, snapshots, entity_keys),
        first_snapshots,
        entity_keys,
        "inner",
    )
    return candidates.filter(f"active_to >= least(since, {OPEN_END})")


def truncate_versions(affected_versions: DataFrame) -> DataFrame:
    """Truncate the output of ``find_affected_versions`` to the intervals before the new snapshots.

    Merging these with the snapshots' own intervals extends the history. Anything opened or closed in the
    first snapshot's second is rolled back first, so a batch may split a second or be replayed.
    """
    return (
        affected_versions.filter("active_from < since")
        .drop("active_to")
        .withColumnRenamed("since", "active_to")
    )


def find_overlapping_versions(
    versions: DataFrame, keys: Sequence[str], hold: PersistFn = materialize
) -> DataFrame:
    """Return the versions that end after the key's next version starts."""
    with_adjacent = _with_adjacent_intervals(
        versions, keys, ["active_from"], has_skewed_keys(versions, keys), hold
    )
    return with_adjacent.filter("active_to > next.active_from").selectExpr(
        *versions.columns
    )


@dataclass(frozen=True)
class History:
    """The versions of a dimension, prepared for point-in-time lookups."""

    versions: DataFrame
    keys: tuple[str, ...]
    crowded: bool

    @classmethod
    def measured(cls, versions: DataFrame, keys: Sequence[str]) -> "History":
        """Create a history from stored versions, detecting whether any key is skewed."""
        return cls(versions, tuple(keys), has_skewed_keys(versions, keys))

    def as_of(self, rows: DataFrame, at: str, columns: Mapping[str, str]) -> DataFrame:
        """Add ``columns`` (source name to alias) from the version in effect at ``at``.

        This is the latest version starting at or before ``at``, even if it is closed by then, falling
        back to the key's first version. Unmatched keys get nulls; no row is dropped or duplicated.
        """
        if not self.crowded:
            return _as_of_range_join(rows, at, self.versions, self.keys, columns)

        # For skewed keys, narrow the search to a time bucket of days, then one of minutes, and only then to a
        # version. Versions start on whole seconds, so each step has at most a few hundred candidates.
        skewed_keys = find_skewed_keys(self.versions, self.keys).selectExpr(
            "*", "true AS _crowded"
        )
        versions = lookup(self.versions, skewed_keys, self.keys).selectExpr(
            "*", "0L AS _slot"
        )
        bucketed = rows.selectExpr("*", "0L AS _slot")
        join_keys = [*self.keys, "_slot"]
        for bucket_seconds in (CROWDED_ABOVE**2, CROWDED_ABOVE):
            sub_bucket = F.expr(
                f"IF(_crowded, bigint(active_from - {MIN_TIMESTAMP_SQL}) DIV {bucket_seconds}, 0)"
            )
            grouped = versions.filter("_crowded").groupBy(
                *join_keys, sub_bucket.alias("slot")
            )
            bucket_starts = grouped.agg(F.min("active_from").alias("active_from"))
            joined = _as_of_range_join(
                bucketed, at, bucket_starts, join_keys, {"slot": "_inner"}
            )
            bucketed = joined.selectExpr(*rows.columns, "coalesce(_inner, 0) AS _slot")
            versions = versions.withColumn("_slot", sub_bucket)
        return _as_of_range_join(bucketed, at, versions, join_keys, columns).drop(
            "_slot"
        )


def find_revised_keys(
    versions: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return, per key, the time ``since`` which the applied ``changes`` may alter the result of ``History.as_of``.

    Keys with no previous version are excluded, because nothing can reference them yet.
    """
    version_key = [*keys, "active_from"]
    added_or_removed = changes.filter("old IS NULL OR new IS NULL")
    retained = anti_join(
        filter_to_batch_keys(versions, added_or_removed, keys).select(*version_key),
        added_or_removed,
        version_key,
    )
    version_starts = retained.selectExpr(
        *version_key, "false AS moved", "true AS existed"
    ).union(added_or_removed.selectExpr(*version_key, "true", "new IS NULL"))
    revised = version_starts.groupBy(*keys).agg(
        F.expr("min(active_from) FILTER (WHERE moved) AS since"),
        F.expr("min(active_from) FILTER (WHERE existed) AS first"),
    )
    # A key's first version also applies to all earlier timestamps.
    since_expr = f"IF(since > first, since, {MIN_TIMESTAMP_SQL}) AS since"
    return revised.filter("first IS NOT NULL").selectExpr(*keys, since_expr)


def _as_of_range_join(
    rows: DataFrame,
    at: str,
    versions: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Range join to versions that each last until the next one starts; a key's first and last are unbounded."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY active_from)"
    intervals = versions.selectExpr(
        *[f"{key} AS _version_{key}" for key in keys],
        *[f"{name} AS {new_name}" for name, new_name in columns.items()],
        f"IF(lag(active_from) {over_clause} IS NULL, NULL, active_from) AS _from",
        f"lead(active_from) {over_clause} AS _until",
    )
    key_condition = " AND ".join(f"{key} = _version_{key}" for key in keys)
    range_condition = (
        f"(_from IS NULL OR _from <= {at}) AND ({at} < _until) IS NOT FALSE"
    )
    joined = rows.join(
        prepare_for_skew_join(intervals),
        F.expr(f"{key_condition} AND {range_condition}"),
        "left",
    )
    return joined.selectExpr(*rows.columns, *columns.values())


def _with_adjacent_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    crowded: bool,
    hold: PersistFn,
) -> DataFrame:
    if crowded:
        rows = with_range_buckets(hold(rows), "active_from")
    return with_lag_lead(rows, keys, "active_from", columns)
