"""Table merges as pure functions. Parquet has no MERGE, so each returns the rows to write instead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` expressions. Nulls sort lowest.

    Uses an aggregate rather than a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    max_by_expr = (
        f"max_by({_non_key_struct_expr(df, keys)}, struct({', '.join(order)}))"
    )
    latest = df.groupBy(*keys).agg(F.expr(f"{max_by_expr} AS _latest"))
    return latest.selectExpr(
        *[f"`{name}`" if name in keys else f"_latest.`{name}`" for name in df.columns]
    )


def upsert_latest(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``target``, keeping the latest version of each key. Ties go to the batch."""
    combined = target.withColumn("_in_batch", F.lit(False)).unionByName(
        batch.withColumn("_in_batch", F.lit(True))
    )
    return latest_per_key(combined, keys, [*version, "_in_batch"]).drop("_in_batch")


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row to append per key missing from ``target``. Rows that share a key must be exact duplicates.

    Deduplication runs after the join, whose shuffle has already co-located the duplicates.
    """
    return (
        batch.join(target.select(*keys), list(keys), "left_anti")
        .select(*batch.columns)
        .distinct()
    )


def merge_replace(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply an SCD Type 1 merge: overwrite existing keys, even with nulls, insert new ones and delete nothing."""
    return batch.unionByName(target.join(batch.select(*keys), list(keys), "left_anti"))


def merge_additive(
    target: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the ``measures`` of matching keys and take their other columns, including nulls, from ``delta``."""
    combined = target.withColumn("_in_delta", F.lit(False)).unionByName(
        delta.withColumn("_in_delta", F.lit(True))
    )

    def merge_column(name: str) -> Column:
        if name in measures:
            return F.sum(name).cast(target.schema[name].dataType)
        return F.max_by(name, "_in_delta")

    agg_exprs = [
        merge_column(name).alias(name) for name in target.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*agg_exprs).select(*target.columns)


def replace_range(
    target: DataFrame, replacement: DataFrame, in_range: Column
) -> DataFrame:
    """Delete the rows matching ``in_range`` and insert ``replacement``. Unlike an upsert, this can remove keys."""
    return target.filter(~in_range.eqNullSafe(True)).unionByName(replacement)


def join_before_after(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on ``keys``, with their non-key columns in the structs ``old`` and ``new``.

    A struct is null on the side that lacks the key. Keys must be unique and not null.
    """
    struct_expr = _non_key_struct_expr(after, keys)
    old = before.selectExpr(*keys, f"{struct_expr} AS old")
    new = after.selectExpr(*keys, f"{struct_expr} AS new")
    return old.join(new, list(keys), "full")


def detect_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserted, deleted and updated rows of ``join_before_after``, using null-safe comparison."""
    return join_before_after(before, after, keys).filter("NOT old <=> new")


def any_column_changed(columns: Sequence[str]) -> Column:
    """Return a predicate that matches ``detect_changes`` rows in which any of ``columns`` changed."""
    return F.expr(" OR ".join(f"NOT old.`{name}` <=> new.`{name}`" for name in columns))


def select_change_side(changes: DataFrame, side: str) -> DataFrame:
    """Flatten the ``old`` or ``new`` side of ``detect_changes`` into plain table rows."""
    keys = [name for name in changes.columns if name not in ("old", "new")]
    return changes.filter(f"{side} IS NOT NULL").selectExpr(*keys, f"{side}.*")


def classify_change(
    insert_label: str, delete_label: str, update_label: Column | str
) -> Column:
    """Label a ``detect_changes`` row by its change type."""
    return (
        F.when(F.col("old").isNull(), insert_label)
        .when(F.col("new").isNull(), delete_label)
        .otherwise(update_label)
    )


def _non_key_struct_expr(df: DataFrame, keys: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'`{name}`' for name in df.columns if name not in keys)})"
    )
