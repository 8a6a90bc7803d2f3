"""Loads for the two SCD Type 2 dimensions built from restaurant documents: restaurant names and menu products."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.keys import surrogate_key
from tiffin.functions.times import truncate_to_second
from tiffin.operators.history import (
    History,
    PersistFn,
    find_skewed_keys,
    has_skewed_keys,
    merge_intervals,
    truncate_versions,
    snapshots_to_intervals,
    find_affected_versions,
)
from tiffin.operators.lookups import semi_join, anti_join, lookup
from tiffin.operators.merge import latest_per_key
from tiffin.plans.integrity import check_no_overlaps
from tiffin.plans.tables import (
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    REJECTED_MENUS,
    RESTAURANT_VERSIONS,
)
from tiffin.session import in_parallel, materialize
from tiffin.storage.updates import append_new, apply_changes
from tiffin.storage.warehouse import LoadTransaction, Table, TableReader, Warehouse

RESTAURANT_KEY = ("restaurant_id",)
PRODUCT_KEY = ("restaurant_id", "product_id")


def name_snapshots(docs: DataFrame) -> DataFrame:
    """Return a snapshot of the restaurant's name from each document."""
    return docs.selectExpr(
        "_id AS restaurant_id", "name AS restaurant_name", "update_ts"
    )


def menu_snapshots(docs: DataFrame) -> DataFrame:
    """Return a snapshot of the menu from each document. Empty menus are valid snapshots; null menus are skipped."""
    return docs.filter("menu IS NOT NULL").selectExpr(
        "_id AS restaurant_id", "menu", "update_ts"
    )


def menu_entries(menus: DataFrame) -> DataFrame:
    """Explode each menu into one row per product, keeping the last entry of a duplicated product.

    The columns other than ``menu`` must uniquely identify each menu.
    """
    menu_key = [name for name in menus.columns if name != "menu"]
    entries = menus.selectExpr(
        *menu_key, "posexplode(menu) AS (position, entry)"
    ).selectExpr(
        *menu_key,
        "position",
        "entry._id AS product_id",
        "entry.name AS product_name",
        "entry.price AS product_price",
    )
    # Group by the product key first so the rows are already in the order needed to build product history.
    keys = [*PRODUCT_KEY, *[name for name in menu_key if name not in PRODUCT_KEY]]
    return latest_per_key(
        entries.filter("product_id IS NOT NULL"), keys, ["position"]
    ).drop("position")


def get_known_products(docs: DataFrame) -> DataFrame:
    """Return the keys of products with at least one version. This is much cheaper than building the versions."""
    menus = menu_snapshots(docs).selectExpr(
        "restaurant_id", "update_ts", "menu._id AS product_ids"
    )
    dated_menus = menus.withColumn("active_from", truncate_to_second("update_ts"))
    latest_per_second = latest_per_key(
        dated_menus, [*RESTAURANT_KEY, "active_from"], ["update_ts"]
    )
    return (
        latest_per_second.selectExpr(
            "restaurant_id", "explode(product_ids) AS product_id"
        )
        .dropna()
        .distinct()
    )


def find_menu_rejects(docs: DataFrame) -> DataFrame:
    """Return reject rows for documents without a menu and for menu entries without an id."""
    invalid_docs = docs.filter("menu IS NULL OR exists(menu._id, id -> id IS NULL)")
    entries = invalid_docs.selectExpr(
        "_id AS restaurant_id",
        "update_ts",
        "posexplode_outer(menu) AS (position, entry)",
    )
    reason_expr = "IF(position IS NULL, 'no_menu', 'no_product_id') AS reason"
    return entries.filter("entry._id IS NULL").selectExpr("*", reason_expr).distinct()


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD Type 2 dimension, defined by how to extract snapshots from documents and expand them into keyed rows."""

    table: Table
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    snapshots: Callable[[DataFrame], DataFrame]
    unfold: Callable[[DataFrame], DataFrame]

    def versions(
        self,
        docs: DataFrame,
        crowded: bool,
        prior_intervals: DataFrame | None = None,
        hold: PersistFn = materialize,
    ) -> DataFrame:
        """Build dimension versions from ``docs``, extending ``prior_intervals`` if given.

        Set ``crowded`` if ``docs`` is skewed by restaurant. Only the skewed keys take the slower, skew-aware path.
        """
        snapshots = self.snapshots(docs)

        def build_versions(
            filter_rows: Callable[[DataFrame], DataFrame], skewed: bool
        ) -> DataFrame:
            intervals = self.unfold(
                snapshots_to_intervals(
                    filter_rows(snapshots), RESTAURANT_KEY, "update_ts", skewed, hold
                )
            )
            if prior_intervals is not None:
                intervals = intervals.union(
                    filter_rows(prior_intervals).selectExpr(*intervals.columns)
                )
            return merge_intervals(intervals, self.keys, self.tracked, skewed, hold)

        if crowded:
            skewed_keys = hold(find_skewed_keys(snapshots, RESTAURANT_KEY))
            skewed_versions = build_versions(
                lambda df: semi_join(df, skewed_keys, RESTAURANT_KEY), skewed=True
            )
            versions = skewed_versions.union(
                build_versions(
                    lambda df: anti_join(df, skewed_keys, RESTAURANT_KEY), skewed=False
                )
            )
        else:
            versions = build_versions(lambda df: df, skewed=False)
        return versions.select(surrogate_key(*self.table.key).alias("id"), "*")

    def history(self, docs: DataFrame, crowded: bool) -> History:
        """Build the full history from ``docs``.

        A key has at most as many versions as its restaurant has documents, so skew is only measured if ``crowded``.
        """
        versions = self.versions(docs, crowded)
        return (
            History.measured(materialize(versions), self.keys)
            if crowded
            else History(versions, self.keys, False)
        )

    def stored(self, reader: TableReader) -> History:
        """Read the stored history from the warehouse."""
        return History.measured(reader.read(self.table), self.keys)

    def merge(self, load: LoadTransaction, docs: DataFrame) -> None:
        """Close superseded versions and insert new ones. Restaurants absent from ``docs`` are unchanged.

        For each restaurant, ``docs`` must contain every document from its earliest one in the batch onward.
        Time-ordered batches meet this condition; use ``repair`` for out-of-order batches.
        """
        crowded = has_skewed_keys(docs, ["_id"])
        if not load.has(self.table):
            load.replace(self.table, self.versions(docs, crowded, hold=load.hold))
            return
        affected_versions = find_affected_versions(
            load.read(self.table), self.snapshots(docs), RESTAURANT_KEY, "update_ts"
        )
        apply_changes(
            load,
            self.table,
            affected_versions,
            self.versions(
                docs, crowded, truncate_versions(affected_versions), load.hold
            ),
        )

    def extend(
        self, load: LoadTransaction, docs: DataFrame, source: DataFrame | Table
    ) -> None:
        """Apply a possibly out-of-order batch from ``source``. A stored source table must be date-partitioned."""
        if load.oldest_late is None:
            self.merge(load, docs)
        else:
            self.repair(
                load,
                docs,
                load.read(source, load.periods(source, load.oldest_late.date())),
            )

    def repair(
        self, load: LoadTransaction, late_docs: DataFrame, all_docs: DataFrame
    ) -> None:
        """Apply late-arriving documents by replaying each affected restaurant from the second of its earliest one."""
        replay_starts = late_docs.groupBy("_id").agg(
            truncate_to_second("min(update_ts)").alias("since")
        )
        self.merge(
            load,
            lookup(all_docs, replay_starts, ["_id"], "inner").filter(
                "update_ts >= since"
            ),
        )


RESTAURANTS = VersionedDimension(
    DIM_RESTAURANTS,
    RESTAURANT_KEY,
    ("restaurant_name",),
    name_snapshots,
    lambda intervals: intervals,
)
PRODUCTS = VersionedDimension(
    DIM_PRODUCTS,
    PRODUCT_KEY,
    ("product_name", "product_price"),
    menu_snapshots,
    menu_entries,
)


def load_restaurants(warehouse: Warehouse, docs: DataFrame | Table) -> None:
    """Update the restaurant name history with documents after the stored cursor."""
    warehouse.load_increment(
        DIM_RESTAURANTS.name,
        docs,
        "update_ts",
        partial(RESTAURANTS.extend, source=docs),
    )


def load_products(warehouse: Warehouse, docs: DataFrame | Table) -> None:
    """Update the product history with menus after the stored cursor, and quarantine invalid menus and entries."""

    def merge_batch(load: LoadTransaction, batch: DataFrame) -> None:
        quarantine = partial(load.append, REJECTED_MENUS, find_menu_rejects(batch))
        in_parallel(load.spark, partial(PRODUCTS.extend, load, batch, docs), quarantine)

    warehouse.load_increment(DIM_PRODUCTS.name, docs, "update_ts", merge_batch)


def repair_history(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    late_docs: DataFrame,
    all_docs: DataFrame,
) -> None:
    """Repair a stored history after ``late_docs`` arrived behind the cursor. ``all_docs`` must include them.

    Corrections are written to the change log, so the next refresh rebinds orders and sales to the correct versions.
    """
    with warehouse.load(f"{dimension.table.name}_repair") as load:
        dimension.repair(load, late_docs, all_docs)
        repaired = semi_join(
            load.read(dimension.table), name_snapshots(late_docs), RESTAURANT_KEY
        )
        check_no_overlaps(repaired, dimension.keys, load.hold)
        if load.has(RESTAURANT_VERSIONS):
            # Stage the late documents too: a later repair replays the staged log and would otherwise revert them.
            append_new(
                load,
                RESTAURANT_VERSIONS,
                late_docs.withColumn("load_run", F.lit(None).cast("int")),
            )
