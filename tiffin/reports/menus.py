"""Reports on current restaurant menus and menu changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_literal
from tiffin.operators.history import is_current_version
from tiffin.operators.lookups import lookup
from tiffin.operators.merge import classify_change, detect_changes, latest_per_key
from tiffin.plans.menus import PRODUCT_KEY, RESTAURANT_KEY, menu_entries, menu_snapshots


def get_current_menus(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return current product versions with their restaurant's current name."""
    restaurant_names = restaurants.filter(is_current_version()).select(
        "restaurant_id", "restaurant_name"
    )
    return lookup(
        products.filter(is_current_version()), restaurant_names, RESTAURANT_KEY
    ).select(
        "restaurant_id",
        "restaurant_name",
        "product_id",
        "product_name",
        "product_price",
        "active_from",
    )


def get_menu_changes(docs: DataFrame, since: date) -> DataFrame:
    """Return products that differ between each restaurant's latest menu and its last menu before ``since``."""

    def get_latest_entries(menus: DataFrame) -> DataFrame:
        return menu_entries(
            latest_per_key(menus, RESTAURANT_KEY, ["update_ts"]).drop("update_ts")
        )

    menus = menu_snapshots(docs)
    earlier_menus = menus.filter(F.col("update_ts") < timestamp_literal(since))
    changes = detect_changes(
        get_latest_entries(earlier_menus), get_latest_entries(menus), PRODUCT_KEY
    )
    update_type = F.expr(
        """CASE WHEN old.product_name <=> new.product_name THEN 'repriced'
                WHEN old.product_price <=> new.product_price THEN 'renamed' ELSE 'both' END"""
    )
    return changes.withColumn(
        "change", classify_change("added", "removed", update_type)
    ).selectExpr(
        *PRODUCT_KEY,
        "change",
        "old.product_name AS old_name",
        "new.product_name AS new_name",
        "old.product_price AS old_price",
        "new.product_price AS new_price",
    )


def classify_history_changes(changes: DataFrame) -> DataFrame:
    """Classify product history change log entries as inserted, deleted or redated (``active_to`` changed)."""
    return changes.withColumn(
        "change", classify_change("inserted", "deleted", "redated")
    ).selectExpr(
        *PRODUCT_KEY,
        "active_from",
        "change",
        "coalesce(new, old).product_name AS product_name",
        "coalesce(new, old).product_price AS product_price",
        "old.active_to AS old_active_to",
        "new.active_to AS new_active_to",
    )
