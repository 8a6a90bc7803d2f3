"""Market basket analysis. A basket is the set of products in one closed order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookups import lookup
from tiffin.plans.menus import PRODUCT_KEY, RESTAURANT_KEY
from tiffin.plans.orders import is_closed
from tiffin.session import materialize

BLOCK_PRODUCTS = 256


def find_product_pairs(sales: DataFrame, block_size: int = BLOCK_PRODUCTS) -> DataFrame:
    """Return each restaurant's product pairs that co-occur in at least two closed orders, with their lift.

    Candidate pairs are pruned in two ways. Products ordered only once are dropped first. Each restaurant's
    largest basket is also excluded from pair generation, since a qualifying pair must occur in another
    basket too. That basket only adds one to the count of each pair whose products it contains.
    """
    items = materialize(
        sales.filter(is_closed()).select(*PRODUCT_KEY, "order_key").distinct()
    )
    basket_sizes = items.groupBy("restaurant_id", "order_key").count()
    restaurant_stats = basket_sizes.groupBy("restaurant_id").agg(
        F.expr("count(*) AS baskets"),
        F.expr("max_by(order_key, struct(count, order_key)) AS largest"),
    )
    enriched_items = lookup(items, restaurant_stats, RESTAURANT_KEY)
    product_stats = enriched_items.groupBy(*PRODUCT_KEY).agg(
        F.expr("count(*) AS orders"), F.expr("any(order_key = largest) AS in_largest")
    )
    frequent_items = lookup(
        enriched_items.filter("order_key <> largest"),
        product_stats.filter("orders >= 2"),
        PRODUCT_KEY,
        "inner",
    )
    block_counts = basket_sizes.selectExpr(
        "order_key", f"ceil(count / {block_size}) AS blocks"
    ).filter("blocks > 1")
    pairs = _generate_item_pairs(
        lookup(frequent_items, block_counts, ["order_key"]).fillna({"blocks": 1})
    )
    pair_counts = pairs.groupBy("restaurant_id", "product_a", "product_b").agg(
        F.expr("count(*) + int(any(a.in_largest AND b.in_largest)) AS pair_orders"),
        F.expr("max(a.orders) AS orders_a"),
        F.expr("max(b.orders) AS orders_b"),
        F.expr("max(baskets) AS baskets"),
    )
    lift = F.expr("double(pair_orders) * baskets / (double(orders_a) * orders_b)")
    return (
        pair_counts.filter("pair_orders >= 2").withColumn("lift", lift).drop("baskets")
    )


def _generate_item_pairs(items: DataFrame) -> DataFrame:
    """Generate every pair of items ``a`` and ``b`` within each basket.

    To limit skew, a large basket is hash-partitioned into ``blocks`` blocks, and each pair of blocks forms its
    own group. No group holds more than two blocks, and a basket's groups are distributed across the cluster.
    """
    item_expr = "struct(product_id, orders, in_largest, pmod(xxhash64(product_id), blocks) AS block) AS item"
    replicated_items = items.selectExpr("*", item_expr).selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS partner"
    )
    block_pairs = (
        replicated_items.selectExpr(
            "*",
            "least(item.block, partner) AS low",
            "greatest(item.block, partner) AS high",
        )
        .groupBy("restaurant_id", "baskets", "order_key", "low", "high")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    pairs = block_pairs.selectExpr("*", "posexplode(items) AS (place, a)").selectExpr(
        "restaurant_id",
        "baskets",
        "low",
        "high",
        "a",
        "explode(slice(items, place + 2, size(items))) AS b",
    )
    unique_pairs = pairs.filter("low = high OR a.block <> b.block")
    return unique_pairs.selectExpr(
        "*", "a.product_id AS product_a", "b.product_id AS product_b"
    )
