"""Test product co-occurrence in baskets against brute-force pair counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import bag, create_df
from tiffin.reports.baskets import BLOCK_PRODUCTS, find_product_pairs


def create_sales_df(spark, lines):
    sales_df = create_df(spark, "order_key STRING, product_id STRING", lines)
    return sales_df.selectExpr("*", "'r' AS restaurant_id", "'CLOSED' AS order_status")


@pytest.mark.parametrize("block_products", [1, 4, BLOCK_PRODUCTS])
def test_each_pair_is_counted_once_per_basket_regardless_of_block_size(
    spark, block_products
):
    rng = random.Random(1)
    menu = ["", "P", "щи", "🍕", *[f"p{i}" for i in range(26)]]
    baskets = [
        sorted(rng.sample(menu, size)) for size in (1, 1, 2, 3, 4, 5, 9, 17, 28, 28)
    ]
    order_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            "r",
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count * len(baskets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    lines = [
        (f"o{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    assert bag(
        find_product_pairs(create_sales_df(spark, lines * 2), block_products)
    ) == bag(expected)


def test_basket_with_all_products_is_counted_without_generating_all_pairs(spark):
    products = [f"p{i:05}" for i in range(30_000)]
    lines = [("everything", product) for product in products] + [
        (product, product) for product in products
    ]
    lines += [("pair", "p00001"), ("pair", "p00002")]
    assert bag(find_product_pairs(create_sales_df(spark, lines))) == bag(
        [("r", "p00001", "p00002", 2, 3, 3, 2 * 30_002 / 9)]
    )
