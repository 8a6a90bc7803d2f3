"""Test running aggregates, batching and connected components against row-by-row reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, bag, create_df
from tiffin.operators import batches
from tiffin.operators.batches import get_oldest_batch, get_page, with_batch_numbers
from tiffin.operators.graph import connected_components, build_shared_value_edges
from tiffin.operators.ordered import (
    RANGE_BUCKET_COL,
    with_preceding_max,
    with_preceding_sum,
    with_lag_lead,
    with_range_buckets,
)

START = at("1900-01-01")


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    ids = [*rng.sample(range(5000), 600), -(2**62), 2**62, 2**62 + 1]
    return [
        (rng.choice(["hot", "hot", *"abcd"]), row_id, rng.randint(-9, 9))
        for row_id in ids
    ]


@pytest.fixture(scope="module")
def sliced(spark, skewed):
    return with_range_buckets(
        create_df(spark, "key STRING, id BIGINT, value INT", skewed), "id"
    )


def generate_changes_with_ties(seed, count):
    rng = random.Random(seed)
    hours = [
        rng.choice([rng.randrange(count), rng.randrange(count), 40])
        for _ in range(count)
    ]
    return [
        (change_id, at("2024-01-01") + timedelta(hours=hour))
        for change_id, hour in enumerate(hours)
    ]


def test_range_buckets_are_balanced_despite_outliers(sliced, skewed):
    assert (
        sliced.groupBy(RANGE_BUCKET_COL).count().agg(F.max("count")).first()[0]
        < len(skewed) / 10
    )


def test_preceding_sum_and_max_span_range_buckets(sliced, skewed):
    def get_preceding_values(row, same_key):
        return [
            value
            for key, row_id, value in skewed
            if row_id < row[1] and (key == row[0] or not same_key)
        ]

    sum_df = with_preceding_sum(sliced, ["key"], ["id"], F.col("value"), "total")
    assert bag(sum_df) == bag(
        (*row, sum(get_preceding_values(row, True))) for row in skewed
    )
    max_df = with_preceding_max(sliced, [], ["id"], F.col("value"), "peak")
    assert bag(max_df) == bag(
        (*row, max(get_preceding_values(row, False), default=None)) for row in skewed
    )


def test_lag_lead_matches_with_and_without_range_buckets(sliced):
    unbucketed_df = with_lag_lead(
        sliced.drop(RANGE_BUCKET_COL), ["key"], "id", ["value"]
    )
    assert bag(with_lag_lead(sliced, ["key"], "id", ["value"])) == bag(unbucketed_df)


@pytest.mark.parametrize("size", [1, 30, 150, 1000])
def test_oldest_batch_deduplicates_and_includes_ties(spark, size):
    changes = generate_changes_with_ties(size, 200)
    cutoff = sorted(ts for _, ts in changes)[:size][-1]
    batch_df = get_oldest_batch(
        create_df(spark, "id INT, ts TIMESTAMP_NTZ", changes * 3), "ts", size
    )
    assert bag(batch_df) == bag(
        (*change, cutoff) for change in changes if change[1] <= cutoff
    )


@pytest.mark.parametrize("size", [1, 3, 20, 1000])
def test_batch_numbers_match_sequential_batching(spark, size):
    changes = generate_changes_with_ties(size, 400)
    expected, cursor, batch_no = [], START, 0
    while remaining := sorted(ts for _, ts in changes if ts > cursor):
        batch_no, cutoff = batch_no + 1, remaining[:size][-1]
        expected += [
            (change_id, batch_no, cursor)
            for change_id, ts in changes
            if cursor < ts <= cutoff
        ]
        cursor = cutoff
    numbered_df = with_batch_numbers(
        create_df(spark, "id INT, ts TIMESTAMP_NTZ", changes), "ts", size, START
    )
    assert bag(numbered_df.drop("ts")) == bag(expected)


@pytest.mark.parametrize("deep_above", [100, 0])
def test_pagination_returns_distinct_rows_in_code_point_order(
    spark, monkeypatch, deep_above
):
    monkeypatch.setattr(batches, "DEEP_PAGE_ABOVE", deep_above)
    keys = ["b", "B", " a", "a", "😀", "￮", ""]
    df = create_df(spark, "key STRING", [(key,) for key in keys * 2])
    paged_rows = [
        tuple(row)
        for offset in (0, 3, 6, 9)
        for row in get_page(df, "key", offset, 3).collect()
    ]
    assert paged_rows == list(enumerate(sorted(keys)))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    members = [
        (node, f"chain {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    members += [(node, "crowd") for node in range(200, 400)]
    members += [
        (rng.randrange(400, 600), f"tangle {rng.randrange(150)}") for _ in range(260)
    ]

    components = {node: node for node, _ in members}
    first_node_by_value = {}
    for node, value in members:
        low, high = sorted(
            (components[node], components[first_node_by_value.setdefault(value, node)])
        )
        components = {
            member: low if label == high else label
            for member, label in components.items()
        }

    edges_df = build_shared_value_edges(
        create_df(spark, "member INT, value STRING", members), "member", ["value"]
    )
    assert edges_df.count() < len(members)
    assert bag(connected_components(edges_df)) == bag(
        pair for pair in components.items() if pair[0] != pair[1]
    )
