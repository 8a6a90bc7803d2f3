"""Tests for Pfair block scheduling and the mixing plan that assigns documents to slots."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import bag, create_df, get_physical_plan
from tiffin.llm import mixing, pfair
from tiffin.llm.mixing import mix_sources, temperature_weights
from tiffin.llm.pfair import PfairScheduler, assign_slots
from tiffin.llm.queries import source_mix

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
ROWS = [
    (
        doc_id,
        ["web", "web", "web", "books", None, "unwanted"][doc_id % 6],
        "x" * (doc_id % 37),
    )
    for doc_id in range(300)
]


def max_lag(order, weights):
    """Return the largest deviation, in blocks, of any source from its target share over all prefixes of ``order``."""
    block_counts, lags = Counter(), [0]
    for n_slots, source in enumerate(order, start=1):
        block_counts[source] += 1
        lags += [
            abs(weight * n_slots - block_counts[name])
            for name, weight in weights.items()
        ]
    return max(lags)


def brute_force_schedule(shares, n_slots):
    """Return the source for each slot by scanning all sources for the released block with the earliest deadline."""
    weights = {
        source: Fraction(share, sum(shares))
        for source, share in enumerate(shares)
        if share
    }
    block_counts, order = Counter(), []
    for slot in range(n_slots):
        released = [
            source
            for source, weight in weights.items()
            if block_counts[source] // weight <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: ceil((block_counts[source] + 1) / weights[source]),
            )
        )
        block_counts[order[-1]] += 1
    return order


def sequential_schedule(weights, n_slots):
    return [
        assignment.number
        for _, assignment in PfairScheduler(weights).fill(
            range(n_slots), [0] * len(weights)
        )
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=9).filter(any))
def test_lag_stays_below_one_block_for_every_source(shares):
    order = sequential_schedule(shares, 2 * sum(shares))
    assert (
        max_lag(
            order,
            {
                source: Fraction(share, sum(shares))
                for source, share in enumerate(shares)
            },
        )
        < 1
    )


def test_release_times_throttle_high_weight_source():
    assert sequential_schedule([4, 1, 1, 1, 1], 8) == [0, 1, 0, 2, 0, 3, 0, 4]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 900), min_size=1, max_size=9).filter(
        any
    ),
    st.lists(st.integers(0, 120), min_size=1, max_size=12),
)
def test_schedule_is_independent_of_split_points(shares, split_points):
    scheduler, block_counts, order = PfairScheduler(shares), [0] * len(shares), []
    for slot_range in (
        range(*bounds) for bounds in pairwise([0, *sorted(split_points)])
    ):
        gaps = scheduler.gaps(slot_range)
        assert len(gaps) < 2 * len(shares)
        order += [
            assignment.number
            for _, assignment in scheduler.fill(slot_range, block_counts)
        ]
        block_counts = scheduler.placed_after(slot_range, block_counts, gaps)
        assert block_counts == [order.count(source) for source in range(len(shares))]
    assert order == brute_force_schedule(shares, max(split_points))


def test_weights_convert_to_integer_shares_without_rounding():
    assert PfairScheduler([0.5, 0.3, 0.2]).shares == [5, 3, 2]
    assert PfairScheduler([1, Fraction(1, 3), 1e-9]).shares == [3 * 10**9, 10**9, 3]


def test_low_weight_source_is_not_starved_in_long_schedule(spark):
    weights = [0.7, 0.299995, 0.000005, 1e-30]
    slots_df, block_counts = assign_slots(spark, PfairScheduler(weights), 250_000)
    assert block_counts[2] >= 1 and all(
        abs(count - 250_000 * weight) <= 1
        for count, weight in zip(block_counts, weights)
    )
    assert slots_df.toArrow().sort_by("slot")[
        "number"
    ].to_pylist() == sequential_schedule(weights, 250_000)


def test_temperature_weights_upsample_small_sources_up_to_cap():
    weights = temperature_weights({"large": 900_000, "small": 100_000, "tiny": 1})
    assert weights["large"] == pytest.approx(3 * weights["small"])
    assert weights["tiny"] == pytest.approx(4e-6, rel=1e-3)


def test_blocks_are_full_and_respect_scheduling_windows_and_lag_bound(spark):
    weights = {"web": Fraction(1, 5), "books": Fraction(7, 10), None: Fraction(1, 10)}
    mixed_df = mix_sources(
        create_df(spark, DOCUMENT_SCHEMA, ROWS),
        {**weights, "absent": 1},
        block_size=16,
        total_blocks=205,
    )
    plan = mixed_df.collect()
    rows_by_slot = defaultdict(list)
    for row in sorted(
        (row for row in plan if row.slot is not None),
        key=lambda row: (row.slot, row.position),
    ):
        assert row.position == sum(
            piece.piece_end - piece.piece_start for piece in rows_by_slot[row.slot]
        )
        assert (
            row.block // weights[row.source] == row.release <= row.slot < row.deadline
        )
        assert row.deadline == -(-(row.block + 1) // weights[row.source])
        rows_by_slot[row.slot].append(row)
    assert list(rows_by_slot) == list(range(205))
    assert all(
        sum(row.piece_end - row.piece_start for row in rows) == 16
        for rows in rows_by_slot.values()
    )
    assert all(
        len({(row.source, row.block) for row in rows}) == 1
        for rows in rows_by_slot.values()
    )
    assert max_lag([rows[0].source for rows in rows_by_slot.values()], weights) < 1

    assert {row.doc_id for row in plan} == set(range(300))
    assert all(
        row.slot is None for row in plan if row.source == "unwanted" or not row.text
    )
    book_lengths = {
        doc_id: len(text) for doc_id, source, text in ROWS if source == "books" and text
    }
    for epoch in (0, 1):
        scheduled_lengths = Counter()
        for row in plan:
            if (row.source, row.epoch) == ("books", epoch):
                scheduled_lengths[row.doc_id] += row.piece_end - row.piece_start
        assert scheduled_lengths == book_lengths
    assert "SinglePartition" not in get_physical_plan(mixed_df)


def test_mixing_plan_depends_on_seed_but_not_partition_count(spark):
    def collect_plan(n_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        return bag(
            mix_sources(
                create_df(session, DOCUMENT_SCHEMA, ROWS * 2).repartition(n_partitions),
                block_size=64,
                seed=seed,
            )
        )

    assert (
        collect_plan(2, seed=1) == collect_plan(17, seed=1) != collect_plan(2, seed=2)
    )


def test_mixing_plan_is_independent_of_slot_range_and_page_sizes(spark, monkeypatch):
    expected = bag(mix_sources(create_df(spark, DOCUMENT_SCHEMA, ROWS), block_size=4))
    monkeypatch.setattr(pfair, "MIN_STRETCH_SLOTS", 7)
    monkeypatch.setattr(mixing, "PAGE_BLOCKS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        bag(mix_sources(create_df(session, DOCUMENT_SCHEMA, ROWS), block_size=4))
        == expected
    )


def test_block_size_can_be_measured_in_documents(spark):
    mixed_df = mix_sources(
        create_df(spark, DOCUMENT_SCHEMA, ROWS),
        {"web": 1, "books": 1},
        F.lit(1),
        block_size=1,
        total_blocks=100,
    )
    scheduled_rows = mixed_df.filter("slot IS NOT NULL").orderBy("slot").collect()
    assert [row.source for row in scheduled_rows] == ["books", "web"] * 50
    assert len({row.doc_id for row in scheduled_rows}) == 100


def test_rejects_negative_weights_zero_block_size_and_too_many_sources(
    spark, monkeypatch
):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(create_df(spark, DOCUMENT_SCHEMA, ROWS), {"web": -1})
    with pytest.raises(ValueError, match="block_size"):
        mix_sources(create_df(spark, DOCUMENT_SCHEMA, ROWS), block_size=0)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(create_df(spark, DOCUMENT_SCHEMA, ROWS))


def test_source_mix_query_keeps_lag_below_one_block_on_sample(spark, sample):
    plan = source_mix(spark, sample).filter("slot IS NOT NULL").collect()
    order = sorted({(row.slot, row.source) for row in plan})
    assert [slot for slot, _ in order] == list(range(len(order)))
    assert (
        max_lag(
            [source for _, source in order],
            {row.source: row.target_weight for row in plan},
        )
        < 1
    )
