"""Test report edge cases against manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, bag, purchase_payload, write_sources
from tiffin.queries import audits, reports, star
from tiffin.queries.steps.selections import order_parent_keys

INITIAL_TS = at("2024-01-01")
PARENT_TABLES = {
    "bonus_users": [(1, "u")],
    "user_docs": [("u", None, None, INITIAL_TS)],
    "restaurant_docs": [("r", "Name", INITIAL_TS, [{"_id": "p"}])],
    "couriers": [("c", None, INITIAL_TS)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **source_rows: query(
        spark, write_sources(tmp_path, {**PARENT_TABLES, **source_rows})
    )


def order(key, ordered_at, status="CLOSED", updated=None, user="u"):
    return (
        key,
        at(ordered_at),
        at(updated or ordered_at),
        status,
        {"id": user},
        {"id": "r"},
    )


def delivery(key, ordered_at, delivered_at=None, rate=None, amount=None, tip=None):
    return (
        key,
        at(ordered_at),
        key,
        "c",
        None,
        at(delivered_at or ordered_at),
        rate,
        amount,
        tip,
    )


def test_shift_spans_midnight_and_gap_of_exactly_four_hours(run):
    timestamps = ["2024-03-01 22:00", "2024-03-02 02:00", "2024-03-02 06:00:00.000001"]
    rows = [
        delivery("a", timestamps[0], rate=4, tip=10),
        delivery("b", timestamps[1], rate=5),
        delivery("c", timestamps[2]),
    ]
    first, second, third = map(at, timestamps)
    expected = [("c", first, second, 2, 10, 4.5), ("c", third, third, 1, None, None)]
    assert bag(run(reports.courier_shifts, deliveries=[*rows, rows[0]])) == bag(
        expected
    )


def test_peak_load_does_not_count_back_to_back_trips_as_overlapping(run):
    trips = {
        "a": ("10:00", "10:30"),
        "b": ("10:20", "10:40"),
        "c": ("10:30", "10:50"),
        "d": ("12:00", "12:00"),
    }
    rows = [
        delivery(key, f"2024-03-01 {start}", f"2024-03-01 {end}")
        for key, (start, end) in trips.items()
    ]
    assert bag(run(reports.courier_peak_load, deliveries=rows)) == bag(
        [("c", 3, 2, at("2024-03-01 10:20"), 50 * 60e6)]
    )


def test_courier_returning_with_new_name_is_not_reported_as_renamed(run):
    january, february, march = (at(f"2024-0{month}-01") for month in (1, 2, 3))
    snapshots = [
        ("a", "A", january),
        ("b", "B", january),
        ("b", None, february),
        ("a", "Z", march),
        ("b", None, march),
    ]
    assert bag(run(reports.courier_roster_changes, couriers=snapshots)) == bag(
        [
            ("a", january, "joined", None, "A"),
            ("b", january, "joined", None, "B"),
            ("a", february, "left", "A", None),
            ("b", february, "renamed", "B", None),
            ("a", march, "returned", None, "Z"),
        ]
    )


def test_tiers_carry_over_year_boundary_but_reset_after_inactive_month(run):
    ratings = {
        "a": ("2024-10-05", 5),
        "b": ("2024-12-05", 4),
        "c": ("2024-12-06", 5),
        "d": ("2025-01-05", None),
    }
    transitions_df = run(
        reports.courier_tier_moves,
        order_docs=[order(key, day) for key, (day, _) in ratings.items()],
        deliveries=[
            delivery(key, day, rate=rate, amount=100, tip=0)
            for key, (day, rate) in ratings.items()
        ],
    )
    assert bag(transitions_df) == bag(
        [
            (date(2024, 10, 1), "absent", "t4", 1, 200),
            (date(2024, 12, 1), "absent", "t3", 1, 350),
            (date(2025, 1, 1), "t3", "unrated", 1, None),
        ]
    )


def test_cohort_assignment_ignores_cancelled_first_order(run):
    docs = [
        order("a", "2024-10-31"),
        order("a", "2024-10-31", "CANCELLED", updated="2024-11-02"),
        order("b", "2024-11-30"),
        order("c", "2024-11-01", user="v"),
        order("d", "2025-01-01"),
        order("e", "2025-01-02"),
    ]
    november = date(2024, 11, 1)
    expected = [(november, 0, 2, 2, 2, 1.0), (november, 2, 1, 2, 2, 0.5)]
    assert bag(run(reports.customer_cohorts, order_docs=docs)) == bag(expected)


def test_lateness_counts_calendar_days_to_first_final_version(run):
    ordered_at = "2024-01-31 23:59"
    docs = [
        order("on time", ordered_at),
        order("on time", ordered_at, None, updated="2024-02-05"),
        order("a minute later", ordered_at, "OPEN"),
        order("a minute later", ordered_at, updated="2024-02-01"),
        order("frozen", ordered_at, "CANCELLED", updated="2024-03-01"),
        order("never", ordered_at, "OPEN"),
    ]
    assert bag(run(audits.order_lateness_profile, order_docs=docs)) == bag(
        [(date(2024, 1, 31), 3, 2, 1, 30, 1)]
    )


def test_rank_threshold_is_inclusive_and_ties_resolve_to_lowest_id(run):
    ranks = [
        (2, "twin", 4, 200),
        (1, "silver", 3, 200),
        (3, "gold", 5, Decimal("200.01")),
        (4, "none", 9, None),
    ]
    events = [
        (event_id, INITIAL_TS, "bonus_transaction", purchase_payload("o"))
        for event_id in (1, 2)
    ]
    assignments_df = run(
        reports.loyalty_rank_assignment,
        bonus_ranks=ranks,
        bonus_outbox=events,
        bonus_users=[(1, "u"), (2, "u")],
    )
    assert bag(assignments_df) == bag(
        [(1, 200, 1, "silver", 3, Decimal("0.01")), (2, 0, None, None, None, 200)]
    )


def test_margin_deducts_courier_pay_for_cancelled_orders(run):
    day = "2024-03-05"
    margin_df = run(
        reports.platform_monthly_margin,
        order_docs=[order("sold", day), order("cancelled", day, "CANCELLED")],
        bonus_outbox=[
            (len(key), at(day), "bonus_transaction", purchase_payload(key))
            for key in ("sold", "cancelled")
        ],
        deliveries=[
            delivery("sold", day, rate=5, amount=3000, tip=40),
            delivery("cancelled", day, amount=100),
        ],
    )
    assert bag(margin_df) == bag(
        [(date(2024, 3, 1), 100, 25, 0, 300 + 200, 200, 2, 25 + 2 - 500)]
    )


def test_order_has_timestamp_sk_only_if_timestamp_is_in_dimension(run):
    docs = [
        order("final", "2024-03-05"),
        order("same second", "2024-03-05", "OPEN"),
        order("open", "2024-03-06", "OPEN"),
    ]
    (timestamp_row,) = run(star.dim_timestamps, order_docs=docs).collect()
    timestamp_sks = dict(
        run(order_parent_keys, order_docs=docs)
        .select("order_key", "timestamp_sk")
        .collect()
    )
    assert timestamp_sks == {
        "final": timestamp_row.id,
        "same second": timestamp_row.id,
        "open": None,
    }
