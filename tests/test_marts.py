"""Check the courier ledger and restaurant settlement marts against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, bag, create_df
from tiffin.plans.ledger import first_open_month, build_ledger_rows, restate_ledger
from tiffin.plans.settlement import add_to_settlement, compute_settlement
from tiffin.plans.tables import LEDGER, SETTLEMENT
from tiffin.reports.courier_pay import find_legacy_underpayments
from tiffin.tariff import STANDARD_TARIFF, TariffTier

ORDERS_SCHEMA = "courier_id STRING, order_ts TIMESTAMP_NTZ, rate INT, sum DECIMAL(14,2), tip_sum DECIMAL(14,2)"
SALES_SCHEMA = (
    "order_key STRING, order_status STRING, order_ts TIMESTAMP_NTZ, restaurant_id STRING,"
    " restaurant_from TIMESTAMP_NTZ, total_sum DECIMAL(14,2), bonus_payment DECIMAL(14,2), bonus_grant DECIMAL(14,2)"
)

# Maps each courier ID to its orders as (rating, amount, tip) tuples.
MONTHLY_ORDERS_BY_COURIER = {
    "below 4": [(3, 1000, 0), (4, 3000, 100)],
    "at 4": [(4, 1000, 20), (4, 3000, 0)],
    "at 4.5": [(4, 1000, 0), (5, 2000, 40), (4, 3000, 0), (5, Decimal("2187.50"), 0)],
    "all in the gap": [(4, 1875, 10), (5, 2000, 10)],
    "at 4.9": [(4, 3000, 200), *[(5, 1000, 0)] * 9],
    "unrated": [(None, 1000, 10)],
    "gaps": [(5, None, None), (None, -50, None)],
}


@pytest.fixture
def orders(spark):
    return create_df(
        spark,
        ORDERS_SCHEMA,
        [
            (courier, at("2024-01-10"), *order)
            for courier in MONTHLY_ORDERS_BY_COURIER
            for order in MONTHLY_ORDERS_BY_COURIER[courier]
        ],
    )


@pytest.fixture
def couriers(spark):
    return create_df(spark, "courier_id STRING, name STRING", [("c", "Name")])


@pytest.fixture
def settlement(spark):
    old_from = at("2023-01-01")
    new_from = at("2024-01-10 12:00")
    lines = [
        ("o1", "CLOSED", at("2024-01-10 00:00:00"), "r", old_from, 600, 50, 30),
        ("o1", "CLOSED", at("2024-01-10 00:00:00"), "r", old_from, 400, 0, 20),
        ("o2", "CLOSED", at("2024-01-10 23:59:59"), "r", new_from, 300, 100, 15),
        ("o3", "CANCELLED", at("2024-01-10 12:00:00"), "r", new_from, 300, 0, 0),
        ("o5", "CLOSED", at("2024-01-11 00:00:00"), "r", new_from, 400, 0, 20),
    ]
    restaurants_schema = (
        "restaurant_id STRING, active_from TIMESTAMP_NTZ, restaurant_name STRING"
    )
    restaurants_df = create_df(
        spark, restaurants_schema, [("r", old_from, "Old"), ("r", new_from, None)]
    )
    return compute_settlement(
        create_df(spark, SALES_SCHEMA, lines), restaurants_df, date(2024, 1, 11)
    )


def test_tier_thresholds_are_inclusive(orders, couriers):
    amount_cols = ("order_processing_fee", "courier_order_sum", "courier_reward_sum")
    ledger_df = build_ledger_rows(orders, couriers).select("courier_id", *amount_cols)
    assert bag(ledger_df) == bag(
        [
            ("below 4", 1000, 250, 345),
            ("at 4", 1000, 360, 379),
            ("at 4.5", Decimal("2046.875"), 765, 803),
            ("all in the gap", Decimal("968.75"), 350, 369),
            ("at 4.9", 3000, 2100, 2290),
            ("unrated", 250, None, None),
            ("gaps", Decimal("-12.5"), 200, None),
        ]
    )


def test_reports_underpayments_for_orders_in_legacy_rule_gap(orders):
    amount_cols = ("legacy_order_sum", "legacy_reward_sum", "underpaid_sum")
    underpayments_df = find_legacy_underpayments(orders).select(
        "courier_id", "gap_orders", *amount_cols
    )
    assert bag(underpayments_df) == bag(
        [("at 4.5", 1, 590, 628, 175), ("all in the gap", 2, None, None, 350)]
    )


def test_ledger_accepts_custom_tariff(orders, couriers):
    flat_tariff = replace(
        STANDARD_TARIFF,
        tip_share=Decimal(1),
        tiers=(TariffTier(None, Decimal("0.5"), Decimal(0)),),
    )
    assert (
        build_ledger_rows(orders.filter("courier_id = 'at 4'"), couriers, flat_tariff)
        .first()
        .courier_reward_sum
        == 2020
    )


def test_restatement_spans_year_boundary_and_preserves_closed_partitions(
    spark, warehouse, couriers
):
    def run_restatement(days):
        orders_df = create_df(
            spark, ORDERS_SCHEMA, [("c", at(day), 5, 1, 0) for day in days]
        )
        with warehouse.load(LEDGER.name) as load:
            restate_ledger(load, orders_df, couriers, date(2025, 1, 15))

    assert first_open_month(date(2025, 1, 15)) == date(2024, 12, 1)
    run_restatement(["2024-11-30", "2024-12-01", "2025-02-01"])
    november_folder = warehouse.folders(LEDGER)[0]
    run_restatement(
        [
            "2024-10-01",
            "2024-11-30",
            "2024-11-30",
            "2025-01-01",
            "2025-02-01",
            "2025-02-01",
        ]
    )
    assert bag(
        warehouse.read(LEDGER).select("settlement_month", "orders_count")
    ) == bag([(11, 1), (1, 1), (2, 2)])
    assert november_folder in warehouse.folders(LEDGER)


def test_settlement_aggregates_closed_orders_for_completed_days_with_latest_name(
    settlement,
):
    assert bag(settlement) == bag(
        [("r", None, date(2024, 1, 10), 2, 1300, 150, 65, 325, 825)]
    )


def test_settlement_batch_retry_is_idempotent(warehouse, settlement):
    for batch_no in (1, 2, 2, 1):
        add_to_settlement(warehouse, batch_no, settlement)
    stored_df = warehouse.read(SETTLEMENT).select(
        "orders_count", "restaurant_reward_sum", "batches"
    )
    assert bag(stored_df) == bag([(4, 1650, 2)])
