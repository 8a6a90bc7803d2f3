"""Tests for payment lines rejected because of a late-arriving customer record."""

from tests.support import at, bag, purchase_payload, write_sources
from tiffin.plans.tables import PENDING_SALES, REJECTED_SALES
from tiffin.queries.star import load_fact
from tiffin.sources.tables import Sources


def test_rejected_line_becomes_pending_when_customer_arrives_before_order(
    spark, warehouse, tmp_path
):
    def load_and_get_outcomes(dir_name, **extra_tables):
        load_fact(
            warehouse,
            Sources.in_folder(
                spark,
                write_sources(tmp_path / dir_name, {**loyalty_tables, **extra_tables}),
            ),
        )
        return [
            bag(warehouse.read(table).select("outcome"))
            for table in (REJECTED_SALES, PENDING_SALES)
        ]

    loyalty_tables = {
        "bonus_users": [(1, "u")],
        "bonus_outbox": [
            (1, at("2024-01-01"), "bonus_transaction", purchase_payload("o"))
        ],
    }
    assert load_and_get_outcomes("first") == [bag([("unknown_user",)]), bag([])]
    customer = ("u", None, None, at("2024-01-02"))
    assert load_and_get_outcomes("second", user_docs=[customer]) == [
        bag([]),
        bag([("pending",)]),
    ]
