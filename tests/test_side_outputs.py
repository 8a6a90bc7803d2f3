"""Test the side outputs that reports and incremental jobs write in addition to the rows they return."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import bag
from tiffin.plans.sales import join_product_versions, explode_payments
from tiffin.queries.common import load_views
from tiffin.queries.reports import sales_star_export
from tiffin.queries.steps.selections import events_in_writing_order
from tiffin.reports.loyalty import (
    EVENT_OUTCOMES,
    PENDING_EVENTS,
    REJECTED_EVENTS,
    store_event_outcomes,
)


def test_export_is_partitioned_by_month_and_sorted_within_files(
    spark, awkward_folder, tmp_path
):
    rows = sales_star_export(spark, awkward_folder, str(tmp_path / "export")).collect()
    files = sorted(Path(tmp_path / "export").glob("*/*.parquet"))
    assert {file.parent.name for file in files} == {
        f"order_month={row.order_date:%Y-%m}-01" for row in rows
    }
    for file in files:
        sort_keys = [
            (row["restaurant_id"], row["order_date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_unloaded_events_are_stored_as_pending_or_rejected_with_payload(
    spark, warehouse, awkward_folder
):
    views = load_views(spark, awkward_folder)
    outbox_df = views.sources["bonus_outbox"]
    store_event_outcomes(
        warehouse,
        join_product_versions(
            explode_payments(views.matched_transactions), views.products
        ),
        outbox_df,
    )
    pending_df = warehouse.read(PENDING_EVENTS)
    rejected_df = warehouse.read(REJECTED_EVENTS)
    assert {row.outcome for row in pending_df.collect()} == {"pending", "other_user"}
    assert {row.outcome for row in rejected_df.collect()} == {
        "invalid",
        "unknown_account",
        "unknown_user",
        "unknown_product",
    }
    not_loaded_df = (
        warehouse.read(EVENT_OUTCOMES)
        .filter("outcome <> 'loaded'")
        .selectExpr("event_id AS id")
    )
    expected_df = outbox_df.join(not_loaded_df, "id").select("id", "event_value")
    assert bag(pending_df.union(rejected_df).select("event_id", "event_value")) == bag(
        expected_df
    )


def test_events_are_sorted_by_id(spark, awkward_folder):
    ids = [row.id for row in events_in_writing_order(spark, awkward_folder).collect()]
    assert ids == sorted(ids)
