"""Audits of the sources and reconciliations of the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import day
from tiffin.plans.ledger import first_open_month, ledger_month
from tiffin.plans.sales import join_product_versions, explode_payments
from tiffin.plans.views import Views
from tiffin.queries.common import (
    LAST_RUN,
    TODAY,
    create_scratch_warehouse,
    load_sources,
    load_views,
)
from tiffin.reports import courier_pay, finance, loyalty, orders, sales, source_quality


def source_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each join key between the sources: nulls, distinct values, most frequent value and orphaned values."""
    return source_quality.profile_foreign_keys(load_sources(spark, folder))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift in outbox payloads: the keys and JSON types seen in each month."""
    return source_quality.profile_payload_schema_drift(
        load_sources(spark, folder)["bonus_outbox"]
    )


def outbox_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-order events, which an incremental load by event time would miss."""
    return source_quality.find_late_events(load_sources(spark, folder)["bonus_outbox"])


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bonus transactions that duplicate an earlier one under a new id."""
    return loyalty.find_duplicate_transactions(load_views(spark, folder).transactions)


def bonus_event_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each bonus transaction: loaded, pending its order, or rejected with a reason."""
    warehouse = create_scratch_warehouse(spark)
    views = load_views(spark, folder)
    lines = join_product_versions(
        explode_payments(views.matched_transactions), views.products
    )
    loyalty.store_event_outcomes(warehouse, lines, views.sources["bonus_outbox"])
    return warehouse.read(loyalty.EVENT_OUTCOMES)


def order_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per order day, how late orders reached a final status and how many changed afterwards."""
    return orders.profile_order_lateness(load_views(spark, folder).order_states)


def sale_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales lines whose price differs from the menu or whose amounts are internally inconsistent."""
    return sales.find_price_mismatches(load_views(spark, folder).sales)


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed orders whose amount differs between the loyalty system and the delivery feed."""
    views = load_views(spark, folder)
    return finance.find_amount_mismatches(views.delivered_orders, views.sold_lines)


def ledger_legacy_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the courier months that the legacy payout rule underpaid."""
    return courier_pay.find_legacy_underpayments(
        load_views(spark, folder).delivered_orders
    )


def ledger_frozen_drift(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN, today: date = TODAY
) -> DataFrame:
    """Find payouts in months frozen as of ``today`` that would change given the data received since ``last_run``."""
    views = load_views(spark, folder)
    is_frozen = ledger_month() < day(first_open_month(today))
    paid_ledger = Views(views.sources.before(last_run)).ledger
    return courier_pay.find_ledger_drift(
        paid_ledger.filter(is_frozen), views.ledger.filter(is_frozen)
    )


def settlement_adjustments(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Compute the amount to pay or reclaim per restaurant for the days that were settled on ``last_run``."""
    views = load_views(spark, folder)
    paid_settlement = Views(views.sources.before(last_run)).settlement(last_run)
    return finance.compute_settlement_adjustments(
        paid_settlement, views.settlement(last_run)
    )
