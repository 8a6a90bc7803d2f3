"""Business reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.orders import deduplicate_deliveries
from tiffin.queries.common import (
    LAST_RUN,
    TODAY,
    create_scratch_warehouse,
    load_sources,
    load_views,
)
from tiffin.reports import (
    accounts,
    baskets,
    courier_pay,
    couriers,
    finance,
    loyalty,
    menus,
    orders,
    sales,
    sketches,
)
from tiffin.session import make_scratch_path


def current_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currently listed products with their name, price and restaurant."""
    views = load_views(spark, folder)
    return menus.get_current_menus(views.products.versions, views.restaurants.versions)


def menu_changes(spark: SparkSession, folder: str, since: date = LAST_RUN) -> DataFrame:
    """Return the products added, removed, repriced or renamed since the given date."""
    return menus.get_menu_changes(load_sources(spark, folder)["restaurant_docs"], since)


def courier_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the couriers who joined, left, returned or were renamed between snapshots."""
    return couriers.detect_roster_changes(load_sources(spark, folder)["couriers"])


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps of more than four hours."""
    return couriers.shifts(load_sources(spark, folder)["deliveries"])


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum number of concurrent orders for each courier."""
    return couriers.peak_load(load_sources(spark, folder)["deliveries"])


def order_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courier payout for each order, with the courier's monthly mean rating and pay tier."""
    return courier_pay.compute_order_payouts(load_views(spark, folder).delivered_orders)


def courier_tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month courier transitions between pay tiers."""
    return courier_pay.count_tier_transitions(
        load_views(spark, folder).delivered_orders
    )


def settlement_rollup(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return monthly restaurant statements, with subtotals per restaurant and per month and a grand total."""
    return finance.settlement_rollup(load_views(spark, folder).settlement(today))


def platform_monthly_margin(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the platform's monthly margin: retained fees and tips versus courier pay."""
    views = load_views(spark, folder)
    return finance.compute_monthly_margin(
        views.settlement(today), views.delivered_orders
    )


def sales_at_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join payment lines to the current product version, marking unmatched lines as delisted or unknown."""
    views = load_views(spark, folder)
    return sales.join_current_product_version(
        views.matched_lines, views.products.versions
    )


def sales_star_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Denormalize sales with their dimension names and export them to sorted monthly partitions under ``target``."""
    views = load_views(spark, folder)
    order_couriers = deduplicate_deliveries(views.sources["deliveries"])
    denormalized_sales = sales.denormalize_sales(
        views.sales,
        order_couriers,
        views.restaurants.versions,
        views.users,
        views.couriers,
    )
    return sales.export_by_month(
        denormalized_sales, target or make_scratch_path(spark, "sales-export")
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's five best-selling products per month."""
    return sales.get_top_products(load_views(spark, folder).sales)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of products that customers order together, with their lift."""
    return baskets.find_product_pairs(load_views(spark, folder).sold_lines)


def restaurant_rolling_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily finished order counts per restaurant, with rolling seven-day totals and cancellation rate."""
    return orders.compute_rolling_order_metrics(load_views(spark, folder).latest_orders)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort retention: how many customers in each monthly cohort order again in each later month."""
    return orders.compute_customer_cohorts(load_views(spark, folder).latest_orders)


def bonus_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loyalty account's transactions with a running balance."""
    return loyalty.compute_running_balances(load_views(spark, folder).transactions)


def loyalty_rank_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loyalty account's spend-based rank and the remaining spend needed for the next rank."""
    views = load_views(spark, folder)
    return loyalty.compute_account_ranks(
        views.sources["bonus_users"], views.sources["bonus_ranks"], views.transactions
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of customers linked by a shared login or delivery address."""
    views = load_views(spark, folder)
    return accounts.find_linked_accounts(
        views.sources["user_docs"], views.latest_orders, views.sources["deliveries"]
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month, including totals, from stored sketches."""
    customer_sketches = sketches.customer_sketches(
        load_views(spark, folder).order_states
    )
    return sketches.estimate_active_customers(
        create_scratch_warehouse(spark).store(
            sketches.CUSTOMER_SKETCHES, customer_sketches
        )
    )


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail delivery times per month and hour of day."""
    return sketches.estimate_delivery_percentiles(
        load_sources(spark, folder)["deliveries"]
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for at least 0.1% of all payment lines, with estimated counts."""
    return sketches.find_frequent_products(load_views(spark, folder).payment_lines)
