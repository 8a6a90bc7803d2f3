"""Compare a stored warehouse with a full refresh computed from its sources."""

from functools import partial

from pyspark.sql import functions as F

from tests.support import bag
from tiffin.plans import tables
from tiffin.plans.orders import build_reject_rows
from tiffin.plans.sales import (
    PENDING_OUTCOMES,
    REJECTED_OUTCOMES,
    join_product_versions,
    explode_payments,
)
from tiffin.plans.views import Views
from tiffin.session import in_parallel


def assert_matches_full_refresh(warehouse, sources, today):
    views = Views(sources)
    lines_df = join_product_versions(
        explode_payments(views.matched_transactions), views.products
    ).filter("line_no IS NOT NULL")
    expected = {
        tables.DIM_USERS: views.users,
        tables.DIM_COURIERS: views.couriers,
        tables.DIM_RESTAURANTS: views.restaurants.versions,
        tables.DIM_PRODUCTS: views.products.versions,
        tables.DIM_ORDERS: views.delivered_orders,
        tables.REJECTED_ORDERS: build_reject_rows(views.resolved_orders),
        tables.FACT_SALES: views.sales,
        tables.PENDING_SALES: lines_df.filter(F.col("outcome").isin(*PENDING_OUTCOMES)),
        tables.REJECTED_SALES: lines_df.filter(
            F.col("outcome").isin(*REJECTED_OUTCOMES)
        ),
        tables.SETTLEMENT: views.settlement(today),
    }

    def assert_table_matches(table):
        stored_df = warehouse.read(table)
        assert bag(stored_df) == bag(
            expected[table].select(*stored_df.columns)
        ), table.name

    in_parallel(
        warehouse.spark, *[partial(assert_table_matches, table) for table in expected]
    )
    sales_tables = (tables.FACT_SALES, tables.PENDING_SALES, tables.REJECTED_SALES)
    stored_lines = [
        line
        for table in sales_tables
        for line in warehouse.read(table).select("event_id", "line_no").collect()
    ]
    assert bag(stored_lines) == bag(views.payment_lines.select("event_id", "line_no"))
