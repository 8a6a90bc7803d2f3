"""Lazy views of the star schema for reports, computed from the sources or read from a loaded warehouse."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import day
from tiffin.operators.history import History, has_skewed_keys
from tiffin.operators.lookups import semi_join
from tiffin.plans import orders, sales, tables
from tiffin.plans.dimensions import build_courier_dimension, user_rows
from tiffin.plans.ledger import build_ledger_rows
from tiffin.plans.menus import PRODUCT_KEY, PRODUCTS, RESTAURANTS, get_known_products
from tiffin.plans.settlement import compute_settlement
from tiffin.schemas import WHOLE_DOCUMENT
from tiffin.sources.tables import Sources
from tiffin.storage.warehouse import Warehouse


class Views:
    """Views built with the same transformations as the stored tables. Each reads only the sources it needs."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @cached_property
    def users(self) -> DataFrame:
        """The customer dimension."""
        return user_rows(self.sources["user_docs"])

    @cached_property
    def couriers(self) -> DataFrame:
        """The courier dimension."""
        return build_courier_dimension(self.sources["couriers"])

    @cached_property
    def restaurants(self) -> History:
        """The history of restaurant names."""
        return RESTAURANTS.history(self.sources["restaurant_docs"], self._crowded)

    @cached_property
    def products(self) -> History:
        """The history of menu products."""
        return PRODUCTS.history(self.sources["restaurant_docs"], self._crowded)

    @cached_property
    def order_states(self) -> DataFrame:
        """Every version of every order, as flat rows."""
        return orders.order_states(self.sources["order_docs"])

    @cached_property
    def latest_orders(self) -> DataFrame:
        """The latest state of every order, whether final or not."""
        return orders.get_latest_states(self.order_states)

    @cached_property
    def resolved_orders(self) -> DataFrame:
        """``latest_orders`` with their dimension keys, null where the lookup finds no match."""
        return orders.with_dimension_keys(
            self.latest_orders, self.users, self.restaurants
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The order dimension without its delivery columns."""
        return orders.build_dimension_rows(self.resolved_orders)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """The order dimension with its delivery columns."""
        with_deliveries = orders.with_delivery(
            self.latest_orders, self.sources["deliveries"], self.couriers
        )
        return orders.build_dimension_rows(
            orders.with_dimension_keys(with_deliveries, self.users, self.restaurants)
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The parsed bonus transactions, including invalid ones."""
        return sales.parse_transactions(self.sources["bonus_outbox"])

    @cached_property
    def payment_lines(self) -> DataFrame:
        """The payment lines of valid transactions, before any lookup."""
        return sales.payment_lines(self.transactions)

    @cached_property
    def matched_transactions(self) -> DataFrame:
        """``transactions`` joined to their orders, with a reason for each unmatched row."""
        return sales.match_orders(
            self.transactions, self.sources["bonus_users"], self.users, self.orders
        )

    @cached_property
    def matched_lines(self) -> DataFrame:
        """The payment lines that match an order."""
        with_payments = self.transactions.filter("size(payments) > 0")
        return sales.explode_payments(
            sales.inner_join_orders(
                with_payments, self.sources["bonus_users"], self.orders
            )
        )

    @cached_property
    def sold_lines(self) -> DataFrame:
        """The rows of the sales fact, for queries that do not need the product version."""
        return semi_join(
            self.matched_lines,
            get_known_products(self.sources["restaurant_docs"]),
            PRODUCT_KEY,
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact, with the name, price and end time of each line's product version."""
        with_products = self.products.as_of(
            self.matched_lines, "order_ts", sales.PRODUCT_COLUMNS
        )
        return with_products.filter("product_from IS NOT NULL")

    @cached_property
    def ledger(self) -> DataFrame:
        """The courier ledger with no month frozen."""
        return build_ledger_rows(self.delivered_orders, self.couriers)

    def settlement(self, today: date) -> DataFrame:
        """Compute the restaurant settlement for the days before ``today``."""
        return compute_settlement(self.sold_lines, self.restaurants.versions, today)

    @cached_property
    def _crowded(self) -> bool:
        return has_skewed_keys(self.sources["restaurant_docs"], ["_id"])


class StoredViews(Views):
    """The same views over a refreshed warehouse. Staging tables act as the sources, and no lookups are recomputed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(Sources(warehouse.spark, self._staged))
        self.warehouse = warehouse

    @cached_property
    def users(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_USERS)

    @cached_property
    def couriers(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_COURIERS)

    @cached_property
    def restaurants(self) -> History:
        return RESTAURANTS.stored(self.warehouse)

    @cached_property
    def products(self) -> History:
        return PRODUCTS.stored(self.warehouse)

    @cached_property
    def orders(self) -> DataFrame:
        return self.delivered_orders.drop("courier_sk", *orders.DELIVERY_COLUMNS)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_ORDERS)

    @cached_property
    def sold_lines(self) -> DataFrame:
        return self.warehouse.read(tables.FACT_SALES)

    @cached_property
    def sales(self) -> DataFrame:
        return sales.with_product_details(
            self.sold_lines, self.warehouse.read(tables.DIM_PRODUCTS)
        )

    def settlement(self, today: date) -> DataFrame:
        """Read the stored mart if it is current as of ``today``; otherwise recompute from the stored fact."""
        settled_until = self.warehouse.progress(tables.SETTLEMENT.name).cursor
        if settled_until is None or settled_until.date() < today:
            return super().settlement(today)
        return self.warehouse.read(tables.SETTLEMENT).filter(
            F.col("settlement_date") < day(today)
        )

    def _staged(self, source: str) -> DataFrame:
        if source not in tables.STAGED_SOURCES:
            raise LookupError(
                f"a warehouse keeps no copy of {source}; read it from a folder of extracts"
            )
        return self.warehouse.read(tables.STAGED_SOURCES[source]).drop(
            "load_run", WHOLE_DOCUMENT
        )
