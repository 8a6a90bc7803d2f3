"""Warehouse table definitions: staging (stg), dimensions and fact (dds), marts (cdm) and quarantine."""

from urllib.parse import quote

from tiffin.storage.warehouse import Table

STG_BONUS_RANKS = Table("stg", "stg_bonus_ranks", ("id",))
STG_BONUS_USERS = Table("stg", "stg_bonus_users", ("id",))
STG_BONUS_EVENTS = Table("stg", "stg_bonus_events", ("id",))
STG_USERS = Table("stg", "stg_users", ("object_id",))
STG_RESTAURANTS = Table("stg", "stg_restaurants", ("object_id",))
STG_ORDERS = Table("stg", "stg_orders", ("object_id",), dated_by="update_ts")
STG_COURIERS = Table("stg", "stg_couriers", ("courier_id",))
STG_DELIVERIES = Table("stg", "stg_deliveries", ("delivery_id",), dated_by="order_ts")
LOAD_CURSORS = Table("stg", "load_cursors", ("workflow_key",))
DUMP_COLLECTIONS = Table("stg", "dumped_collections", ("collection",))

# Raw poll results, including duplicates. The tables above keep only the latest state; history needs every version.
USER_VERSIONS = Table(
    "stg", "user_versions", ("_id", "update_ts"), dated_by="update_ts"
)
RESTAURANT_VERSIONS = Table(
    "stg", "restaurant_versions", ("_id", "update_ts"), dated_by="update_ts"
)
ORDER_VERSIONS = Table(
    "stg", "order_versions", ("_id", "update_ts"), dated_by="update_ts"
)
COURIER_POLLS = Table(
    "stg", "courier_polls", ("_id", "polled_ts"), dated_by="polled_ts"
)

# Maps each source to the table that holds all rows received from it.
STAGED_SOURCES = {
    "bonus_ranks": STG_BONUS_RANKS,
    "bonus_users": STG_BONUS_USERS,
    "bonus_outbox": STG_BONUS_EVENTS,
    "user_docs": USER_VERSIONS,
    "restaurant_docs": RESTAURANT_VERSIONS,
    "order_docs": ORDER_VERSIONS,
    "couriers": COURIER_POLLS,
    "deliveries": STG_DELIVERIES,
}

DIM_USERS = Table("dds", "dim_users", ("user_id",))
DIM_RESTAURANTS = Table("dds", "dim_restaurants", ("restaurant_id", "active_from"))
DIM_PRODUCTS = Table(
    "dds", "dim_products", ("restaurant_id", "product_id", "active_from")
)
DIM_TIMESTAMPS = Table("dds", "dim_timestamps", ("ts",), dated_by="ts")
DIM_COURIERS = Table("dds", "dim_couriers", ("courier_id",))
DIM_ORDERS = Table("dds", "dim_orders", ("order_key",), dated_by="order_ts")
FACT_SALES = Table(
    "dds", "fact_product_sales", ("event_id", "line_no"), dated_by="order_ts"
)
WAITING_ORDERS = Table("dds", "waiting_orders", ("order_key",), dated_by="update_ts")
PENDING_SALES = Table(
    "dds", "pending_sales", ("event_id", "line_no"), dated_by="event_ts"
)
# Order dates for which a run inserted or deleted sales, and whose settlement must therefore be recomputed.
AFFECTED_SALES_DAYS = Table("dds", "touched_sales_days", transient=True)
# The id of every event that was resolved into sales, whether by a refresh or by a stream.
RESOLVED_EVENTS = Table("dds", "resolved_events", ("id",))

SETTLEMENT = Table(
    "cdm",
    "settlement_report",
    ("restaurant_id", "settlement_date"),
    dated_by="settlement_date",
)
LEDGER = Table(
    "cdm",
    "courier_ledger",
    ("courier_id", "settlement_year", "settlement_month"),
    dated_by="make_date(settlement_year, settlement_month, 1)",
)
CHANGE_FEED = Table("cdm", "change_feed")

REJECTED_MENUS = Table("quarantine", "rejected_menus")
REJECTED_ORDERS = Table(
    "quarantine", "rejected_orders", ("order_key", "reason"), dated_by="update_ts"
)
REJECTED_SALES = Table(
    "quarantine", "rejected_sales", ("event_id", "line_no"), dated_by="event_ts"
)
INVALID_TRANSACTIONS = Table("quarantine", "invalid_transactions", ("event_id",))
REJECTED_DUMP_LINES = Table("quarantine", "rejected_dump_lines")
REJECTED_BACKFILL_LINES = Table(
    "quarantine", "rejected_backfill_lines", ("line_id", "line_hash")
)

# Maps each table reported after a refresh to the column summed for its control total, if any.
CONTROL_AMOUNTS = {
    STG_BONUS_RANKS: None,
    STG_BONUS_USERS: None,
    STG_BONUS_EVENTS: None,
    STG_USERS: None,
    STG_RESTAURANTS: None,
    STG_ORDERS: None,
    STG_COURIERS: None,
    STG_DELIVERIES: "sum",
    DIM_USERS: None,
    DIM_RESTAURANTS: None,
    DIM_TIMESTAMPS: None,
    DIM_COURIERS: None,
    DIM_PRODUCTS: "product_price",
    DIM_ORDERS: "sum",
    FACT_SALES: "total_sum",
    SETTLEMENT: "restaurant_reward_sum",
    LEDGER: "courier_reward_sum",
}


def dump_table(collection: str) -> Table:
    """Return the staging table for a collection's dumps. The name is escaped because it comes from the data."""
    return Table("stg", f"dump_{quote(collection, safe='')}", ("object_id",))


def rejected_responses_table(feed: str) -> Table:
    """Return the quarantine table for feed responses that are not valid pages."""
    return Table("quarantine", f"rejected_{feed}_responses", ("response_id",))


def rejected_records_table(feed: str) -> Table:
    """Return the quarantine table for invalid records in a feed's pages."""
    return Table("quarantine", f"rejected_{feed}_records", ("response_id", "position"))


def incomplete_polls_table(feed: str) -> Table:
    """Return the quarantine table for polls in a feed's last load that skip a page or lack a final page."""
    return Table("quarantine", f"incomplete_{feed}_polls")
