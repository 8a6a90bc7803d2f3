"""The sales fact: one row per product payment of a bonus transaction.

The order's status, time and restaurant are denormalized onto each fact row, so the settlement and
most reports are a plain aggregate of the fact and never have to join the two largest tables.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.keys import surrogate_key
from tiffin.operators.history import History
from tiffin.operators.lookups import semi_join, anti_join, lookup
from tiffin.operators.merge import select_change_side, any_column_changed
from tiffin.operators.payloads import (
    repartition_small_scan,
    with_column_computed_once,
    with_parsed_payload,
)
from tiffin.operators.pruning import prune_for_join, filter_to_batch_keys
from tiffin.plans.integrity import check_own_rows
from tiffin.plans.menus import PRODUCT_KEY, PRODUCTS
from tiffin.plans.revisions import find_rows_to_rebind
from tiffin.plans.tables import (
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_SALES,
    INVALID_TRANSACTIONS,
    PENDING_SALES,
    REJECTED_SALES,
    RESOLVED_EVENTS,
    STG_BONUS_USERS,
    AFFECTED_SALES_DAYS,
)
from tiffin.schemas import (
    AMOUNT_TYPE,
    PAYMENT_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_EVENT,
)
from tiffin.session import in_parallel
from tiffin.storage.updates import (
    collect_distinct_dates,
    find_matching_rows,
    rows_near,
    set_aside,
    delete_rows,
)
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse

# Maps payload fields to fact columns.
PAYMENT_COLUMNS = {
    "product_id": "product_id",
    "quantity": "count",
    "price": "price",
    "product_cost": "total_sum",
    "bonus_payment": "bonus_payment",
    "bonus_grant": "bonus_grant",
}
LINE_COLUMNS = (
    "event_id",
    "line_no",
    "event_ts",
    "bonus_user_id",
    "order_key",
    *PAYMENT_COLUMNS.values(),
)
ORDER_COLUMNS = (
    "order_status",
    "order_ts",
    "user_id",
    "restaurant_id",
    "restaurant_from",
)
FACT_COLUMNS = (*LINE_COLUMNS, *ORDER_COLUMNS, "order_sk", "product_sk", "product_from")
# User-facing columns of the fact: natural keys instead of surrogate keys.
SALES_VIEW_COLUMNS = (
    "event_id",
    "line_no",
    "order_key",
    "restaurant_id",
    "product_id",
    "product_from",
    "count",
    "price",
    "total_sum",
    "bonus_payment",
    "bonus_grant",
)

# Maps product dimension columns to their aliases on a sales line.
PRODUCT_COLUMNS = {
    "id": "product_sk",
    "active_from": "product_from",
    "active_to": "product_to",
    "product_name": "product_name",
    "product_price": "menu_price",
}

PENDING_OUTCOMES = ("pending", "other_user")
REJECTED_OUTCOMES = ("unknown_account", "unknown_user", "unknown_product")

_INPUT_TABLES = (
    DIM_ORDERS.changes,
    DIM_PRODUCTS.changes,
    STG_BONUS_USERS.changes,
    DIM_USERS,
)


def parse_transactions(outbox: DataFrame) -> DataFrame:
    """Parse the outbox into one row per bonus transaction, with its ``payments`` as an array.

    Any missing or mistyped field invalidates the whole transaction, leaving its parsed columns null.
    ``event_value`` retains the raw payload for invalid transactions only.
    """
    events = outbox.filter(f"event_type = '{TRANSACTION_EVENT}'").selectExpr(
        "id", "event_ts", "event_value"
    )
    parsed = with_parsed_payload(
        repartition_small_scan(events, "id"),
        "event_value",
        TRANSACTION_SCHEMA,
        "payload",
    )
    valid_payload = F.expr(f"IF({_payload_error_expr()} IS NULL, payload, NULL)")
    return with_column_computed_once(parsed, "payload", valid_payload).selectExpr(
        "id AS event_id",
        "event_ts",
        "payload.user_id AS bonus_user_id",
        "payload.order_id AS order_key",
        "payload.product_payments AS payments",
        "0 AS first_line_no",
        "IF(payload IS NULL, event_value, NULL) AS event_value",
    )


def sum_payments(field: str) -> Column:
    """Sum one payload field over a transaction's payments."""
    amount_type = AMOUNT_TYPE.simpleString()
    return F.expr(
        f"aggregate(payments.{field}, cast(0 AS {amount_type}), (total, part) -> cast(total + part AS {amount_type}))"
    )


def explode_payments(transactions: DataFrame) -> DataFrame:
    """Explode to one row per payment. A transaction with none, valid or not, keeps one row with a null ``line_no``."""
    passthrough_columns = [
        name
        for name in transactions.columns
        if name not in ("payments", "first_line_no")
    ]
    return transactions.selectExpr(
        "*", "posexplode_outer(payments) AS (position, payment)"
    ).selectExpr(
        *passthrough_columns,
        "first_line_no + position AS line_no",
        *[f"payment.{field} AS {name}" for field, name in PAYMENT_COLUMNS.items()],
    )


def payment_lines(transactions: DataFrame) -> DataFrame:
    """Return the typed payment lines of the valid transactions."""
    return explode_payments(transactions.filter("size(payments) > 0")).selectExpr(
        *LINE_COLUMNS
    )


def invalid_transactions(df: DataFrame) -> DataFrame:
    """Return invalid transactions with their raw payload and error reason. Accepts parsed or exploded rows."""
    invalid = df.filter("order_key IS NULL").selectExpr(
        "event_id", "event_ts", "event_value"
    )
    reparsed = with_parsed_payload(
        invalid, "event_value", TRANSACTION_SCHEMA, "payload"
    )
    return reparsed.selectExpr(*invalid.columns, f"{_payload_error_expr()} AS reason")


def resolve_account_owners(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Map each loyalty account to its customer id and flag whether that customer exists in ``users``."""
    bridge = accounts.selectExpr("id AS bonus_user_id", "order_user_id AS owner_id")
    owners = lookup(
        bridge, users.selectExpr("user_id AS owner_id", "true AS found"), ["owner_id"]
    )
    return owners.selectExpr(
        "bonus_user_id", "owner_id", "found IS NOT NULL AS owner_known"
    )


def match_orders(
    transactions: DataFrame, accounts: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add the order columns to each transaction whose order belongs to the owner of the loyalty account.

    For unmatched transactions they are null and ``outcome`` gives the reason.
    """
    order_details = _select_order_details(orders)
    with_owners = lookup(
        transactions, resolve_account_owners(accounts, users), ["bonus_user_id"]
    )
    return lookup(with_owners, order_details, ["order_key"]).selectExpr(
        *transactions.columns,
        *[
            f"IF(user_id = owner_id, {name}, NULL) AS {name}"
            for name in order_details.columns
            if name != "order_key"
        ],
        """CASE WHEN order_key IS NULL THEN 'invalid'
                WHEN owner_known IS NULL THEN 'unknown_account'
                WHEN NOT owner_known THEN 'unknown_user'
                WHEN user_id IS NULL THEN 'pending'
                WHEN user_id <> owner_id THEN 'other_user' END AS outcome""",
    )


def inner_join_orders(
    transactions: DataFrame, accounts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return only the matched rows of ``match_orders``. Filters on order columns are pushed down below the join."""
    owners = accounts.selectExpr("id AS bonus_user_id", "order_user_id AS user_id")
    with_owners = lookup(transactions, owners, ["bonus_user_id"], "inner")
    return lookup(
        with_owners, _select_order_details(orders), ["order_key", "user_id"], "inner"
    )


def join_product_versions(lines: DataFrame, products: History) -> DataFrame:
    """Join matched lines to the product version as of the order time, and finalize each line's ``outcome``."""
    outcome = F.expr(
        "coalesce(outcome, IF(line_no IS NOT NULL AND product_from IS NULL, 'unknown_product', 'loaded'))"
    )
    return products.as_of(lines, "order_ts", PRODUCT_COLUMNS).withColumn(
        "outcome", outcome
    )


def with_product_details(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product version's name, price and end time to each row of the stored fact."""
    product_details = products.select(
        *[F.col(name).alias(alias) for name, alias in PRODUCT_COLUMNS.items()]
    )
    return lookup(fact, product_details.drop("product_from"), ["product_sk"])


def load_sales(warehouse: Warehouse, outbox: DataFrame | Table) -> None:
    """Load the fact incrementally. The cursor tracks event ids, because event times arrive out of order."""
    with warehouse.load(FACT_SALES.name) as load:
        events = load.take(outbox, "id")
        if events is not None or load.is_behind(*_INPUT_TABLES):
            merge_sales(load, events)


def merge_sales(load: LoadTransaction, events: DataFrame | None) -> None:
    """Load new events, and reprocess loaded, pending or rejected lines whose parent rows changed.

    Afterwards every payment line is in exactly one of the fact, pending and rejected tables. Events that were
    already resolved are skipped, so a stream and a refresh may both deliver the same event.
    """
    if events is not None and load.has(RESOLVED_EVENTS):
        # Deduplicate by id only. Duplicates are normally few, in which case dropping them shuffles no payloads.
        events = anti_join(
            events,
            load.hold(find_matching_rows(load, RESOLVED_EVENTS, events, ["id"])),
            ["id"],
        )
    jobs = (
        []
        if events is None
        else [
            partial(load.append, RESOLVED_EVENTS, events.selectExpr("bigint(id) AS id"))
        ]
    )
    in_parallel(load.spark, partial(_resolve_lines, load, events), *jobs)


def _resolve_lines(load: LoadTransaction, events: DataFrame | None) -> None:
    if load.has(FACT_SALES):
        retry_lines, new_batches = in_parallel(
            load.spark,
            partial(_find_lines_to_retry, load),
            lambda: [] if events is None else [load.hold(parse_transactions(events))],
        )
        transactions = reduce(
            DataFrame.unionByName,
            [*map(_lines_to_transactions, retry_lines.values()), *new_batches],
        )
        accounts, users, orders, product_versions = _prune_parent_tables(
            load, transactions
        )
    else:
        retry_lines = {}
        transactions = parse_transactions(events)
        accounts, users, orders, product_versions = map(
            load.read, (STG_BONUS_USERS, DIM_USERS, DIM_ORDERS, DIM_PRODUCTS)
        )
    for table in _INPUT_TABLES:
        load.catch_up(table)
    matched = match_orders(transactions, accounts, users, orders)
    _store_lines(
        load,
        join_product_versions(
            explode_payments(matched), History.measured(product_versions, PRODUCT_KEY)
        ),
        retry_lines,
    )


def _store_lines(
    load: LoadTransaction, lines: DataFrame, retry_lines: Mapping[Table, DataFrame]
) -> None:
    """Route each resolved line to the table for its outcome, and record the days whose sales changed.

    A duplicate key or a dangling foreign key in the fact fails the load before anything is published.
    """
    is_sold = F.expr("product_from IS NOT NULL")
    # Compute the order and product surrogate keys here to avoid carrying them through the joins.
    surrogate_keys = {
        "order_sk": surrogate_key("order_key"),
        "product_sk": surrogate_key(*PRODUCT_KEY, "product_from"),
    }
    lines = lines.withColumns(surrogate_keys).selectExpr(
        *FACT_COLUMNS, "outcome", "event_value"
    )
    written = load.append_accepted(FACT_SALES, lines, is_sold, FACT_COLUMNS)
    affected_order_times = written.filter(is_sold).select("order_ts")
    if retry_lines:
        affected_order_times = affected_order_times.union(
            retry_lines[FACT_SALES].select("order_ts")
        )

    def store_unresolved(table: Table, outcomes: tuple[str, ...]) -> None:
        unresolved = written.filter(f"line_no IS NOT NULL AND outcome IN {outcomes}")
        set_aside(
            load,
            table,
            unresolved.selectExpr(*LINE_COLUMNS, "outcome"),
            retry_lines.get(table),
        )

    in_parallel(
        load.spark,
        partial(check_own_rows, load, FACT_SALES),
        partial(store_unresolved, PENDING_SALES, PENDING_OUTCOMES),
        partial(store_unresolved, REJECTED_SALES, REJECTED_OUTCOMES),
        partial(set_aside, load, INVALID_TRANSACTIONS, invalid_transactions(written)),
        partial(
            load.append,
            AFFECTED_SALES_DAYS,
            affected_order_times.selectExpr("date(order_ts) AS order_date").distinct(),
        ),
    )


def _prune_parent_tables(
    load: LoadTransaction, transactions: DataFrame
) -> list[DataFrame]:
    """Return accounts, customers, orders and product versions, each pruned to roughly the rows the batch references."""

    def prune_accounts_and_users() -> list[DataFrame]:
        accounts = rows_near(
            load,
            STG_BONUS_USERS,
            transactions.selectExpr("bonus_user_id AS id"),
            ["id"],
        )
        return [
            accounts,
            rows_near(
                load,
                DIM_USERS,
                accounts.selectExpr("order_user_id AS user_id"),
                ["user_id"],
            ),
        ]

    product_ids = transactions.selectExpr("explode(payments.product_id) AS product_id")
    accounts_and_users, *orders_and_products = in_parallel(
        load.spark,
        prune_accounts_and_users,
        partial(rows_near, load, DIM_ORDERS, transactions, ["order_key"]),
        partial(rows_near, load, DIM_PRODUCTS, product_ids, ["product_id"]),
    )
    return [*accounts_and_users, *orders_and_products]


def _find_lines_to_retry(load: LoadTransaction) -> dict[Table, DataFrame]:
    """Return, per table, the lines whose order, product, account or customer changed, deleting those in the fact.

    Nothing else can change a line's outcome, so lines that never resolve cost only a scan per run.
    """
    order_changes, product_changes, account_changes, users = map(
        load.unseen, _INPUT_TABLES
    )

    def retract_fact_lines() -> DataFrame:
        candidates = []
        if order_changes is not None:
            corrected = select_change_side(
                order_changes.filter(any_column_changed(ORDER_COLUMNS)), "old"
            )
            candidates.append(
                filter_to_batch_keys(
                    load.read(
                        FACT_SALES, collect_distinct_dates(DIM_ORDERS, corrected)
                    ),
                    corrected,
                    ["order_key"],
                )
            )
        if product_changes is not None:
            candidates.append(
                find_rows_to_rebind(load, FACT_SALES, PRODUCTS, product_changes)
            )
        if (
            account_changes is not None
            and not (
                reassigned := account_changes.filter("change <> 'added'")
            ).isEmpty()
        ):
            candidates.append(
                find_matching_rows(load, FACT_SALES, reassigned, ["bonus_user_id"])
            )
        # All parent columns are looked up again; only the order time is needed to retract a line.
        lines = [df.select(*LINE_COLUMNS, "order_ts") for df in candidates]
        return (
            delete_rows(load, FACT_SALES, _union_distinct(lines))
            if lines
            else load.read(FACT_SALES, days=())
        )

    def find_retryable_lines(table: Table) -> DataFrame:
        changes_by_key = {"order_key": order_changes, "bonus_user_id": account_changes}
        if table == REJECTED_SALES:
            changes_by_key["product_id"] = product_changes
        candidates = [
            find_matching_rows(load, table, changes, [key])
            for key, changes in changes_by_key.items()
            if changes is not None
        ]
        if table == REJECTED_SALES and users is not None:
            candidates.append(_find_unknown_user_rejects(load, users))
        return (
            load.hold(_union_distinct(candidates))
            if candidates
            else load.read(table, days=())
        )

    results = in_parallel(
        load.spark,
        retract_fact_lines,
        partial(find_retryable_lines, PENDING_SALES),
        partial(find_retryable_lines, REJECTED_SALES),
    )
    return dict(zip((FACT_SALES, PENDING_SALES, REJECTED_SALES), results))


def _find_unknown_user_rejects(load: LoadTransaction, users: DataFrame) -> DataFrame:
    """Return the lines rejected for an unknown customer who now exists in ``users``."""
    rejected_lines = load.read(REJECTED_SALES).filter("outcome = 'unknown_user'")
    accounts = load.read(STG_BONUS_USERS).selectExpr(
        "id AS bonus_user_id", "order_user_id AS user_id"
    )
    owners = filter_to_batch_keys(accounts, rejected_lines, ["bonus_user_id"])
    known_owners = semi_join(
        owners, prune_for_join(users, owners, ["user_id"]), ["user_id"]
    )
    return semi_join(rejected_lines, known_owners, ["bonus_user_id"])


def _union_distinct(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs).distinct()


def _select_order_details(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_key", *ORDER_COLUMNS, "id AS order_sk", "update_ts AS order_update_ts"
    )


def _lines_to_transactions(lines: DataFrame) -> DataFrame:
    """Wrap each line as a single-payment transaction, so retried lines follow the same code path as new events."""
    payment_fields = ", ".join(
        f"{name} AS {field}" for field, name in PAYMENT_COLUMNS.items()
    )
    return lines.selectExpr(
        "event_id",
        "event_ts",
        "bonus_user_id",
        "order_key",
        f"array(struct({payment_fields})) AS payments",
        "line_no AS first_line_no",
        "string(NULL) AS event_value",
    )


def _payload_error_expr() -> str:
    def any_field_null(struct_name: str, schema: StructType) -> str:
        return " OR ".join(f"{struct_name}.{name} IS NULL" for name in schema.names)

    return f"""CASE WHEN payload IS NULL THEN 'not_object'
                    WHEN {any_field_null("payload", TRANSACTION_SCHEMA)} THEN 'bad_field'
                    WHEN exists(payload.product_payments, p -> {any_field_null("p", PAYMENT_SCHEMA)}) THEN 'bad_payment' END"""
