"""Load the order dimension: finalized orders with their customer, restaurant version, timestamp and delivery."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.keys import surrogate_key
from tiffin.functions.times import truncate_to_second
from tiffin.operators.history import History
from tiffin.operators.lookups import semi_join, lookup
from tiffin.operators.merge import latest_per_key
from tiffin.operators.pruning import prune_for_join
from tiffin.plans.integrity import IntegrityError
from tiffin.plans.menus import RESTAURANT_KEY, RESTAURANTS
from tiffin.plans.revisions import find_rows_to_rebind
from tiffin.plans.tables import (
    DIM_COURIERS,
    DIM_ORDERS,
    DIM_RESTAURANTS,
    DIM_USERS,
    REJECTED_ORDERS,
    STG_DELIVERIES,
    WAITING_ORDERS,
)
from tiffin.schemas import CLOSED, FINAL_STATUSES
from tiffin.session import in_parallel
from tiffin.storage.updates import (
    apply_changes,
    find_matching_rows,
    rows_near,
    set_aside,
)
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse

STATE_COLUMNS = (
    "order_key",
    "update_ts",
    "order_status",
    "order_ts",
    "user_id",
    "restaurant_id",
)
PARENT_COLUMNS = ("user_sk", "restaurant_sk", "restaurant_from", "timestamp_sk")
DELIVERY_COLUMNS = ("courier_id", "rate", "sum", "tip_sum")
# Sort key for deduplicating an order's deliveries. The greatest is kept, and a null timestamp sorts lowest.
DELIVERY_SORT_COLUMNS = ("delivery_ts", "delivery_id")
# A delivery record arrives at delivery time, but never before its order was placed.
ARRIVAL_TS_EXPR = "greatest(order_ts, delivery_ts)"
# Columns of the human-readable view of the dimension, with natural keys instead of surrogate keys.
ORDER_VIEW_COLUMNS = (
    "order_key",
    "order_status",
    "user_id",
    "restaurant_id",
    "restaurant_from",
    "order_ts",
    *DELIVERY_COLUMNS,
)

# Surrogate key -> columns it hashes. The hashes would double the row size, so they are added after the last shuffle.
_SURROGATE_KEYS = {
    "id": ("order_key",),
    "user_sk": ("user_id",),
    "restaurant_sk": ("restaurant_id", "restaurant_from"),
    "timestamp_sk": ("order_ts",),
    "courier_sk": ("courier_id",),
}

_INPUT_TABLES = (
    STG_DELIVERIES,
    DIM_RESTAURANTS.changes,
    DIM_RESTAURANTS,
    DIM_USERS,
    DIM_COURIERS,
)

# Late-arriving dimensions an order can wait for: (natural key, dimension, SQL returning the key if it is unmatched).
_AWAITED_PARENTS = (
    ("user_id", DIM_USERS, "IF(user_known IS NULL, user_id, NULL)"),
    (
        "restaurant_id",
        DIM_RESTAURANTS,
        "IF(restaurant_from IS NULL, restaurant_id, NULL)",
    ),
    ("courier_id", DIM_COURIERS, "unknown_courier_id"),
)


def is_final() -> Column:
    """Return a predicate for orders in a final status, whether completed or cancelled."""
    return F.expr(f"order_status IN {FINAL_STATUSES}")


def is_closed() -> Column:
    """Return a predicate for orders that were completed rather than cancelled."""
    return F.expr(f"order_status = '{CLOSED}'")


def is_loadable() -> Column:
    """Return a predicate for resolved orders that can be loaded into the dimension."""
    required_cols = ("order_status", "order_ts", "user_known", "restaurant_from")
    return is_final() & F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )


def order_states(docs: DataFrame) -> DataFrame:
    """Flatten each order document into a row. ``order_ts`` is when the order was placed, truncated to the second."""
    return docs.withColumn("order_ts", truncate_to_second("date")).selectExpr(
        "_id AS order_key",
        "update_ts",
        "final_status AS order_status",
        "order_ts",
        "user.id AS user_id",
        "restaurant.id AS restaurant_id",
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each order."""
    return latest_per_key(states, ["order_key"], ["update_ts"])


def with_dimension_keys(
    orders: DataFrame, users: DataFrame, restaurants: History
) -> DataFrame:
    """Add surrogate keys for the order and its customer, restaurant version and timestamp, null where unresolved."""
    with_user = lookup(
        orders, users.selectExpr("user_id", "true AS user_known"), ["user_id"]
    )
    with_version = restaurants.as_of(
        with_user, "order_ts", {"active_from": "restaurant_from"}
    )
    # The calendar contains every finalized order's timestamp, keyed by its hash, so no join is needed.
    return _with_surrogate_keys(with_version).withColumn(
        "user_sk", F.expr("IF(user_known, user_sk, NULL)")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each order."""
    records = deliveries.selectExpr(
        "order_id AS order_key", *DELIVERY_SORT_COLUMNS, *DELIVERY_COLUMNS
    )
    return latest_per_key(
        records.filter("order_key IS NOT NULL"), ["order_key"], DELIVERY_SORT_COLUMNS
    )


def with_delivery(
    orders: DataFrame, deliveries: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Add courier, rating, amount and tip. All four are null unless ``delivery_state`` is 'filled'."""
    joined = orders.join(
        deduplicate_deliveries(deliveries).drop("delivery_ts"), "order_key", "left"
    )
    with_courier = lookup(
        joined,
        couriers.selectExpr("courier_id", "id AS courier_sk", "true AS known"),
        ["courier_id"],
    )
    return with_courier.selectExpr(
        *orders.columns,
        """CASE WHEN known THEN 'filled'
                WHEN delivery_id IS NULL THEN 'no_delivery' ELSE 'unknown_courier' END AS delivery_state""",
        "IF(known, NULL, courier_id) AS unknown_courier_id",
        "courier_sk",
        *[f"IF(known, {name}, NULL) AS {name}" for name in DELIVERY_COLUMNS],
    )


def build_dimension_rows(resolved: DataFrame) -> DataFrame:
    """Return the loadable orders in the dimension's schema. The delivery columns are optional."""
    return _to_stored_schema(resolved.filter(is_loadable()))


def build_reject_rows(resolved: DataFrame) -> DataFrame:
    """One row per finished order and reason why it cannot be loaded."""
    reasons_expr = """
        stack(3,
            IF(order_ts IS NULL, 'no_date', NULL), NULL,
            CASE WHEN user_id IS NULL THEN 'no_user' WHEN user_known IS NULL THEN 'unknown_user' END, user_id,
            CASE WHEN restaurant_id IS NULL THEN 'no_restaurant'
                 WHEN restaurant_from IS NULL THEN 'unknown_restaurant' END, restaurant_id
        ) AS (reason, missing_id)"""
    rejected = resolved.filter(is_final() & ~is_loadable())
    return rejected.selectExpr("order_key", reasons_expr, "update_ts").filter(
        "reason IS NOT NULL"
    )


def fail_on_rejects(load: LoadTransaction) -> None:
    """Raise if any order is rejected, so that the load publishes nothing. Used in strict mode."""
    example = load.read(REJECTED_ORDERS).first()
    if example:
        raise IntegrityError(
            f"orders cannot be loaded, for example {example.order_key}: {example.reason}"
        )


def load_orders(
    warehouse: Warehouse, docs: DataFrame | Table, strict: bool = False
) -> None:
    """Update the order dimension with documents after the stored cursor and with changes to its upstream tables."""
    with warehouse.load(DIM_ORDERS.name) as load:
        batch = load.take(docs, "update_ts")
        if batch is not None or load.is_behind(*_INPUT_TABLES):
            merge_orders(load, batch, strict)


def merge_orders(
    load: LoadTransaction, docs: DataFrame | None, strict: bool = False
) -> None:
    """Resolve every order affected by new documents, deliveries or parent dimension rows, and write the changes.

    Orders that are not final, are rejected or have an unknown courier stay in the waiting table until a new version or
    the missing parent row arrives. If no deliveries are staged, the dimension is written without the delivery columns.
    """
    if load.has(DIM_ORDERS):
        _run_incremental_load(load, docs)
    else:
        _run_initial_load(load, docs)
    for table in _INPUT_TABLES:
        load.catch_up(table)
    if strict:
        fail_on_rejects(load)


def backfill_deliveries(load: LoadTransaction) -> None:
    """Add and backfill the delivery columns in a dimension stored without them, leaving other columns unchanged."""
    orders = load.read(DIM_ORDERS).selectExpr("*", "true AS user_known")
    backfilled = load.hold(
        with_delivery(orders, load.read(STG_DELIVERIES), load.read(DIM_COURIERS))
    )
    load.catch_up(STG_DELIVERIES)
    in_parallel(
        load.spark,
        partial(load.replace, DIM_ORDERS, build_dimension_rows(backfilled)),
        partial(set_aside, load, WAITING_ORDERS, _get_waiting_orders(backfilled)),
    )


def _run_initial_load(load: LoadTransaction, docs: DataFrame) -> None:
    deliveries = load.read(STG_DELIVERIES) if load.has(STG_DELIVERIES) else None
    resolved = _resolve_orders(
        load,
        order_states(docs),
        deliveries,
        load.read(DIM_USERS),
        load.read(DIM_RESTAURANTS),
    )
    written = load.append_accepted(
        DIM_ORDERS, resolved, is_loadable(), build_dimension_rows(resolved).columns
    )
    in_parallel(
        load.spark,
        partial(set_aside, load, WAITING_ORDERS, _get_waiting_orders(written)),
        partial(set_aside, load, REJECTED_ORDERS, build_reject_rows(written)),
    )


def _run_incremental_load(load: LoadTransaction, docs: DataFrame | None) -> None:
    if load.has(STG_DELIVERIES) and "courier_id" not in load.read(DIM_ORDERS).columns:
        backfill_deliveries(load)
    affected_keys = load.hold(_get_affected_keys(load, docs))

    def read_affected(table: Table, key_col: str = "order_key") -> DataFrame:
        return find_matching_rows(load, table, affected_keys.toDF(key_col), [key_col])

    stored_orders, stored_waiting, stored_rejects, deliveries = in_parallel(
        load.spark,
        lambda: load.hold(read_affected(DIM_ORDERS).drop(*_SURROGATE_KEYS)),
        lambda: load.hold(read_affected(WAITING_ORDERS)),
        lambda: load.hold(read_affected(REJECTED_ORDERS)),
        lambda: (
            read_affected(STG_DELIVERIES, "order_id")
            if load.has(STG_DELIVERIES)
            else None
        ),
    )
    states = stored_orders.selectExpr(*STATE_COLUMNS).union(
        stored_waiting.selectExpr(*STATE_COLUMNS)
    )
    if docs is not None:
        states = states.unionByName(order_states(docs))
    users, restaurants = in_parallel(
        load.spark,
        partial(rows_near, load, DIM_USERS, states, ["user_id"]),
        partial(rows_near, load, DIM_RESTAURANTS, states, RESTAURANT_KEY),
    )
    resolved = load.hold(
        _resolve_orders(load, states, deliveries, users, restaurants).drop(
            *_SURROGATE_KEYS
        )
    )
    in_parallel(
        load.spark,
        partial(
            apply_changes,
            load,
            DIM_ORDERS,
            stored_orders,
            build_dimension_rows(resolved).drop(*_SURROGATE_KEYS),
            _to_stored_schema,
        ),
        partial(
            set_aside,
            load,
            WAITING_ORDERS,
            _get_waiting_orders(resolved),
            stored_waiting,
        ),
        partial(
            set_aside,
            load,
            REJECTED_ORDERS,
            build_reject_rows(resolved),
            stored_rejects,
        ),
    )


def _get_affected_keys(load: LoadTransaction, docs: DataFrame | None) -> DataFrame:
    """Return the keys of orders with a new document or delivery, a revised restaurant, or a newly arrived parent."""
    waiting = load.read(WAITING_ORDERS)
    key_dfs = [
        waiting.select("order_key").limit(0) if docs is None else docs.select("_id")
    ]
    if (new_deliveries := load.unseen(STG_DELIVERIES)) is not None:
        key_dfs.append(new_deliveries.select("order_id"))
    if (new_versions := load.unseen(DIM_RESTAURANTS.changes)) is not None:
        key_dfs.append(
            find_rows_to_rebind(load, DIM_ORDERS, RESTAURANTS, new_versions).select(
                "order_key"
            )
        )
    for natural_key, dimension, _ in _AWAITED_PARENTS:
        if (new_parents := load.unseen(dimension)) is not None:
            awaited_keys = waiting.selectExpr(
                "order_key", f"awaited_{natural_key} AS {natural_key}"
            )
            parents = prune_for_join(new_parents, awaited_keys, [natural_key])
            key_dfs.append(
                semi_join(awaited_keys, parents, [natural_key]).select("order_key")
            )
    return reduce(DataFrame.union, key_dfs).toDF("order_key").distinct()


def _resolve_orders(
    load: LoadTransaction,
    states: DataFrame,
    deliveries: DataFrame | None,
    users: DataFrame,
    restaurants: DataFrame,
) -> DataFrame:
    orders = get_latest_states(states)
    if deliveries is not None:
        orders = with_delivery(orders, deliveries, load.read(DIM_COURIERS))
    return with_dimension_keys(
        orders, users, History.measured(restaurants, RESTAURANT_KEY)
    )


def _with_surrogate_keys(orders: DataFrame) -> DataFrame:
    columns = set(orders.columns)
    return orders.withColumns(
        {
            name: surrogate_key(*key_cols)
            for name, key_cols in _SURROGATE_KEYS.items()
            if columns.issuperset(key_cols)
        }
    )


def _to_stored_schema(loadable: DataFrame) -> DataFrame:
    delivery_cols = (
        ("courier_sk", *DELIVERY_COLUMNS) if "courier_id" in loadable.columns else ()
    )
    return _with_surrogate_keys(loadable).selectExpr(
        "id", *STATE_COLUMNS, *PARENT_COLUMNS, *delivery_cols
    )


def _get_waiting_orders(resolved: DataFrame) -> DataFrame:
    if "unknown_courier_id" not in resolved.columns:
        resolved = resolved.selectExpr("*", "string(NULL) AS unknown_courier_id")
    waiting = resolved.filter(~is_loadable() | F.expr("unknown_courier_id IS NOT NULL"))
    return waiting.selectExpr(
        *STATE_COLUMNS,
        *[
            f"{missing_key_expr} AS awaited_{name}"
            for name, _, missing_key_expr in _AWAITED_PARENTS
        ],
    )
