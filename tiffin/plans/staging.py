"""Staging: incrementally copy each source into the warehouse, without validation."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import encode_document
from tiffin.functions.times import timestamp_literal
from tiffin.operators.increments import (
    Position,
    filter_after_position,
    get_high_water_mark,
    position_literal,
)
from tiffin.operators.lookups import anti_join
from tiffin.operators.merge import (
    classify_change,
    detect_changes,
    latest_per_key,
    upsert_latest,
)
from tiffin.plans.ledger import first_open_month
from tiffin.plans.tables import STG_BONUS_USERS, STG_COURIERS, STG_DELIVERIES
from tiffin.schemas import WHOLE_DOCUMENT
from tiffin.storage.updates import append_new, upsert
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse

# Cursor positions for the initial load from each source system.
INITIAL_EVENT_CURSOR = -1
INITIAL_DOCUMENT_CURSOR = datetime(1900, 1, 1)
DELIVERY_FEED_START = datetime(2022, 1, 1)


@dataclass(frozen=True)
class Lookback:
    """How far behind its cursor each kind of source is re-read: a duration, or a number of ids for ``events``.

    A row can become visible after newer ones because of a slow transaction, clock skew or a replica
    outage. Late-arriving rows within the lookback window are still loaded exactly once.

    Deliveries routinely arrive late, since they are polled by order time but only appear once delivered.
    If ``deliveries`` is None, the open ledger months are re-read, which covers every delivery still payable.
    """

    documents: timedelta = timedelta(0)
    deliveries: timedelta | None = None
    events: int = 0


DEFAULT_LOOKBACK = Lookback()
# For sources whose rows always become visible in cursor order.
NO_LOOKBACK = Lookback(deliveries=timedelta(0))


def stage_accounts(warehouse: Warehouse, accounts: DataFrame) -> None:
    """Fully reload the loyalty accounts, and log ownership changes so that the affected sales are reprocessed."""
    with warehouse.load(STG_BONUS_USERS.name) as load:
        load.replace(STG_BONUS_USERS, accounts)
        if warehouse.has(STG_BONUS_USERS):
            owners = load.read(STG_BONUS_USERS).select("id", "order_user_id")
            changes = detect_changes(warehouse.read(STG_BONUS_USERS), owners, ["id"])
            change_type = classify_change("added", "removed", "reassigned").alias(
                "change"
            )
            load.append_if_any(
                STG_BONUS_USERS.changes,
                changes.select(F.col("id").alias("bonus_user_id"), change_type),
            )


def stage_append_only(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    cursor_column: str,
    start: Position | None = None,
    lookback: timedelta | int = 0,
    now: datetime | None = None,
) -> None:
    """Append the rows whose ``cursor_column`` is past the stored cursor, unchanged and tagged with the load run.

    With a ``lookback``, that window before the cursor is re-read to pick up rows missing from the table.
    If the table is partitioned by ``cursor_column``, a row dated after ``now`` is staged exactly once but does
    not advance the cursor.
    """
    with warehouse.load(table.name) as load:
        tagged = df.withColumn("load_run", F.lit(load.run))
        if lookback and load.cursor is not None:
            in_lookback = F.col(cursor_column).between(
                position_literal(load.cursor - lookback), position_literal(load.cursor)
            )
            _append_unstaged(
                load,
                table,
                filter_after_position(tagged, cursor_column, start).filter(in_lookback),
                cursor_column,
                load.cursor - lookback,
            )
        is_partitioned_by_cursor = table.dated_by == cursor_column
        batch = load.take(
            tagged, cursor_column, start, now if is_partitioned_by_cursor else None
        )
        if batch is not None and is_partitioned_by_cursor and load.has(table):
            _append_unstaged(
                load, table, batch, cursor_column, load.last_cursor or datetime.min
            )
        elif batch is not None:
            load.append(table, batch)


def _append_unstaged(
    load: LoadTransaction,
    table: Table,
    df: DataFrame,
    cursor_column: str,
    since: Position,
) -> None:
    """Append the rows whose key is not staged yet. All must be at or after ``since``; earlier partitions are pruned."""
    staged = load.read(
        table,
        load.periods(table, since.date()) if table.dated_by == cursor_column else None,
    )
    load.append_if_any(
        table,
        anti_join(
            df,
            staged.filter(F.col(cursor_column) >= position_literal(since)),
            table.key,
        ),
    )


def build_document_envelopes(docs: DataFrame) -> DataFrame:
    """Return the latest version of each document as key, JSON text and update time.

    The JSON is the full document if the source supplied it, and is otherwise serialized from the typed columns.
    """
    latest_docs = latest_per_key(docs, ["_id"], ["update_ts"])
    typed_docs = docs.drop(WHOLE_DOCUMENT)
    object_value = encode_document(F.struct(*typed_docs.columns), typed_docs.schema)
    if WHOLE_DOCUMENT in docs.columns:
        object_value = F.coalesce(WHOLE_DOCUMENT, object_value)
    return latest_docs.select(
        F.col("_id").alias("object_id"), object_value.alias("object_value"), "update_ts"
    )


def stage_documents(
    warehouse: Warehouse,
    table: Table,
    docs: DataFrame | Table,
    start: datetime | None = None,
) -> None:
    """Upsert the documents that changed after the stored cursor, keeping the latest version of each as JSON.

    A batch entirely past the cursor is newer than every stored row, so it overwrites its keys without a lookup.
    """

    def merge_batch(load: LoadTransaction, batch: DataFrame) -> None:
        envelopes = build_document_envelopes(batch.drop("load_run")).withColumn(
            "load_run", F.lit(load.run)
        )
        if load.has(table) and load.oldest_late is None:
            load.amend(table, envelopes.select(*table.key), envelopes, anywhere=True)
        else:
            upsert(
                load,
                table,
                envelopes,
                partial(upsert_latest, keys=table.key, version=["update_ts"]),
            )

    warehouse.load_increment(table.name, docs, "update_ts", merge_batch, start)


def get_courier_roster(polls: DataFrame, polled_ts: datetime | None) -> DataFrame:
    """Return the couriers of one snapshot, deduplicated by id by taking the maximum name."""
    snapshot = (
        polls.limit(0)
        if polled_ts is None
        else polls.filter(F.col("polled_ts") == timestamp_literal(polled_ts))
    )
    return snapshot.groupBy(F.col("_id").alias("courier_id")).agg(
        F.max("name").alias("name")
    )


def stage_courier_roster(warehouse: Warehouse, polls: DataFrame | Table) -> None:
    """Replace the staged couriers with the latest snapshot, if a newer one has arrived."""

    def replace_roster(load: LoadTransaction, batch: DataFrame) -> None:
        if load.cursor != load.last_cursor or not load.has(STG_COURIERS):
            load.replace(STG_COURIERS, get_courier_roster(batch, load.cursor))

    warehouse.load_increment(STG_COURIERS.name, polls, "polled_ts", replace_roster)


def append_deliveries(
    load: LoadTransaction,
    deliveries: DataFrame,
    now: datetime | None = None,
    anywhere: bool = False,
) -> None:
    """Append unstaged deliveries of any age, and advance the cursor to the latest order time up to ``now``.

    Records are immutable, so the duplicate check covers only the order's date, unless ``anywhere`` is set.
    """
    load.advance(
        get_high_water_mark(
            append_new(load, STG_DELIVERIES, deliveries, anywhere), "order_ts", now
        )
    )


def get_delivery_poll_start(cursor: datetime, lookback: timedelta | None) -> datetime:
    """Return the order time to poll from: ``cursor - lookback``, or the start of the first open ledger month."""
    return (
        datetime.combine(first_open_month(cursor.date()), time())
        if lookback is None
        else cursor - lookback
    )


def stage_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    lookback: timedelta | None = None,
    now: datetime | None = None,
) -> None:
    """Stage the new deliveries of orders placed at or after ``get_delivery_poll_start``."""
    with warehouse.load(STG_DELIVERIES.name) as load:
        if load.cursor is not None:
            deliveries = deliveries.filter(
                F.col("order_ts")
                >= timestamp_literal(get_delivery_poll_start(load.cursor, lookback))
            )
        append_deliveries(load, deliveries, now)


def recover_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, now: datetime | None = None
) -> None:
    """Backfill any ``deliveries`` that polling missed, regardless of how far behind the cursor they are."""
    with warehouse.load(STG_DELIVERIES.name) as load:
        append_deliveries(load, deliveries, now)
