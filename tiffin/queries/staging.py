"""Queries that load the sources into staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import truncate_to_second
from tiffin.plans import staging, tables
from tiffin.plans.dumps import (
    parse_dump_lines,
    get_rejected_lines,
    stage_dumps,
    union_staged_dumps,
)
from tiffin.plans.feeds import stage_courier_pages, stage_delivery_pages
from tiffin.queries.common import (
    create_scratch_warehouse,
    load_previous_and_current_sources,
)
from tiffin.schemas import ORDER_DUMP_SCHEMA
from tiffin.session import in_parallel, materialize, make_scratch_path
from tiffin.sources.dumps import read_dump, write_dump
from tiffin.sources.pages import RESPONSE, audit_polls, index_pages, parse_responses
from tiffin.sources.tables import read_table, get_table_path
from tiffin.storage.warehouse import Table


def stage_bonus_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Stage full snapshots of loyalty accounts and ranks twice, each with its own schema, and return their union."""
    warehouse = create_scratch_warehouse(spark)

    def stage_snapshot(source: str, table: Table) -> DataFrame:
        staged_df = warehouse.store(
            table, spark.read.parquet(get_table_path(folder, source))
        )
        return staged_df.withColumn("source_table", F.lit(source))

    jobs = [
        partial(stage_snapshot, "bonus_users", tables.STG_BONUS_USERS),
        partial(stage_snapshot, "bonus_ranks", tables.STG_BONUS_RANKS),
    ]
    in_parallel(spark, *jobs)
    accounts, ranks = in_parallel(spark, *jobs)
    combined_df = accounts.unionByName(ranks, allowMissingColumns=True)
    return combined_df.select(
        "source_table", "id", "order_user_id", "name", "bonus_percent", "min_payment"
    )


def stage_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage outbox events incrementally by id cursor over three runs; the last run is a no-op replay."""
    warehouse = create_scratch_warehouse(spark)
    previous_sources, current_sources = load_previous_and_current_sources(spark, folder)
    for sources in (previous_sources, current_sources, current_sources):
        staging.stage_append_only(
            warehouse,
            tables.STG_BONUS_EVENTS,
            sources["bonus_outbox"],
            "id",
            staging.INITIAL_EVENT_CURSOR,
        )
    return warehouse.read(tables.STG_BONUS_EVENTS)


def stage_user_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest JSON document after two polls, with selected fields parsed from it."""
    staged_df = _stage_in_two_runs(
        spark,
        folder,
        "user_docs",
        tables.STG_USERS,
        "name STRING, login STRING, update_ts STRING",
    )
    return _select_staged_fields(
        staged_df, "doc.name", "doc.login", "doc.update_ts AS payload_ts"
    )


def stage_restaurant_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's latest JSON document after two polls, with a menu summary parsed from it."""
    doc_schema = "name STRING, menu ARRAY<STRUCT<_id: STRING, price: DECIMAL(19,4)>>"
    return _select_staged_fields(
        _stage_in_two_runs(
            spark, folder, "restaurant_docs", tables.STG_RESTAURANTS, doc_schema
        ),
        "doc.name",
        "array_size(doc.menu) AS menu_size",
        "array_join(doc.menu._id, ',') AS product_ids",
        """aggregate(doc.menu.price, cast(NULL AS decimal(19,4)),
                     (total, price) -> cast(coalesce(total + price, total, price) AS decimal(19,4))) AS price_sum""",
    )


def stage_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest JSON document after two polls, with its parsed status, date and foreign keys."""
    doc_schema = "final_status STRING, date STRING, user STRUCT<id: STRING>, restaurant STRUCT<id: STRING>"
    return _select_staged_fields(
        _stage_in_two_runs(spark, folder, "order_docs", tables.STG_ORDERS, doc_schema),
        "doc.final_status",
        "doc.date AS order_date",
        "doc.user.id AS user_id",
        "doc.restaurant.id AS restaurant_id",
    )


def stage_doc_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the same dumps twice and return the latest version of each document as plain JSON."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        stage_dumps(warehouse, read_table(spark, folder, "doc_exports"))
    field_names = F.array_join(F.sort_array(F.json_object_keys("object_value")), ",")
    return union_staged_dumps(warehouse).withColumn("field_names", field_names)


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected dump lines, each with the first validation check it fails."""
    rejects = get_rejected_lines(
        parse_dump_lines(read_table(spark, folder, "doc_exports"))
    )
    return create_scratch_warehouse(spark).store(tables.REJECTED_DUMP_LINES, rejects)


def export_orders_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order dump to files and read it back into typed columns, keeping every version."""
    dump_path = make_scratch_path(spark, "order-dump")
    write_dump(
        read_table(spark, folder, "doc_exports").filter("collection = 'orders'"),
        dump_path,
    )
    parsed_df = read_dump(spark, dump_path, ORDER_DUMP_SCHEMA)
    lines = materialize(
        parsed_df.selectExpr(
            "document.*", "reason", "IF(reason IS NULL, NULL, line) AS line"
        )
    )
    create_scratch_warehouse(spark).store(
        tables.REJECTED_DUMP_LINES,
        lines.filter("reason IS NOT NULL").select("reason", "line"),
    )
    orders = lines.filter("reason IS NULL").withColumn(
        "order_ts", truncate_to_second("date")
    )
    return orders.selectExpr(
        "_id AS order_key",
        "update_ts",
        "order_ts",
        "final_status",
        "user.id AS user_id",
        "restaurant.id AS restaurant_id",
        """order_ts IS NOT NULL AND final_status IS NOT NULL
           AND user.id IS NOT NULL AND restaurant.id IS NOT NULL AS complete""",
    )


def stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest courier snapshot, then overwrite it with the snapshot from the saved API pages."""
    warehouse = create_scratch_warehouse(spark)
    staging.stage_courier_roster(warehouse, read_table(spark, folder, "couriers"))
    stage_courier_pages(warehouse, read_table(spark, folder, "api_pages"))
    return warehouse.read(tables.STG_COURIERS)


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage existing deliveries, load the saved API pages twice, and return the rows those two loads appended."""
    warehouse = create_scratch_warehouse(spark)
    staging.stage_deliveries(warehouse, read_table(spark, folder, "deliveries"))
    existing_folders = set(warehouse.folders(tables.STG_DELIVERIES))
    for _ in range(2):
        stage_delivery_pages(warehouse, read_table(spark, folder, "api_pages"))
    new_folders = [
        data_folder
        for data_folder in warehouse.folders(tables.STG_DELIVERIES)
        if data_folder not in existing_folders
    ]
    return warehouse.read_folders(tables.STG_DELIVERIES, new_folders)


def feed_poll_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed request, page and record counts per feed poll, and whether pagination completed without gaps."""
    response_sizes = materialize(
        parse_responses(read_table(spark, folder, "api_pages")).select(
            *RESPONSE, "size"
        )
    )
    return audit_polls(index_pages(response_sizes))


def _stage_in_two_runs(
    spark: SparkSession, folder: str, source: str, table: Table, doc_schema: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for sources in load_previous_and_current_sources(spark, folder):
        staging.stage_documents(
            warehouse, table, sources[source], staging.INITIAL_DOCUMENT_CURSOR
        )
    return warehouse.read(table).withColumn(
        "doc", F.from_json("object_value", doc_schema)
    )


def _select_staged_fields(staged_df: DataFrame, *field_exprs: str) -> DataFrame:
    return staged_df.selectExpr(
        "object_id", "object_value", "update_ts", *field_exprs, "load_run"
    )
