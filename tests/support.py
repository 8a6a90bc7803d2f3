"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.schemas import SOURCE_TABLE_SCHEMAS
from tiffin.sources.tables import get_table_path

OPEN_END = datetime(2099, 12, 31)

at = datetime.fromisoformat


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of a source table."""
    schema = SOURCE_TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_sources(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables as Parquet files. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SOURCE_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def purchase_payload(order_key: str) -> str:
    """Return the JSON payload for account 1 buying product ``p`` for 100, with 5 of that paid in bonus points."""
    amounts = {"price": 100, "product_cost": 100, "bonus_payment": 5, "bonus_grant": 0}
    payments = [{"product_id": "p", "quantity": 1, **amounts}]
    return json.dumps(
        {"user_id": 1, "order_id": order_key, "product_payments": payments}
    )


def run_sql(folder: str | Path, sql: str):
    """Run ``sql`` against the source tables in ``folder`` and return the DuckDB relation."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SOURCE_TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{get_table_path(str(folder), name)}'"
        )
    return connection.sql(sql)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, with doubles rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
