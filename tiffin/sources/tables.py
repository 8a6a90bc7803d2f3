"""Access to the source tables of a load by name."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_literal
from tiffin.schemas import SOURCE_TABLE_SCHEMAS
from tiffin.session import configure_session

_ARRIVAL_TIME_COLUMNS = {
    "user_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "order_docs": "update_ts",
    "couriers": "polled_ts",
    "deliveries": "order_ts",
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SOURCE_TABLE_SCHEMAS[name])
        .parquet(get_table_path(base_path, name))
    )


def get_table_path(base_path: str, name: str) -> str:
    """Return the path of a source table's Parquet extract under ``base_path``."""
    return f"{base_path.rstrip('/')}/{name}.parquet"


class Sources:
    """Lazily loaded source tables, so a job requires only the tables it reads."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = configure_session(spark)
        self._open = cache(load_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, base_path: str) -> "Sources":
        """Create sources from a directory with one Parquet extract per table."""
        return cls(spark, lambda name: read_table(spark, base_path, name))

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Sources":
        """Create sources from any connector's DataFrames. Names and columns must match ``SOURCE_TABLE_SCHEMAS``."""
        return cls(spark, lambda name: tables[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def before(self, cutoff: date) -> "Sources":
        """Return the sources as of midnight at the start of ``cutoff``. Snapshot tables are not filtered."""

        def load_table(name: str) -> DataFrame:
            if name == "bonus_outbox":
                return _get_outbox_as_of(self[name], cutoff)
            if name in _ARRIVAL_TIME_COLUMNS:
                return self[name].filter(
                    F.col(_ARRIVAL_TIME_COLUMNS[name]) < timestamp_literal(cutoff)
                )
            return self[name]

        return Sources(self.spark, load_table)


def _get_outbox_as_of(outbox: DataFrame, cutoff: date) -> DataFrame:
    """Return the events preceding the first one dated at or after ``cutoff``, since events are written in ID order."""
    first_excluded_id = (
        outbox.filter(F.col("event_ts") >= timestamp_literal(cutoff))
        .agg(F.min("id"))
        .first()[0]
    )
    return (
        outbox
        if first_excluded_id is None
        else outbox.filter(F.col("id") < first_excluded_id)
    )
