"""Read and write JSON Lines dumps of document collections, where IDs and timestamps may use Extended JSON wrappers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.json_values import cast_variant
from tiffin.operators.payloads import with_column_computed_once, with_json_variant
from tiffin.schemas import DOCUMENT_DUMP_SCHEMA

_REJECT_REASON_SQL = r"""
    CASE
        WHEN line IS NULL OR line RLIKE r'\A[ \t\r\n]*\z' THEN 'blank'
        WHEN document IS NULL THEN 'not_object'
        WHEN document._id IS NULL THEN 'bad_id'
        WHEN document.update_ts IS NULL THEN 'bad_update_ts'
    END
"""


def parse_and_validate_lines(
    lines: DataFrame, schema: StructType = DOCUMENT_DUMP_SCHEMA
) -> DataFrame:
    """Parse the ``line`` column into a ``value`` variant and a ``document`` struct with the given ``schema``.

    ``reason`` is null for a valid line: a single JSON object with a string ``_id`` and a valid ``update_ts``.
    """
    parsed = with_column_computed_once(
        with_json_variant(lines, "line", "value"),
        "document",
        cast_variant("value", schema),
    )
    return parsed.withColumn("reason", F.expr(_REJECT_REASON_SQL))


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read dump files with ``parse_and_validate_lines``, as Spark's JSON reader cannot parse mixed-type fields."""
    return parse_and_validate_lines(spark.read.schema("line STRING").text(path), schema)


def write_dump(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column unchanged to dump files, skipping nulls and values that contain line breaks."""
    lines.filter(r"NOT line RLIKE r'[\r\n]'").select("line").write.text(path)
