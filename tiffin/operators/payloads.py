"""JSON payload parsing, the most expensive step of a load."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tiffin.functions.json_values import END_SENTINEL, cast_variant, parse_strict_json
from tiffin.session import estimate_bytes_per_core, configure_session

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# A key containing Unicode escapes would not be matched by ``_type_mismatch_patterns``.
_ESCAPED_ASCII_PATTERN = r"\\u00[2-7]"
_REPARTITION_BYTES_PER_CORE = 16 << 20


def with_column_computed_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a plain column's expression into every filter on it. A generator acts as a barrier.
    """
    return df.withColumn(output_col, value).withColumn(
        output_col, F.expr(f"explode(array({output_col}))")
    )


def with_json_variant(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, null unless the input is a single well-formed JSON value."""
    configure_session(df.sparkSession)
    return with_column_computed_once(df, output_col, parse_strict_json(json_col))


def with_parsed_payload(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Strictly parse the JSON object in ``json_col`` into ``output_col``, using a ``schema`` of strings and numbers.

    The result matches ``cast_variant``, which is exact but slow. ``from_json`` is three times as fast, so it
    handles every payload that it can parse safely, and the few that remain fall back to ``cast_variant``.
    """
    configure_session(df.sparkSession)
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add("ended", "string")
        .add("flaw", "string")
    )
    envelope_expr = f"""'{{"items":[' || {json_col} || '],"ended":"{END_SENTINEL}"}}'"""
    # Each pattern starts with a literal, so matching them separately is far faster than a single alternation.
    needs_fallback = " OR ".join(
        f"{json_col} RLIKE r'{pattern}'"
        for pattern in (_ESCAPED_ASCII_PATTERN, *_type_mismatch_patterns(schema))
    )
    parsed = df.withColumn(
        "_read",
        F.from_json(
            F.expr(f"IF({needs_fallback}, NULL, {envelope_expr})"),
            envelope_schema,
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_valid = f"_read.flaw IS NULL AND _read.ended = '{END_SENTINEL}' AND size(_read.items) = 1"
    with_fallback = parsed.selectExpr("*", f"IF({is_valid}, NULL, {json_col}) AS _rest")
    payload = F.when(F.expr("_rest IS NULL"), F.expr("get(_read.items, 0)")).otherwise(
        cast_variant("_value", schema)
    )
    return with_fallback.withColumn("_value", parse_strict_json("_rest")).select(
        *df.columns, payload.alias(output_col)
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files so that parsing uses all cores.

    JSON compresses so well that a single row group, which cannot be split across tasks, may take minutes to parse.
    Larger scans already have enough row groups and are returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        scan.isStreaming
        or estimate_bytes_per_core(scan) > _REPARTITION_BYTES_PER_CORE
        or len(scan.inputFiles()) >= num_cores
    ):
        return scan
    return scan.repartition(num_cores, key)


def _type_mismatch_patterns(schema: StructType) -> Iterator[str]:
    """Yield regexes matching a string field with a non-string value, or a decimal field with a string or exponent."""
    for field in schema:
        key_pattern = rf'"{re.escape(field.name)}"\s*+:\s*+'
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            yield from _type_mismatch_patterns(data_type)
        elif isinstance(data_type, StringType):
            yield key_pattern + '[^"]'
        elif isinstance(data_type, DecimalType):
            yield key_pattern + r'[-.\d]*+["eE]'
        elif not isinstance(data_type, IntegralType):
            raise TypeError(f"{field.name} is neither a record, a text nor a number")
