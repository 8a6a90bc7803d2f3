"""Strict JSON parsing using Spark's variant type.

Spark's JSON readers are permissive: they ignore text after the first value, and coerce ``12`` to a string
and ``"12"`` to a decimal. Implicit coercion is unsafe for monetary data, so type mismatches return null here.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.times import TIMESTAMP_PATTERN

# Appended to the input to check that the parser consumed all of it. Randomized per process so input cannot forge it.
END_SENTINEL = token_hex(8)


def parse_strict_json(text: str) -> Column:
    """Parse a string column as a variant, returning null unless it holds exactly one well-formed JSON value."""
    # The parser stops after the first value, so append a sentinel and check for it to detect trailing content.
    parsed_sql = f"""try_parse_json('[' || {text} || ',"{END_SENTINEL}"]')"""
    is_fully_parsed = f"try_variant_get(v, '$[1]', 'string') = '{END_SENTINEL}'"
    return F.expr(
        _bind_sql(parsed_sql, f"IF({is_fully_parsed}, variant_get(v, '$[0]'), NULL)")
    )


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant column: object, array, string, number, boolean or null."""
    type_name_sql = """CASE WHEN v IN ('OBJECT', 'ARRAY', 'STRING', 'BOOLEAN') THEN lower(v)
                   WHEN v = 'VOID' THEN 'null' WHEN v IS NOT NULL THEN 'number' END"""
    return F.expr(
        _bind_sql(
            f"substring_index(schema_of_variant({variant}), '<', 1)", type_name_sql
        )
    )


def cast_variant(variant: str, data_type: DataType) -> Column:
    """Cast a variant column to ``data_type``, setting each missing, mistyped or overflowing field to null.

    Decimals round half away from zero. If a field's metadata specifies a ``wrapper``, its value may also be
    nested in an object with that single key.
    """
    return F.expr(_cast_variant_sql(variant, data_type))


def _cast_variant_sql(value_sql: str, data_type: DataType) -> str:
    cast_sql = f"try_cast({value_sql} AS {data_type.simpleString()})"
    if isinstance(data_type, StructType):
        variant_fields = ", ".join(f"`{field.name}`: variant" for field in data_type)
        typed_fields = ", ".join(
            f"'{field.name}', {_cast_variant_sql(_extract_field_sql(field), field.dataType)}"
            for field in data_type
        )
        return _bind_sql(
            f"try_cast({value_sql} AS struct<{variant_fields}>)",
            f"IF(v IS NULL, NULL, named_struct({typed_fields}))",
        )
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({value_sql} AS array<variant>), v -> {_cast_variant_sql('v', data_type.elementType)})"
    if isinstance(data_type, StringType):
        # Cast via binary to reject non-strings: any variant casts to string, but only a string casts to binary.
        return f"string(try_cast({value_sql} AS binary))"
    if isinstance(data_type, TimestampNTZType):
        string_sql = _cast_variant_sql(value_sql, StringType())
        return _bind_sql(
            string_sql,
            rf"IF(v RLIKE r'\A{TIMESTAMP_PATTERN}\z', try_cast(v AS timestamp_ntz), NULL)",
        )
    if isinstance(data_type, IntegralType):
        return f"IF(schema_of_variant({value_sql}) = 'BIGINT', {cast_sql}, NULL)"
    if isinstance(data_type, DecimalType):
        return f"IF(schema_of_variant({value_sql}) IN ('STRING', 'BOOLEAN'), NULL, {cast_sql})"
    raise TypeError(f"no strict JSON reading for {data_type.simpleString()}")


def _extract_field_sql(field: StructField) -> str:
    field_sql = f"v.`{field.name}`"
    wrapper_key = field.metadata.get("wrapper")
    if wrapper_key is None:
        return field_sql
    unwrapped_sql = _bind_sql(
        f"try_cast({field_sql} AS map<string, variant>)",
        f"IF(size(v) = 1, v['{wrapper_key}'], NULL)",
    )
    return f"coalesce({unwrapped_sql}, {field_sql})"


def _bind_sql(value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``v`` within ``body_sql``."""
    return f"transform(array({value_sql}), v -> {body_sql})[0]"
