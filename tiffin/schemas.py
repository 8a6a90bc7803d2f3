"""Schema definitions for the source tables and their JSON payloads."""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(14, 2)
AMOUNT_TYPE = DecimalType(19, 4)

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
FINAL_STATUSES = (CLOSED, CANCELLED)

TRANSACTION_EVENT = "bonus_transaction"

# Maps each document source table to its collection name in the document store and in dumps.
COLLECTIONS = {
    "order_docs": "orders",
    "restaurant_docs": "restaurants",
    "user_docs": "users",
}
# Optional column that a document source may add to its declared schema, holding the full document as JSON.
WHOLE_DOCUMENT = "whole_document"

SOURCE_TABLE_SCHEMAS = {
    "bonus_ranks": "id BIGINT, name STRING, bonus_percent DECIMAL(5,2), min_payment DECIMAL(14,2)",
    "bonus_users": "id BIGINT, order_user_id STRING",
    "bonus_users_later": "id BIGINT, order_user_id STRING",
    "bonus_outbox": "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING",
    "user_docs": "_id STRING, name STRING, login STRING, update_ts TIMESTAMP_NTZ",
    "restaurant_docs": (
        "_id STRING, name STRING, update_ts TIMESTAMP_NTZ,"
        " menu ARRAY<STRUCT<_id: STRING, name: STRING, price: DECIMAL(14,2)>>"
    ),
    "order_docs": (
        "_id STRING, date TIMESTAMP_NTZ, update_ts TIMESTAMP_NTZ, final_status STRING,"
        " user STRUCT<id: STRING>, restaurant STRUCT<id: STRING>"
    ),
    "couriers": "_id STRING, name STRING, polled_ts TIMESTAMP_NTZ",
    "deliveries": (
        "order_id STRING, order_ts TIMESTAMP_NTZ, delivery_id STRING, courier_id STRING, address STRING,"
        " delivery_ts TIMESTAMP_NTZ, rate INT, sum DECIMAL(14,2), tip_sum DECIMAL(14,2)"
    ),
    "doc_exports": "line_id BIGINT, collection STRING, line STRING",
    "api_pages": "response_id BIGINT, poll_id BIGINT, feed STRING, page_offset BIGINT, status INT, body STRING",
    "load_cursors": "workflow_key STRING, layer STRING, workflow_settings STRING",
}

PAYMENT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", MONEY_TYPE),
        StructField("product_cost", MONEY_TYPE),
        StructField("bonus_payment", MONEY_TYPE),
        StructField("bonus_grant", MONEY_TYPE),
    ]
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("order_id", StringType()),
        StructField("product_payments", ArrayType(PAYMENT_SCHEMA)),
    ]
)

COURIER_RECORD_SCHEMA = StructType(
    [StructField("_id", StringType()), StructField("name", StringType())]
)

DELIVERY_RECORD_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("delivery_id", StringType()),
        StructField("courier_id", StringType()),
        StructField("address", StringType()),
        StructField("delivery_ts", TimestampNTZType()),
        StructField("rate", IntegerType()),
        StructField("sum", MONEY_TYPE),
        StructField("tip_sum", MONEY_TYPE),
    ]
)

CURSOR_SETTINGS_SCHEMA = StructType(
    [
        StructField("last_id", LongType()),
        StructField("last_date", TimestampNTZType()),
        StructField("last_ts", TimestampNTZType()),
    ]
)

# Document dumps may use Extended JSON, encoding IDs as {"$oid": "..."} and timestamps as {"$date": "..."}.
_OBJECT_ID_METADATA = {"wrapper": "$oid"}
_DATE_METADATA = {"wrapper": "$date"}
_REFERENCE_SCHEMA = StructType(
    [StructField("id", StringType(), metadata=_OBJECT_ID_METADATA)]
)

DOCUMENT_DUMP_SCHEMA = StructType(
    [
        StructField("_id", StringType(), metadata=_OBJECT_ID_METADATA),
        StructField("update_ts", TimestampNTZType(), metadata=_DATE_METADATA),
    ]
)

ORDER_DUMP_SCHEMA = StructType(
    [
        *DOCUMENT_DUMP_SCHEMA.fields,
        StructField("date", TimestampNTZType(), metadata=_DATE_METADATA),
        StructField("final_status", StringType()),
        StructField("user", _REFERENCE_SCHEMA),
        StructField("restaurant", _REFERENCE_SCHEMA),
    ]
)

USER_DUMP_SCHEMA = StructType(
    [
        *DOCUMENT_DUMP_SCHEMA.fields,
        StructField("name", StringType()),
        StructField("login", StringType()),
    ]
)

_PRODUCT_DUMP_SCHEMA = StructType(
    [
        StructField("_id", StringType(), metadata=_OBJECT_ID_METADATA),
        StructField("name", StringType()),
        StructField("price", MONEY_TYPE),
    ]
)

RESTAURANT_DUMP_SCHEMA = StructType(
    [
        *DOCUMENT_DUMP_SCHEMA.fields,
        StructField("name", StringType()),
        StructField("menu", ArrayType(_PRODUCT_DUMP_SCHEMA)),
    ]
)

DUMP_SCHEMAS = {
    "order_docs": ORDER_DUMP_SCHEMA,
    "restaurant_docs": RESTAURANT_DUMP_SCHEMA,
    "user_docs": USER_DUMP_SCHEMA,
}
