"""Tests for strict JSON parsing and document staging. All payloads, including malformed ones, are synthetic."""

import json
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import strategies as st
from pyspark.sql.types import TimestampNTZType

from tests.awkward_sources import generate_edge_case_tables
from tests.support import at, bag, create_df
from tiffin.functions.json_values import cast_variant
from tiffin.operators.payloads import with_json_variant, with_parsed_payload
from tiffin.plans.sales import parse_transactions, payment_lines
from tiffin.queries.staging import stage_doc_exports
from tiffin.queries.steps.documents import unwrapped_dump_lines
from tiffin.reports.source_quality import profile_payload_schema_drift
from tiffin.schemas import TRANSACTION_SCHEMA
from tiffin.sources.dumps import parse_and_validate_lines

PAYMENT = '{"product_id":"p","quantity":2,"price":1.5,"product_cost":3,"bonus_payment":0,"bonus_grant":0}'
VALID_PAYLOAD = f'{{"user_id":1,"order_id":"o","product_payments":[{PAYMENT}]}}'

# (payload, expected price of its single payment line); the price is None if the transaction is invalid.
PAYLOAD_CASES = [
    (VALID_PAYLOAD, "1.50"),
    (f" \n{VALID_PAYLOAD}\t ", "1.50"),
    (VALID_PAYLOAD.replace(":", " : "), "1.50"),
    (VALID_PAYLOAD.replace("1.5", "1.005"), "1.01"),
    (VALID_PAYLOAD.replace("1.5", "-1.005"), "-1.01"),
    (VALID_PAYLOAD.replace("1.5", "1.00499999999999999999"), "1.00"),
    (VALID_PAYLOAD.replace("1.5", "15e-1"), "1.50"),
    (VALID_PAYLOAD.replace("1.5", "999999999999.99"), "999999999999.99"),
    (VALID_PAYLOAD.replace('"price"', '"pr\\u0069ce"'), "1.50"),
    (VALID_PAYLOAD.replace('"o"', '"12"'), "1.50"),
    (
        VALID_PAYLOAD.replace(
            '"user_id"', '"promo":{"price":"n/a","order_id":4},"user_id"'
        ),
        "1.50",
    ),
    (VALID_PAYLOAD.replace('"price":1.5', '"price":7,"price":1.5'), "1.50"),
    (VALID_PAYLOAD.replace('"quantity":2', '"quantity":"x","quantity":2'), "1.50"),
    (VALID_PAYLOAD.replace('"quantity":2', '"quantity":2,"quantity":"x"'), None),
    (VALID_PAYLOAD.replace('"price":1.5', '"price":1.5,"price":null'), None),
    (VALID_PAYLOAD.replace("]}", '],"product_payments":5}'), None),
    (VALID_PAYLOAD.replace('"price":1.5', '"pr\\u0069ce":"1.5"'), None),
    (VALID_PAYLOAD.replace("1.5", '"1.5"'), None),
    (VALID_PAYLOAD.replace("1.5", "true"), None),
    (VALID_PAYLOAD.replace("1.5", "NaN"), None),
    (VALID_PAYLOAD.replace("1.5", "999999999999.995"), None),
    (VALID_PAYLOAD.replace("1.5", "1e99999999"), None),
    (VALID_PAYLOAD.replace(":2,", ":2.0,"), None),
    (VALID_PAYLOAD.replace(":2,", ":2147483648,"), None),
    (VALID_PAYLOAD.replace('"o"', "12"), None),
    (VALID_PAYLOAD.replace('"p"', '{"id":"p"}'), None),
    (VALID_PAYLOAD.replace("user_id", "USER_ID"), None),
    (VALID_PAYLOAD.replace(PAYMENT, f"{PAYMENT},null"), None),
    (VALID_PAYLOAD.replace(PAYMENT, f"{PAYMENT},7"), None),
    (VALID_PAYLOAD.replace(f"[{PAYMENT}]", PAYMENT), None),
    (VALID_PAYLOAD.replace('"', "'"), None),
    (VALID_PAYLOAD.replace("]}", "],}"), None),
    (f"[{VALID_PAYLOAD}]", None),
    (f"{VALID_PAYLOAD} x", None),
    (f"{VALID_PAYLOAD}]", None),
    (f"{VALID_PAYLOAD}]}}", None),
    (f"{VALID_PAYLOAD}{VALID_PAYLOAD}", None),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", None),
    (f'{VALID_PAYLOAD}],"ended":true}} junk', None),
    (f'{VALID_PAYLOAD},"end of text"] junk', None),
    (VALID_PAYLOAD[:-1], None),
    ("null", None),
    ("", None),
    (None, None),
]


def create_outbox_df(spark, payloads):
    events = [
        (event_id, at("2024-01-01"), "bonus_transaction", text)
        for event_id, text in enumerate(payloads)
    ]
    return create_df(spark, "bonus_outbox", events)


def reference_parse_timestamp(text):
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?", text, re.ASCII
    ):
        try:
            return datetime.fromisoformat(text.rstrip("Z"))
        except ValueError:
            return None
    return None


def unwrap_extended_json(value):
    if isinstance(value, list):
        return [unwrap_extended_json(element) for element in value]
    if not isinstance(value, dict):
        return value
    if list(value) == ["$oid"] and isinstance(value["$oid"], str):
        return value["$oid"]
    if list(value) == ["$date"] and reference_parse_timestamp(value["$date"]):
        return reference_parse_timestamp(value["$date"]).isoformat(" ", "seconds")
    return {key: unwrap_extended_json(member) for key, member in value.items()}


def test_transaction_is_valid_only_if_every_field_matches_schema(spark):
    lines_df = payment_lines(
        parse_transactions(create_outbox_df(spark, [text for text, _ in PAYLOAD_CASES]))
    )
    prices = {line.event_id: line.price for line in lines_df.collect()}
    assert [(text, prices.get(n)) for n, (text, _) in enumerate(PAYLOAD_CASES)] == [
        (text, price and Decimal(price)) for text, price in PAYLOAD_CASES
    ]


def test_fast_parser_matches_variant_parser_on_corrupted_payloads(spark):
    mutations = product(range(len(VALID_PAYLOAD)), (0, 1), ("", *'"},9e'))
    corrupted = [
        VALID_PAYLOAD[:pos] + replacement + VALID_PAYLOAD[pos + length :]
        for pos, length, replacement in mutations
    ]
    outbox_df = create_outbox_df(spark, corrupted + [text for text, _ in PAYLOAD_CASES])
    fast_df = with_parsed_payload(
        outbox_df, "event_value", TRANSACTION_SCHEMA, "payload"
    ).select("event_value", "payload")
    variant_df = with_json_variant(outbox_df, "event_value", "value").select(
        "event_value", cast_variant("value", TRANSACTION_SCHEMA)
    )
    assert bag(fast_df) == bag(variant_df)


def test_timestamp_cast_accepts_only_valid_timestamps(spark):
    years = ("0000", "1900", "2000", "2023", "2024", "2100")
    texts = [
        f"{year}-{month:02}-{day:02} 10:00:00"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts += [
        f"2024-10-06{time_part}"
        for time_part in (
            "T02:30:00Z",
            " 23:59:59.999999",
            " 24:00:00",
            " 10:00:60",
            "",
        )
    ]
    texts += [
        f"2024-10-06 10:00{suffix}"
        for suffix in ("", ":00.1234567", ":00+03:00", ":00\n", ":00.")
    ]
    json_df = create_df(
        spark, "text STRING, json STRING", [(text, json.dumps(text)) for text in texts]
    )
    parsed_df = with_json_variant(json_df, "json", "value").select(
        "text", cast_variant("value", TimestampNTZType())
    )
    assert bag(parsed_df) == bag(
        (text, reference_parse_timestamp(text)) for text in texts
    )


TEXTS = st.text('a"\\{}$:,é😀\n ', max_size=6) | st.sampled_from(
    ["2024-02-29T10:00:00.5Z", "2023-02-29 10:00:00"]
)
KEYS = st.sampled_from(["$oid", "$date", "a", "B", '{"$oid":"'])
DOCUMENTS = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=2),
)


@pytest.mark.parametrize(
    "line, reason",
    [
        ('{"_id":1,"_id":"a","update_ts":"2024-01-01 00:00:00"}', None),
        (" \t\r\n", "blank"),
        ("\u00a0", "not_object"),
        ('{"_id":"a","update_ts":"2024-01-01 00:00:00"}{}', "not_object"),
        ('{"user":{"_id":"a"},"_ID":"a","update_ts":"2024-01-01 00:00:00"}', "bad_id"),
        (
            '{"_id":{"$date":"2024-01-01 00:00:00"},"update_ts":"2024-01-01 00:00:00"}',
            "bad_id",
        ),
        ('{"_id":"a","update_ts":{"$oid":"2024-01-01 00:00:00"}}', "bad_update_ts"),
    ],
)
def test_dump_line_gets_first_matching_rejection_reason(spark, line, reason):
    assert (
        parse_and_validate_lines(create_df(spark, "line STRING", [(line,)]))
        .select("reason")
        .first()[0]
        == reason
    )


def test_staged_dumps_match_reference_implementation(spark, awkward_folder):
    def unwrap(value, wrapper):
        return (
            value[wrapper]
            if isinstance(value, dict) and list(value) == [wrapper]
            else value
        )

    valid_docs, latest_versions = {}, {}
    for line_id, collection, line in generate_edge_case_tables(seed=1)["doc_exports"]:
        try:
            document = json.loads(line)
            key, ts = unwrap(document["_id"], "$oid"), reference_parse_timestamp(
                unwrap(document["update_ts"], "$date")
            )
        except (TypeError, ValueError):
            continue
        if isinstance(key, str) and ts:
            valid_docs[line_id] = unwrap_extended_json(document)
            latest_versions[collection, key] = max(
                (ts, line_id), latest_versions.get((collection, key), ())
            )

    lines = unwrapped_dump_lines(spark, awkward_folder).collect()
    assert {row.line_id: json.loads(row.object_value) for row in lines} == valid_docs
    staged_rows = stage_doc_exports(spark, awkward_folder).collect()
    assert bag(
        (row.collection, row.object_id, row.update_ts, row.line_id)
        for row in staged_rows
    ) == bag((*key, *version) for key, version in latest_versions.items())
    for row in staged_rows:
        assert json.loads(row.object_value) == valid_docs[row.line_id]
        assert row.field_names == ",".join(sorted(valid_docs[row.line_id]))


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    drift_df = profile_payload_schema_drift(
        create_outbox_df(spark, ['{"a":1,"a":"x"}', "{}", '{"a":1} x'])
    )
    assert bag(drift_df.select("payload_key", "json_type", "events", "share")) == bag(
        [("a", "string", 1, 0.5)]
    )


def test_rejects_dump_line_with_spoofed_end_sentinel(spark):
    valid_line = '{"_id":"a","update_ts":"2024-01-01 00:00:00"}'
    lines_df = create_df(
        spark, "line STRING", [(valid_line,), (f'{valid_line},"end of text"] junk',)]
    )
    assert bag(parse_and_validate_lines(lines_df).select("reason")) == bag(
        [(None,), ("not_object",)]
    )
