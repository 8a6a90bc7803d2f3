"""Test the ordering of whole documents for a mixed-source training run."""

import re

from pyspark.sql import functions as F

from tests.llm.corpora import generate_prose
from tests.support import bag, create_df
from tiffin.llm.mixing import order_for_training
from tiffin.session import materialize

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def test_documents_are_concatenated_per_source_and_output_is_sorted(spark):
    rows = [
        (doc_id, "web" if doc_id % 5 else "books", f"{doc_id:050}")
        for doc_id in range(40)
    ]
    ordered_rows = order_for_training(
        create_df(spark, DOCUMENT_SCHEMA, rows),
        weights={"web": 1, "books": 1},
        block_size=100,
    ).collect()
    assert [(row.slot, row.position) for row in ordered_rows] == [
        (slot, position) for slot in range(20) for position in (0, 50)
    ]
    assert {row[:3] for row in ordered_rows} <= set(rows)
    assert len({(row.doc_id, row.epoch) for row in ordered_rows}) == 40
    expected_epochs = (
        [("web", 0)] * 20 + [("books", 0)] * 8 + [("books", 1)] * 8 + [("books", 2)] * 4
    )
    assert bag((row.source, row.epoch) for row in ordered_rows) == bag(expected_epochs)


def test_rows_with_same_id_and_text_keep_their_count_and_extra_columns(spark):
    extra_values = [(1, 1), (1, 1), (1, 1), (2, 1), (1, 2), (None, None)]
    rows = [
        (doc_id, "web", generate_prose(1), *values)
        for doc_id in (None, 7)
        for values in extra_values
    ]
    documents_df = create_df(
        spark, f"{DOCUMENT_SCHEMA}, tag INT, micros INT", rows
    ).selectExpr(
        "doc_id",
        "source",
        "text",
        "map('tag', tag) AS tags",
        "timestamp_micros(micros) AS seen",
    )
    ordered_df = order_for_training(documents_df, block_size=len(generate_prose(1)))
    actual = ordered_df.select(
        "doc_id", "source", "text", "tags.tag", F.unix_micros("seen"), "slot"
    ).collect()
    assert bag(row[:-1] for row in actual) == bag(rows)
    assert [row.slot for row in actual] == list(range(len(rows)))


def test_texts_are_shuffled_only_for_position_join_and_final_sort(spark):
    rows = [
        (doc_id, f"source {doc_id % 3}", generate_prose(doc_id)) for doc_id in range(30)
    ]
    ordered_df = order_for_training(
        materialize(create_df(spark, DOCUMENT_SCHEMA, rows))
    )
    ordered_df.collect()
    executed_plan = (
        ordered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert sorted(re.findall(r"Exchange (\w+)partitioning", executed_plan)) == [
        "hash",
        "hash",
        "range",
    ]
    assert "Window" not in executed_plan
