"""Tests for merge operators and surrogate keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df
from tiffin.functions.keys import surrogate_key
from tiffin.operators import merge
from tiffin.operators.lookups import semi_join, anti_join

ROWS = "key STRING, name STRING, n INT"


@pytest.fixture
def target(spark):
    return create_df(spark, ROWS, [("a", "old", 2), ("b", "old", 2), ("c", None, 2)])


def test_upsert_keeps_latest_version_and_prefers_batch_on_ties(spark, target):
    batch_df = create_df(
        spark,
        ROWS,
        [("a", "stale", 1), ("b", None, 2), ("d", "first", 1), ("d", "second", 3)],
    )
    merged_df = merge.upsert_latest(target, batch_df, ["key"], ["n"])
    assert bag(merged_df) == bag(
        [("a", "old", 2), ("b", None, 2), ("c", None, 2), ("d", "second", 3)]
    )
    assert bag(merge.upsert_latest(merged_df, batch_df, ["key"], ["n"])) == bag(
        merged_df
    )


def test_new_rows_deduplicates_and_excludes_existing_keys(spark, target):
    batch_df = create_df(spark, ROWS, [("a", "old", 2), ("A", None, 1), ("A", None, 1)])
    assert bag(merge.new_rows(target, batch_df, ["key"])) == bag([("A", None, 1)])


def test_merge_replace_overwrites_with_nulls_and_keeps_unmatched_rows(spark, target):
    merged_df = merge.merge_replace(
        target, create_df(spark, ROWS, [("a", None, None)]), ["key"]
    )
    assert bag(merged_df) == bag([("a", None, None), ("b", "old", 2), ("c", None, 2)])


def test_merge_additive_sums_measures_and_takes_other_columns_from_delta(spark, target):
    merged_df = merge.merge_additive(
        target,
        create_df(spark, ROWS, [("a", None, 5), ("d", "new", 1)]),
        ["key"],
        ["n"],
    )
    assert merged_df.dtypes == target.dtypes
    assert bag(merged_df) == bag(
        [("a", None, 7), ("b", "old", 2), ("c", None, 2), ("d", "new", 1)]
    )


def test_replace_range_drops_matching_rows_and_keeps_rows_where_predicate_is_null(
    spark, target
):
    merged_df = merge.replace_range(
        target, create_df(spark, ROWS, [("a", "old", 9)]), F.col("name") == "old"
    )
    assert bag(merged_df) == bag([("a", "old", 9), ("c", None, 2)])


def test_detect_changes_is_null_safe_and_returns_old_and_new_values(spark, target):
    after_df = create_df(
        spark, ROWS, [("a", None, 2), ("c", None, 2), ("d", None, None)]
    )
    changes_df = merge.detect_changes(target, after_df, ["key"])
    assert bag(changes_df.select("key", merge.classify_change("+", "-", "~"))) == bag(
        [("a", "~"), ("b", "-"), ("d", "+")]
    )
    assert bag(target) - bag(merge.select_change_side(changes_df, "old")) + bag(
        merge.select_change_side(changes_df, "new")
    ) == bag(after_df)


def test_null_join_key_never_matches(target):
    assert bag(semi_join(target, target, ["name"]).select("key")) == bag(
        [("a",), ("b",)]
    )
    assert bag(anti_join(target, target, ["name"])) == bag([("c", None, 2)])


def test_surrogate_keys_do_not_collide_on_ambiguous_concatenation(spark):
    key_parts = [
        ("a", "bc"),
        ("ab", "c"),
        ("", "abc"),
        ("1:a", "b"),
        ("", "1:ab"),
        (None, "x"),
    ]
    parts_df = create_df(spark, "a STRING, b STRING", key_parts)
    keys = [row[0] for row in parts_df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 6
    assert keys[-1] is None
