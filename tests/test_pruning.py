"""Test that filtering by batch keys matches a plain join, without a shuffle or a full table scan."""

from datetime import date
from functools import partial

import pytest

from tests.support import bag, get_physical_plan
from tiffin.operators import pruning
from tiffin.operators.lookups import semi_join
from tiffin.operators.merge import upsert_latest
from tiffin.operators.pruning import is_large, prune_for_join, filter_to_batch_keys
from tiffin.session import materialize
from tiffin.storage.updates import find_matching_rows, rows_near, upsert
from tiffin.storage.warehouse import Table

PARTITIONED_TABLE = Table("dds", "dated", ("id",), dated_by="day")


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(
        spark.range(200_000).selectExpr("nullif(string(id % 50000), '0') AS key", "id")
    )


@pytest.fixture
def year(spark):
    return spark.range(3660).selectExpr(
        "id", "date_add(DATE '2024-01-01', int(id DIV 10)) AS day"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
@pytest.mark.parametrize(
    "end", [60_000, 1, 0], ids=["many keys", "only a null key", "no rows"]
)
def test_key_filter_on_large_table_matches_semi_join(
    spark, as_if_large, monkeypatch, stored, end, broadcast_bytes
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    batch_df = spark.range(0, end, 7).selectExpr("nullif(string(id), '0') AS key")
    assert bag(filter_to_batch_keys(stored, batch_df, ["key"])) == bag(
        semi_join(stored, batch_df, ["key"])
    )


def test_key_filter_matches_int_and_bigint_keys(spark, as_if_large, stored):
    assert (
        filter_to_batch_keys(
            stored, spark.range(10).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 10
    )
    assert (
        filter_to_batch_keys(
            stored.selectExpr("int(id) AS id"), spark.range(0, 2**40, 2**39), ["id"]
        ).count()
        == 1
    )


def test_key_filter_avoids_shuffle_and_pushes_down_key_range(
    spark, as_if_large, stored
):
    matched_df = filter_to_batch_keys(stored, spark.range(1000, 101_000, 100), ["id"])
    assert len(matched_df.collect()) == 1000
    assert (
        "GreaterThanOrEqual(id,1000), LessThanOrEqual(id,100900)"
        in get_physical_plan(matched_df)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_small_table_is_not_pruned(spark, stored):
    assert not is_large(stored)
    assert prune_for_join(stored, spark.range(1), ["id"]).count() == 200_000


def test_only_partitions_with_matching_keys_are_fully_read(
    spark, as_if_large, warehouse, year
):
    warehouse.store(PARTITIONED_TABLE, year)
    matched_df = find_matching_rows(
        warehouse, PARTITIONED_TABLE, spark.range(5, 8000, 3650), ["id"]
    )
    assert bag(matched_df) == bag([(5, date(2024, 1, 1)), (3655, date(2024, 12, 31))])
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "period=2024-01-01",
        "period=2024-12-01",
    }


def test_upsert_into_large_table_matches_plain_merge(
    spark, as_if_large, warehouse, year
):
    batch_df = spark.range(0, 4000, 37).selectExpr("id", "DATE '2024-07-01' AS day")
    merge_latest = partial(upsert_latest, keys=["id"], version=["day"])
    warehouse.store(PARTITIONED_TABLE, year)
    with warehouse.load("merge") as load:
        upsert(load, PARTITIONED_TABLE, batch_df, merge_latest)
    assert bag(warehouse.read(PARTITIONED_TABLE)) == bag(merge_latest(year, batch_df))


def test_batch_keys_are_deduplicated_before_broadcast(
    spark, as_if_large, monkeypatch, stored
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BYTES", 10_000)
    batch_keys = pruning.BatchKeys.measured(
        spark.range(100_000).selectExpr("id % 10 AS id"), ["id"]
    )
    matched_df = batch_keys.found_in(stored)
    assert (
        batch_keys.few
        and "HashAggregate"
        in get_physical_plan(matched_df).partition("BroadcastExchange")[2]
    )
    assert matched_df.count() == 10


def test_lookup_table_is_not_joined_or_materialized_for_batch_with_many_keys(
    spark, as_if_large, warehouse, year
):
    stored_df = warehouse.store(PARTITIONED_TABLE, year)
    with warehouse.load("lookup") as load:
        lookup_df = rows_near(
            load, PARTITIONED_TABLE, spark.range(3000, 1_000_000), ["id"]
        )
        assert set(lookup_df.inputFiles()) == set(
            stored_df.inputFiles()
        ) and "Exchange" not in get_physical_plan(lookup_df)
        assert lookup_df.count() == 660
