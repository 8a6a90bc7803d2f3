"""Test the physical plan properties that determine whether the jobs scale."""

import pytest

from tests.support import get_physical_plan
from tiffin.operators.lookups import lookup
from tiffin.queries.common import TODAY, load_views
from tiffin.queries.steps.increments import unread_events
from tiffin.session import configure_session, make_scratch_path


@pytest.fixture(scope="module")
def settlement_plan(spark, awkward_folder):
    return get_physical_plan(load_views(spark, awkward_folder).settlement(TODAY))


def test_settlement_avoids_python_udfs_cross_joins_and_single_partitions(
    settlement_plan,
):
    for operator in (
        "Python",
        "Arrow",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert operator not in settlement_plan


def test_each_payload_is_parsed_once(settlement_plan):
    assert settlement_plan.count("from_json(") == 1


def test_filters_and_cursor_predicates_are_pushed_down(
    spark, awkward_folder, settlement_plan
):
    assert "EqualTo(event_type,bonus_transaction)" in settlement_plan
    assert "GreaterThan(id," in get_physical_plan(unread_events(spark, awkward_folder))


def test_ledger_prunes_unused_columns_and_avoids_per_courier_window(
    spark, awkward_folder
):
    plan = get_physical_plan(load_views(spark, awkward_folder).ledger)
    assert "menu#" not in plan and "address#" not in plan
    assert "windowspecdefinition(courier_id" not in plan


def test_lookup_uses_skew_join_against_aggregated_dimension(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = (
        configure_session(session)
        .range(60_000)
        .selectExpr("IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS detail")
    )
    dimension_df = (
        session.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count()
    )
    joined_df = lookup(fact_df, dimension_df, ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_scratch_path(spark, "rows")
    second_path = make_scratch_path(spark, "rows")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
