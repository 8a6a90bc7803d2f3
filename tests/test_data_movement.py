"""Test that loads do not broadcast, shuffle or write more data than necessary."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import bag, create_df, get_physical_plan
from tiffin.operators import pruning
from tiffin.operators.merge import new_rows
from tiffin.plans import tables
from tiffin.plans.dimensions import calendar_rows
from tiffin.queries.common import TODAY, load_previous_and_current_sources
from tiffin.queries.star import load_fact
from tiffin.reports.corrections import find_reassigned_sales
from tiffin.session import estimate_bytes_per_core, materialize, configure_session
from tiffin.sources.tables import read_table
from tiffin.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, so plans match those for large tables."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def two_loads(shuffling, awkward_folder, tmp_path_factory):
    """Run an initial and an incremental load of orders and sales; return the warehouse and written DataFrames by path."""
    warehouse = Warehouse(shuffling, str(tmp_path_factory.mktemp("two-loads")))
    written_dfs = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        written_dfs[path] = writer._df
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        for sources in load_previous_and_current_sources(shuffling, awkward_folder):
            load_fact(warehouse, sources)
    return warehouse, written_dfs


@pytest.fixture(scope="module")
def load_shuffles(two_loads):
    return [columns for df in two_loads[1].values() for columns in get_shuffle_keys(df)]


def get_shuffle_keys(df) -> list[set[str]]:
    """Return the input columns of each shuffle required by a join or aggregation in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_large_key_set_is_not_broadcast(shuffling, as_if_large):
    stored_df = materialize(shuffling.range(-5, 5))
    batch_df = shuffling.range(1_000_000)
    filtered_df = pruning.filter_to_batch_keys(stored_df, batch_df, ["id"])
    pruned_df = pruning.prune_for_join(stored_df, batch_df, ["id"])
    assert "Broadcast" not in get_physical_plan(
        filtered_df
    ) and "Exchange" not in get_physical_plan(pruned_df)
    assert filtered_df.count() == pruned_df.count() == 5


def test_keys_are_not_broadcast_based_on_file_size_alone(spark, tmp_path):
    session = configure_session(spark.newSession())
    keys_df = materialize(session.range(100_000), str(tmp_path / "keys"))
    file_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 2 * file_bytes)
    with Warehouse(session, str(tmp_path / "warehouse")).load("job"):
        assert "Broadcast" not in get_physical_plan(
            session.range(10**9).join(keys_df, "id", "left_anti")
        )
    assert estimate_bytes_per_core(
        keys_df
    ) * spark.sparkContext.defaultParallelism == pytest.approx(file_bytes)


def test_new_rows_are_shuffled_once(shuffling):
    batch_df = create_df(
        shuffling,
        "id INT, address STRING",
        [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")],
    )
    new_df = new_rows(create_df(shuffling, "id INT", [(1,), (None,)]), batch_df, ["id"])
    assert sum("address" in columns for columns in get_shuffle_keys(new_df)) == 1
    assert bag(new_df) == bag([(2, "b"), (None, "c")])


def test_order_foreign_keys_are_assigned_without_being_shuffled(
    two_loads, load_shuffles
):
    assert load_shuffles and not any(
        {"user_sk", "restaurant_sk"} & columns for columns in load_shuffles
    )
    orders_df, users_df, restaurants_df = map(
        two_loads[0].read, (tables.DIM_ORDERS, tables.DIM_USERS, tables.DIM_RESTAURANTS)
    )
    assert set(bag(orders_df.select("user_sk", "user_id"))) <= set(
        bag(users_df.select("id", "user_id"))
    )
    versions_df = restaurants_df.select("id", "restaurant_id", "active_from")
    assert set(
        bag(orders_df.select("restaurant_sk", "restaurant_id", "restaurant_from"))
    ) <= set(bag(versions_df))


def test_retracted_sales_are_shuffled_without_product_version(two_loads, load_shuffles):
    assert any(folder.retracts for folder in two_loads[0].folders(tables.FACT_SALES))
    assert not any({"line_no", "product_from"} <= columns for columns in load_shuffles)


def test_payloads_are_not_joined_to_all_resolved_events(two_loads):
    parsed_dfs = [df for df in two_loads[1].values() if "payments" in df.columns]
    assert parsed_dfs and not any(
        tables.RESOLVED_EVENTS.name in path
        for df in parsed_dfs
        for path in df.inputFiles()
    )


def test_calendar_shuffles_only_timestamps(shuffling, awkward_folder):
    assert get_shuffle_keys(
        calendar_rows(read_table(shuffling, awkward_folder, "order_docs")).distinct()
    ) == [{"ts"}]


def test_tables_use_zstd_to_compress_hash_digests(two_loads):
    footers = map(pq.read_metadata, Path(two_loads[0].files.root).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_reassigned_sales_are_compared_without_surrogate_keys(two_loads, capsys):
    sales_df, accounts_df = map(
        two_loads[0].read, (tables.FACT_SALES, tables.STG_BONUS_USERS)
    )
    find_reassigned_sales(
        (sales_df, sales_df), (accounts_df, accounts_df), TODAY
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "total_sum" in plan and "_sk" not in plan


def test_sales_foreign_keys_are_assigned_without_being_shuffled(
    two_loads, load_shuffles
):
    assert load_shuffles and not any(
        {"order_sk", "product_sk"} & columns for columns in load_shuffles
    )
    sales_df, orders_df, products_df = map(
        two_loads[0].read, (tables.FACT_SALES, tables.DIM_ORDERS, tables.DIM_PRODUCTS)
    )
    assert set(bag(sales_df.select("order_sk", "order_key"))) <= set(
        bag(orders_df.select("id", "order_key"))
    )
    versions_df = products_df.select("id", *tables.DIM_PRODUCTS.key)
    assert set(
        bag(
            sales_df.select("product_sk", "restaurant_id", "product_id", "product_from")
        )
    ) <= set(bag(versions_df))
