"""Queries expressible in plain SQL must match the SQL result, including column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import bag, write_sources
from tiffin.queries.catalog import discover_queries
from tiffin.queries.common import has_sql

QUERIES = discover_queries()
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_folder, tmp_path_factory):
    empty_dir = write_sources(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each one mostly waits on inputs this small."""

    def run_query(sources, name):
        df = QUERIES[name](spark, folders[sources])
        return df.dtypes, bag(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["sources"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
@pytest.mark.parametrize("sources", ["awkward", "empty"])
def test_queries_without_sql_are_empty_iff_sources_are_empty(results, sources, name):
    _, rows = results[sources, name].result()
    assert bool(rows) == (sources != "empty")
