"""The commands, and reports that read a loaded warehouse instead of the sources."""

from datetime import date
from functools import partial

import pytest

from tests.support import bag, get_physical_plan
from tiffin.cli import main
from tiffin.plans import tables
from tiffin.queries import audits, reports
from tiffin.session import in_parallel
from tiffin.sources.tables import read_table, get_table_path
from tiffin.storage.warehouse import Warehouse


def test_reports_give_the_same_on_a_warehouse_as_on_its_sources(
    spark, built, awkward_folder
):
    def compare(query):
        assert bag(query(spark, built)) == bag(
            query(spark, awkward_folder)
        ), query.__name__

    queries = [
        reports.top_products,
        reports.sales_star_export,
        reports.platform_monthly_margin,
        reports.loyalty_rank_assignment,
        reports.current_menus,
        audits.bonus_event_outcomes,
        audits.order_amount_reconciliation,
        audits.settlement_adjustments,
    ]
    in_parallel(spark, *[partial(compare, query) for query in queries])


def test_reports_on_a_warehouse_reuse_its_fact_and_mart(spark, built):
    assert "from_json" not in get_physical_plan(reports.top_products(spark, built))
    assert all(
        "/cdm/" in path for path in reports.settlement_rollup(spark, built).inputFiles()
    )


@pytest.mark.parametrize("today", [date(2024, 12, 1), date(2025, 3, 1)])
def test_a_query_takes_its_parameters_from_the_command_line(
    spark, built, awkward_folder, tmp_path, today
):
    output = str(tmp_path / "statements")
    main(
        [
            "query",
            "settlement_rollup",
            "--sources",
            built,
            "--set",
            f"today={today}",
            "--output",
            output,
        ]
    )
    assert bag(spark.read.parquet(output)) == bag(
        reports.settlement_rollup(spark, awkward_folder, today)
    )


@pytest.mark.parametrize(
    "setting, complaint",
    [("yesterday=2025-01-01", "takes today"), ("today=soon", "soon")],
)
def test_a_wrong_parameter_is_refused(setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["query", "settlement_rollup", "--sources", "unused", "--set", setting])


def test_the_status_shows_cursors_and_what_was_set_aside(spark, built, capsys):
    main(["status", built])
    shown = capsys.readouterr().out
    assert ["settlement_report", "1", "2025-01-15", "00:00:00"] in [
        line.split() for line in shown.splitlines()
    ]
    assert "unknown_product" in shown


def test_a_new_warehouse_resumes_from_a_cursor_table_and_takes_dumps(
    spark, awkward_folder, tmp_path
):
    root = str(tmp_path)
    cursors = get_table_path(awkward_folder, "load_cursors")
    options = [
        "--now",
        "2025-01-15",
        "--grain",
        "month",
        "--cursors",
        cursors,
        "--change-feed",
    ]
    main(["refresh", root, "--sources", awkward_folder, *options])
    warehouse = Warehouse(spark, root)
    unread = read_table(spark, awkward_folder, "order_docs").filter(
        "update_ts > '2024-12-01 00:00:00.5'"
    )
    assert bag(warehouse.read(tables.ORDER_VERSIONS).drop("load_run")) == bag(unread)
    assert (
        warehouse.read(tables.RESTAURANT_VERSIONS).isEmpty()
        and warehouse.read(tables.CHANGE_FEED).isEmpty()
    )

    main(["backfill", root, "--dumps", get_table_path(awkward_folder, "doc_exports")])
    assert not Warehouse(spark, root).read(tables.RESTAURANT_VERSIONS).isEmpty()


@pytest.mark.parametrize("command", ["status", "compact"])
def test_a_folder_without_a_warehouse_is_refused_and_left_alone(
    spark, tmp_path, command
):
    with pytest.raises(SystemExit, match="no warehouse"):
        main([command, str(tmp_path)])
    assert not list(tmp_path.iterdir())
