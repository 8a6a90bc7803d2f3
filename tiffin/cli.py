"""Command-line interface for scheduled and interactive runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from tiffin.plans.change_feed import publish_changes
from tiffin.plans.cursors import source_positions
from tiffin.plans.dumps import backfill_versions
from tiffin.plans.extract import LiveSystems, stage_live, stage_sources
from tiffin.plans.publish import publish_marts
from tiffin.plans.refresh import compute_control_totals, transform
from tiffin.plans.staging import Lookback
from tiffin.plans.tables import CHANGE_FEED, FACT_SALES
from tiffin.queries.catalog import Query, discover_queries
from tiffin.reports.operations import summarize_pending_and_quarantined
from tiffin.schemas import SOURCE_TABLE_SCHEMAS
from tiffin.session import build_session
from tiffin.sources.document_store import DocumentStore
from tiffin.sources.feed import PagedFeed
from tiffin.sources.jdbc import Database
from tiffin.sources.tables import Sources
from tiffin.storage.maintenance import compact, list_unreferenced_folders
from tiffin.storage.warehouse import PARTITION_GRAINS, Warehouse
from tiffin.tariff import STANDARD_TARIFF, Tariff

# Maps each query parameter type that can be set on the command line to its parser.
_PARAMETER_PARSERS = {date: date.fromisoformat, int: int, str | None: str}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    arguments.run(arguments)


def _refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse, arguments.grain)
    lookback = Lookback(
        arguments.document_lookback_days,
        arguments.delivery_lookback_days,
        arguments.event_lookback_ids,
    )
    start_positions = None
    if arguments.cursors:
        start_positions = source_positions(
            spark.read.schema(SOURCE_TABLE_SCHEMAS["load_cursors"]).parquet(
                arguments.cursors
            )
        )
    if arguments.sources:
        stage_sources(
            warehouse,
            Sources.in_folder(spark, arguments.sources),
            arguments.now,
            lookback,
            start_positions,
        )
    else:
        systems = LiveSystems(
            Database(**arguments.connections["loyalty"]),
            DocumentStore(**arguments.connections["documents"]),
            PagedFeed(**arguments.connections["delivery"]),
        )
        stage_live(warehouse, systems, arguments.now, lookback, start_positions)
    transform(warehouse, arguments.now.date(), arguments.tariff, arguments.strict)
    if arguments.change_feed:
        publish_changes(warehouse)
    if arguments.totals:
        compute_control_totals(warehouse).orderBy("table_name").show(truncate=False)


def _backfill(arguments: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(arguments.warehouse)
    backfill_versions(
        warehouse,
        warehouse.spark.read.schema(SOURCE_TABLE_SCHEMAS["doc_exports"]).parquet(
            arguments.dumps
        ),
    )


def _status(arguments: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(arguments.warehouse)
    print(f"{'job':24}{'runs':>8}  cursor")
    for job, progress in sorted(warehouse.manifest.jobs.items()):
        print(
            f"{job:24}{progress.runs:8}  {'' if progress.cursor is None else progress.cursor}"
        )
    if warehouse.has(FACT_SALES):
        summarize_pending_and_quarantined(warehouse).orderBy(
            "table_name", "reason"
        ).show(100, truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    publish_marts(
        _open_existing_warehouse(arguments.warehouse),
        Database(**arguments.connections["finance"]),
    )


def _compact(arguments: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(arguments.warehouse)
    compact(warehouse)
    if warehouse.has(CHANGE_FEED):
        # The change feed diffs against the last manifest it processed, so advance it before old folders are deleted.
        publish_changes(warehouse)
    print(*list_unreferenced_folders(warehouse), sep="\n")


def _query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    parameters = dict(
        _parse_parameter(query, assignment) for assignment in arguments.set
    )
    result_df = query(build_session(), arguments.sources, **parameters)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list(arguments: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )


def _open_existing_warehouse(path: str) -> Warehouse:
    warehouse = Warehouse(build_session(), path)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse in {path}")
    return warehouse


def _parse_parameter(query: Query, assignment: str) -> tuple[str, object]:
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {
        param.name: param.annotation
        for param in optional_params
        if param.annotation in _PARAMETER_PARSERS
    }
    name, _, raw_value = assignment.partition("=")
    if name not in param_types:
        raise SystemExit(
            f"{query.__name__} takes {', '.join(param_types) or 'no parameter'}, not {name}"
        )
    try:
        return name, _PARAMETER_PARSERS[param_types[name]](raw_value)
    except ValueError as error:
        raise SystemExit(f"{name}: {error}") from error


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _read_tariff(path: str) -> Tariff:
    try:
        return Tariff.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiffin", description="An incremental food-delivery warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh_parser = subparsers.add_parser(
        "refresh", help="build a warehouse or bring it up to date"
    )
    refresh_parser.set_defaults(run=_refresh)
    refresh_parser.add_argument("warehouse")
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="folder of Parquet extracts")
    source_group.add_argument(
        "--connections",
        type=_read_json,
        help="JSON file that describes the live systems",
    )
    refresh_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        required=True,
        help="the run's date or time",
    )
    refresh_parser.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="day",
        help="period of a new warehouse's dated tables",
    )
    refresh_parser.add_argument(
        "--delivery-lookback-days",
        type=_days,
        help="poll less than the open ledger months",
    )
    refresh_parser.add_argument(
        "--document-lookback-days",
        type=_days,
        default="0",
        help="how far back to poll documents",
    )
    refresh_parser.add_argument(
        "--event-lookback-ids",
        type=int,
        default=0,
        help="how many ids back to poll the outbox",
    )
    refresh_parser.add_argument(
        "--cursors",
        help="Parquet table of load positions from which a new warehouse resumes",
    )
    refresh_parser.add_argument(
        "--change-feed",
        action="store_true",
        help="from now on, publish each refresh's changed rows",
    )
    refresh_parser.add_argument(
        "--tariff",
        type=_read_tariff,
        default=STANDARD_TARIFF,
        help="JSON file of fees and pay tiers",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if any finished order cannot be loaded",
    )
    refresh_parser.add_argument(
        "--totals",
        action="store_true",
        help="print control totals, which reads every table",
    )

    backfill_parser = subparsers.add_parser(
        "backfill", help="stage dumped documents, which the next refresh then loads"
    )
    backfill_parser.set_defaults(run=_backfill)
    backfill_parser.add_argument("warehouse")
    backfill_parser.add_argument(
        "--dumps", required=True, help="Parquet table of dump lines"
    )

    status_parser = subparsers.add_parser(
        "status",
        help="show each job's cursor and the rows that wait or are quarantined",
    )
    status_parser.set_defaults(run=_status)
    status_parser.add_argument("warehouse")

    publish_parser = subparsers.add_parser(
        "publish", help="copy the changed mart periods to the finance database"
    )
    publish_parser.set_defaults(run=_publish)
    publish_parser.add_argument("warehouse")
    publish_parser.add_argument(
        "--connections",
        type=_read_json,
        required=True,
        help="JSON file that describes the database",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge small folders and list those no longer in use"
    )
    compact_parser.set_defaults(run=_compact)
    compact_parser.add_argument("warehouse")

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.set_defaults(run=_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--sources",
        required=True,
        help="folder of extracts or, for reports and models, a warehouse",
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as today=2025-02-01",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are printed",
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_list)
    return parser
