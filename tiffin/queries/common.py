"""Shared query helpers: business dates, source loading, and reference SQL for the expected results."""

import re
from datetime import date
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tiffin.plans.refresh import refresh_warehouse
from tiffin.plans.staging import NO_LOOKBACK
from tiffin.plans.views import StoredViews, Views
from tiffin.session import make_scratch_path
from tiffin.sources.tables import Sources
from tiffin.storage.warehouse import Warehouse

# Jobs never read the system clock. These are the default dates of the current and previous runs.
TODAY = date(2025, 1, 15)
LAST_RUN = date(2024, 12, 10)

_SQL_FOLDERS = [
    files(__package__) / folder for folder in ("sql", "sql/parts", "steps/sql")
]


def load_views(spark: SparkSession, folder: str) -> Views:
    """Return the star schema views: read from ``folder`` if it is a warehouse, else computed from its extracts."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredViews(warehouse)
        if warehouse.exists()
        else Views(Sources.in_folder(spark, folder))
    )


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Return the extracts in ``folder``, or the staged sources if it is a warehouse."""
    return load_views(spark, folder).sources


def load_previous_and_current_sources(
    spark: SparkSession, folder: str
) -> tuple[Sources, Sources]:
    """Return the sources as of the last run, and the current sources."""
    sources = load_sources(spark, folder)
    return sources.before(LAST_RUN), sources


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))


def build_refreshed_warehouse(
    sources: Sources, today: date, root: str | None = None, **options
) -> Warehouse:
    """Refresh the warehouse in ``root``, or a new one in shared scratch space, from extracts and return it.

    A simulated run loads several months at once, so tables are partitioned by month. Extracts have no
    late-arriving rows behind the cursor, so no lookback is needed.
    """
    root = root or make_scratch_path(sources.spark, "warehouse")
    return refresh_warehouse(
        sources, root, today, grain="month", lookback=NO_LOOKBACK, **options
    )


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for the query function ``name``."""
    return bool(_find_sql_files(name))


def load_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL over the source tables. ``{{other}}`` includes another file."""
    (file,) = _find_sql_files(name)
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_sql(match[1]),
        file.read_text(encoding="utf-8").strip(),
    )


def _find_sql_files(name: str) -> list[Traversable]:
    return [
        file for folder in _SQL_FOLDERS if (file := folder / f"{name}.sql").is_file()
    ]
