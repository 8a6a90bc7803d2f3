"""The warehouse manifest: a small JSON file that records each table's data folders and each job's progress."""

import json
from dataclasses import dataclass, field
from datetime import date, datetime

from tiffin.operators.increments import Position
from tiffin.storage.files import FileStore

# Every job adds a manifest. Sharding them into subdirectories keeps finding the latest one fast after years of runs.
MANIFESTS_PER_SHELF = 1000


@dataclass(frozen=True)
class Table:
    """A warehouse table. If ``dated_by`` is set to a non-null SQL expression, the table is partitioned by period.

    The rows of a ``transient`` table are needed only until all downstream jobs have consumed them.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    transient: bool = False

    @property
    def changes(self) -> "Table":
        """This table's change log, which downstream jobs use to determine what to recompute."""
        return Table(self.layer, f"{self.name}_changes", transient=True)


@dataclass(frozen=True)
class DataFolder:
    """Parquet files from a table's write number ``write_no``, limited to one ``period`` if the table is partitioned.

    A ``merged`` folder also contains rows from earlier writes. If ``retracts`` is set, the folder contains only
    tombstones: keys of deleted rows from earlier writes. They apply to its period, or to all periods if it has none.
    """

    path: str
    write_no: int
    period: date | None
    merged: bool = False
    retracts: bool = False


@dataclass(frozen=True)
class TableManifest:
    """The schema and data folders of ``table`` after ``writes`` writes."""

    schema: dict
    folders: tuple[DataFolder, ...]
    writes: int
    table: Table


@dataclass(frozen=True)
class JobProgress:
    """A job's checkpoint: completed runs, source cursor, last batch number and writes consumed per table."""

    runs: int = 0
    cursor: Position | None = None
    batch_no: int = -1
    seen: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    """The committed state of a warehouse. Manifests are numbered and immutable; the highest number is current."""

    number: int
    grain: str
    tables: dict[str, TableManifest]
    jobs: dict[str, JobProgress]

    @classmethod
    def latest(cls, file_store: FileStore) -> "Manifest | None":
        """Read the current manifest, or return ``None`` if the warehouse has none."""
        latest_per_shard = (
            file_store.last_path(f"{shard}/*.json")
            for shard in reversed(file_store.paths("_manifests/*"))
        )
        path = next(filter(None, latest_per_shard), None)
        return None if path is None else cls._read(file_store, path)

    @classmethod
    def numbered(cls, file_store: FileStore, number: int) -> "Manifest":
        """Read the manifest with the given version number."""
        return cls._read(file_store, _path(number))

    def publish(self, file_store: FileStore) -> None:
        """Commit this manifest. Raises ``FileExistsError`` if another process has written to the warehouse."""
        file_store.create_text(
            _path(self.number), json.dumps(self, default=_serialize_value)
        )

    @classmethod
    def _read(cls, file_store: FileStore, path: str) -> "Manifest":
        data = json.loads(file_store.read_text(path))
        tables = {name: _contents(**table) for name, table in data["tables"].items()}
        jobs = {name: _parse_progress(**job) for name, job in data["jobs"].items()}
        return cls(data["number"], data["grain"], tables, jobs)


def _serialize_value(value) -> str | dict:
    return value.isoformat() if isinstance(value, date) else vars(value)


def _path(number: int) -> str:
    return f"_manifests/{number // MANIFESTS_PER_SHELF:09d}/{number:012d}.json"


def _contents(
    schema: dict, folders: list[dict], writes: int, table: dict | None = None
) -> TableManifest:
    if table is None:
        raise ValueError(
            "this warehouse was written by version 0.1, whose layout differs; build it anew"
        )
    parsed_table = Table(**{**table, "key": tuple(table["key"])})
    return TableManifest(
        schema,
        tuple(_parse_folder(**folder) for folder in folders),
        writes,
        parsed_table,
    )


def _parse_folder(period: str | None, **kwargs) -> DataFolder:
    return DataFolder(period=date.fromisoformat(period) if period else None, **kwargs)


def _parse_progress(
    runs: int, cursor: int | str | None, batch_no: int, seen: dict[str, int]
) -> JobProgress:
    return JobProgress(
        runs,
        datetime.fromisoformat(cursor) if isinstance(cursor, str) else cursor,
        batch_no,
        seen,
    )
