"""A Parquet warehouse with atomic, manifest-based commits (write-then-publish).

Spark writes each batch to a new, immutable Parquet folder. Once a job has finished writing, a single
new manifest commits those folders together with the job's cursor. A job that fails before the commit
leaves only unreferenced folders, so the data and the cursor always stay consistent.

Updates are merge-on-read: a job appends the new row plus a tombstone holding the old row's key, and
readers apply the tombstones with an anti join.
"""

import dataclasses
import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tiffin.operators.increments import (
    Position,
    filter_after_position,
    position_literal,
    null_if_after,
)
from tiffin.session import (
    PARQUET_CODEC,
    SIZE_ESTIMATE_DEFAULTS,
    in_parallel,
    configure_session,
)
from tiffin.storage.files import FileStore
from tiffin.storage.layout import repartition_for_write
from tiffin.storage.manifest import (
    TableManifest,
    DataFolder,
    Manifest,
    JobProgress,
    Table,
)
from tiffin.storage.scratch import Scratch

logger = logging.getLogger(__name__)

PARTITION_GRAINS = ("month", "day")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ANY_PARTITION = "any"
# Skip _SUCCESS markers, since the manifest records whether a write succeeded.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": PARQUET_CODEC,
}
# Stored with every row of a keyed table, so that a tombstone only deletes rows from earlier writes.
_WRITE_NO_FIELD = StructField("_write_no", IntegerType())


class TableReader:
    """Read access to warehouse tables. Each returned DataFrame is a snapshot as of the time of the read."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileStore,
        grain: str,
        table_manifests: dict[str, TableManifest],
    ):
        self.spark = spark
        self.files = files
        self.grain = grain
        self._contents = table_manifests

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._contents

    def tables(self) -> list[Table]:
        """Return all existing tables."""
        return [table_manifest.table for table_manifest in self._contents.values()]

    def writes(self, table: Table) -> int:
        """Return the number of writes to the table."""
        return self._contents[table.name].writes if self.has(table) else 0

    def folders(self, table: Table) -> tuple[DataFolder, ...]:
        """Return the table's data and tombstone folders."""
        return self._contents[table.name].folders if self.has(table) else ()

    def periods(self, table: Table, start: date = date.min) -> list[date]:
        """Return the start dates of a date-partitioned table's partitions, from the one containing ``start`` onward."""
        periods = {
            folder.period for folder in self.folders(table) if not folder.retracts
        }
        return sorted(period for period in periods if period >= self._period(start))

    def period_column(self, table: Table) -> Column:
        """Return the partition expression of a date-partitioned table: the first day of each row's period."""
        date_expr = f"date({table.dated_by})"
        return F.expr(
            f"trunc({date_expr}, 'month')" if self.grain == "month" else date_expr
        )

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the full partitions that contain any of ``days``."""
        return self.read_folders(table, self._holding(table, days))

    def read_folders(self, table: Table, folders: Sequence[DataFolder]) -> DataFrame:
        """Read the given folders and apply tombstones. Partitions with no newer tombstones skip the anti join."""
        schema = self._schema(table)
        tombstones = [folder for folder in self.folders(table) if folder.retracts]
        last_delete = {
            folder.period: folder.write_no
            for folder in sorted(tombstones, key=lambda f: f.write_no)
        }
        data_folders = [folder for folder in folders if not folder.retracts]
        dirty_periods = {
            f.period
            for f in data_folders
            if f.write_no < max(last_delete.get(f.period, 0), last_delete.get(None, 0))
        }
        clean_folders = [
            folder for folder in data_folders if folder.period not in dirty_periods
        ]
        if not dirty_periods:
            return self._scan(schema, clean_folders)
        deleted_keys = self.retracted_keys(
            table,
            [f for f in tombstones if f.period is None or f.period in dirty_periods],
        )
        key_condition = " AND ".join(f"`{name}` = `_gone_{name}`" for name in table.key)
        df = self._scan(
            [*schema, _WRITE_NO_FIELD],
            [folder for folder in data_folders if folder.period in dirty_periods],
        ).join(
            deleted_keys.toDF(*(f"_gone_{name}" for name in deleted_keys.columns)),
            F.expr(
                f"{key_condition} AND {_WRITE_NO_FIELD.name} < _gone_{_WRITE_NO_FIELD.name}"
            ),
            "left_anti",
        )
        return (
            df.drop(_WRITE_NO_FIELD.name).union(self._scan(schema, clean_folders))
            if clean_folders
            else df.drop(_WRITE_NO_FIELD.name)
        )

    def retracted_keys(self, table: Table, folders: Sequence[DataFolder]) -> DataFrame:
        """Return the deleted keys and their write numbers from the tombstone folders among ``folders``."""
        fields = [*(self._schema(table)[name] for name in table.key), _WRITE_NO_FIELD]
        return self._scan(fields, [folder for folder in folders if folder.retracts])

    def read_with_retracted(self, table: Table) -> DataFrame:
        """Read all stored rows without applying tombstones."""
        return self._scan(
            self._schema(table),
            [folder for folder in self.folders(table) if not folder.retracts],
        )

    def _schema(self, table: Table) -> StructType:
        if not self.has(table):
            raise LookupError(
                f"{table.name} has not been loaded into {self.files.root}"
            )
        return StructType.fromJson(self._contents[table.name].schema)

    def _scan(
        self, fields: Iterable[StructField], folders: Sequence[DataFolder]
    ) -> DataFrame:
        return self.files.scan(
            StructType(list(fields)), [folder.path for folder in folders]
        )

    def _period(self, day: date) -> date:
        return day.replace(day=1) if self.grain == "month" else day

    def _holding(self, table: Table, days: Collection[date] | None) -> list[DataFolder]:
        periods = None if days is None else {self._period(day) for day in days}
        return [
            folder
            for folder in self.folders(table)
            if periods is None or folder.period in periods
        ]


class LoadTransaction(TableReader):
    """The transaction for one job run. It reads its own writes, which others cannot see until it is published."""

    def __init__(self, base: TableReader, progress: JobProgress, scratch: Scratch):
        super().__init__(base.spark, base.files, base.grain, dict(base._contents))
        self.run = progress.runs + 1
        self.cursor = self.last_cursor = progress.cursor
        self.oldest_late: Position | None = None
        self.batch_no = progress.batch_no
        self.seen = dict(progress.seen)
        self.written: dict[str, TableManifest] = {}
        self.hold = partial(scratch.hold, codec=PARQUET_CODEC)

    def take(
        self,
        source: DataFrame | Table,
        cursor_column: str,
        start: Position | None = None,
        max_position: Position | None = None,
    ) -> DataFrame | None:
        """Return the rows after the cursor, or after ``start`` if there is no cursor yet, and advance the cursor.

        If there are no new rows, leave the cursor unchanged and return None, except that a job's first
        run gets an empty batch so it can create its tables. The batch has an upper bound, so rows added
        to a live source in the meantime are left for the next run. If the source is an append-only
        warehouse table, return all rows added since the last run, including late rows at or before the
        cursor; ``oldest_late`` is then set to the position of the earliest late row.

        Rows after ``max_position`` are returned but do not advance the cursor, so the next run reads them again.
        """
        if isinstance(source, Table):
            return self._take_unseen(source, cursor_column)
        new_df = filter_after_position(
            source, cursor_column, start if self.cursor is None else self.cursor
        )
        upper_bound, next_cursor = new_df.agg(
            F.max(cursor_column), F.max(null_if_after(cursor_column, max_position))
        ).first()
        if upper_bound is None:
            return new_df.limit(0) if self.run == 1 else None
        self.advance(next_cursor)
        return new_df.filter(F.col(cursor_column) <= position_literal(upper_bound))

    def advance(self, position: Position | None) -> None:
        """Advance the cursor to ``position``, ignoring None and earlier positions."""
        if position is not None and (self.cursor is None or position > self.cursor):
            self.cursor = position

    def is_behind(self, *tables: Table) -> bool:
        """Return whether any of the tables has writes that this job has not consumed yet."""
        return any(
            self.writes(table) > self.seen.get(table.name, 0) for table in tables
        )

    def catch_up(self, table: Table) -> list[DataFolder]:
        """Return the folders written since this job last consumed the table, and mark them as consumed."""
        last_write_no, self.seen[table.name] = self.seen.get(
            table.name, 0
        ), self.writes(table)
        return [
            folder for folder in self.folders(table) if folder.write_no > last_write_no
        ]

    def unseen(self, table: Table) -> DataFrame | None:
        """Consume and return the new rows of an append-only table, or return None if there are none."""
        folders = self.catch_up(table)
        return self.read_folders(table, folders) if folders else None

    def replace(
        self, table: Table, df: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite the partitions that ``read(table, days)`` covers with ``df``. The table adopts its schema."""
        replaced = set(self._holding(table, days))
        retained = [folder for folder in self.folders(table) if folder not in replaced]
        self._record(table, df.schema, retained, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table and merge the schemas. Columns missing from either side read as null."""
        self._extend(table, df.schema, self._write(table, df))

    def append_if_any(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Append ``df`` and return the written rows. If it is empty, record no write and return None."""
        new_folders = self._write(table, df)
        if not new_folders:
            return None
        self._extend(table, df.schema, new_folders)
        return self._scan(df.schema, new_folders)

    def amend(
        self,
        table: Table,
        old_df: DataFrame,
        new_df: DataFrame | None = None,
        anywhere: bool = False,
    ) -> None:
        """Tombstone ``old_df`` and append ``new_df`` in a single write, without reading or rewriting existing data.

        With ``anywhere``, the tombstones apply to all partitions: ``old_df`` needs only the key columns, and
        may include keys that are not in the table.
        """

        def write_tombstones() -> list[DataFolder]:
            target_table = (
                dataclasses.replace(table, dated_by=None) if anywhere else table
            )
            return [
                dataclasses.replace(folder, retracts=True)
                for folder in self._write(target_table, old_df, table.key)
            ]

        def write_new_rows() -> list[DataFolder]:
            return [] if new_df is None else self._write(table, new_df)

        tombstones, new_folders = in_parallel(
            self.spark, write_tombstones, write_new_rows
        )
        if tombstones or new_folders:
            self._extend(
                table,
                self._schema(table) if new_df is None else new_df.schema,
                [*tombstones, *new_folders],
            )

    def append_accepted(
        self, table: Table, df: DataFrame, accepted: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Append ``columns`` of the ``accepted`` rows to a date-partitioned table, and return all of ``df`` as written.

        Rejected rows go to the null partition in the same pass, so the split needs neither a
        recomputation nor a second copy of the accepted rows.
        """
        path = self._new_path(table)
        new_folders = self._write(table, df, path=path, accepted=accepted)
        self._record(
            table,
            StructType([df.schema[name] for name in columns]),
            self.folders(table),
            new_folders,
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.files.url(path))
            .drop("period")
        )

    def merge_folders(self, table: Table, folders: Sequence[DataFolder]) -> None:
        """Compact ``folders`` into one per partition, reusing their highest write number so no job treats the rows as new."""
        df = self.read_folders(table, folders)
        max_write_no = max(folder.write_no for folder in folders)
        compacted = self._write(table, df, write_no=max_write_no)
        self.release(
            table,
            folders,
            [dataclasses.replace(folder, merged=True) for folder in compacted],
        )

    def release(
        self,
        table: Table,
        folders: Sequence[DataFolder],
        replacements: Sequence[DataFolder] = (),
    ) -> None:
        """Remove folders from the table's manifest without counting a write. Their files are not deleted."""
        removed = set(folders)
        retained = [folder for folder in self.folders(table) if folder not in removed]
        table_manifest = dataclasses.replace(
            self._contents[table.name], folders=(*retained, *replacements)
        )
        self._contents[table.name] = self.written[table.name] = table_manifest

    def _take_unseen(self, table: Table, cursor_column: str) -> DataFrame | None:
        new_df = self.unseen(table)
        if new_df is None:
            return (
                self.read(table, days=()) if self.run == 1 and self.has(table) else None
            )
        min_position, max_position = new_df.agg(
            F.min(cursor_column), F.max(cursor_column)
        ).first()
        if (
            min_position is not None
            and self.cursor is not None
            and min_position <= self.cursor
        ):
            self.oldest_late = min_position
        self.advance(max_position)
        return new_df

    def _new_path(self, table: Table) -> str:
        return f"{table.layer}/{table.name}/{self.writes(table) + 1:08d}-{uuid4().hex[:12]}"

    def _write(
        self,
        table: Table,
        df: DataFrame,
        columns: Sequence[str] = ("*",),
        path: str | None = None,
        accepted: Column | None = None,
        write_no: int | None = None,
    ) -> list[DataFolder]:
        """Write one folder per non-empty partition. Undated tables use a single partition, so empty input yields no folder."""
        path, write_no = (
            path or self._new_path(table),
            write_no or self.writes(table) + 1,
        )
        period = self.period_column(table) if table.dated_by else F.lit(_ANY_PARTITION)
        metadata_cols = (
            [F.lit(write_no).alias(_WRITE_NO_FIELD.name)] if table.key else []
        )
        df = df.select(
            *columns,
            *metadata_cols,
            (period if accepted is None else F.when(accepted, period)).alias("period"),
        )
        if table.dated_by:
            df = repartition_for_write(df, "period", self.grain == "day")
        df.write.partitionBy("period").options(**_WRITE_OPTIONS).parquet(
            self.files.url(path)
        )
        partition_paths = {
            folder.rpartition("=")[2]: folder
            for folder in self.files.paths(f"{path}/period=*")
        }
        if partition_paths.pop(_NULL_PARTITION, None) and accepted is None:
            raise ValueError(f"rows of {table.name} have no {table.dated_by}")
        return [
            DataFolder(
                partition_paths[name],
                write_no,
                table.dated_by and date.fromisoformat(name),
            )
            for name in partition_paths
        ]

    def _extend(
        self, table: Table, schema: StructType, new_folders: Sequence[DataFolder]
    ) -> None:
        existing_schema = self._schema(table) if self.has(table) else []
        fields = {field.name: field for field in (*existing_schema, *schema)}
        self._record(
            table, StructType(list(fields.values())), self.folders(table), new_folders
        )

    def _record(
        self,
        table: Table,
        schema: StructType,
        retained: Sequence[DataFolder],
        new_folders: Sequence[DataFolder],
    ) -> None:
        table_manifest = TableManifest(
            schema.toNullable().jsonValue(),
            (*retained, *new_folders),
            self.writes(table) + 1,
            table,
        )
        self._contents[table.name] = self.written[table.name] = table_manifest


class Warehouse(TableReader):
    """The published tables under ``root``. Only one process may write to a warehouse at a time.

    ``grain`` is the partition granularity of date-partitioned tables and is fixed when the warehouse is created.
    ``before_publish`` is a pre-commit hook that receives the job name and its transaction, and can raise to abort.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = "month",
        before_publish: Callable[[str, LoadTransaction], None] | None = None,
    ):
        if grain not in PARTITION_GRAINS:
            raise ValueError(f"grain must be one of {PARTITION_GRAINS}, not {grain!r}")
        files = FileStore(spark, root)
        self.manifest = Manifest.latest(files) or Manifest(0, grain, {}, {})
        super().__init__(
            configure_session(spark), files, self.manifest.grain, self.manifest.tables
        )
        self._before_publish = before_publish
        self._publishing = Lock()

    def exists(self) -> bool:
        """Return whether any job has published to this warehouse."""
        return self.manifest.number > 0

    def progress(self, job_name: str) -> JobProgress:
        """Return a job's published progress, including its cursor and run count."""
        return self.manifest.jobs.get(job_name, JobProgress())

    def as_of(self, manifest_no: int) -> TableReader:
        """Return a time-travel snapshot at an earlier manifest, readable as long as its folders are retained."""
        return TableReader(
            self.spark,
            self.files,
            self.grain,
            Manifest.numbered(self.files, manifest_no).tables,
        )

    @contextmanager
    def load(self, job_name: str) -> Iterator[LoadTransaction]:
        """Open a transaction for a job. Its tables and cursor are published atomically if the block succeeds.

        A no-op run publishes nothing and does not increment the run count.
        """
        start_time = time.monotonic()
        configure_session(self.spark, SIZE_ESTIMATE_DEFAULTS)
        with Scratch(self.spark) as scratch:
            with self._publishing:
                base_snapshot = self._contents
                txn = LoadTransaction(self, self.progress(job_name), scratch)
            yield txn
        if self._before_publish:
            self._before_publish(job_name, txn)
        self._publish(job_name, txn, base_snapshot)
        elapsed = time.monotonic() - start_time
        written_tables = ", ".join(sorted(txn.written)) or "nothing"
        logger.info(
            "%s: run %d took %.1f s, wrote %s and stands at %s",
            job_name,
            txn.run,
            elapsed,
            written_tables,
            txn.cursor,
        )

    def load_increment(
        self,
        job_name: str,
        source: DataFrame | Table,
        cursor_column: str,
        apply_batch: Callable[[LoadTransaction, DataFrame], None],
        start: Position | None = None,
    ) -> None:
        """Incrementally load the rows of ``source`` whose ``cursor_column`` is after the job's cursor, if any."""
        with self.load(job_name) as txn:
            batch_df = txn.take(source, cursor_column, start)
            if batch_df is not None:
                apply_batch(txn, batch_df)

    def load_once(
        self,
        job_name: str,
        batch_no: int,
        apply_batch: Callable[[LoadTransaction], None],
    ) -> None:
        """Apply a numbered batch idempotently, skipping it if the job has already published it or a later one."""
        if batch_no > self.progress(job_name).batch_no:
            with self.load(job_name) as txn:
                txn.batch_no = batch_no
                apply_batch(txn)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema in a standalone job, and return the written rows."""
        with self.load(table.name) as txn:
            txn.replace(table, df)
        return self.read(table)

    def _publish(
        self,
        job_name: str,
        txn: LoadTransaction,
        base_snapshot: dict[str, TableManifest],
    ) -> None:
        progress = JobProgress(txn.run, txn.cursor, txn.batch_no, txn.seen)
        if not txn.written and dataclasses.replace(
            progress, runs=txn.run - 1
        ) == self.progress(job_name):
            return
        with self._publishing:
            conflicts = [
                name
                for name in txn.written
                if self._contents.get(name) is not base_snapshot.get(name)
            ]
            if conflicts:
                raise RuntimeError(
                    f"another job wrote {', '.join(conflicts)} while {job_name} was running"
                )
            tables = {**self.manifest.tables, **txn.written}
            manifest = Manifest(
                self.manifest.number + 1,
                self.grain,
                tables,
                {**self.manifest.jobs, job_name: progress},
            )
            manifest.publish(self.files)
            self.manifest, self._contents = manifest, tables
