"""Basic file operations on any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCAN_CACHE_SIZE = 64


class FileStore:
    """Provides access to the files under ``root`` by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._spark = spark
        self._remembered_scan = lru_cache(_SCAN_CACHE_SIZE)(self._new_scan)

    def url(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read immutable Parquet folders. Recent scans are cached because listing many folders is slow."""
        return self._remembered_scan(schema.json(), tuple(folders))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_get_relative_path(match, pattern) for match in self._matches(pattern)]

    def last_path(self, pattern: str) -> str | None:
        """Return the last entry of ``paths``, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return _get_relative_path(matches[-1], pattern) if matches else None

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{relative_path}.{uuid4().hex}.draft")
        target_path = self._path(relative_path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.url(relative_path))

    def _new_scan(self, schema_json: str, folders: tuple[str, ...]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*map(self.url, folders))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []

    def _path(self, relative_path: str):
        return self._path_type(self.url(relative_path))


def _get_relative_path(file_status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(file_status.getPath().toString().split("/")[-depth:])
