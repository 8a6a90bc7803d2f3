"""Session configuration, shared scratch space and concurrent submission of Spark jobs."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Split skewed join keys across tasks, even if that adds a shuffle downstream. Spark detects skew by
# compressed size, and rows with the same key compress well, so its default thresholds are too high.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Spark decides by file size whether to broadcast a scan, but a few megabytes of Parquet can hold millions of keys.
_COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"
SIZE_ESTIMATE_DEFAULTS = {_COMPRESSION_FACTOR_KEY: "4"}

# IDs and hashes are hex strings, which Snappy cannot compress but Zstandard reduces by half.
PARQUET_CODEC = "zstd"

MAX_CONCURRENT_JOBS = 16


def configure_session(
    spark: SparkSession, defaults: Mapping[str, str] = SKEW_DEFAULTS
) -> SparkSession:
    """Apply the required runtime settings to an existing session. ``defaults`` apply only to unset keys."""
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in {**REQUIRED_SETTINGS, **missing_defaults}.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "tiffin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and parallelism through ``spark-submit`` or ``settings``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_bytes_per_core(df: DataFrame) -> float:
    """Estimate the bytes scanned per core from file sizes. A source of unknown size is treated as very large."""
    spark = df.sparkSession
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes))
        / float(spark.conf.get(_COMPRESSION_FACTOR_KEY))
        / spark.sparkContext.defaultParallelism
    )


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or make_scratch_path(spark, "rows")
    rows.write.parquet(folder, compression=codec)
    return spark.read.schema(rows.schema).parquet(folder)


def in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, wait for all of them, then return their results or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
