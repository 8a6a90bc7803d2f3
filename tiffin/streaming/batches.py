"""Helpers for starting streaming queries that load micro-batches into a warehouse."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.storage.warehouse import LoadTransaction, Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "15 minutes"}``.
Trigger = Mapping[str, str | bool]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start_foreach_batch(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its number, checkpointing under the warehouse root."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.files.url(f"_streams/{job_name}")
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_exactly_once_load(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[LoadTransaction, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Apply each micro-batch exactly once. The batch number is committed with the data, so replays are skipped."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        warehouse.load_once(job_name, batch_no, lambda txn: apply_batch(txn, batch_df))

    return start_foreach_batch(warehouse, job_name, stream_df, process_batch, trigger)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that they share one checkpoint. Use ``demultiplex_batch`` to split a batch again."""
    tagged_streams = [
        stream_df.select(F.struct("*").alias(name))
        for name, stream_df in streams.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a multiplexed micro-batch."""
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")
