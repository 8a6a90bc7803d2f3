"""Replay tables through a streaming job in rounds, to backfill it or to test recovery after restarts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.increments import position_literal
from tiffin.session import PARQUET_CODEC, in_parallel
from tiffin.storage.scratch import Scratch

NUM_REPLAY_ROUNDS = 3


def in_order(
    rows: DataFrame, order: str, waves: int = NUM_REPLAY_ROUNDS
) -> list[DataFrame]:
    """Range-partition ``rows`` into ``waves`` batches of roughly equal size by the non-null expression ``order``."""
    sort_key = F.expr(order)
    boundaries = (
        rows.agg(
            F.percentile_approx(sort_key, [i / waves for i in range(1, waves)], 100)
        ).first()[0]
        or []
    )
    round_index = sum(
        (
            (sort_key > position_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    return [rows.filter(round_index == i) for i in range(waves)]


def in_any_order(scan: DataFrame, waves: int = NUM_REPLAY_ROUNDS) -> list[DataFrame]:
    """Split a Parquet scan into pseudo-random batches, so that versions arrive out of order and duplicates far apart.

    Rows are assigned by a hash of file name and row index, which, unlike a random number, is stable across clusters.
    """
    return in_order(scan, "hash(_metadata.file_name, _metadata.row_index)", waves)


def replay(
    start_query: Callable[..., StreamingQuery], *inputs: Sequence[DataFrame]
) -> None:
    """In each round, write the next batch of every input to its landing directory and run the query to completion.

    ``start_query`` receives one stream per input. It is called again for each round, so it resumes from its checkpoint.
    """
    spark = inputs[0][0].sparkSession
    with Scratch(spark) as scratch:
        landing_dirs = [scratch.url(f"inbox-{i}") for i in range(len(inputs))]
        for batches in zip(*inputs):
            batches_by_dir = dict(zip(landing_dirs, batches))
            in_parallel(
                spark,
                *[
                    partial(_write_to_landing_dir, df, path)
                    for path, df in batches_by_dir.items()
                ],
            )
            streams = [
                spark.readStream.schema(df.schema).parquet(path)
                for path, df in batches_by_dir.items()
            ]
            start_query(*streams).awaitTermination()


def _write_to_landing_dir(rows: DataFrame, inbox: str) -> None:
    rows.write.parquet(inbox, "append", compression=PARQUET_CODEC)
