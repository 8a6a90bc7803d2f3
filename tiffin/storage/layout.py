"""Limit the number of output files in date-partitioned writes."""

from pyspark.sql import DataFrame

MAX_WRITERS_WITHOUT_SHUFFLE = 64


def repartition_for_write(
    df: DataFrame, partition_col: str, many_partitions: bool = False
) -> DataFrame:
    """Rebalance ``df``, if needed, for a write partitioned by ``partition_col``.

    Each task writes one file per partition. With many tasks or partitions, a shuffle first merges each small partition
    into one file and splits each large one evenly. With few, the shuffle would cost more than it saves.
    """
    many_writers = (
        df.sparkSession.sparkContext.defaultParallelism > MAX_WRITERS_WITHOUT_SHUFFLE
    )
    return (
        df.hint("rebalance", partition_col) if many_partitions or many_writers else df
    )
