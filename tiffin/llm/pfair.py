"""Proportionate-fair (Pfair) scheduling (Baruah et al., Algorithmica 1996) of sources with fixed weights.

For a source of weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and must be scheduled
before slot ``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest deadline meets every
deadline. After any number of slots, each source then deviates from its exact share by less than one block.

Although each decision depends on all earlier ones, the run can be split into segments (stretches of consecutive
slots) that are scheduled in parallel. Nearly all blocks of a segment are both released and due within it, and the
slots they leave free do not depend on earlier segments. At most two blocks per source cross the segment's boundaries,
and they compete only for those gaps. A short sequential pass over the gaps therefore gives each source's block count
at every boundary, and the resulting schedule is identical to the unsplit one.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush, merge
from itertools import batched, pairwise
from math import lcm
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MIN_STRETCH_SLOTS = 1 << 15

# Limits segments times sources, and thus the gaps collected to the driver: fewer than two per source and segment.
MAX_SPLIT_CELLS = 1 << 21

_SLOTS_PER_BATCH = 1 << 14
_MAX_DEADLINE = (1 << 63) - 1
_SLOT_COLUMNS = ("slot", "deadline", "number", "block", "release")


class Subtask(NamedTuple):
    """One ``block`` of the source with index ``number``. Subtasks sort by deadline, with ties broken by source index."""

    deadline: int
    number: int
    block: int
    release: int


class PfairScheduler:
    """Computes the schedule for a set of weights, which are normalized to sum to 1 without rounding."""

    def __init__(self, weights: Sequence[float]):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        scale = lcm(*(weight.denominator for weight in exact_weights))
        self.shares = [int(weight * scale) for weight in exact_weights]
        self.total = sum(self.shares)

    def fill(
        self, segment: range, placed: Sequence[int]
    ) -> Iterator[tuple[int, Subtask]]:
        """Yield each slot of a segment with its subtask, given the number of blocks already ``placed`` per source."""
        return self._earliest_deadline_first(
            segment, map(range, placed, self._released_before(segment.stop))
        )

    def gaps(self, segment: range) -> list[int]:
        """Return the slots left free by the blocks that are both released and due within the segment."""
        interior_blocks = map(
            range, self._released_before(segment.start), self._due_by(segment.stop)
        )
        return [
            slot
            for slot, subtask in self._earliest_deadline_first(segment, interior_blocks)
            if subtask is None
        ]

    def placed_after(
        self, segment: range, placed: Sequence[int], gaps: Sequence[int]
    ) -> list[int]:
        """Return each source's block count after ``fill``, computed by scheduling only the segment's ``gaps``."""
        block_counts = list(map(max, placed, self._due_by(segment.stop)))
        carried_over = map(range, placed, self._released_before(segment.start))
        due_later = map(range, block_counts, self._released_before(segment.stop))
        boundary_blocks = [
            sorted({*at_start, *at_end})
            for at_start, at_end in zip(carried_over, due_later, strict=True)
        ]
        for _, subtask in self._earliest_deadline_first(gaps, boundary_blocks):
            block_counts[subtask.number] = max(
                block_counts[subtask.number], subtask.block + 1
            )
        return block_counts

    def _due_by(self, slot: int) -> list[int]:
        return [slot * share // self.total for share in self.shares]

    def _released_before(self, slot: int) -> list[int]:
        return [-(-slot * share // self.total) for share in self.shares]

    def _releases(
        self, number: int, blocks: Iterable[int]
    ) -> Iterator[tuple[int, Subtask]]:
        share = self.shares[number]
        for block in blocks:
            release = block * self.total // share
            deadline = -(-(block + 1) * self.total // share)
            yield release, Subtask(min(deadline, _MAX_DEADLINE), number, block, release)

    def _earliest_deadline_first(
        self, slots: Iterable[int], blocks_by_source: Iterable[Iterable[int]]
    ) -> Iterator[tuple[int, Subtask | None]]:
        releases = merge(
            *(
                self._releases(number, blocks)
                for number, blocks in enumerate(blocks_by_source)
            )
        )
        next_release = next(releases, None)
        ready_queue = []
        for slot in slots:
            while next_release and next_release[0] <= slot:
                heappush(ready_queue, next_release[1])
                next_release = next(releases, None)
            yield slot, heappop(ready_queue) if ready_queue else None


def assign_slots(
    spark: SparkSession, order: PfairScheduler, slots: int
) -> tuple[DataFrame, list[int]]:
    """Return one row per ``slot`` with the fields of its ``Subtask``, and the total block count per source."""
    slots = slots if order.total else 0
    num_segments = max(
        1, min(slots // MIN_STRETCH_SLOTS, MAX_SPLIT_CELLS // max(1, len(order.shares)))
    )

    def segment_start(index: int) -> int:
        return slots * index // num_segments

    def find_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = [
                order.gaps(range(segment_start(i), segment_start(i + 1)))
                for i in batch["id"].to_pylist()
            ]
            yield batch.append_column("gaps", pa.array(gaps, pa.list_(pa.int64())))

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            assignments = order.fill(
                range(segment["start"], segment["stop"]), segment["placed"]
            )
            for rows in batched(
                ((slot, *subtask) for slot, subtask in assignments), _SLOTS_PER_BATCH
            ):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    _SLOT_COLUMNS,
                )

    num_partitions = min(
        num_segments, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    gaps_table = (
        spark.range(num_segments, numPartitions=num_partitions)
        .mapInArrow(find_gaps, "id long, gaps array<long>")
        .toArrow()
    )
    boundaries = [segment_start(i) for i in range(num_segments + 1)]
    placed = [[0] * len(order.shares)]
    for bounds, gaps in zip(
        pairwise(boundaries), gaps_table.sort_by("id")["gaps"], strict=True
    ):
        placed.append(order.placed_after(range(*bounds), placed[-1], gaps.as_py()))
    segments = pa.table(
        {
            "start": boundaries[:-1],
            "stop": boundaries[1:],
            "placed": pa.array(placed[:-1], pa.list_(pa.int64())),
        }
    )
    schema = ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    return (
        spark.createDataFrame(segments)
        .repartition(num_partitions, "start")
        .mapInArrow(schedule_segments, schema),
        placed[-1],
    )
