"""Exact substring deduplication with a sharded suffix array.

The suffixes of a whole corpus are too many to sort on one machine, and most contain no repeat. Spark therefore
partitions the texts into blocks and the hash space into shards, both of bounded size, and shuffles between the two
(``repeat_tasks``):

1. Blocks split their texts into overlapping fragments, each with an anchor that equal windows share (``minimizers``),
   and emit only the anchors. Shards return the duplicate anchors; the other fragments contain no repeat.
2. Blocks send the fragments with duplicate anchors to their shards. Fragments are deduplicated first, so even a
   passage shared by a third of all documents is shuffled only once per block.
3. Shards build enhanced suffix arrays, whose interval trees yield the maximal repeats with all their occurrences
   (``suffix_array``). Blocks map these back to positions in their documents.

Hashes are used only for partitioning. Passages are always compared by their bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.buffers import find_run_starts
from tiffin.llm.parcels import MESSAGE_SCHEMA
from tiffin.llm.repeat_tasks import (
    Block,
    Occurrences,
    SharedPieces,
    find_shard_repeats,
    find_duplicate_anchors,
)
from tiffin.llm.rows import releasing_shuffles, row_key, with_struct_fields, join_lookup
from tiffin.operators.lookups import lookup
from tiffin.session import materialize

MAX_MIN_LENGTH = 2_000

_KEY_FIELD_DDL = "key struct<doc_id: long, version: long>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. They do not affect which bytes are removed.

    A block needs up to about 40 times ``block_bytes`` of memory. A passage present in every block sends its shard a
    hundred bytes per block, so beyond a few terabytes scale ``block_bytes`` with the square root of the corpus size.
    """

    block_bytes: int = 6 << 20
    crowded_above: int = 10_000


def find_repeats(
    documents: DataFrame,
    min_length: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return one row per occurrence of each repeated passage of at least ``min_length`` UTF-8 bytes.

    Rows with the same ``repeat_id`` are all the ``occurrences`` of a group. Each has its document's ``key`` (see
    ``rows.row_key``), the ``start`` and ``length`` in bytes, and the group's smallest id, ``first_doc_id``. The groups
    cover exactly the windows of ``min_length`` bytes that occur more than once, within or across documents.

    A passage is reported as one maximal repeat regardless of its length. It is split only where a long substring of
    it is more frequent, and so forms its own group, or where the text is periodic.

    Repeats never cross document boundaries. Rows with a null text or id are ignored.
    """

    def to_occurrence_table(rows: pa.Table, found: Occurrences) -> pa.Table:
        return pa.table(
            {"key": _keys(rows).take(found.row), **found._asdict()}
        ).drop_columns("row")

    schema = f"{_KEY_FIELD_DDL}, start long, length long, repeat_id long, occurrences long, first_doc_id long"
    return _merge_split_repeats(
        _summarise_blocks(
            documents,
            min_length,
            sharding,
            to_occurrence_table,
            schema,
            only_earliest=False,
        )
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every window of ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed byte ranges, and ``kept_bytes``, the remaining bytes concatenated.
    Matches are computed on the original input, so removals create no new ones. A span boundary may fall inside a
    multi-byte character; ``kept_text`` is the remaining text with such partial characters dropped.

    A null text is treated as empty. Repeats within one document, or between rows with the same id, are kept. A row
    with a null id has nothing removed and causes no removals in other rows.
    """
    schema = f"{_KEY_FIELD_DDL}, removed_spans {_SPANS_TYPE}"
    spans = _summarise_blocks(
        documents,
        min_length,
        sharding,
        _merge_duplicate_spans,
        schema,
        only_earliest=True,
    )
    with_spans = join_lookup(documents, row_key(), spans)
    with_spans = with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "struct<kept_bytes: binary, kept_text: string>"
    )
    return with_struct_fields(
        with_spans, remove_spans_udf(F.col("text").cast("binary"), "removed_spans")
    )


def _summarise_blocks(
    documents: DataFrame,
    window_size: int,
    sharding: ShardingConfig,
    summarise_fn: Callable[[pa.Table, Occurrences], pa.Table],
    schema: str,
    only_earliest: bool,
) -> DataFrame:
    """Apply ``summarise_fn`` to each block's rows and repeats, and materialize the result.

    All passes over the blocks reuse one shuffle.
    """
    if not 1 <= window_size <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_MIN_LENGTH}")
    texts = documents.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window_size)
    )
    num_blocks = (
        1
        + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // sharding.block_bytes
    )
    texts = texts.select(row_key().alias("key"), F.col("text").cast("binary"))
    blocks = texts.select(
        "key.*", "text", F.pmod(F.xxhash64("key"), F.lit(num_blocks)).alias("block")
    ).groupBy("block")

    def emit_anchors(rows: pa.Table) -> pa.Table:
        return Block(rows, window_size, num_blocks).announce_anchors()

    def filter_anchors(anchors: pa.Table) -> pa.Table:
        return find_duplicate_anchors(anchors, sharding.crowded_above)

    def emit_fragments(rows: pa.Table, duplicate_anchors: pa.Table) -> pa.Table:
        return SharedPieces(
            Block(rows, window_size, num_blocks), duplicate_anchors
        ).send()

    def analyse_shard(fragments: pa.Table) -> pa.Table:
        return find_shard_repeats(fragments, window_size, only_earliest)

    def locate_repeats(rows: pa.Table, responses: pa.Table) -> pa.Table:
        is_repeats = responses["is_repeats"].to_numpy()
        shared_fragments = SharedPieces(
            Block(rows, window_size, num_blocks), responses.filter(~is_repeats)
        )
        return summarise_fn(rows, shared_fragments.locate(responses.filter(is_repeats)))

    duplicate_anchors = (
        blocks.applyInArrow(emit_anchors, MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(filter_anchors, MESSAGE_SCHEMA)
    )
    fragments = blocks.cogroup(duplicate_anchors.groupBy("receiver")).applyInArrow(
        emit_fragments, MESSAGE_SCHEMA
    )
    shard_repeats = fragments.groupBy("receiver").applyInArrow(
        analyse_shard, MESSAGE_SCHEMA
    )
    responses = duplicate_anchors.selectExpr("*", "false AS is_repeats").union(
        shard_repeats.selectExpr("*", "true")
    )
    with releasing_shuffles(documents.sparkSession):
        return materialize(
            blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
                locate_repeats, schema
            )
        )


def _merge_split_repeats(partial_repeats: DataFrame) -> DataFrame:
    """Merge the groups of a long repeat that was split at fragment boundaries.

    Groups belong to one repeat if their occurrences have the same ``pattern`` of offsets relative to the first, and
    their first occurrences overlap. The window functions see only those first occurrences, partitioned by document.
    """
    first_occurrences = partial_repeats.groupBy("repeat_id").agg(
        F.expr("min((key, start, length)) AS first")
    )
    patterns = (
        lookup(partial_repeats, first_occurrences, ["repeat_id"], "inner")
        .groupBy("repeat_id", "first")
        .agg(
            F.expr(
                "sum(cast(xxhash64(key, start - first.start) AS decimal(20))) AS pattern"
            )
        )
        .selectExpr(
            "repeat_id",
            "pattern",
            "first.key",
            "first.start",
            "first.start + first.length AS end",
        )
    )
    window_spec = "PARTITION BY key, pattern ORDER BY start, repeat_id"
    is_passage_start = f"(start <= max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE"
    merged_repeats = (
        patterns.selectExpr("*", f"{is_passage_start} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS passage")
        .groupBy("key", "pattern", "passage")
        .agg(
            F.expr("min(repeat_id) FILTER (WHERE opens) AS repeat_id"),
            F.expr("max(end) - min(start) AS length"),
        )
        .select("repeat_id", "length")
    )
    return lookup(
        partial_repeats.drop("length"), merged_repeats, ["repeat_id"], "inner"
    ).select(*partial_repeats.columns)


def _merge_duplicate_spans(rows: pa.Table, found: Occurrences) -> pa.Table:
    """Return each document's spans that also occur in an earlier document, merging overlapping or adjacent ones."""
    keys = _keys(rows)
    key_values = np.column_stack(
        [keys.field(name).to_numpy() for name in ("doc_id", "version")]
    )
    is_first_of_key = np.isin(
        np.arange(len(keys)), np.unique(key_values, axis=0, return_index=True)[1]
    )
    is_duplicate = (key_values[found.row, 0] > found.first_doc_id) & is_first_of_key[
        found.row
    ]

    starts = (found.row << 32 | found.start)[is_duplicate]
    starts, ends = np.sort(starts), np.sort(starts + found.length[is_duplicate])
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_offsets = find_run_starts(starts >> 32)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    spans_per_row = pa.ListArray.from_arrays(
        np.append(row_offsets, len(starts)).astype(np.int32), spans
    )
    return pa.table(
        {"key": keys.take(starts[row_offsets] >> 32), "removed_spans": spans_per_row}
    )


def _keys(rows: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [rows["doc_id"].to_numpy(), rows["version"].to_numpy()], ["doc_id", "version"]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    remaining = (
        remove_from_text(text.as_py() or b"", removed.as_py())
        for text, removed in zip(texts, spans, strict=True)
    )
    kept_bytes = pa.array(remaining, pa.binary(), size=len(texts))
    kept_text = pa.array(
        (text.as_py().decode(errors="ignore") for text in kept_bytes),
        pa.string(),
        size=len(texts),
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, kept_text], ["kept_bytes", "kept_text"]
    )
