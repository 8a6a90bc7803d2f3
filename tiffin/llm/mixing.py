"""Mix sources to target weights, evenly across an entire training run.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The blocks are interleaved by
``pfair``, and each document is joined to the slots of the blocks it spans. Offsets within a source are computed with
a range-bucketed prefix sum, so a large source does not become a hot key.
"""

from collections.abc import Callable, Mapping
from math import isfinite

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.pfair import PfairScheduler, assign_slots
from tiffin.llm.rows import row_key, temp_column_name, with_struct_fields
from tiffin.operators.lookups import lookup
from tiffin.operators.ordered import RANGE_BUCKET_COL, with_preceding_sum
from tiffin.session import materialize

# Limits the size of the sources table, which is collected to the driver and broadcast.
MAX_SOURCES = 1 << 16

# Slots are joined in pages of this many blocks, so that a long document is not shuffled once per piece.
PAGE_BLOCKS = 256

Weights = Mapping[str | None, float]

_OUTPUT_COLUMNS = (
    "slot",
    "position",
    "block",
    "release",
    "deadline",
    "epoch",
    "piece_start",
    "piece_end",
    "target_weight",
)
_PLACEMENT_COLUMNS = ("slot", "position", "epoch", "target_weight")


def temperature_weights(
    sizes: Mapping[str | None, int], exponent: float = 0.5, max_boost: float = 4
) -> Weights:
    """Return weights proportional to ``size ** exponent``, capped at about ``max_boost`` times the natural share."""
    total_size = sum(sizes.values())
    normalizer = sum(size**exponent for size in sizes.values())
    return {
        source: min(size**exponent / normalizer, max_boost * size / total_size)
        for source, size in sizes.items()
    }


def mix_sources(
    documents: DataFrame,
    weights: (
        Weights | Callable[[Mapping[str | None, int]], Weights]
    ) = temperature_weights,
    size: Column | None = None,
    block_size: int = 4096,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan a training run of ``total_blocks`` blocks, which defaults to the combined size of the weighted sources.

    ``weights`` maps each ``source`` to its weight, or is a function that builds this mapping from the source sizes.
    ``size`` is the document size and defaults to the character count. Weights are normalized to sum to 1 and returned
    as ``target_weight``. In every prefix of the run, each source deviates from its target share by less than one
    block, regardless of run length or weight. An exhausted source restarts in a new ``epoch``.

    The result has one row per piece of a document within a block, spanning ``piece_start`` to ``piece_end``. Sort by
    ``slot`` and ``position`` to get the training order. ``block`` is the block index within the source, and
    ``release`` <= ``slot`` < ``deadline``. An unscheduled document keeps one row, with a null slot.

    A null source is treated as a regular source with the key ``None``. Documents with null or zero size and sources
    without a weight are not scheduled, and weights for missing sources are ignored. Duplicate rows are placed
    consecutively. Empty input returns an empty result, and output columns overwrite input columns of the same name.
    """
    if block_size < 1 or (total_blocks or 0) < 0:
        raise ValueError("block_size must be positive and total_blocks not negative")
    size = F.greatest(
        (F.length("text") if size is None else size).cast("long"), F.lit(0)
    )
    rows = documents.select(
        F.struct("*").alias("row"), F.col("source").cast("string"), size.alias("size")
    )
    sizes = _collect_source_sizes(rows)
    source_weights = weights(sizes) if callable(weights) else weights
    if not all(isfinite(weight) and weight >= 0 for weight in source_weights.values()):
        raise ValueError("weights must be finite and not negative")
    sizes = {
        source: total for source, total in sizes.items() if source_weights.get(source)
    }
    scheduler = PfairScheduler([source_weights[source] for source in sizes])
    spark = documents.sparkSession
    num_slots = (
        -(-sum(sizes.values()) // block_size) if total_blocks is None else total_blocks
    )
    slots_df, block_counts = assign_slots(spark, scheduler, num_slots)

    sources_df = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(list(sizes), pa.string()),
                "number": pa.array(range(len(sizes)), pa.int64()),
                "total": pa.array(list(sizes.values()), pa.int64()),
                "quota": pa.array(
                    [count * block_size for count in block_counts], pa.int64()
                ),
                "weight": pa.array(
                    [share / scheduler.total for share in scheduler.shares],
                    pa.float64(),
                ),
            }
        )
    )
    weighted_df = rows.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    pieces_df = _split_into_pieces(
        _with_offsets(weighted_df, seed), slots_df, block_size
    )
    pieces_df = pieces_df.withColumn("target_weight", F.zeroifnull("weight"))
    temp_col = temp_column_name()
    return with_struct_fields(
        pieces_df.select("row.*", F.struct(*_OUTPUT_COLUMNS).alias(temp_col)),
        F.col(temp_col),
    ).drop(temp_col)


def order_for_training(documents: DataFrame, **mix_options) -> DataFrame:
    """Return whole documents, sorted by their starting ``slot`` and ``position`` in the ``mix_sources`` plan.

    ``mix_options`` accepts any ``mix_sources`` option except ``size``. ``epoch`` and ``target_weight`` are also added,
    and these four columns overwrite input columns of the same name. A document gets one row per epoch in which it is
    scheduled, so null or empty documents are dropped. Each duplicate row gets its own placements. Empty input returns
    an empty result.

    Planning uses only hashes and lengths. Texts are shuffled only for the join to their placements and the final sort.
    """
    key = _whole_row_key().alias("key")
    text_summary_cols = F.xxhash64("text").alias("text"), F.length("text").alias(
        "characters"
    )
    metadata_df = materialize(
        documents.select(key, "doc_id", "source", *text_summary_cols)
    )
    plan_df = mix_sources(metadata_df, size=F.col("characters"), **mix_options)
    duplicate_keys_df = materialize(
        metadata_df.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    placements_df = materialize(
        lookup(
            plan_df.filter("piece_start = 0").select("key", *_PLACEMENT_COLUMNS),
            duplicate_keys_df,
            ["key"],
        )
    )

    # Duplicate rows share a join key, so deduplicate them before joining to their placements.
    keyed_df = documents.select(key, F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        duplicate_keys_df, "key", "left_semi"
    ).dropDuplicates(["key"])
    unique_df = (
        placements_df.filter("copies IS NULL")
        .hint("shuffle_hash")
        .join(keyed_df, "key")
    )
    scheduled_df = unique_df.unionByName(
        lookup(placements_df.filter("copies > 1"), deduplicated_df, ["key"], "inner")
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return scheduled_df.select(*input_cols, *_PLACEMENT_COLUMNS).orderBy(
        "slot", "position"
    )


def _whole_row_key() -> Column:
    """Build a key over all columns. Non-text columns are hashed as JSON because Spark cannot hash maps."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    non_text_json = F.to_json(
        F.struct("*").dropFields("text"),
        {
            "timestampFormat": f"{timestamp_format}Z",
            "timestampNTZFormat": timestamp_format,
        },
    )
    return row_key().withField("others", F.xxhash64(non_text_json))


def _collect_source_sizes(rows: DataFrame) -> dict[str | None, int]:
    totals = (
        rows.filter("size > 0")
        .groupBy("source")
        .sum("size")
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"at most {MAX_SOURCES} sources can be mixed; group the small ones first"
        )
    return dict(totals)


def _with_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset`` in its source's shuffled order. The result is independent of the bucket count."""
    bucket_bits = (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    identity_cols = [
        F.col("row")[name]
        for name in ("doc_id", "text")
        if name in rows.schema["row"].dataType.names
    ]
    hashed_df = rows.withColumn("draw", F.xxhash64(F.lit(seed), "size", *identity_cols))
    bucketed_df = hashed_df.withColumn(
        RANGE_BUCKET_COL, F.shiftright("draw", 64 - bucket_bits)
    )
    return with_preceding_sum(
        bucketed_df, ["number"], ["draw"], F.col("size"), "offset"
    )


def _split_into_pieces(
    rows: DataFrame, slots_df: DataFrame, block_size: int
) -> DataFrame:
    """Repeat each document once per epoch within its source's quota, and split it at block boundaries."""
    epochs_expr = "CASE WHEN size > 0 AND offset < quota THEN sequence(0L, (quota - offset - 1) div total) END"
    paged_df = (
        rows.selectExpr("*", f"explode_outer({epochs_expr}) AS epoch")
        .selectExpr("*", "offset + epoch * total AS low")
        .selectExpr("*", "least(low + size, quota) AS high")
        .selectExpr(
            "*",
            f"low div {block_size} AS first",
            f"(high - 1) div {block_size} AS last",
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(first div {PAGE_BLOCKS}, last div {PAGE_BLOCKS})) AS page",
        )
        # Salt unscheduled documents with negative page numbers, which never match, to avoid a hot join key.
        .withColumn("page", F.expr("coalesce(page, ~shiftrightunsigned(draw, 1))"))
    )
    blocks_expr = f"sequence(greatest(first, page * {PAGE_BLOCKS}), least(last, (page + 1) * {PAGE_BLOCKS} - 1))"
    return (
        lookup(
            paged_df, materialize(_group_slots_by_page(slots_df)), ["number", "page"]
        )
        .selectExpr(
            "*", f"explode_outer(CASE WHEN page >= 0 THEN {blocks_expr} END) AS block"
        )
        .selectExpr(
            "*",
            f"turns[int(block % {PAGE_BLOCKS})] AS turn",
            f"greatest(low, block * {block_size}) AS begin",
        )
        .selectExpr(
            "*",
            "turn.*",
            "begin - low AS piece_start",
            f"least(high, (block + 1) * {block_size}) - low AS piece_end",
            f"begin % {block_size} AS position",
        )
    )


def _group_slots_by_page(slots_df: DataFrame) -> DataFrame:
    """Collect slot assignments into a ``turns`` array per source and page. Sorting by slot also sorts by block."""
    assignments = F.sort_array(F.collect_list(F.struct("slot", "release", "deadline")))
    return slots_df.groupBy("number", F.expr(f"block div {PAGE_BLOCKS} AS page")).agg(
        assignments.alias("turns")
    )
