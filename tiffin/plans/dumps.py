"""Stage dumps of document collections with arbitrary schemas, and backfill the warehouse from them."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.documents import normalize_document
from tiffin.operators.merge import latest_per_key, upsert_latest
from tiffin.operators.payloads import repartition_small_scan
from tiffin.plans.tables import (
    DUMP_COLLECTIONS,
    REJECTED_BACKFILL_LINES,
    REJECTED_DUMP_LINES,
    STAGED_SOURCES,
    dump_table,
)
from tiffin.schemas import (
    COLLECTIONS,
    DUMP_SCHEMAS,
    SOURCE_TABLE_SCHEMAS,
    WHOLE_DOCUMENT,
)
from tiffin.session import in_parallel
from tiffin.sources.dumps import parse_and_validate_lines
from tiffin.storage.updates import append_new, upsert
from tiffin.storage.warehouse import LoadTransaction, TableReader, Warehouse

STAGED_DUMP_SCHEMA = "collection STRING, object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ, line_id BIGINT"

# Each collection gets its own table and job. Exceeding this limit suggests the column does not hold collection names.
MAX_COLLECTIONS = 1_000


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a normalized staging document or, if invalid, a reject ``reason`` and the raw ``line``."""
    is_valid = F.col("reason").isNull()
    return parse_and_validate_lines(repartition_small_scan(lines, "line_id")).select(
        "line_id",
        "collection",
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        F.col("document._id").alias("object_id"),
        F.when(is_valid, normalize_document(F.col("value"))).alias("object_value"),
        F.col("document.update_ts").alias("update_ts"),
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return parsed_lines.filter("reason IS NOT NULL").select(
        "line_id", "collection", "reason", "line"
    )


def stage_dumps(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert lines after the stored cursor into one table per collection, and quarantine invalid lines.

    Documents are deduplicated by latest ``update_ts``, with ties broken by highest ``line_id``.
    """

    def stage_batch(load: LoadTransaction, batch: DataFrame) -> None:
        parsed_lines = load.hold(parse_dump_lines(batch))
        valid_lines = parsed_lines.filter("reason IS NULL")

        def stage_collection(name: str) -> None:
            documents = valid_lines.filter(F.col("collection") == name).drop(
                "collection", "reason", "line"
            )
            keep_latest = partial(
                upsert_latest, keys=["object_id"], version=["update_ts", "line_id"]
            )
            upsert(load, dump_table(name), documents, keep_latest)

        in_parallel(
            load.spark,
            partial(load.append, REJECTED_DUMP_LINES, get_rejected_lines(parsed_lines)),
            partial(
                append_new, load, DUMP_COLLECTIONS, valid_lines.select("collection")
            ),
            *[
                partial(stage_collection, name)
                for name in _list_collections(valid_lines)
            ],
        )

    warehouse.load_increment("document_dumps", lines, "line_id", stage_batch)


def union_staged_dumps(reader: TableReader) -> DataFrame:
    """Return the union of the staged documents from all collections."""
    staged = reader.spark.createDataFrame([], STAGED_DUMP_SCHEMA).limit(0)
    for name in _list_collections(reader.read(DUMP_COLLECTIONS)):
        staged = staged.unionByName(
            reader.read(dump_table(name)).withColumn("collection", F.lit(name))
        )
    return staged


def backfill_versions(warehouse: Warehouse, lines: DataFrame) -> None:
    """Backfill an existing warehouse's staged versions with dumped orders, restaurants and customers of any age.

    The next ``transform`` propagates them to histories, orders, sales and marts as late-arriving documents. Versions
    that are already staged are not overwritten, and duplicate versions resolve to the last line. Invalid lines and
    lines from other collections are quarantined. The backfill is idempotent and does not advance any source cursor.
    """
    with warehouse.load("dump_backfill") as load:

        def backfill_source(source: str, collection: str) -> DataFrame:
            collection_lines = repartition_small_scan(
                lines.filter(F.col("collection") == collection), "line_id"
            )
            is_valid = F.col("reason").isNull()
            parsed_lines = load.hold(
                parse_and_validate_lines(collection_lines, DUMP_SCHEMAS[source]).select(
                    "line_id",
                    "collection",
                    "reason",
                    F.when(~is_valid, F.col("line")).alias("line"),
                    "document.*",
                    F.when(is_valid, normalize_document(F.col("value"))).alias(
                        WHOLE_DOCUMENT
                    ),
                )
            )
            versions = latest_per_key(
                parsed_lines.filter(is_valid), STAGED_SOURCES[source].key, ["line_id"]
            )
            target_schema = StructType.fromDDL(SOURCE_TABLE_SCHEMAS[source]).add(
                WHOLE_DOCUMENT, "string"
            )
            append_new(load, STAGED_SOURCES[source], versions.to(target_schema))
            return get_rejected_lines(parsed_lines)

        rejects = in_parallel(
            load.spark,
            *[partial(backfill_source, *pair) for pair in COLLECTIONS.items()],
        )
        unknown_lines = lines.filter(~F.col("collection").isin(*COLLECTIONS.values()))
        rejects.append(
            get_rejected_lines(
                unknown_lines.withColumn("reason", F.lit("unknown_collection"))
            )
        )
        quarantined = reduce(DataFrame.union, rejects).withColumn(
            "line_hash", F.xxhash64("collection", "line")
        )
        append_new(load, REJECTED_BACKFILL_LINES, quarantined)


def _list_collections(df: DataFrame) -> list[str]:
    names = (
        df.select("collection").dropna().distinct().limit(MAX_COLLECTIONS + 1).collect()
    )
    if len(names) > MAX_COLLECTIONS:
        raise ValueError(f"the dumps name more than {MAX_COLLECTIONS} collections")
    return sorted(name for (name,) in names)
