"""Corpus operators exposed as ``query(spark, data_dir)``, run with default settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontamination import find_leaks
from tiffin.llm.html_text import extract_text
from tiffin.llm.language import train_language_model
from tiffin.llm.licenses import find_licenses
from tiffin.llm.line_rules import clean_lines
from tiffin.llm.mixing import mix_sources
from tiffin.llm.quality import QualityModel, train_quality_model
from tiffin.llm.repeats import remove_repeats
from tiffin.llm.secret_scan import BASE_RULES, find_secrets
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.operators.payloads import repartition_small_scan
from tiffin.session import materialize, configure_session
from tiffin.sources.tables import get_table_path

_ID_COLUMN_BY_TABLE = {"documents": "doc_id", "pages": "page_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``. Text tables with few files are repartitioned."""
    df = configure_session(spark).read.parquet(get_table_path(data_dir, name))
    return (
        repartition_small_scan(df, _ID_COLUMN_BY_TABLE[name])
        if name in _ID_COLUMN_BY_TABLE
        else df
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its passages."""
    scored_df = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and summarize the result per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document by kind and position, with counts and a digest for the base rules."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to the slots of a corpus-sized training run, weighted so that no source dominates."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.length("text").alias("characters")
    )
    return mix_sources(materialize(sizes_df), size=F.col("characters"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "key.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = train_language_model(documents.filter(~held_out())).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-prose lines from each document, and flag whether the remaining text should be kept."""
    cleaned_df = clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    summary_cols = {
        "n_failed_lines": F.size("removed_lines"),
        "n_clean_chars": F.length("clean_text"),
    }
    return cleaned_df.withColumns(summary_cols).drop(
        "text", "removed_lines", "clean_text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses whose notices appear in each document."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        F.coalesce(F.array_max("licenses.containment"), F.lit(0.0)).alias(
            "containment"
        ),
        F.array_join("licenses.license", ",").alias("licenses"),
    )
