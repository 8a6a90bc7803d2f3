"""From raw documents to a training order: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from which it may read
the labelled documents or the benchmark. Every stage except the last preserves its input columns, regardless of
their names. Texts are processed in full without truncation, and empty input produces empty output. This module is
part of ``tiffin.llm``; see its operators for the full edge-case behaviour.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontamination import find_leaks
from tiffin.llm.mixing import order_for_training
from tiffin.llm.queries import quality_model, read_table
from tiffin.llm.rows import releasing_shuffles
from tiffin.llm.secret_scan import redact_secrets
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.session import build_session, materialize, configure_session
from tiffin.storage.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no training labels, keep all documents.

    Only the text is scored: null is treated as an empty string, and duplicate rows get the same result.
    """
    model = quality_model(spark, sf_dir)
    return (
        _filter_documents(docs, model.score, F.col("predicted") == 1)
        if model.examples
        else docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Identical rows are also deduplicated."""
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_documents(
        docs, lambda texts_df: find_leaks(texts_df, benchmark), ~F.col("contaminated")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text remains null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in training order, defined by each document's starting ``slot`` and ``position``.

    Sources are weighted by the square root of their size. Large sources are downsampled, small ones are upsampled by
    repeating documents in a later ``epoch``, and null or empty texts are dropped. Null is treated as a separate source,
    duplicate rows are scheduled independently, and the four added columns overwrite input columns of the same name.
    """
    configure_session(spark)
    return order_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_deduplication", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so losing an executor
    only recomputes tasks within one stage. The final result is written to the new directory ``output`` if given,
    and otherwise stays in the scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), output)


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the documents in training order")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` after applying ``annotate``.

    Input columns are nested in a struct so that columns added by ``annotate`` cannot overwrite them.
    """
    filtered_df = annotate(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("given"))
    ).filter(condition)
    return filtered_df.select(
        *(
            "text" if name == "text" else F.col("given")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
