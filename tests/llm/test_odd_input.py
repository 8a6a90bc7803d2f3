"""Test all operators and stages on nulls, empty and very long texts, duplicates, column conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import generate_prose, create_documents_df
from tests.support import bag, create_df
from tiffin.llm.decontamination import find_leaks
from tiffin.llm.html_text import extract_text
from tiffin.llm.language import train_language_model
from tiffin.llm.licenses import find_licenses
from tiffin.llm.line_rules import clean_lines
from tiffin.llm.mixing import mix_sources
from tiffin.llm.quality import train_quality_model
from tiffin.llm.repeats import remove_repeats
from tiffin.llm.secret_scan import find_secrets
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.session import materialize

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ROWS = [
    (None, None, None, None, None),
    (None, generate_prose(1), "aa", "web", 1),
    (1, "", "aa", None, 0),
    (2, " \n\t", None, "web", None),
    *[(3, generate_prose(2), "bb", "books", 5)] * 2,
    (3, generate_prose(3), "aa", "books", 5),
    (4, generate_prose(2), "aa", "web", 5),
    (5, generate_prose(4, 150_000), "aa", "web", 5),
    (6, "x" * 300_000, "bb", "web", 5),
    (7, "again and " * 30_000, "bb", "web", 5),
]

# Names that collide with output and intermediate columns, including case variants.
CONFLICTING_COLUMNS = (
    "key version row given size count score Predicted attention shingles target start block slot epoch offset number "
    "name kept n_words leaks contaminated license licenses secrets redacted_text removed_spans kept_bytes fingerprint "
    "group component_id lang_pred title label quality _slice a.b"
).split()

OPERATORS = {
    "quality": lambda docs: train_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    ).score(docs),
    "repeats": remove_repeats,
    "leaks": lambda docs: find_leaks(
        docs, docs.filter("doc_id = 4").withColumnRenamed("doc_id", "item_id")
    ),
    "secrets": find_secrets,
    "mixing": lambda docs: mix_sources(docs).filter(
        "slot IS NULL OR (epoch = 0 AND piece_start = 0)"
    ),
    "groups": near_duplicate_groups,
    "language": lambda docs: train_language_model(docs).predict(docs),
    "lines": clean_lines,
    "html": lambda docs: extract_text(docs.withColumn("html", F.col("text"))),
    "licenses": find_licenses,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(request, spark, small_sample):
    """Run the selected cases concurrently, since on such small inputs each one spends most of its time waiting."""
    edge_case_df = materialize(create_df(spark, DOCUMENT_SCHEMA, ROWS))
    inputs = {
        "odd": edge_case_df,
        "clashing": edge_case_df.select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        ),
        "empty": materialize(edge_case_df.limit(0)),
    }

    def run_case(name, docs):
        result_df = (
            OPERATORS[name](docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, small_sample)
        )
        return result_df.dtypes, result_df.collect()

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    names = {item.callspec.params["name"] for item in cases}
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, kind): pool.submit(run_case, name, docs)
            for name in sorted(names)
            for kind, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count(results, name):
    assert len(results[name, "odd"].result()[1]) == len(ROWS)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    assert results[name, "empty"].result() == (results[name, "odd"].result()[0], [])


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_extra_columns_do_not_affect_results_and_are_not_duplicated(results, name):
    (columns, rows), (wide_columns, wide_rows) = (
        results[name, kind].result() for kind in ("odd", "clashing")
    )
    assert len({column.lower() for column, _ in wide_columns}) == len(wide_columns)
    assert bag([row[column] for column, _ in columns] for row in wide_rows) == bag(rows)
    assert all(
        row[column] == "extra"
        for row in wide_rows
        for column, _ in set(wide_columns) - set(columns)
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_input_columns(results, name):
    columns, _ = results[name, "clashing"].result()
    assert [column for column, _ in columns] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]


def test_texts_with_null_ids_stay_distinct_on_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("leaked"), F.max("text").alias("clean")
    )
    leaked, clean = (
        hash_groups_df.filter("leaked < clean").select("leaked", "clean").first()
    )
    benchmark_df = create_df(spark, "item_id BIGINT, text STRING", [(1, leaked)])
    result_df = find_leaks(
        create_documents_df(spark, [(None, leaked), (None, clean)]), benchmark_df
    )
    assert dict(result_df.select("text", "contaminated").collect()) == {
        leaked: True,
        clean: False,
    }
