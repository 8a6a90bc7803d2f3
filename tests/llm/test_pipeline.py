"""Test the corpus pipeline on the sample data with injected test cases. The injected token is fake."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import stored
from tests.support import bag, create_df
from tiffin.llm.queries import read_table
from tiffin.llm.secret_scan import MASK
from tiffin.session import materialize

JUNK, COPY, NEAR_COPY, LEAK, SECRET, CLEAN = range(10_000, 10_006)


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        (folder / f"{table}.parquet").symlink_to(f"{sample}/{table}.parquet")
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(sample, "labels", "doc_id", "quality")
        if quality
    }
    texts = sorted(
        {
            text
            for doc_id, text in stored(sample, "documents", "doc_id", "text")
            if doc_id in high_quality_ids
        },
        key=len,
    )
    new_texts = [" ".join(reversed(text.split())) for text in texts[-200::50]]
    injected_texts = {
        JUNK: " ".join(f"{word}###" for word in new_texts[0].split()),
        COPY: texts[-1],
        NEAR_COPY: f"{texts[-1]} Indeed.",
        LEAK: f"{new_texts[1]} {stored(sample, 'benchmark', 'text')[0][0]}",
        SECRET: f"{new_texts[2]} token=madeup1234",
        CLEAN: new_texts[3],
    }
    documents_df = read_table(spark, sample, "documents")
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    documents_df.union(
        create_df(spark, documents_df.schema.toDDL(), rows)
    ).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def states(spark, folder):
    """Return the input documents followed by the output of each successive stage."""
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_each_filter_removes_its_injected_cases_and_leaves_remaining_rows_unchanged(
    states,
):
    for input_df, output_df, expected_removed_ids in zip(
        states, states[1:], [{JUNK}, {COPY, NEAR_COPY}, {LEAK}]
    ):
        input_rows, output_rows = bag(input_df), bag(output_df)
        assert (
            output_df.dtypes == input_df.dtypes
            and output_rows <= input_rows
            and output_rows.total() > 0.8 * input_rows.total()
        )
        assert {
            doc_id for doc_id, *_ in input_rows - output_rows if doc_id >= JUNK
        } == expected_removed_ids


def test_secrets_are_masked_and_nothing_else_changes(states):
    before, after = ({row.doc_id: row for row in df.collect()} for df in states[3:5])
    assert before.keys() == after.keys() and after[SECRET].text.endswith(f" {MASK}")
    for doc_id, row in after.items():
        assert row.n_chars == len(row.text) and not re.search(
            "AKIA|[0-9a-f]{32}|token ?=", row.text
        )
        assert MASK in row.text or row == before[doc_id]


def test_mixing_keeps_whole_documents_and_matches_target_weights(states):
    assert set(bag(states[5].select(*states[4].columns))) <= set(bag(states[4]))
    source_stats = (
        states[5]
        .groupBy("source", "target_weight")
        .agg(F.sum("n_chars"), F.max("n_chars"))
        .collect()
    )
    total_chars = states[4].agg(F.sum("n_chars")).first()[0]
    assert all(
        abs(n_chars - weight * total_chars) < 2 * 4096 + max_chars
        for _, weight, n_chars, max_chars in source_stats
    )


def test_run_chains_the_stages(spark, folder, states):
    assert bag(corpus_pipeline.run(spark, folder)) == bag(states[-1])
