"""Tests for the line-level and document-level cleaning rules. The low-quality example text is synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import documents, values_by_doc_id, stored, words
from tests.support import get_physical_plan
from tiffin.llm.line_rules import clean_lines
from tiffin.llm.queries import line_cleaning

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "An ordinary sentence stays.": None,
    'She said: "So does this one!" and went on': None,
    "これは文です。": None,
    "If a | b holds, then so does the rest.": None,
    "Of. A, to.": None,
    f"{' '.join(words(1, 30))} discusses a privacy policy at length.": None,
    "Home | Products | About": "navigation",
    "News » World » Today.": "navigation",
    "« Next page »": "navigation",
    "This site USES COOKIES.": "boilerplate",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "buy!!! now$$$ cheap### deals*** here.&&&  ok.": "punctuation",
}


def brute_force_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "😀<\t",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        " ",
        "a b a a b a\n",
    ]
    texts = [
        None,
        "",
        " ",
        "x " * 8,
        "x " * 9,
        *("".join(rng.choices(parts, k=size)) for size in range(200)),
    ]
    assert values_by_doc_id(
        clean_lines(documents(spark, texts)), *BASE_METRIC_COLUMNS
    ) == [brute_force_metrics(text) for text in texts]


def test_removes_lines_by_expected_rule_and_preserves_order(spark):
    text = "\n".join([*LINE_CASES, "", next(iter(LINE_CASES))])
    (row,) = clean_lines(documents(spark, [text])).collect()
    assert row.removed_lines == [
        (line, rule) for line, rule in LINE_CASES.items() if rule
    ]
    assert row.clean_text == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )


@pytest.mark.parametrize("lost, kept", [(30, True), (31, False)])
def test_rejects_document_when_more_than_thirty_percent_is_removed(spark, lost, kept):
    sentence = " ".join(map(str, range(100, 123))) + "."
    (row,) = clean_lines(documents(spark, [f"{sentence}\n{'x' * lost}"])).collect()
    assert (row.base_failed, row.kept, row.lost_share) == (
        False,
        kept,
        lost / (70 + lost),
    )


def test_line_cleaning_query_matches_brute_force_metrics_and_quality_labels(
    spark, sample
):
    rows_by_doc_id = {row.doc_id: row for row in line_cleaning(spark, sample).collect()}
    for doc_id, text in stored(sample, "documents", "doc_id", "text"):
        assert tuple(
            rows_by_doc_id[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == brute_force_metrics(text)
    labelled_rows = [
        (rows_by_doc_id[doc_id], label)
        for doc_id, label in stored(sample, "labels", "doc_id", "quality")
    ]
    matches_label = [
        row.kept == bool(label) for row, label in labelled_rows if not row.base_failed
    ]
    assert sum(matches_label) >= 0.99 * len(matches_label) and not any(
        row.kept and row.base_failed for row in rows_by_doc_id.values()
    )


def test_clean_lines_plan_has_no_python_udf_or_shuffle(spark, sample):
    cleaned_df = clean_lines(spark.read.parquet(f"{sample}/documents.parquet"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(cleaned_df))
