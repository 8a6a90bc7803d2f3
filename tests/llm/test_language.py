"""Tests for n-gram counting and language identification, using synthetic languages and a naive Bayes reference."""

from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, values_by_doc_id, generate_prose, stored
from tests.support import create_df
from tiffin.llm import language
from tiffin.llm.language import NGramHasher, train_language_model
from tiffin.llm.queries import language_predictions

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na"],
    "bb": ["ka", "lo", "ün", "ß"],
    "cc": ["да", "нет", "語"],
}
TRAINING_ROWS = [
    (lang, generate_prose(seed, 30, SYLLABLES[lang]))
    for seed, lang in enumerate(["aa", "aa", "aa", "bb", "bb", "cc"])
]


def count_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "kalo"), ("dd", None), ("dd", "123")]
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows).repartition(3),
        NGramHasher(bits=20),
    )


@pytest.mark.parametrize("block", [1, 5, 64, 10_000])
def test_ngram_counts_are_independent_of_block_size(monkeypatch, block):
    monkeypatch.setattr(language, "BLOCK_CHARACTERS", block)
    texts = ["a", generate_prose(1, 20), "", "Ab ab", generate_prose(2, 9)]
    bucket_counts = [Counter() for _ in texts]
    for rows, buckets, counts in NGramHasher(bits=22).count(
        pa.array([text.encode() for text in texts])
    ):
        for row, bucket, count in zip(rows, buckets, counts):
            bucket_counts[row][bucket] += count
    assert [sorted(counts.values()) for counts in bucket_counts] == [
        sorted(count_ngrams(text).values()) for text in texts
    ]


def test_predictions_match_reference_naive_bayes(spark, model):
    def predict_naive_bayes(text):
        log_scores = {}
        for lang in SYLLABLES:
            example_ngrams = [
                count_ngrams(example)
                for label, example in TRAINING_ROWS
                if label == lang
            ]
            counts = sum(example_ngrams, Counter())
            total = counts.total() + 0.1 * 2**20
            log_scores[lang] = log(len(example_ngrams)) + sum(
                n * log((counts[ngram] + 0.1) / total)
                for ngram, n in count_ngrams(text).items()
            )
        best_lang = max(log_scores, key=log_scores.get)
        return best_lang, pytest.approx(
            1
            / sum(exp(score - log_scores[best_lang]) for score in log_scores.values()),
            abs=1e-4,
        )

    texts = ["q", "ka", "LO", "ünß", "да", "mina"]
    assert model.languages == tuple(SYLLABLES)
    assert values_by_doc_id(
        model.predict(documents(spark, texts)), "lang_pred", "score"
    ) == [predict_naive_bayes(text) for text in texts]


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_language_text = generate_prose(1, 20_000, SYLLABLES["aa"]) + generate_prose(
        2, 60_000, SYLLABLES["cc"]
    )
    predictions = values_by_doc_id(
        model.predict(documents(spark, [mixed_language_text, None, "", "12 ½ …"])),
        "lang_pred",
        "score",
    )
    assert predictions == [("cc", 1.0), *[("und", 0.0)] * 3]


def test_predict_breaks_ties_alphabetically_and_returns_undetermined_without_labels(
    spark,
):
    docs = documents(spark, ["same"])
    tied_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [("zz", "same"), ("aa", "same")])
    )
    assert values_by_doc_id(tied_model.predict(docs), "lang_pred", "score") == [
        ("aa", 0.5)
    ]
    assert np.exp(tied_model.log_likelihoods.astype(float)).sum(
        axis=0
    ) == pytest.approx(1, abs=1e-5)
    assert values_by_doc_id(
        train_language_model(create_df(spark, LABELLED_SCHEMA, [])).predict(docs),
        "lang_pred",
    ) == ["und"]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="allow 2 languages"):
        train_language_model(
            create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), NGramHasher(bits=24)
        )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    lang_by_doc_id = dict(stored(sample, "documents", "doc_id", "lang"))
    is_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id]
        for row in language_predictions(spark, sample).collect()
        if row.held_out
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
