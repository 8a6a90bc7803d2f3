"""Test the passage encoder, the attention network and the quality classifier built from them."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, values_by_doc_id, generate_prose, stored, words
from tests.support import create_df
from tiffin.llm import attention, passages
from tiffin.llm.buffers import Strings
from tiffin.llm.passages import encode_passages
from tiffin.llm.quality import train_quality_model
from tiffin.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_prose_with_spam(seed) -> str:
    """Generate prose with one synthetic spam passage in the middle."""
    return f"{generate_prose(seed, 300)} {' '.join(f'{word.upper()}$$$' for word in words(seed, 60))} {generate_prose(-seed, 300)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = attention.Weights(
        *(rng.normal(0, 0.5, param.shape) for param in attention.init_weights(3, rng))
    )
    instances = rng.normal(size=(8, 3))
    sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 0.5])

    def compute_loss():
        scores = attention.forward(weights, instances, sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for param, gradient in zip(
        weights, attention.compute_gradients(weights, instances, sizes, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_features_are_independent_of_batching_and_block_size(monkeypatch):
    texts = [generate_prose(1, 900), None, "", " ", "x", generate_prose(2)]
    batch_features, counts = encode_passages(Strings.of(pa.array(texts)), 100)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 250)
    per_text_features = [
        encode_passages(Strings.of(pa.array([text], pa.string())), 100)[0]
        for text in texts
    ]
    assert counts.tolist() == [
        max(1, -(-len((text or "").encode()) // 100)) for text in texts
    ]
    assert np.array_equal(batch_features, np.concatenate(per_text_features))


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    texts = [
        generate_prose(seed, 660) if seed % 2 else generate_prose_with_spam(seed)
        for seed in range(60)
    ]
    model = train_quality_model(
        documents(spark, texts),
        create_df(spark, LABEL_SCHEMA, [(seed, seed % 2) for seed in range(60)]),
    )
    long_text_with_spam = generate_prose(102, 3000) + generate_prose_with_spam(103)
    scored = values_by_doc_id(
        model.score(
            documents(
                spark,
                [
                    generate_prose(101, 660),
                    generate_prose_with_spam(100),
                    long_text_with_spam,
                ],
            )
        ),
        "predicted",
        "attention",
    )
    assert [predicted for predicted, _ in scored] == [1, 0, 0]
    weights = scored[1][1]
    assert (
        sum(weights) == pytest.approx(1)
        and abs(np.argmax(weights) - len(weights) / 2) <= 1
    )


def test_invalid_labels_are_ignored_and_training_sample_is_capped(spark):
    docs = documents(spark, [generate_prose(seed) for seed in range(6)] + [None, ""])
    invalid_labels = [(0, None), (1, 7), (None, 1), (99, 1)]
    untrained_model = train_quality_model(
        docs, create_df(spark, LABEL_SCHEMA, invalid_labels)
    )
    assert untrained_model.examples == 0 and set(
        values_by_doc_id(untrained_model.score(docs), "score")
    ) == {0.5}

    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        invalid_labels + [(doc_id, doc_id % 2) for doc_id in range(8)] * 2,
    )
    model = train_quality_model(docs.union(docs), labels_df, max_documents=5, steps=20)
    *_, null_text_score, empty_text_score = values_by_doc_id(model.score(docs), "score")
    assert model.examples == 5 and null_text_score == pytest.approx(empty_text_score)


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, sample, tmp_path
):
    scores = {row.doc_id: row for row in quality_scores(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = stored(sample, "labels", "doc_id", "quality")
    for expected_label in (0, 1):
        predictions = [
            scores[doc_id].predicted
            for doc_id, label in labels
            if label == expected_label and scores[doc_id].held_out
        ]
        assert predictions.count(expected_label) >= 0.95 * len(predictions)

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ scores[doc_id].held_out) for doc_id, label in labels
    ]
    create_df(spark, LABEL_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores
