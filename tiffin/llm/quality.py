"""A multiple-instance quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Executors encode every passage, pool the passages with gated attention, and score
the pooled representation. Scoring is a projection and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import attention
from tiffin.llm.buffers import Strings, expand_counts
from tiffin.llm.passages import NUM_FEATURES, encode_passages
from tiffin.llm.rows import with_struct_fields

SCORING_BATCH_BYTES = 1 << 22
_SCORE_TYPE = pa.struct(
    [("score", pa.float64()), ("attention", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class QualityModel:
    """A network of a few thousand weights, with the passage length and the number of examples it was trained on."""

    weights: attention.Weights
    passage_bytes: int
    examples: int

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score`` >= ``threshold``) and per-passage ``attention``.

        Only the text is used, without truncation. Null text is scored as empty, and identical texts get the same score.
        Empty input returns an empty result, and output columns overwrite input columns of the same name.
        """

        @F.arrow_udf("struct<score: double, attention: array<float>>")
        def score_texts(texts: pa.Array) -> pa.Array:
            scored_blocks = [
                self._score_block(block)
                for block in Strings.of(texts).blocks(SCORING_BATCH_BYTES)
            ]
            return pa.chunked_array(scored_blocks, _SCORE_TYPE).combine_chunks()

        scored_df = with_struct_fields(
            documents, score_texts(F.col("text").cast("binary"))
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _score_block(self, texts: Strings) -> pa.Array:
        features, bag_sizes = encode_passages(texts, self.passage_bytes)
        result = attention.forward(self.weights, features, bag_sizes)
        return pa.StructArray.from_arrays(
            [result.scores, _to_list_array(result.attention, bag_sizes)],
            fields=list(_SCORE_TYPE),
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_passages: int = 32,
    passage_bytes: int = 512,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on the ``quality`` (0 or 1) in ``labels``, joined to ``documents`` on ``doc_id``.

    Training uses a bounded sample: at most ``max_documents`` labelled documents, selected by hash, and at most
    ``max_passages`` evenly spaced passages from each. With the defaults, the features take less than 80 MB.

    Labels that are null, are not 0 or 1, or have an unknown or null id are ignored. Multiple labels for one id are
    averaged. If there are no valid labels, the model scores every document 0.5.
    """

    @F.arrow_udf("array<float>")
    def encode_bags(texts: pa.Array) -> pa.Array:
        features, bag_sizes = encode_passages(Strings.of(texts), passage_bytes)
        sample_sizes = np.minimum(bag_sizes, max_passages)
        text_ids, ranks = expand_counts(sample_sizes)
        sample_indices = (np.cumsum(bag_sizes) - bag_sizes)[text_ids] + (
            2 * ranks + 1
        ) * bag_sizes[text_ids] // (2 * sample_sizes[text_ids])
        return _to_list_array(
            features[sample_indices].ravel(), sample_sizes * NUM_FEATURES
        )

    sampling_hash = F.xxhash64("doc_id", F.lit(seed))
    sample_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sampling_hash, "doc_id")
        .limit(max_documents)
    )
    bags = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select(
            "doc_id", "label", encode_bags(F.col("text").cast("binary")).alias("bag")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("bag").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    bag_features = bags["bag"].combine_chunks()
    features = bag_features.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    bag_sizes = bag_features.value_lengths().to_numpy() // NUM_FEATURES
    weights = attention.train(
        features, bag_sizes, bags["label"].to_numpy(), steps, seed
    )
    return QualityModel(weights, passage_bytes, len(bags))


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values.astype(np.float32)
    )
