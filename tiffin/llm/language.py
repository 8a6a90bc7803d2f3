"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, aggregating within each task and then across tasks. The model is
a matrix of log-probabilities whose size is independent of the corpus. For prediction it is broadcast, and each task
multiplies its sparse count matrices by it.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.buffers import find_run_starts
from tiffin.llm.rows import with_struct_fields

UNDETERMINED = "und"
BLOCK_CHARACTERS = 1 << 16
MAX_MODEL_CELLS = 1 << 25

# Odd 32-bit hash multiplier derived from the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes the character n-grams (length 1 to ``longest``) of lowercased text into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self):
        if not (self.longest >= 1 and 1 <= self.bits <= 24):
            raise ValueError("longest must be at least 1 and bits from 1 to 24")

    def count(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix of binary ``texts`` in blocks of (rows, buckets, counts), sorted by row.

        Long texts are split across blocks to keep working memory bounded.
        """
        chunks, size = [], 0
        for row, value in enumerate(texts):
            text = f" {(value.as_py() or b'').decode(errors='replace').lower()} "
            for start in range(0, len(text), BLOCK_CHARACTERS):
                chunks.append(
                    (row, text[start : start + BLOCK_CHARACTERS + self.longest - 1])
                )
                size += len(chunks[-1][1])
                if size >= BLOCK_CHARACTERS or len(chunks) == 1 << (32 - self.bits):
                    yield self._count_pieces(chunks)
                    chunks, size = [], 0
        if chunks:
            yield self._count_pieces(chunks)

    def _count_pieces(
        self, chunks: list[tuple[int, str]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the n-grams in one block of chunks.

        Only the last chunk can be truncated; n-grams that start in its overlap are counted with the next chunk.
        """
        rows, texts = zip(*chunks, strict=True)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits,
            [len(text) for text in texts],
        )
        num_positions = len(code_points) - max(0, len(texts[-1]) - BLOCK_CHARACTERS)
        hashes = np.zeros(num_positions, np.uint32)
        cells = []
        for offset in range(self.longest):
            size = max(0, min(num_positions, len(code_points) - offset))
            hashes = (
                (hashes ^ hashes >> 15)[:size] + code_points[offset : offset + size]
            ) * _GOLDEN_RATIO_32
            cells.append(
                (prefixes[:size] | hashes >> (32 - self.bits))[
                    prefixes[:size] == prefixes[offset : offset + size]
                ]
            )
        cells = np.sort(np.concatenate(cells))
        starts = find_run_starts(cells)
        chunk_indices = cells[starts] >> self.bits
        buckets = cells[starts] & ((1 << self.bits) - 1)
        return (
            np.array(rows)[chunk_indices],
            buckets,
            np.diff(starts, append=len(cells)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``log_likelihoods`` has a row per bucket and a column per language, in ``languages`` order."""

    ngrams: NGramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties are broken by language name. Each row is classified independently.
        Empty input yields empty output, and existing columns with the output names are overwritten.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return with_struct_fields(documents, undetermined)
        ngrams = self.ngrams
        languages = self.languages
        log_priors = self.log_priors
        weights_bc = documents.sparkSession.sparkContext.broadcast(self.log_likelihoods)

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            log_probs = np.tile(log_priors, (len(texts), 1))
            for rows, buckets, counts in ngrams.count(texts):
                starts = find_run_starts(rows)
                log_probs[rows[starts]] += np.add.reduceat(
                    weights_bc.value.take(buckets, axis=0) * counts[:, None], starts
                )
            scores = 1 / np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            predicted_languages = pa.array(languages).take(log_probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_languages, scores], ["lang_pred", "score"]
            )

        prediction = predict_udf(F.col("text").cast("binary"))
        return with_struct_fields(
            documents, F.when(_has_letter(), prediction).otherwise(undetermined)
        )


def train_language_model(
    labelled_df: DataFrame, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` label of every row. Rows are not deduplicated.

    Rows with a null language, or whose text is null or contains no letters, are ignored. Raises ``ValueError`` if
    languages times buckets exceeds ``MAX_MODEL_CELLS``, which bounds the data that is collected and broadcast.
    """
    num_buckets = 1 << ngrams.bits
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    )
    doc_counts = dict(
        sorted(
            valid_df.groupBy("lang")
            .count()
            .limit(MAX_MODEL_CELLS // num_buckets + 1)
            .collect()
        )
    )
    if len(doc_counts) * num_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{num_buckets} buckets allow {MAX_MODEL_CELLS // num_buckets} languages; use fewer bits"
        )
    label_ids = {language: i for i, language in enumerate(doc_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            labels = np.array(
                [label_ids[language] for language in batch["lang"].to_pylist()]
            )
            for label in np.unique(labels):
                for _, buckets, counts in ngrams.count(
                    batch["text"].filter(labels == label)
                ):
                    np.add.at(totals[label], buckets, counts)
        for label, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": buckets * len(label_ids) + label, "n": counts[buckets]}
            )

    cell_counts = (
        valid_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((num_buckets, len(label_ids)), smoothing)
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    log_likelihoods = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    return LanguageModel(
        ngrams, tuple(label_ids), np.log(priors / priors.sum()), log_likelihoods
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
