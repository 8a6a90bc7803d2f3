"""Split texts into passages and encode each passage as a fixed-length feature vector."""

import string

import numpy as np

from tiffin.llm.buffers import (
    GOLDEN_RATIO_64,
    Strings,
    expand_counts,
    find_run_starts,
    mix_bits,
)

BLOCK_BYTES = 1 << 18
WORD_BUCKETS = 64
MAX_WORD_LENGTH = 16
REPEAT_ORDERS = (1, 2, 4)

# Character classes. Each ASCII punctuation mark has its own class; the last two are control and non-ASCII bytes.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ]
)
_IS_RARE_SYMBOL = np.array(
    [len(chars) == 1 and chars not in ".,'" for chars in _CHAR_CLASSES] + [True, False]
)

NUM_FEATURES = (
    _NUM_CHAR_CLASSES + MAX_WORD_LENGTH + WORD_BUCKETS + len(REPEAT_ORDERS) + 2
)


def encode_passages(
    texts: Strings, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages per text.

    Each text is split into evenly sized passages of at most ``passage_bytes`` that cover every byte. An empty text
    produces one empty passage.
    """
    passage_counts = np.maximum(1, -(-texts.lengths // passage_bytes))
    text_ids, ranks = expand_counts(passage_counts)
    starts = (
        texts.offsets[text_ids]
        + texts.lengths[text_ids] * ranks // passage_counts[text_ids]
    )
    passages = Strings(texts.data, np.append(starts, len(texts.data)))
    feature_blocks = [
        _extract_features(block, passage_bytes)
        for block in passages.blocks(BLOCK_BYTES)
    ]
    return (
        np.concatenate(feature_blocks or [np.empty((0, NUM_FEATURES), np.float32)]),
        passage_counts,
    )


def _extract_features(passages: Strings, passage_bytes: int) -> np.ndarray:
    """Compute character class, word length, hashed word and repeated n-gram frequencies, all between 0 and 1."""
    num_passages = len(passages)
    passage_ids = passages.owners()
    char_classes = _BYTE_TO_CHAR_CLASS[passages.data]
    word_passage_ids, word_lengths, word_hashes = _tokenize(
        passages.data, passage_ids, char_classes > 0
    )
    class_freqs = _normalized_histograms(
        passage_ids, char_classes, num_passages, _NUM_CHAR_CLASSES
    )
    buckets = (word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    return np.column_stack(
        [
            np.sqrt(class_freqs),
            np.sqrt(class_freqs[:, _IS_RARE_SYMBOL].sum(axis=1)),
            _normalized_histograms(
                word_passage_ids,
                np.minimum(word_lengths, MAX_WORD_LENGTH) - 1,
                num_passages,
                MAX_WORD_LENGTH,
            ),
            _normalized_histograms(
                word_passage_ids, buckets, num_passages, WORD_BUCKETS
            ),
            *(
                _repeated_ngram_ratio(
                    word_passage_ids, word_hashes, num_passages, order
                )
                for order in REPEAT_ORDERS
            ),
            passages.lengths / passage_bytes,
        ]
    ).astype(np.float32)


def _tokenize(
    data: np.ndarray, passage_ids: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, length and hash of each word."""
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1] | (passage_ids[1:] != passage_ids[:-1])
    word_bytes = data[in_word].astype(np.uint64)
    starts = np.flatnonzero(is_word_start[in_word])
    lengths = np.diff(starts, append=len(word_bytes))
    positions = (np.arange(len(word_bytes)) - np.repeat(starts, lengths)).astype(
        np.uint64
    )
    return (
        passage_ids[is_word_start],
        lengths,
        mix_bits(
            np.add.reduceat(mix_bits(word_bytes | positions << np.uint64(8)), starts)
        ),
    )


def _normalized_histograms(
    passage_ids: np.ndarray, bins: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + bins, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))


def _repeated_ngram_ratio(
    passage_ids: np.ndarray, word_hashes: np.ndarray, num_passages: int, order: int
) -> np.ndarray:
    """Return the fraction of each passage's word n-grams (n = ``order``) that duplicate an earlier one."""
    num_ngrams = max(0, len(word_hashes) - order + 1)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(order):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO_64 + word_hashes[shift : shift + num_ngrams]
        )
    within_passage = passage_ids[:num_ngrams] == passage_ids[order - 1 :]
    passage_ids = passage_ids[:num_ngrams][within_passage]
    keys = np.sort(
        passage_ids << 32
        | (ngram_hashes[within_passage] >> np.uint64(32)).astype(np.int64)
    )
    totals = np.bincount(passage_ids, minlength=num_passages)
    return (
        totals - np.bincount(keys[find_run_starts(keys)] >> 32, minlength=num_passages)
    ) / np.maximum(1, totals)
