"""Split texts into fragments so that identical windows always fall in fragments with the same anchor.

A window's anchor is its minimizer: the smallest hash of the k-grams it contains (Roberts et al., 2004). It depends
only on the window's content, and adjacent windows usually share it. A fragment is a run of windows with one anchor.
"""

from typing import NamedTuple

import numpy as np

from tiffin.llm.buffers import GOLDEN_RATIO_64, Strings, expand_counts, mix_bits

_SLICE_BYTES = 15_000


class Fragments(NamedTuple):
    """Ordered byte ranges within texts. Every window of a text belongs to exactly one fragment."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


def max_fragment_length(window: int) -> int:
    """Return the maximum fragment length in bytes: the span of all windows that contain a given k-gram."""
    return 2 * window - _gram_length(window)


def split_into_fragments(texts: Strings, window: int) -> Fragments:
    """Split ``texts`` into fragments, using a window size of ``window`` bytes."""
    max_run_length = max_fragment_length(window) - window + 1
    starts, anchors = _find_anchor_changes(texts, window, _gram_length(window))
    text_idx = np.searchsorted(texts.offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(texts.data)), texts.offsets[text_idx + 1] - window + 1
    )

    # Repetitive text can keep the same anchor indefinitely, so split runs longer than max_run_length.
    run_idx, chunk_idx = expand_counts(
        np.maximum(0, -((starts - stops) // max_run_length))
    )
    fragment_starts = starts[run_idx] + chunk_idx * max_run_length
    sizes = np.minimum(stops[run_idx] - fragment_starts, max_run_length) + window - 1
    return Fragments(
        text_idx[run_idx],
        fragment_starts - texts.offsets[text_idx[run_idx]],
        sizes,
        anchors[run_idx],
    )


def _gram_length(window: int) -> int:
    """Return the k-gram length. Shorter k-grams would give fewer fragments but more chance anchor collisions."""
    return max(1, window // 2 - 1)


def _find_anchor_changes(
    texts: Strings, window: int, gram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a text starts or the anchor changes, and the anchor at each position."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for slice_start in range(0, len(texts.data) - window + 1, _SLICE_BYTES):
        lookback = min(slice_start, 1)
        hashes = _gram_hashes(
            texts.data[
                slice_start - lookback : slice_start + _SLICE_BYTES + window - 1
            ],
            gram_length,
        )
        minima = _sliding_minima(hashes, window - gram_length + 1)
        is_change = np.append(True, minima[1:] != minima[:-1])[lookback:]
        start_idx, stop_idx = np.searchsorted(
            texts.offsets, [slice_start, slice_start + len(is_change)]
        )
        is_change[texts.offsets[start_idx:stop_idx] - slice_start] = True
        changes = np.flatnonzero(is_change)
        starts.append(slice_start + changes)
        anchors.append(mix_bits(minima[lookback + changes]))
    return np.concatenate(starts), np.concatenate(anchors)


def _gram_hashes(data: np.ndarray, gram_length: int) -> np.ndarray:
    """Hash the ``gram_length`` bytes starting at each position, reading eight bytes at a time."""
    num_grams = len(data) - gram_length + 1
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    ).copy()
    hashes = np.zeros(num_grams, np.uint64)
    for offset in range(0, gram_length, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - gram_length))
        hashes += (
            words[offset : offset + num_grams] << excess_bits
            if excess_bits
            else words[offset : offset + num_grams]
        )
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
