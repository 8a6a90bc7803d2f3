"""Find the maximal repeats in a set of short byte strings using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). Suffixes that
share a prefix are adjacent in the array, and these LCP intervals nest like the internal nodes of a suffix tree. An
interval's prefix cannot be extended to the right. If its suffixes are not all preceded by the same byte, it cannot
be extended to the left either: it is a maximal repeat, and the interval lists all of its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiffin.llm.buffers import Strings, expand_counts

_STRING_START = -1


class EnhancedSuffixArray(NamedTuple):
    """Suffixes sorted in byte order.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i - 1`` and ``i``; ``lcp`` ends with a 0 sentinel.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    preceding: np.ndarray
    lcp: np.ndarray


class Occurrences(NamedTuple):
    """The positions of each repeat. Occurrences of the same ``repeat`` are contiguous."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_maximal_repeats(
    strings: Strings, counts: np.ndarray, min_length: int
) -> Occurrences:
    """Return all maximal repeats of at least ``min_length`` bytes, counting string ``i`` ``counts[i]`` times."""
    suffixes = build_enhanced_suffix_array(strings, min_length)
    first, last, length = (
        np.array(list(iter_lcp_intervals(suffixes.lcp, min_length)), np.int64)
        .reshape(-1, 3)
        .T
    )
    preceding_differs = (suffixes.preceding != np.roll(suffixes.preceding, 1)) | (
        suffixes.preceding == _STRING_START
    )
    cumulative_changes = np.cumsum(preceding_differs)
    is_left_diverse = cumulative_changes[last] > cumulative_changes[first]

    # Duplicates of a string would form their own interval, unless another suffix starts with the whole string.
    is_singleton = suffixes.length > np.maximum(suffixes.lcp[:-1], suffixes.lcp[1:])
    duplicate_indices = np.flatnonzero(
        (suffixes.offset == 0) & (counts[suffixes.string] > 1) & is_singleton
    )
    first = np.append(first[is_left_diverse], duplicate_indices)
    last = np.append(last[is_left_diverse], duplicate_indices)
    length = np.append(length[is_left_diverse], suffixes.length[duplicate_indices])

    repeat_ids, ranks = expand_counts(last - first + 1)
    suffix_indices = first[repeat_ids] + ranks
    return Occurrences(
        repeat_ids,
        suffixes.string[suffix_indices],
        suffixes.offset[suffix_indices],
        length[repeat_ids],
    )


def build_enhanced_suffix_array(
    strings: Strings, min_length: int
) -> EnhancedSuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes. The strings are short, so suffixes are compared in full."""
    string_ids, offset = expand_counts(np.maximum(0, strings.lengths - min_length + 1))
    length = strings.lengths[string_ids] - offset
    max_length = int(strings.lengths.max(initial=0))
    padded = np.zeros(
        (len(strings), max_length + 4 + int(offset.max(initial=0))), np.uint8
    )
    padded[np.arange(padded.shape[1]) < strings.lengths[:, None]] = strings.data

    # Append the length to the sort key to distinguish padding from zero bytes in the text.
    keys = sliding_window_view(padded, max_length + 4, axis=1)[string_ids, offset]
    keys[:, max_length:] = length.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{max_length + 4}").ravel())
    keys = keys.take(order, axis=0)
    string_ids = string_ids[order]
    offset = offset[order]
    length = length[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, max_length] = True
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[1:-1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1])
    )
    preceding = np.where(
        offset > 0, padded[string_ids, offset - 1].astype(np.int64), _STRING_START
    )
    return EnhancedSuffixArray(string_ids, offset, length, preceding, lcp)


def iter_lcp_intervals(
    lcp: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the first suffix, last suffix and prefix length of every LCP interval, children before parents."""
    depths = np.where(lcp >= min_length, lcp, 0)
    change_points = np.flatnonzero(np.diff(depths)) + 1
    stack = [(0, 0)]
    for index, depth in zip(
        change_points.tolist(), depths[change_points].tolist(), strict=True
    ):
        first = index - 1
        while stack[-1][0] > depth:
            length, first = stack.pop()
            yield first, index - 1, length
        if stack[-1][0] < depth:
            stack.append((depth, first))
