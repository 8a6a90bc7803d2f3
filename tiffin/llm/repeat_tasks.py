"""Executor-side logic for ``repeats``. Each step processes one bounded group: a block of texts or a shard of anchors."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tiffin.llm.buffers import (
    GOLDEN_RATIO_64,
    Strings,
    split_by_weight,
    expand_counts,
    find_run_starts,
    mix_bits,
)
from tiffin.llm.minimizers import split_into_fragments, max_fragment_length
from tiffin.llm.parcels import MessageCodec
from tiffin.llm.suffix_array import find_maximal_repeats

PIECES_PER_ARRAY = 2_000

# An anchor is encoded as 28 bits of its hash, which is enough within a shard: a collision only causes extra work. The
# other four bits are a tag that holds the log2 of its count in requests, and a hot-anchor flag in responses.
_ANCHOR_CODEC = MessageCodec(np.dtype("<u4"))
_TAG_BITS = 4
_TAG_MASK = (1 << _TAG_BITS) - 1

_REPEAT_CODEC = MessageCodec(
    np.dtype(
        [
            ("piece", "<i4"),
            ("offset", "<u2"),
            ("length", "<u2"),
            ("repeat", "<i4"),
            ("copies", "<i8"),
            ("first", "<i8"),
        ]
    ),
    compressed=True,
)


class Occurrences(NamedTuple):
    """The repeat occurrences in a block. ``row`` is the index of the text that contains each one."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    repeat_id: np.ndarray
    occurrences: np.ndarray
    first_doc_id: np.ndarray


class Block:
    """A few megabytes of rows with ``block``, ``doc_id`` and binary ``text``. Results do not depend on row order."""

    def __init__(self, rows: pa.Table, window: int, shards: int):
        self.number = rows["block"][0].as_py()
        self.window = window
        self.shards = shards
        self.texts = Strings.of(rows["text"].combine_chunks())
        self.doc_ids = rows["doc_id"].to_numpy()
        self.fragments = split_into_fragments(self.texts, window)
        self.addresses = _encode_anchor_addresses(self.fragments.anchor, shards)

    def announce_anchors(self) -> pa.Table:
        """Send each distinct anchor to its shard, with its approximate count in this block."""
        addresses, counts = np.unique(self.addresses, return_counts=True)
        log_counts = np.minimum(np.ceil(np.log2(counts)), _TAG_MASK).astype(np.int64)
        return _ANCHOR_CODEC.pack(
            (addresses | log_counts).astype("<u4"), addresses >> 32, self.number
        )


def find_duplicate_anchors(messages: pa.Table, hot_anchor_threshold: int) -> pa.Table:
    """Find the anchors in one shard that occur more than once in the corpus, and return them to their blocks."""
    records, block_ids = _ANCHOR_CODEC.unpack(messages)
    _, anchor_ids = np.unique(records >> _TAG_BITS, return_inverse=True)
    totals = np.bincount(anchor_ids, 1 << (records & _TAG_MASK))[anchor_ids]
    responses = (records >> _TAG_BITS << _TAG_BITS) | (totals > hot_anchor_threshold)
    return _ANCHOR_CODEC.pack(
        responses[totals > 1], block_ids[totals > 1], messages["receiver"][0].as_py()
    )


class SharedPieces:
    """The distinct strings that a block contributes to the suffix arrays.

    A piece is a fragment with a duplicate anchor. The fragments of a hot anchor would overload its shard, so they
    are split into individual windows, which cover the same bytes but are distributed across all shards.
    """

    def __init__(self, block: Block, anchor_messages: pa.Table):
        self.block = block
        self.format = _create_piece_codec(block.window)
        fragments = block.fragments
        responses, shard_ids = _ANCHOR_CODEC.unpack(anchor_messages)
        duplicate_addresses = shard_ids << 32 | responses >> _TAG_BITS << _TAG_BITS
        self.shared = np.flatnonzero(_isin_sorted(block.addresses, duplicate_addresses))
        starts = (block.texts.offsets[fragments.text] + fragments.start)[self.shared]
        sizes = fragments.size[self.shared]

        # Deduplicate fragments first, so that a heavily repeated fragment is split into windows only once.
        unique_indices, self.kinds = _deduplicate_records(
            self._keys(starts, sizes, block.addresses[self.shared])
        )
        addresses = block.addresses[self.shared[unique_indices]]
        is_hot = _isin_sorted(addresses, duplicate_addresses[responses & _TAG_MASK > 0])
        self.cut_kinds, self.shifts = expand_counts(
            np.where(is_hot, sizes[unique_indices] - block.window + 1, 1)
        )
        is_window = is_hot[self.cut_kinds]
        addresses = addresses[self.cut_kinds]
        starts = starts[unique_indices][self.cut_kinds] + self.shifts
        addresses[is_window] = _encode_anchor_addresses(
            self._window_hashes(starts[is_window]), block.shards
        )
        keys = self._keys(
            starts,
            np.where(is_window, block.window, sizes[unique_indices][self.cut_kinds]),
            addresses,
        )
        unique_indices, self.pieces = _deduplicate_records(keys)
        self.keys = keys.take(unique_indices)
        self.receivers = addresses[unique_indices] >> 32

    def send(self) -> pa.Table:
        """Send each piece to its shard, with its count in this block and the smallest ``doc_id`` that contains it."""
        doc_ids = self.block.doc_ids[self.block.fragments.text[self.shared]]
        counts, min_doc_ids = _aggregate_groups(
            self.kinds, np.ones(len(doc_ids), np.int64), doc_ids
        )
        counts, min_doc_ids = _aggregate_groups(
            self.pieces, counts[self.cut_kinds], min_doc_ids[self.cut_kinds]
        )
        records = self.format.records(
            key=self.keys,
            piece=np.arange(len(counts)),
            copies=counts,
            first=min_doc_ids,
        )
        return self.format.pack(records, self.receivers, self.block.number)

    def locate(self, repeat_messages: pa.Table) -> Occurrences:
        """Map the repeats found by the shards back to every occurrence of their pieces in this block."""
        repeats, shard_ids = _REPEAT_CODEC.unpack(repeat_messages)
        split_indices, repeat_indices = _inner_join_indices(
            self.pieces, repeats["piece"]
        )
        shared_indices, matches = _inner_join_indices(
            self.kinds, self.cut_kinds[split_indices]
        )
        fragment_indices = self.shared[shared_indices]
        repeat_indices = repeat_indices[matches]
        return Occurrences(
            row=self.block.fragments.text[fragment_indices],
            start=self.block.fragments.start[fragment_indices]
            + self.shifts[split_indices[matches]]
            + repeats["offset"][repeat_indices],
            length=repeats["length"][repeat_indices].astype(np.int64),
            repeat_id=shard_ids[repeat_indices] << 32
            | repeats["repeat"][repeat_indices],
            occurrences=repeats["copies"][repeat_indices],
            first_doc_id=repeats["first"][repeat_indices],
        )

    @cached_property
    def _windows(self) -> np.ndarray:
        width = max_fragment_length(self.block.window)
        return sliding_window_view(
            np.append(self.block.texts.data, np.zeros(width, np.uint8)), width
        )

    def _keys(
        self, starts: np.ndarray, sizes: np.ndarray, addresses: np.ndarray
    ) -> np.ndarray:
        width = self._windows.shape[1]
        keys = np.empty(len(starts), self.format.record["key"])
        keys["drawer"], keys["size"] = addresses >> 24 & 0xFF, sizes
        keys["bytes"] = self._windows[starts] * np.tri(
            width + 1, width, -1, np.uint8
        ).take(sizes, axis=0)
        return keys

    def _window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(self.block.window):
            hashes = hashes * GOLDEN_RATIO_64 + self.block.texts.data[starts + shift]
        return mix_bits(hashes)


def find_shard_repeats(
    messages: pa.Table, window: int, only_earliest: bool
) -> pa.Table:
    """Find the maximal repeats among one shard's pieces, and return them to each block that contains one.

    Pieces with identical windows share a hash bucket (the ``drawer`` field), so suffix arrays are built for a few
    buckets at a time. A frequent piece can be part of hundreds of nested repeats; ``only_earliest`` returns only
    those that determine what is removed.
    """
    records, block_ids = _create_piece_codec(window).unpack(messages)
    unique_indices, piece_ids = _deduplicate_records(records["key"])
    keys, (counts, min_doc_ids) = records["key"].take(
        unique_indices
    ), _aggregate_groups(piece_ids, records["copies"], records["first"])
    bucket_offsets = np.append(find_run_starts(keys["drawer"]), len(keys))
    shard_repeats = []
    next_repeat_id = 0
    for start, stop in (
        bucket_offsets[list(bucket_range)]
        for bucket_range in split_by_weight(np.diff(bucket_offsets), PIECES_PER_ARRAY)
    ):
        sizes = keys["size"][start:stop].astype(np.int64)
        padded = keys["bytes"][start:stop]
        strings = Strings(
            padded[np.arange(padded.shape[1]) < sizes[:, None]],
            np.append(0, np.cumsum(sizes)),
        )
        repeat_ids, string_ids, offsets, lengths = find_maximal_repeats(
            strings, counts[start:stop], window
        )
        repeat_counts, first_doc_ids = _aggregate_groups(
            repeat_ids, counts[start + string_ids], min_doc_ids[start + string_ids]
        )
        summary = {
            "repeat": next_repeat_id + repeat_ids,
            "copies": repeat_counts[repeat_ids],
            "first": first_doc_ids[repeat_ids],
        }
        repeats = _REPEAT_CODEC.records(
            piece=start + string_ids, offset=offsets, length=lengths, **summary
        )
        shard_repeats.append(
            _select_earliest_repeats(
                repeats, string_ids * padded.shape[1] + offsets, window
            )
            if only_earliest
            else repeats
        )
        next_repeat_id += len(repeat_counts)
    shard_repeats = np.concatenate(shard_repeats)
    record_indices, repeat_indices = _inner_join_indices(
        piece_ids, shard_repeats["piece"]
    )
    responses = shard_repeats.take(repeat_indices)
    responses["piece"] = records["piece"][record_indices]
    return _REPEAT_CODEC.pack(
        responses, block_ids[record_indices], messages["receiver"][0].as_py()
    )


def _select_earliest_repeats(
    repeats: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """For each window of each piece, keep the covering repeat with the earliest document; ties go to the longest."""
    priority_order = np.lexsort((-repeats["length"].astype(np.int64), repeats["first"]))
    ranks, shifts = expand_counts(
        repeats["length"][priority_order].astype(np.int64) - window + 1
    )
    best_ranks = np.full(
        positions.max(initial=0) + shifts.max(initial=0) + 1, len(repeats)
    )
    np.minimum.at(best_ranks, positions[priority_order][ranks] + shifts, ranks)
    return repeats.take(
        priority_order[
            np.bincount(best_ranks, minlength=len(repeats))[: len(repeats)] > 0
        ]
    )


def _create_piece_codec(window: int) -> MessageCodec:
    key_fields = [
        ("drawer", "u1"),
        ("size", "<u2"),
        ("bytes", "u1", (max_fragment_length(window),)),
    ]
    record_dtype = np.dtype(
        [("key", key_fields), ("copies", "<i4"), ("first", "<i8"), ("piece", "<i4")]
    )
    return MessageCodec(
        record_dtype, compressed=True, text_bytes=record_dtype["key"].itemsize
    )


def _encode_anchor_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Pack the shard id into the upper 32 bits and the 28-bit anchor hash into the lower 32, above the tag bits."""
    return (hashes >> np.uint64(32)).view(np.int64) % shards << 32 | hashes.view(
        np.int64
    ) & (0xFFFFFFFF - _TAG_MASK)


def _deduplicate_records(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct record, sorted by record bytes, and every record's inverse index."""
    as_bytes = np.ascontiguousarray(keys.view(f"S{keys.itemsize}"))
    return np.unique(as_bytes, return_index=True, return_inverse=True)[1:]


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.append(np.sort(lookup_values), np.iinfo(np.int64).max)
    return lookup_values[np.searchsorted(lookup_values, values)] == values


def _aggregate_groups(
    group_ids: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``counts`` and the minimum of ``doc_ids`` for each zero-based group id."""
    totals = np.bincount(group_ids, counts).astype(np.int64)
    min_doc_ids = np.full(len(totals), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids.astype(np.int64))
    return totals, min_doc_ids


def _inner_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of an inner join between two arrays of small non-negative integer keys."""
    counts = np.bincount(right, minlength=left.max(initial=0) + 1)
    left_indices, ranks = expand_counts(counts[left])
    return (
        left_indices,
        np.argsort(right)[(np.cumsum(counts) - counts)[left[left_indices]] + ranks],
    )
