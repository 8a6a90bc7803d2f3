"""Test suffix arrays, fragment splitting and repeat removal against brute-force implementations."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    values_by_doc_id,
    generate_prose,
    stored,
    create_documents_df,
)
from tests.support import bag
from tiffin.llm import minimizers, repeat_tasks
from tiffin.llm.buffers import Strings
from tiffin.llm.minimizers import split_into_fragments, max_fragment_length
from tiffin.llm.queries import repeat_removal
from tiffin.llm.repeats import ShardingConfig, find_repeats, remove_repeats
from tiffin.llm.suffix_array import find_maximal_repeats


def brute_force_remove_repeats(rows, min_length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in encoded:
        removal_mask = [False] * len(text)
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def generate_overlapping_texts(seed, count):
    """Generate texts from random substrings of a few shared sources, including single-character and NUL-byte runs."""
    rng = random.Random(seed)
    sources = [generate_prose(i, 60) for i in range(4)] + [
        "a" * 200,
        "ab" * 90,
        "\0" * 70,
        "日本語" * 30,
    ]

    def sample_substring():
        source = rng.choice([*sources, generate_prose(rng.random(), 20)])
        return source[
            (start := rng.randrange(len(source))) : start
            + rng.choice([20, 49, 50, 51, 150])
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(8)))
        for _ in range(count)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab\0", max_size=9), st.integers(1, 2), max_size=5),
    st.integers(1, 3),
)
def test_interval_tree_yields_exactly_the_maximal_repeats_with_all_occurrences(
    copy_counts, min_length
):
    texts = list(copy_counts)
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                for copy_index in range(copy_counts[text]):
                    sentinel = (text_index, copy_index)
                    left, right = text[start - 1] if start else sentinel, text[
                        end : end + 1
                    ] or sentinel
                    occurrences_by_substring[text[start:end]].append(
                        (left, right, (text_index, start, end - start))
                    )
    expected = [
        sorted({location for *_, location in occurrences})
        for occurrences in occurrences_by_substring.values()
        if len({left for left, *_ in occurrences}) > 1
        and len({right for _, right, _ in occurrences}) > 1
    ]

    repeats = find_maximal_repeats(
        Strings.of(pa.array(texts, pa.string())),
        np.array(list(copy_counts.values())),
        min_length,
    )
    rows = zip(*(column.tolist() for column in repeats))
    assert sorted(
        sorted(row[1:] for row in group)
        for _, group in groupby(rows, lambda row: row[0])
    ) == sorted(expected)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(
    monkeypatch, window
):
    monkeypatch.setattr(minimizers, "_SLICE_BYTES", 97)
    texts = [text.encode() for text in generate_overlapping_texts(window, 60)]
    anchors, seen = {}, []
    for text_index, start, size, anchor in zip(
        *split_into_fragments(Strings.of(pa.array(texts)), window)
    ):
        assert window <= size <= max_fragment_length(window)
        for position in range(start, start + size - window + 1):
            assert (
                anchors.setdefault(
                    texts[text_index][position : position + window], anchor
                )
                == anchor
            )
            seen.append((text_index, position))
    assert seen == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    "length, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(2000, 10_000)),
        (50, ShardingConfig(3000, 3)),
        (9, ShardingConfig(5000, 20)),
    ],
)
def test_removal_matches_brute_force_regardless_of_sharding(spark, length, sharding):
    texts = generate_overlapping_texts(1, 150)
    rows = [(1000 * (i * 37 % 150) - 5000, text) for i, text in enumerate(texts)]
    rows += [
        *rows[:9],
        (rows[20][0], texts[21]),
        (None, texts[22]),
        (2**62, texts[23]),
        (1, None),
        (2, ""),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), length, sharding
    ).select("doc_id", "removed_spans", "kept_bytes")
    assert bag(result_df) == bag(brute_force_remove_repeats(rows, length))


def test_min_repeat_length_is_50_bytes_and_matches_do_not_span_documents(spark):
    passage = "".join(map(str, range(30)))
    texts = [
        f"<{passage}è",
        f"[{passage}é!",
        f"({passage[:49]})",
        passage[:25],
        passage[25:],
        "xy" * 100,
    ]
    assert values_by_doc_id(remove_repeats(documents(spark, texts)), "kept_text") == [
        texts[0],
        "[!",
        *texts[2:],
    ]


def test_repeat_group_lists_all_occurrences_not_only_adjacent_ones(spark):
    texts = [text.encode() for text in generate_overlapping_texts(2, 40)]
    groups = defaultdict(list)
    for row in find_repeats(
        documents(spark, [text.decode() for text in texts]),
        sharding=ShardingConfig(1500),
    ).collect():
        groups[row.repeat_id].append(row)
    assert len(groups) > 20
    for members in groups.values():
        (substring,) = {
            texts[row.key.doc_id][row.start : row.start + row.length] for row in members
        }
        locations = [
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text))
            if text.startswith(substring, offset)
        ]
        is_periodic = len(set(substring)) < 10
        assert (
            sorted((row.key.doc_id, row.start) for row in members) == locations
            or is_periodic
        )
        first_doc_id = min(row.key.doc_id for row in members)
        assert {(row.occurrences, row.first_doc_id) for row in members} == {
            (len(members), first_doc_id)
        }


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(2000, crowded_above=1)]
)
def test_passage_and_its_more_frequent_substring_are_separate_maximal_repeats(
    spark, sharding
):
    passage = generate_prose(1, 300, syllables="abcdefgh")
    quote = passage[500:570]
    texts = [f"<{passage}>", f"[[{passage}]", f"({quote})", f"{passage}!"]
    repeats_df = find_repeats(documents(spark, texts), sharding=sharding).select(
        "length", "occurrences", "key.doc_id", "start"
    )
    passage_repeats = [
        (len(passage), 3, *location) for location in ((0, 1), (1, 2), (3, 0))
    ]
    assert bag(repeats_df) == bag(
        passage_repeats
        + [(70, 4, *location) for location in ((0, 501), (1, 502), (2, 1), (3, 500))]
    )


def test_phrase_shared_by_all_documents_does_not_cause_shard_skew():
    phrase = "one phrase that every single document has".center(49, "=")
    texts = [
        f"{generate_prose(seed, 8)}{phrase}{generate_prose(seed + 0.5, 8)}"
        for seed in range(2000)
    ]
    table = pa.table(
        {"block": [0] * len(texts), "doc_id": range(len(texts)), "text": texts}
    )
    block = repeat_tasks.Block(table, window=50, shards=40)
    anchors = block.announce_anchors()
    duplicate_anchors = pa.concat_tables(
        repeat_tasks.find_duplicate_anchors(anchors[i : i + 1], 100)
        for i in range(len(anchors))
    )
    shard_sizes = np.bincount(
        repeat_tasks.SharedPieces(block, duplicate_anchors).receivers
    )
    assert shard_sizes.max() < 2 * shard_sizes.mean()


def test_query_matches_brute_force_on_sample(spark, small_sample):
    rows = stored(small_sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 50)
        )
    ]
    assert bag(repeat_removal(spark, small_sample)) == bag(expected)
