"""Tests comparing the MinHash searches for benchmark items and license notices with exact containment."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpora import documents, values_by_doc_id, generate_prose, stored, words
from tests.support import bag, create_df
from tiffin.llm import containment
from tiffin.llm.containment import min_required_shingles
from tiffin.llm.decontamination import SizePartition, find_leaks
from tiffin.llm.license_templates import TEMPLATES
from tiffin.llm.licenses import Banding, find_licenses
from tiffin.llm.queries import benchmark_leaks, license_notices

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
TEMPLATE_SCHEMA = "license STRING, family STRING, text STRING"


def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_containment(texts, targets, width):
    """For each text, yield the sorted (target name, containment) pairs with a containment of at least 0.8."""
    target_shingles = [(name, shingles(text, width)) for name, text in targets]
    for doc_shingles in (shingles(text, width) for text in texts):
        scores = [
            (name, len(target & doc_shingles) / len(target))
            for name, target in target_shingles
            if target
        ]
        yield sorted((name, score) for name, score in scores if score >= 0.8)


def generate_quoting_texts(passages, count):
    """Yield texts of varying length that embed a passage verbatim, truncated, or with one word replaced."""
    rng = random.Random(1)
    for seed in range(count):
        passage_words = rng.choice(passages).split()
        if seed % 3 == 1:
            passage_words = passage_words[
                : round(len(passage_words) * rng.uniform(0.7, 1))
            ]
        if seed % 3 == 2:
            passage_words[rng.randrange(len(passage_words))] = "other"
        filler_words = words(seed + 0.5, rng.choice([0, 3, 50, 2000]))
        offset = rng.randint(0, len(filler_words))
        yield " ".join(filler_words[:offset] + passage_words + filler_words[offset:])


@pytest.mark.parametrize("broadcast_rows", [containment.MAX_BROADCAST_ROWS, 0])
def test_find_leaks_matches_brute_force_for_all_item_sizes(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(containment, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = [
        (size, " ".join(words(size, size)))
        for size in (5, 6, 9, 12, 13, 20, 21, 36, 37, 70, 140, 600)
    ]
    texts = list(generate_quoting_texts([text for _, text in items], 240))
    expected = list(brute_force_containment(texts, items, 5))
    assert 100 < sum(map(bool, expected)) < 200
    assert (
        values_by_doc_id(
            find_leaks(
                documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items)
            ),
            "leaks",
        )
        == expected
    )


def test_find_leaks_is_robust_to_case_punctuation_and_repetitive_filler(spark):
    item = "What is the airspeed of a swallow, if it carries nothing at all?"
    texts = [
        f"{filler} " * 200 + "!! ".join(item.upper().split()) + f" {filler}" * 200
        for filler in words(1, 40)
    ]
    assert all(
        values_by_doc_id(
            find_leaks(
                documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
            ),
            "contaminated",
        )
    )


def test_find_leaks_handles_null_duplicate_short_and_empty_items(spark):
    long_text = generate_prose(1, 20)
    docs = documents(
        spark, [long_text, "Yes, indeed.", "yes indeed it is so", "", None]
    )
    items = [
        (1, long_text),
        (1, long_text),
        (1, f"{long_text} more"),
        (None, long_text),
        (2, "yes indeed"),
        (3, None),
        (4, "?!"),
    ]
    leaks = values_by_doc_id(
        find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items)), "leaks"
    )
    assert leaks == [[(None, 1.0), (1, 1.0)], [(2, 1.0)], [], [], []]
    assert not any(
        values_by_doc_id(
            find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, [])), "contaminated"
        )
    )


def test_tuned_sketch_size_is_smallest_that_meets_miss_rate():
    sketch_size = SizePartition.tuned(
        span=32, fewest_shingles=20, threshold=0.8, miss_rate=0.05
    ).sketch_size
    rng = random.Random(1)
    miss_rates = [
        sum(min(rng.sample(range(64), size)) >= 16 for _ in range(20_000)) / 20_000
        for size in (sketch_size, sketch_size - 1)
    ]
    assert miss_rates[0] <= 0.05 < miss_rates[1]


def test_benchmark_leaks_query_matches_brute_force_on_sample(spark, sample):
    texts = [text for _, text in stored(sample, "documents", "doc_id", "text")]
    expected = list(
        brute_force_containment(
            texts, stored(sample, "benchmark", "item_id", "text"), 5
        )
    )
    expected_rows = [
        (bool(matches), ",".join(str(item_id) for item_id, _ in matches))
        for matches in expected
    ]
    assert (
        any(expected)
        and values_by_doc_id(benchmark_leaks(spark, sample), "contaminated", "item_ids")
        == expected_rows
    )


@pytest.mark.parametrize("window", [3, 4, 8])
def test_banding_jaccard_bound_holds_for_all_alignments_and_missing_shingles(window):
    banding = Banding(window=window)
    for length in range(1, 18):
        width = min(window, length)
        stride = max(1, width // 2)
        for missing in combinations(
            range(length), length - min_required_shingles(length, banding.threshold)
        ):
            present = set(range(length)) - set(missing)
            for offset in range(stride):
                overlap = max(
                    len(present & set(range(start, start + width)))
                    for start in range(offset - 2 * stride, length, stride)
                )
                assert overlap / (2 * width - overlap) >= banding.resemblance(length)
        assert (1 - banding.resemblance(length) ** banding.rows) ** banding.bands(
            length
        ) <= banding.miss_rate


@pytest.mark.parametrize("banding", [Banding(), Banding(window=8, rows=3)])
def test_find_licenses_matches_brute_force(spark, banding):
    templates = [
        (f"L{size}", " ".join(words(size, size)))
        for size in (3, 4, 5, 6, 7, 8, 12, 20, 40, 160)
    ]
    texts = list(generate_quoting_texts([text for _, text in templates], 180))
    rows = [(name, None, text) for name, text in templates] * 2 + [
        (None, None, texts[0]),
        ("empty", None, None),
    ]
    result_df = find_licenses(
        documents(spark, texts), create_df(spark, TEMPLATE_SCHEMA, rows), banding
    )
    assert values_by_doc_id(result_df, "licenses") == list(
        brute_force_containment(texts, templates, 3)
    )


def test_each_builtin_notice_matches_only_its_own_license(spark):
    texts = [
        f"{generate_prose(seed, seed)}\n/* {notice.upper()} */ {generate_prose(-seed)}"
        for seed, (*_, notice) in enumerate(TEMPLATES)
    ]
    texts += [
        "The MIT campus. Some rights reserved. A license to drive.",
        "All rights reserved. CC0 1.0 Universal",
    ]
    expected = [(name, [(name, 1.0)]) for name, *_ in TEMPLATES]
    expected += [(None, []), ("CC0-1.0", [("CC0-1.0", 1.0), ("Proprietary", 1.0)])]
    assert (
        values_by_doc_id(find_licenses(documents(spark, texts)), "license", "licenses")
        == expected
    )


def test_find_licenses_returns_no_matches_without_templates(spark):
    result_df = find_licenses(
        documents(spark, ["All rights reserved."]),
        create_df(spark, TEMPLATE_SCHEMA, []),
    )
    assert bag(result_df.select("license", "licenses")) == bag([(None, [])])


def test_license_query_finds_every_notice_in_sample(spark, sample):
    markers = {
        "MIT": "MIT L",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
        "Proprietary": "All rights",
    }
    texts = [text for _, text in stored(sample, "documents", "doc_id", "text")]
    expected = [
        next((name for name, marker in markers.items() if marker in text), None)
        for text in texts
    ]
    assert (
        any(expected)
        and values_by_doc_id(license_notices(spark, sample), "license") == expected
    )
