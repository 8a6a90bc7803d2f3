"""Test SimHash fingerprints, the anchor-point join and near-duplicate groups against brute-force implementations."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import generate_prose, stored, create_documents_df, words
from tests.support import bag, create_df, get_physical_plan
from tiffin.llm.covering import HammingCode, find_near_pairs
from tiffin.llm.queries import near_duplicates
from tiffin.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    compute_simhash,
)


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (
            fingerprints[left_id] ^ fingerprints[right_id]
        ).bit_count() <= 2 and components[left_id] != components[right_id]:
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two\x0bWORDS",
        "a b c d",
        "ÄB\xa0c\x1cd e\x85f g",
        "a b " * 20_000 + "c",
    ],
)
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize("order, distance", [(3, 2), (5, 0), (5, 2), (5, 3), (6, 2)])
def test_each_near_pair_is_found_once_for_any_hamming_code(spark, order, distance):
    rng = random.Random(order)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    bits = [0, 1, 30, 31, 32, 62, 63, *rng.sample(range(2, 30), 3)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
        for centre in centres
        for n in range(40)
    }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected = [
        (low, high)
        for low, high in combinations(signed_values, 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_near_pairs(
        create_df(spark, "fingerprint BIGINT", zip(signed_values)),
        distance,
        HammingCode(order),
    )
    assert bag(pairs_df) == bag(expected)
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "NestedLoop" not in get_physical_plan(pairs_df)


def test_hamming_code_is_perfect_and_its_order_scales_with_corpus_size(spark):
    assert sorted(
        row.syndrome for row in HammingCode(5).offsets(spark, 1).collect()
    ) == list(range(32))
    assert [HammingCode.suiting(count).order for count in (0, 10**9, 10**11)] == [
        5,
        5,
        6,
    ]


def test_near_duplicate_groups_are_transitive(spark):
    tokens = words(1, 1700)
    chain = [" ".join(tokens[start : start + 1500]) for start in range(120)]
    rows = list(
        zip(
            random.Random(1).sample(range(-50, 500), 130),
            [*chain, *[generate_prose(2)] * 6, generate_prose(3), None, "", " "],
        )
    )
    expected = brute_force_groups(rows)
    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        (fingerprint ^ fingerprints[component_id]).bit_count() > 2
        for _, fingerprint, component_id in expected
    )
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert bag(
        (row.key.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == bag(expected)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    third = generate_prose(3)
    rows = [
        (None, first),
        (7, first),
        (5, first),
        (5, first),
        (5, second),
        (None, third),
        (None, third),
        (9, None),
        (8, ""),
    ]
    assert bag(drop_near_duplicates(create_documents_df(spark, rows))) == bag(
        [(5, first), (5, second), (None, third), (8, "")]
    )


def test_query_matches_brute_force_on_sample(spark, small_sample):
    expected = brute_force_groups(stored(small_sample, "documents", "doc_id", "text"))
    assert bag(near_duplicates(spark, small_sample)) == bag(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
