"""Test trigram queries and secret scanning. All credentials in this file are fake."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, values_by_doc_id, generate_prose, stored
from tiffin.llm import trigrams
from tiffin.llm.buffers import Strings
from tiffin.llm.queries import secret_findings
from tiffin.llm.secret_scan import MASK, RULES, find_secrets, redact_secrets
from tiffin.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

EXAMPLES = {
    "assign": "API_KEY' : 'made/up+1",
    "access": "AKIA" + "MADEUP" * 2,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----",
    "github_token": "ghp_" + "madeup" * 6,
    "slack_token": "xoxb-" + "made-up" * 2,
    "stripe_key": "sk_live_" + "madeup" * 3,
    "google_key": "AIza" + "made-up" * 5,
    "jwt": ".".join(["eyJmadeupmadeup"] * 3),
    "bearer": "Bearer " + "madeup" * 4,
    "url_password": "://made:upword@",
}

ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "C",
        "abc",
        "é",
        ".",
        "[ab]",
        "[^a]",
        "[a-z]",
        r"\d",
        r"\b",
        "(?=a)",
        "(?i:cab)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(Strings.of(pa.array(texts, pa.string())), query.trigrams())
        .candidates(query)
        .tolist()
    )


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_trigram_prefilter_has_no_false_negatives(pattern, rng):
    texts = [
        "".join(rng.choices(["a", "b", "C", "abc", "é", "1", " ", "CAB"], k=6))
        for _ in range(300)
    ]
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_postings_are_intersected_within_a_text_and_across_slices(monkeypatch):
    monkeypatch.setattr(trigrams, "_SLICE_BYTES", 4)
    texts = ["tok", "en", None, "a TOKEN", "tok oke ken", "secret", "secre"]
    assert candidates("token|secret", texts) == [3, 4, 5]


def test_only_the_rule_without_required_trigrams_scans_plain_prose():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert [
        rule.kind
        for rule in RULES
        if candidates(rule.pattern, [generate_prose(1, 5000)])
    ] == ["hex"]


def test_each_secret_kind_is_found_with_code_point_offsets_at_end_of_long_text(spark):
    prefix = f"😀 {generate_prose(1, 30_000)} "
    findings = values_by_doc_id(
        find_secrets(documents(spark, [prefix + text for text in EXAMPLES.values()])),
        "secrets",
        "redacted_text",
    )
    assert list(EXAMPLES) == [rule.kind for rule in RULES]
    assert findings == [
        ([(kind, len(prefix), len(prefix + text))], prefix + MASK)
        for kind, text in EXAMPLES.items()
    ]


def test_short_matches_are_dropped_but_still_consume_their_text(spark):
    texts = ["token=1234567", "token=secret: 12345678", "to\u212aen=12345678"]
    texts += ["AKIA" + "X" * 11, "f" * 31, "F" * 32, "", None]
    assert values_by_doc_id(
        find_secrets(documents(spark, texts)), "secrets", "redacted_text"
    ) == [([], text) for text in texts]


def test_overlapping_spans_are_all_listed_and_masked_once(spark):
    docs = documents(spark, [f'a token = "{"0" * 32}" b {"1" * 32}'])
    assert values_by_doc_id(find_secrets(docs), "secrets") == [
        [("assign", 2, 43), ("hex", 11, 43), ("hex", 47, 79)]
    ]
    assert values_by_doc_id(redact_secrets(docs), "text") == [f'a {MASK}" b {MASK}']


@pytest.mark.parametrize(
    "unit", ["eyJ", "://a", "-----BEGIN PRIVATE KEY-----", "token ", "f" * 31 + " "]
)
def test_rules_stay_fast_on_adversarial_input(unit):
    start_time = time.process_time()
    for rule in RULES:
        list(rule.spans(unit * 30_000))
    assert time.process_time() - start_time < 5


def test_query_matches_full_scan_on_sample(spark, sample):
    def scan_text(text):
        assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        matches_by_kind = {
            "assign": [
                match
                for match in re.finditer(assign_pattern, text, re.I | re.A)
                if len(match[2]) >= 8
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 16
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
            ],
        }
        spans = sorted(
            (
                (kind, *match.span())
                for kind in matches_by_kind
                for match in matches_by_kind[kind]
            ),
            key=lambda span: span[1],
        )
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            *map(len, matches_by_kind.values()),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        scan_text(text) for _, text in stored(sample, "documents", "doc_id", "text")
    ]
    assert any(row[0] for row in expected)
    assert (
        values_by_doc_id(
            secret_findings(spark, sample),
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
        )
        == expected
    )
