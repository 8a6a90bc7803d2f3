"""Credential detection and redaction using a trigram index.

The index is partitioned by document, as in code search: each task indexes the texts it has read, intersects
posting lists for every rule, and runs a rule's regex only on its candidates. No text is shuffled, frequent
trigrams cause no skew, and an additional rule with mandatory trigrams costs almost nothing.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.buffers import Strings
from tiffin.llm.rows import with_struct_fields
from tiffin.llm.trigrams import TrigramIndex, build_trigram_query

MASK = "[REDACTED]"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    A match counts if its capture ``group``, by default the whole match, has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches, skipping those that are too short."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of some common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=:,\s]|-(?!-))*+(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add ``secrets`` (the ``kind``, ``start`` and ``end`` of every match) and ``redacted_text``.

    Offsets are in code points, the end is exclusive, and spans are ordered by start and then by rule. Spans of
    different rules may overlap; ``redacted_text`` replaces overlapping spans with a single ``MASK``. The result is the
    same as running every rule over every full text.

    A null text has no secrets and stays null. Rows are scanned independently, so duplicate rows get the same result.
    Empty input gives empty output, and existing columns with the output names are replaced.
    """
    scanned = with_struct_fields(documents, _scan(rules))
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Redact ``text`` as ``find_secrets`` does, keeping the same rows and columns."""
    return documents.withColumn("text", F.coalesce(_scan(rules).redacted_text, "text"))


def _scan(rules: Sequence[SecretRule]) -> Column:
    """Return a struct column of secret spans and redacted text.

    The redacted text is null if there are no secrets, to avoid serializing unchanged text back from Python.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    vocabulary = set().union(*(query.trigrams() for query in queries))

    @F.arrow_udf(
        "struct<secrets: array<struct<kind: string, start: int, end: int>>, redacted_text: string>"
    )
    def scan_udf(texts: pa.Array) -> pa.Array:
        index = TrigramIndex(Strings.of(texts), vocabulary)
        candidate_rules = defaultdict(list)
        for rule, query in zip(rules, queries, strict=True):
            for row in index.candidates(query).tolist():
                candidate_rules[row].append(rule)
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, row_rules in candidate_rules.items():
            text = (texts[row].as_py() or b"").decode(errors="replace")
            if spans := [
                (rule.kind, *span) for rule in row_rules for span in rule.spans(text)
            ]:
                secrets[row] = sorted(spans, key=lambda span: span[1])
                redacted[row] = _mask_spans(text, secrets[row])
        columns = [
            pa.array(secrets, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["secrets", "redacted_text"])

    return scan_udf(F.col("text").cast("binary"))


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
