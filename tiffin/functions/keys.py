"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_composite_key(*columns: str) -> Column:
    """Encode a composite key as one string, or null if any part is null.

    Length prefixes prevent collisions between keys such as ("a", "bc") and ("ab", "c").
    """
    *leading_parts, last_part = [f"string(`{name}`)" for name in columns]
    return F.expr(
        " || ".join(
            [
                *[f"octet_length({part}) || ':' || {part}" for part in leading_parts],
                last_part,
            ]
        )
    )


def surrogate_key(*columns: str) -> Column:
    """Return a 128-bit hash of a business key.

    A sequence would require central coordination. A hash is deterministic across executors, runs
    and retries, so keys stay stable without a lookup.
    """
    return F.md5(encode_composite_key(*columns))
