"""Helpers for generating small synthetic corpora and reading test data."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ri",
    "vo",
    "bé",
    "ßu",
    "zen",
    "dor",
    "pla",
    "ft",
]


def words(seed, count: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, word_count: int = 120, syllables=SYLLABLES) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(seed, word_count, syllables)
    sentences = [
        " ".join(tokens[start : start + 10]) + "." for start in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ``doc_id`` values starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", rows).repartition(3)


def values_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def stored(sf_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read ``columns`` from a sample Parquet table and return the rows as sorted tuples."""
    return sorted(
        zip(
            *pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
