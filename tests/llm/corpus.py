"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widthwise.llm.tables import SCHEMAS

COMMON_WORDS = "the of and to a in is that it for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Ünï cödé 日本語 😀 \x00 \x1c\x85 İ end\n\nend\n\nend\r\nend",
    "x" * 100_000,
    "7" * 100_000,
    "so very long a text " * 8_000,
    "twin rows say the same",
    "twin rows say the same",
]

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMNS = "kept n_words spans row id wins fingerprint token_ids licenses pii_spans template _salt _parts".split()


def prose(seed: int, n_words: int = 150) -> str:
    """Generate sentences of common and random words. Different seeds produce dissimilar texts."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices("bcdeghlmnoprstu", k=6))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    rows = [
        (doc_id, text, "en", "test", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
