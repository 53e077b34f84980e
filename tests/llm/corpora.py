"""Helpers for building small test corpora. All texts, pages and labels in these tests are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """component_id copy count document draw fingerprint found identity ids label length name offset
    part payload piece position predicted rank row score sequence_id site start term""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34",
    "Word",
    "two WORDS",
    "ÄÖ İı ß 🌳 e\u0301",
    "a\x00b\xa0c\u2003 d\x1ce",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "th an er on re in ed st ou ing"
) -> str:
    """Generate reproducible text from words made of random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice([""] * 12 + [",", "."]) for word in words
    ).capitalize()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own, and coalesce to two partitions."""
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *(lit("mine").alias(name) for name in extra_columns)
    ).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(frame(spark, "doc_id long, text string", rows))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0 and append edge cases, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(99, 30_000)]))
    return [
        *rows,
        rows[0],
        (1, generate_text(98, 40)),
        (None, rows[1][1]),
        (None, generate_text(97, 40)),
        (None, None),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    return lower_ascii(text).encode().split()
