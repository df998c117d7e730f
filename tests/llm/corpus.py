"""Synthetic texts and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än é ñ".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random pseudo-words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Deliberate edge cases: null or empty text, no words, control characters, rare scripts, and very long texts and words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "a",
    "  Two   SPACES\u00a0and ÉCOLE ΟΔΟΣ İ ▁ \x00\x1f\x85 it's 2024 ",
    "日本語 😀 \U00020000 e\u0301 ﬁ ① <|endoftext|> </s>",
    "x" * 20_000,
    generate_text(30_000, 99),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one row per text and sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("theirs") for name in [*column_names.split(), "with.dot"]}
    )
