"""Helpers for building small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "ki", "mo", "ta", "shi", "no", "ru"],
    "vé": ["vé", "lou", "eau", "ri", "que", "an", "de"],
    "zr": ["zr", "ov", "pra", "sk", "no", "ich", "de"],
}
# Output and intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "digest",
    "size",
    "copies",
    "score",
    "count",
    "content",
    "Shard",
    "a.b",
)


def generate_text(seed: int, num_words: int = 60, lang: str = "ka") -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(1, 5) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_df_with_colliding_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, *extra_names: str
) -> DataFrame:
    """Build a DataFrame with extra columns to test for column name collisions."""
    df = make_df(spark, rows, schema)
    columns_to_add = (
        name for name in (*COLLIDING_COLUMNS, *extra_names) if name not in df.columns
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in columns_to_add))
