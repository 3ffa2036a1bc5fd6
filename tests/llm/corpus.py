"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "ze", "ßä", "é"]


def words(
    rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words from a small fixed list."""
    edited_words = text.split()
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = rng.choice(["one", "two", "three"])
    return " ".join(edited_words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    column_names = [
        "count",
        "line",
        "words",
        "size",
        "digest",
        "token",
        "held",
        "component",
        "row",
        "version",
        "`odd.name`",
    ]
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in column_names))
