"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from macroframe.session import create_small_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, blank and wordless texts, non-BMP characters, and letters on which Unicode and ASCII case folding differ.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "?!",
    "\x00",
    "😀 𝔘𝔫𝔦 😀",
    "﻿İSTANBUL K Straße ΣΑΣ x\x85y",
    "a",
    "a",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words with very few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_sentence(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words)).capitalize() + "."


def lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def random_strings(fragments: list[str], count: int, max_fragments: int) -> list[str]:
    """Generate strings by concatenating randomly sampled fragments."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
