"""Synthetic text generators and small DataFrames for testing the corpus operators."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Null, blank and very short texts, plus unusual whitespace and Unicode characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one\ttwo",
    "ÀB c \x1c 😀\x00 İ ß",
    "a\n\nb\n",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random words mixed with a few high-frequency stop words."""

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "In", "à"])
        return "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 11)))

    return " ".join(
        random_word() + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return frame(spark, "doc_id long, text string", records).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns(dict.fromkeys(names, lit("clutter")))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}
