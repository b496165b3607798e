"""Builders for small corpora. All texts, chat turns and insults in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.sources.literal import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "kept",
        "key",
        "content",
        "count",
        "score",
        "toxic",
        "piece",
        "data",
    ),
    *(
        "weight",
        "node",
        "root",
        "group",
        "token_ids",
        "digest",
        "part",
        "start",
        "draw",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "Ünï©ödé 𝔘 👩‍👩‍👧 é́ \x00\x1c\x85 ",
    "it's  <|endoftext|>'",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    columns = StructType.fromDDL(schema).names
    df = create_literal_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(3)
    return df.withColumns(
        {c: F.lit("extra") for c in CONFLICTING_COLUMNS if c not in columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfgh", k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
