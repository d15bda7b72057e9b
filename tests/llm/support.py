"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "_doc",
    "fields",
    "identity",
    "id",
    "key",
    "hash",
    "at",
    "first",
    "starts",
    "removed",
    "chunks",
    "root",
    "fingerprint",
    "range",
    "tie",
    "copy",
    "page",
    "proposals",
    "span",
    "x",
    "label",
    "item",
    "given",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Two  words\r\n",
    "Ünï\x0bcödé\x0c日本語\xa0🙂 a\x1cb \x85 c\x00d",
    "w" * 3000,
)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", list(rows)).repartition(
        num_partitions
    )


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES})


def assert_colliding_columns_unchanged(df: DataFrame) -> None:
    assert {tuple(row) for row in df.select(*INTERNAL_COLUMN_NAMES).collect()} == {
        tuple(f"my {name}" for name in INTERNAL_COLUMN_NAMES)
    }


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, per_line: int | None = None) -> str:
    """Generate `num_words` random words. Texts from different seeds have no passages in common."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghilmnoprstuéü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    words_per_line = per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
