"""Small test corpora and helpers. All text, including insults and personal data, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pollweave.llm.encoding import tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "é É ß 調べ 🙂 é   x  y \x00 \x1c z\u0085 w ",
    "it's <|endoftext|> <s> </s> ▁ \x7f \x7f #&",
    " " * 700 + "a" * 900 + "=-" * 300 + "\r" * 5,
]
# Column names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "_result",
    "_page",
    "_key",
    "_salt",
    "site",
    "lines",
    "region",
    "row",
    "a.b `c",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    words = (
        str(rng.randrange(vocabulary)).translate(
            str.maketrans("0123456789", "bqzxwkjvfg")
        )
        for _ in range(num_words)
    )
    return " ".join(f"u{word}" for word in words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def reference_token_ids(
    name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]
