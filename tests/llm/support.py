"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reelkeep.llm.queries import default_tokenizer
from reelkeep.workspace import create_report_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "count",
        "row",
        "order",
        "lines",
        "removed",
        "n_removed",
        "fingerprint",
        "shard",
    ),
    *(
        "component_id",
        "item_id",
        "toxic",
        "length",
        "offset",
        "lot",
        "word",
        "id",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows, num_partitions: int = 2) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    df = create_report_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long n-grams in practice."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\v\f"),
    (-4, "Ünï cödé WORD 語 🙂 a\x00b İ <|endoftext|> it's"),
    (-3, generate_text(-3, 40_000)),
    (-2, "one row twice"),
    (-2, "one row twice"),
    (-1, "a lesser text"),
    (-1, "the greater text"),
    (-1, None),
    (2**62, "x" * 3000),
    (None, "no id"),
    (None, None),
]


def texts_by_id(rows) -> dict[int, str]:
    """Deduplicate rows by non-null ID, keeping the maximum text and treating null text as empty."""
    texts: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def split_into_words(text: str, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_token_ids(text: str, path: str | None = None) -> list[int]:
    return (
        _tokenizer(path or default_tokenizer())
        .encode(text, add_special_tokens=False)
        .ids
    )


def checksum(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
