"""Synthetic test documents in three artificial languages."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from parcelstar.operators.relational import create_small_dataframe
from tests.support import source

SYLLABLES = {
    "aa": "the ing er an on st re ly wh ou".split(),
    "bb": "eau qué oi ç ier aux è vi tre ê".split(),
    "cc": "sch ü keit ung pf ß zu ä ge tz".split(),
}

# Column names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "key _key copy Group owner spans found counts findings content shard slot size row ids"
    " n_tokens score fingerprint kept _salt index word"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate random words, punctuation and newlines. Texts with the same seed share a prefix."""
    rng = Random(str(seed))
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        + rng.choice([" "] * 10 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).rstrip()


@cache
def odd_rows() -> tuple[Doc, ...]:
    """Return regular documents plus at least one for each edge case."""
    languages = list(SYLLABLES)
    regular_docs = [
        Doc(n, generate_text(n, 60 + 9 * n, languages[n % 3]), languages[n % 3])
        for n in range(18)
    ]
    return (
        *regular_docs,
        regular_docs[3],
        Doc(4, generate_text("another text under a used id", 80)),
        Doc(20, None),
        Doc(21, None, None, None),
        Doc(22, ""),
        Doc(23, " \t\n\r\x0b\x0c "),
        Doc(24, "12 345 ... 6 ™ Ⅳ"),
        Doc(25, "One"),
        Doc(26, "TWO  Wörds\n"),
        Doc(
            27,
            "a\0b 👍🏽 漢字かな e\u0301 \u00a0 x\u2003 y\x85 z <|endoftext|> <s> it's\n \n  ﬁ ",
        ),
        Doc(28, regular_docs[6].text, "aa", "books"),
        Doc(29, regular_docs[15].text + " extra"),
        Doc(30, generate_text("very long", 40_000)),
        Doc(31, "a" * 30_000),
        Doc(32, "tick tock " * 500),
        Doc(33, generate_text("no label", 70, "bb"), None),
        Doc(None, generate_text("no id", 90)),
        Doc(None, regular_docs[9].text),
        Doc(-(2**63), generate_text("least id", 70)),
        Doc(2**63 - 1, generate_text("greatest id", 70)),
    )


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of documents with `n_chars` and the `CLASHING_COLUMNS`."""
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_COLUMNS}
    return df.withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    ).coalesce(2)


def sample_rows(data_dir: str) -> list[Doc]:
    return [
        Doc(*row) for row in source("documents", data_dir)[list(Doc._fields)].to_numpy()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_retained_docs(filtered_df: DataFrame, input_df: DataFrame) -> list[Doc]:
    """Collect a filter's output, asserting that it preserves all columns of `input_df`."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = filtered_df.collect()
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHING_COLUMNS)
    assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
    return [Doc(*row[:4]) for row in rows]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
