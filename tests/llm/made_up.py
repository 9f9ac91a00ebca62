"""Synthetic test documents: text built from random syllables, and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu ña pé ri so tü va we xi yo zu 語 the and".split()
)

# Names that the operators also use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "address",
    "key",
    "start",
    "end",
    "word",
    "row",
    "node",
    "text_key",
    "others",
    "a.b",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllable_counts = [rng.randint(1, 4) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def awkward() -> list[Document]:
    """Return edge cases: nulls, blanks, long text, shared passages, duplicate texts, rows and ids."""
    passage = generate_text(70, 1)
    long_text = generate_text(30_000, 2)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (-3, "One"),
        (8, "one TWO"),
        (
            9,
            "Ünïcödé İ ΣΑΣ e\u0301 🙂\x00 a\u00a0b it's 2024,\r\n\n   <|endoftext|>  end ",
        ),
        (10, f"{generate_text(40, 3)} {passage} {generate_text(40, 4)}"),
        (11, f"{generate_text(33, 5)}\n{passage}. {passage}"),
        (12, passage),
        (12, passage),
        (13, generate_text(60, 6)),
        (13, f"{generate_text(9, 7)} {passage}"),
        (None, passage),
        (None, None),
        (20, long_text),
        (2**62, f"{long_text[:90_000]}!{long_text[90_000:]}"),
        (21, "ab" * 700),
        (22, "ba" * 300 + " " + "=" * 200),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with passthrough columns that every operator must preserve."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_checked_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the passthrough columns are unchanged and return `columns` as sorted rows."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
