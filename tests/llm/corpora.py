"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row rank size count score label draw identity copies kept fingerprint block bit length piece origin shard "
    "cues content page blocks spans number a.b"
).split()
WORDS = [
    prefix + suffix
    for prefix in "ba ke mi so tu ré".split()
    for suffix in "n la rim dos véu x ter ung".split()
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words drawn from a Zipf distribution."""
    words = rng.choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=num_words
    )
    return " ".join(
        word + rng.choice(["", "", "", rng.choice(WORDS), ",", "."]) for word in words
    ).capitalize()


def make_edge_case_rows() -> list[tuple]:
    """Generate (id, text, source) rows with nulls, blank and very long texts, and duplicate texts, ids and rows."""
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(1, 120)), f"s{i % 4}") for i in range(60)]
    long_text = "\n".join(prose(rng, 50) for _ in range(400))
    other_text = prose(rng, 80)
    return rows + [
        *[(100 + i, rows[3][1], "s0") for i in range(30)],
        *[
            rows[5],
            rows[5],
            (6, other_text, "s1"),
            (None, other_text, None),
            (None, prose(rng, 30), "É"),
        ],
        *[
            (200, None, "s1"),
            (201, "", None),
            (202, " \t\r\n\x0b\x0c", "blank"),
            (None, None, None),
        ],
        *[
            (203, long_text, "s2"),
            (204, long_text + " more", "s2"),
            (-(2**63), "One", ""),
            (2**63 - 1, "ONE", ""),
        ],
        (
            205,
            "İstanbul ÀÉ 😀 a\u00a0b \x00 c\u2028d <|endoftext|>  it's\x1c!\n\n 12",
            "s3",
        ),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame; `clashing` adds columns whose names may collide with an operator's own."""
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).coalesce(3)
    extra_cols = [F.lit(name).alias(name) for name in COLLIDING_COLUMNS] + [
        F.create_map(F.lit("k"), "doc_id").alias("tags")
    ]
    return docs.select("*", *extra_cols) if clashing else docs


def write_corpus(
    folder: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write the rows as the tables of a corpus folder, with one HTML page per document."""
    pages = [
        (doc_id, source, text and f"<article>{text}</article>")
        for doc_id, text, source in rows
    ]
    tables = {
        "documents": (
            rows,
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "pages": (
            pages,
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        ),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            pa.Table.from_struct_array(pa.array(records, pa.struct(schema))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
