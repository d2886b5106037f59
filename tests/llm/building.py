"""Builders for small test corpora. All texts, addresses and numbers in this folder are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
    ),
    "pages": pa.schema({"page_id": LONG, "url": TEXT, "html": TEXT}),
    "embeddings": pa.schema({"vec_id": LONG, "embedding": pa.list_(pa.float32())}),
    "benchmark": pa.schema({"item_id": LONG, "text": TEXT}),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "one",
    "  leading and trailing   ",
    "a\n  b \n\n c\r\nd  e   f　 g",
    "▁marked ▁ by hand▁",
    "nul\x00byte ﻿mark � é",
    "漢字とかな 😀🏎️ Привет мир é è",
    "it's <|endoftext|>  <|endoftext|> </s> <unk> 12345",
    "wide" + " " * 70 + "gap",
    "x" * 9000,
]


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(table("documents", rows))


def write(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return documents covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, random_text(1, 40_000)]
    return [
        *enumerate(texts),
        (4, "one"),
        (4, "another"),
        (None, "one"),
        (None, None),
        (-7, "below zero"),
    ]
