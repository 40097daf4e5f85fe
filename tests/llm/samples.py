"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names used internally by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "size score row step count words lines runs class_id toxic position item n target p draw "
    "removed start label labels block _id _route _slice _metadata source_key a.b"
).split()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from texts keyed by `doc_id`.

    Adds duplicate rows, nulls and conflicting columns, none of which should affect results.
    """
    rows = list(texts.items())
    rows += [
        *rows[:2],
        *[(doc_id, None) for doc_id, _ in rows[-1:]],
        (None, "a text without an id"),
    ]
    return with_conflicting_columns(
        make_df(spark, rows[::-1], "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def read_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_tables(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        df = make_df(spark, tables.get(name, []), schema)
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
