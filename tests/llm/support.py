"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu hé ja ke li mo nu pa re si tö vu".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉCOLE École\N{NO-BREAK SPACE}école\x85\x1c İ",
    "\N{BYTE ORDER MARK}\N{GRINNING FACE} nul\0inside 漢字、かな。",
    "?!.,;",
]

# Column names that the operators use themselves and that could collide with input columns.
CONFLICTING_COLUMNS = """row text_hash fingerprint score spans base label held_out start end value kind token
    count band words units word copies found_id item_id ids payload content original""".split()

TABLES = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def words(chance: random.Random, count: int) -> list[str]:
    return chance.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(chance: random.Random, sentences: int) -> str:
    raw_sentences = (
        " ".join(words(chance, chance.randint(4, 16))) for _ in range(sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in raw_sentences)


def table(table_name: str, records: Iterable[Sequence]) -> pa.Table:
    schema = TABLES[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def frame(
    spark: SparkSession, table_name: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame for the table, adding dummy columns to expose column name collisions."""
    df = spark.createDataFrame(table(table_name, records)).coalesce(3)
    return df.withColumns(
        {column: lit("x") for column in CONFLICTING_COLUMNS if column not in df.columns}
    )


def create_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return frame(spark, "documents", records)


def create_labels_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("labels", records)).selectExpr(
        "doc_id", "quality AS label"
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in TABLES:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def sample(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def places(spans: Iterable) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in spans]
