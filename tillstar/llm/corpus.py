"""Helpers for reading corpus tables and for identifying and joining documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, xxhash64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_hash() -> Column:
    """Hash the text into a compact key that distinguishes documents with duplicate or null ids."""
    return xxhash64(text_or_empty())


def join_documents(
    documents_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Join on ``doc_id`` and ``text_hash``, using null-safe equality for the id."""
    results_df = results_df.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = expr("doc_id <=> found_id AND text_hash = found_hash")
    return documents_df.join(results_df, join_condition, how).drop(
        "found_id", "found_hash"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id's CRC-32 modulo ``n_folds`` is ``fold``. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))
