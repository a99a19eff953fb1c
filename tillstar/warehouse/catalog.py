"""Register warehouse tables in the Spark catalog so analysts and tools can query them by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillstar.session import scratch_location
from tillstar.warehouse.store import Warehouse


def register_tables(warehouse: Warehouse, schema: str) -> None:
    """Register the model tables in ``schema``. Call again after a load to discover new partitions.

    These are external tables: no data is copied, and dropping one does not delete its files.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")
    for table in warehouse.model_tables():
        spec = table.spec
        table_name = f"{quote_identifier(schema)}.{table.spec.name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.columns}) USING {spec.file_format} "
            f"{partition_clause} LOCATION {_quote_literal(table.data_path)}"
        )
        if spec.partition_by:
            spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)


@contextmanager
def scratch_schema(spark: SparkSession) -> Iterator[str]:
    """Create a temporary schema in shared scratch space, and drop it with its contents on exit."""
    name = f"tillstar_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {name} LOCATION {_quote_literal(scratch_location(spark, 'schema'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP SCHEMA {name} CASCADE")


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
