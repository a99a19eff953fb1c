"""Load a catalog table using caller-supplied SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tillstar.warehouse.catalog import quote_identifier


def load_table(
    spark: SparkSession,
    schema: str,
    table: str,
    statement: str,
    truncate: bool = False,
    parameters: Mapping[str, Any] | None = None,
) -> None:
    """Run ``statement`` with ``{schema}`` and ``{table}`` substituted, optionally truncating first.

    Identifiers are quoted and other braces are left as is. ``parameters`` binds ``:name`` markers.
    """
    identifiers = {"schema": quote_identifier(schema), "table": quote_identifier(table)}
    rendered_sql = re.sub(
        r"\{(schema|table)\}", lambda match: identifiers[match[1]], statement
    )
    if truncate:
        spark.sql(f"TRUNCATE TABLE {identifiers['schema']}.{identifiers['table']}")
    spark.sql(rendered_sql, args=dict(parameters or {}))
