"""Access to the shop's lines, facts and rates from either a warehouse or raw extracts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstar.sources.extracts import Extracts
from tillstar.warehouse.store import Warehouse


def open_shop(spark: SparkSession, location: str) -> Warehouse | Extracts:
    """Open the warehouse at ``location``, falling back to raw extracts if there is none.

    Warehouse queries read only the typed columns they need. Extracts require no prior load, but
    every query repeats the type casts and lookups.
    """
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.exists() else Extracts(spark, location)
