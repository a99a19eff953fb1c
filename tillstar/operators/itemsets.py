"""Frequent itemset mining by prefix growth over projected baskets.

A projection is a frequent ``prefix`` plus a ``tail`` of the later items in a basket that could
extend it. Tails retain only items that keep the itemset frequent, so tail length is bounded by the
support threshold regardless of basket size. Counting uses partial aggregation and identical
projections are merged, so unlike an FP-tree, no task has to hold all baskets of a popular item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillstar.session import materialize


def find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_baskets`` baskets.

    Expects distinct (``basket``, ``item``) rows. The result has the sorted ``items`` of each
    itemset and its support count, ``baskets``.
    """
    frequent_items = items.groupBy("item").count().filter(col("count") >= min_baskets)
    baskets = items.join(
        materialize(frequent_items, "items"), "item", "left_semi"
    ).groupBy("basket")
    tails = baskets.agg(sort_array(collect_list("item")).alias("tail"))
    projections = tails.selectExpr(
        "slice(tail, 1, 0) AS prefix", "tail", "1 AS baskets"
    )
    levels = []
    while True:
        extended = _extend_prefixes(
            materialize(projections.filter(size("tail") > 1), "projections")
        )
        levels.append(materialize(_frequent_extensions(extended, min_baskets), "sets"))
        # A longer itemset requires two frequent extensions of the same prefix.
        extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("choices"))
        )
        extensions = materialize(extensions.filter(size("choices") > 1), "choices")
        if extensions.isEmpty():
            break
        projections = _prune_projections(extended, extensions)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping later items as the tail."""
    exploded = projections.select("*", posexplode("tail").alias("index", "item"))
    return exploded.select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("index") + 2, size("tail")).alias("tail"),
        "baskets",
    )


def _frequent_extensions(projections: DataFrame, min_baskets: int) -> DataFrame:
    return (
        projections.select("prefix", explode("tail").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _prune_projections(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    tail = sort_array(array_intersect("tail", "choices")).alias("tail")
    return (
        projections.join(extensions, "prefix")
        .select("prefix", tail, "baskets")
        .filter(size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
