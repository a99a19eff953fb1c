"""Product rankings, prices, families and basket analysis, derived from stock codes on lines."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tillstar.functions.money import ratio, total, sum_integers
from tillstar.model.lines import is_purchase, is_return, filter_purchases
from tillstar.operators.components import connected_components
from tillstar.operators.frequency import lower_median, most_frequent
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.ordered import top_per_group
from tillstar.operators.partners import top_cooccurring_items
from tillstar.session import (
    run_concurrently,
    materialize,
    small_scans,
    small_shuffle_tasks,
)
from tillstar.tables import TableSpec

PRODUCTS = TableSpec(
    "products",
    "stock_code string, description string, first_day date, last_day date, buyers bigint, "
    "median_price decimal(12,2), units_sold bigint, units_returned bigint, net_total decimal(38,2)",
    sort_by=("stock_code",),
)


def rank_best_sellers(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by net GBP revenue for each market and month."""
    sales = (
        lines.dropna(subset=["market", "stock_code"])
        .groupBy("market", "month", "stock_code")
        .agg(
            total("amount").alias("base_total"),
            sum_integers("quantity").alias("units"),
            count_distinct("invoice_id").alias("invoices"),
        )
    )
    ranked = top_per_group(
        sales, ["market", "month"], [desc("base_total"), "stock_code"], limit
    )
    return ranked.select("market", "month", "position", *sales.columns[2:])


def build_catalogue(lines: DataFrame) -> DataFrame:
    """Summarize each purchased product: most common title, median price, buyers, sales and returns.

    Grouping sets count lines by buyer, title and price in one pass; later steps reuse those counts.
    """
    is_sale = is_purchase()
    product_lines = lines.filter(
        col("stock_code").isNotNull() & (is_sale | is_return())
    )
    group_cols = {"buyer": "customer_id", "title": "description", "unit_price": "price"}
    counts = (
        product_lines.withColumns(
            {name: when(is_sale, col(source)) for name, source in group_cols.items()}
        )
        .groupingSets(
            [("stock_code", name) for name in group_cols], "stock_code", *group_cols
        )
        .agg(
            (grouping("buyer") == 0).alias("is_by_buyer"),
            count_if(is_sale).alias("count"),
            F.min(when(is_sale, col("day"))).alias("first_day"),
            F.max(when(is_sale, col("day"))).alias("last_day"),
            F.sum(when(is_sale, col("quantity"))).alias("sold"),
            F.sum(when(~is_sale, col("quantity"))).alias("returned"),
            F.sum("amount").alias("amount"),
        )
    )
    counts = materialize(counts, "product-counts")
    metrics = (
        counts.filter("is_by_buyer")
        .groupBy("stock_code")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            count("buyer").alias("buyers"),
            sum_integers("sold").alias("units_sold"),
            (-sum_integers("returned")).alias("units_returned"),
            total("amount").alias("net_total"),
        )
    )
    medians = lower_median(counts, "stock_code", "unit_price").toDF(
        "stock_code", "median_price"
    )
    titles = most_frequent(counts, "stock_code", "title").toDF(
        "stock_code", "description"
    )
    return metrics.join(medians, "stock_code").join(titles, "stock_code", "left")


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build validity periods of each product's modal daily price. Windows hold one row per day sold."""
    daily_prices = (
        filter_purchases(lines, "stock_code")
        .groupBy("stock_code", "day", "price")
        .count()
        .groupBy("stock_code", "day")
        .agg(F.max(struct("count", "price"))["price"].alias("price"))
    )
    product_window = Window.partitionBy("stock_code")
    day_window = product_window.orderBy("day")
    flagged = daily_prices.withColumns(
        {
            "is_change": ~lag("price").over(day_window).eqNullSafe(col("price")),
            "days_left": count("*").over(product_window)
            - row_number().over(day_window)
            + 1,
        }
    )
    selling_days = col("days_left") - lead("days_left", default=0).over(day_window)
    return flagged.filter("is_change").select(
        "stock_code",
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "price",
        selling_days.cast("int").alias("selling_days"),
    )


def build_product_families(lines: DataFrame) -> DataFrame:
    """Group stock codes connected by shared titles into families, with product and family sales.

    Each code is linked only to the minimum code for each of its titles. This yields the same
    connected components as linking every pair of codes that share a title.
    """
    sales = filter_purchases(lines, "stock_code").groupBy("stock_code", "description")
    sales = materialize(sales.agg(F.sum("amount").alias("amount")), "titles")
    titles = sales.filter(col("description").isNotNull())
    min_codes = titles.groupBy("description").agg(F.min("stock_code").alias("b"))
    min_codes = materialize(min_codes, "anchors")
    edges = titles.join(min_codes, "description").select(
        col("stock_code").alias("a"), "b"
    )
    members = (
        sales.groupBy("stock_code")
        .agg(total("amount").alias("base_total"))
        .join(
            connected_components(edges).toDF("stock_code", "family"),
            "stock_code",
            "left",
        )
        .withColumn("family", coalesce("family", "stock_code"))
    )
    members = materialize(members, "members")
    totals = members.groupBy("family").agg(
        F.min("stock_code").alias("family_code"),
        count("*").alias("family_size"),
        total("base_total").alias("family_total"),
    )
    return members.join(materialize(totals, "families"), "family").select(
        "stock_code", "family_code", "family_size", "base_total", "family_total"
    )


def find_copurchased_products(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the products most often bought on the same invoice as each product, with their lift."""
    items = _basket_items(lines)
    top_pairs, basket_count, item_counts = run_concurrently(
        lines.sparkSession,
        lambda: top_cooccurring_items(items, limit),
        lambda: _basket_count(items),
        lambda: materialize(items.groupBy("item").count(), "popularity"),
    )
    expected_count = col("own").cast("double") * col("others") / basket_count
    return (
        top_pairs.join(item_counts.toDF("item", "own"), "item")
        .join(item_counts.toDF("other", "others"), "other")
        .select(
            col("item").alias("stock_code"),
            "position",
            col("other").alias("other_code"),
            col("shared").alias("shared_baskets"),
            ratio(col("shared"), expected_count).alias("lift"),
        )
    )


def find_frequent_combinations(
    lines: DataFrame, min_support: Fraction = Fraction(2, 1000), min_baskets: int = 10
) -> DataFrame:
    """Return the frequent product itemsets that meet both ``min_support`` and ``min_baskets``."""
    items = _basket_items(lines)
    basket_count = _basket_count(items)
    return find_frequent_itemsets(
        items, max(min_baskets, ceil(min_support * basket_count))
    ).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        "baskets",
        ratio(col("baskets"), lit(basket_count)).alias("support"),
    )


def _basket_items(lines: DataFrame) -> DataFrame:
    purchases = filter_purchases(lines, "invoice_id", "stock_code")
    items = purchases.selectExpr(
        "invoice_id AS basket", "stock_code AS item"
    ).distinct()
    with small_scans(lines.sparkSession), small_shuffle_tasks(lines.sparkSession):
        return materialize(items, "basket-items")


def _basket_count(items: DataFrame) -> int:
    return items.select("basket").distinct().count()
