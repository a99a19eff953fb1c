"""Price elasticity of demand, estimated from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tillstar.model.lines import filter_purchases


def estimate_elasticities(lines_df: DataFrame, min_lines: int = 30) -> DataFrame:
    """Regress log quantity on log price for each product.

    Products need at least ``min_lines`` purchase lines and two distinct prices. Least squares uses
    only moments, which support partial aggregation, so high-volume products do not cause skew.
    ``r_squared`` is null when quantity is constant, as there is no variance to explain.
    """
    y, x = log("quantity"), log("price")
    is_constant = F.min("quantity") == F.max("quantity")
    estimates_df = (
        filter_purchases(lines_df, "stock_code")
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("price").alias("prices"),
            when(is_constant, 0.0).otherwise(regr_slope(y, x)).alias("elasticity"),
            when(is_constant, F.max(y))
            .otherwise(regr_intercept(y, x))
            .alias("intercept"),
            when(~is_constant, regr_r2(y, x)).alias("r_squared"),
        )
    )
    return estimates_df.filter((col("line_count") >= min_lines) & (col("prices") > 1))
