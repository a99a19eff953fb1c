"""File-level checks for truncated or duplicated daily files that pass row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    dayofweek,
    desc,
    explode,
    expr,
    percentile,
    unix_date,
    when,
)

from tillstar.functions.money import ratio, total, sum_integers
from tillstar.model.lines import LINE_RULES
from tillstar.operators.ordered import top_per_group


def check_volumes(
    staged_lines: DataFrame,
    manifest: DataFrame,
    weeks: int = 8,
    min_files: int = 3,
    tolerance: float = 2.0,
) -> DataFrame:
    """Compare each file's line count with the same-weekday median over the preceding ``weeks``.

    ``status`` is 'low' or 'high' beyond a factor of ``tolerance``, otherwise 'usual'. It is
    'unknown' with fewer than ``min_files`` baseline files, and 'empty' for a ``manifest`` date with
    no lines. The baseline uses only earlier files, so results match what a daily run would report.
    """
    weekday_window = Window.partitionBy(dayofweek("file_date")).orderBy(
        unix_date("file_date")
    )
    lookback = weekday_window.rangeBetween(-7 * weeks, -1)
    line_count = col("line_count")
    baseline = col("usual_lines")
    median = when(
        count("*").over(lookback) >= min_files,
        percentile(line_count, 0.5).over(lookback),
    )
    status = (
        when(line_count == 0, "empty")
        .when(baseline.isNull(), "unknown")
        .when(line_count * tolerance < baseline, "low")
        .when(line_count > baseline * tolerance, "high")
        .otherwise("usual")
    )
    counts_df = staged_lines.selectExpr("file_date", "1 lines").union(
        manifest.selectExpr("file_date", "0")
    )
    return (
        counts_df.groupBy("file_date")
        .agg(F.sum("lines").alias("line_count"))
        .withColumn("usual_lines", median)
        .withColumns({"ratio": ratio(line_count, baseline), "status": status})
    )


def find_duplicated_files(lines: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Find files whose content appears ``times_copied`` times, with their excess lines and amount.

    Legitimate duplicates are copied too, so each line's count is a multiple of that factor.
    ``copied_share`` is the fraction of distinct lines for which this holds; lines appended after
    the copy lower it. The largest factor that reaches ``min_share`` is returned. A match with very
    few ``distinct_lines`` may be a false positive, which is left to the caller to assess.
    """
    line_counts = lines.groupBy("file_date", *LINE_RULES.names, "amount").agg(
        count("*").alias("copies")
    )
    copy_histogram = line_counts.groupBy("file_date", "copies").agg(
        count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    # The collected list stays small: a file of n lines has fewer than sqrt(2n) distinct counts.
    file_window = Window.partitionBy("file_date")
    candidates = copy_histogram.withColumn(
        "counts", collect_list("copies").over(file_window)
    )
    divisible_lines = F.sum(when(expr("copies % times_copied = 0"), col("lines")))
    excess_copies = expr("copies DIV times_copied * (times_copied - 1)")
    matches = (
        candidates.withColumn("times_copied", explode(array_remove("counts", 1)))
        .groupBy("file_date", "times_copied")
        .agg(
            sum_integers("lines").alias("distinct_lines"),
            ratio(divisible_lines, F.sum("lines")).alias("copied_share"),
            sum_integers(col("lines") * excess_copies).alias("excess_lines"),
            total(col("amount") * excess_copies).alias("excess_total"),
        )
        .filter(col("copied_share") >= min_share)
    )
    return top_per_group(matches, ["file_date"], [desc("times_copied")], 1).drop(
        "position"
    )
