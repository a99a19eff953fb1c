"""Key constraint checks, run before and after a load because Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tillstar.functions.money import sum_integers
from tillstar.functions.text import is_blank, read_time
from tillstar.model.rates import RATE_KEY, RATE_RULES
from tillstar.sources.responses import parse_responses, explode_rate_entries
from tillstar.warehouse.store import Warehouse


def count_missing_timestamps(staged: DataFrame) -> DataFrame:
    """Count blank and unparseable timestamps per file date; ``dim_date`` needs an id and date."""
    raw_date = col("invoice_date")
    counts = staged.groupBy("file_date").agg(
        count("*").alias("line_count"),
        count_if(is_blank(raw_date)).alias("blank_dates"),
        count_if(~is_blank(raw_date) & read_time(raw_date).isNull()).alias(
            "unreadable_dates"
        ),
    )
    return counts.withColumn(
        "passed", col("blank_dates") + col("unreadable_dates") == 0
    )


def find_duplicate_keys(df: DataFrame, table_name: str, key: Column) -> DataFrame:
    """Return duplicate non-null ``key`` values as strings, with their row counts in ``copies``."""
    key_counts = df.groupBy(key.alias("key")).agg(count("*").alias("copies"))
    return key_counts.filter(col("key").isNotNull() & (col("copies") > 1)).select(
        lit(table_name).alias("table_name"),
        col("key").cast("string").alias("key_value"),
        "copies",
    )


def find_append_key_conflicts(
    lines: DataFrame, responses: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the dimension keys that would be duplicated if every run appended without merging."""
    date_keys = lines.select("file_date", "date_id").distinct()
    valid_rates = RATE_RULES.good(explode_rate_entries(parse_responses(responses)))
    return (
        find_duplicate_keys(date_keys, "dim_date", col("date_id"))
        .unionByName(
            find_duplicate_keys(valid_rates, "dim_fx_rate", concat_ws("|", *RATE_KEY))
        )
        .unionByName(find_duplicate_keys(countries, "dim_country", col("entity")))
    )


def foreign_key_counts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, orphaned and matched foreign keys in the facts per month and key column.

    ``dimensions`` maps each key column to the dimension whose ``id`` it references. Facts are
    pre-aggregated by key to avoid a skewed join: the home market accounts for a third of all rows.
    """
    keys = facts.unpivot("month", list(dimensions), "key_name", "id")
    key_counts = keys.groupBy("month", "key_name", "id").count()
    dimension_keys = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("key_name"), "id")
            for name, df in dimensions.items()
        ),
    )
    dimension_keys = dimension_keys.distinct().withColumn("found", lit(True))
    joined = key_counts.join(dimension_keys, ["key_name", "id"], "left")
    is_null = col("id").isNull()
    is_matched = col("found").isNotNull()
    conditions = {
        "null_keys": is_null,
        "orphans": ~is_null & ~is_matched,
        "matched": is_matched,
    }
    return joined.groupBy("month", "key_name").agg(
        sum_integers("count").alias("fact_rows"),
        *(
            sum_integers(when(cond, col("count"))).alias(name)
            for name, cond in conditions.items()
        ),
    )


def with_foreign_key_mismatches(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add ``misdirected``: the names of foreign keys that reference a missing or incorrect row."""
    countries = warehouse.under_all_names(warehouse.countries())
    dimensions = {
        "country_id": countries.selectExpr("id", "entity AS market"),
        "fx_rate_id": warehouse.rates().selectExpr(
            "id", "exchange alpha_code", "file_date day"
        ),
        "date_id": warehouse.dim_date.read().selectExpr(
            "id", "date_time AS invoice_date"
        ),
    }
    for key, dimension in dimensions.items():
        lookup = dimension.withColumnRenamed("id", key).distinct()
        facts = facts.join(
            lookup.withColumn(f"_{key}", lit(True)), lookup.columns, "left"
        )
    mismatches = (when(isnotnull(key) & isnull(f"_{key}"), key) for key in dimensions)
    flagged = facts.withColumn("misdirected", array_compact(array(*mismatches)))
    return flagged.drop(*(f"_{key}" for key in dimensions))


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows that violate each declared key constraint of the warehouse.

    The last row counts facts with a key that does not resolve to their own market, rate or time.
    """
    tables = {table.spec.name: table.read() for table in warehouse.model_tables()}
    unique_keys = [(name, "primary key", ["id"]) for name in tables]
    unique_keys.append(("dim_fx_rate", "unique", RATE_KEY))
    results = [
        _check_uniqueness(tables[name], name, kind, columns)
        for name, kind, columns in unique_keys
    ]
    foreign_keys = {
        "country_id": "dim_country",
        "date_id": "dim_date",
        "fx_rate_id": "dim_fx_rate",
    }
    facts = tables["fact_transaction"].withColumn("month", lit(None).cast("date"))
    fk_counts = foreign_key_counts(
        facts, {key: tables[name] for key, name in foreign_keys.items()}
    )
    results.append(
        fk_counts.select(
            lit("fact_transaction").alias("table_name"),
            format_string("foreign key (%s)", "key_name").alias("constraint"),
            col("fact_rows").alias("row_count"),
            col("orphans").alias("violations"),
        )
    )
    natural_keys = ["market", "alpha_code", "day", "invoice_date"]
    fact_counts = (
        warehouse.unpriced_facts().groupBy(*foreign_keys, *natural_keys).count()
    )
    results.append(
        with_foreign_key_mismatches(warehouse, fact_counts).select(
            lit("fact_transaction").alias("table_name"),
            lit("keys agree with the line").alias("constraint"),
            sum_integers("count").alias("row_count"),
            sum_integers(when(size("misdirected") > 0, col("count"))).alias(
                "violations"
            ),
        )
    )
    return warehouse.summarized(reduce(DataFrame.unionByName, results))


def _check_uniqueness(
    df: DataFrame, table_name: str, kind: str, columns: list[str]
) -> DataFrame:
    is_violation = greatest(col("count") > 1, *(col(name).isNull() for name in columns))
    return (
        df.groupBy(*columns)
        .count()
        .select(
            lit(table_name).alias("table_name"),
            lit(f"{kind} ({', '.join(columns)})").alias("constraint"),
            sum_integers("count").alias("row_count"),
            sum_integers(when(is_violation, col("count"))).alias("violations"),
        )
    )
