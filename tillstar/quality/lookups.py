"""Checks for rows and revenue that the country and rate lookups drop, duplicate or misattribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    size,
    struct,
    when,
)

from tillstar.functions.money import MONEY_TYPE, coalesce_zero, total
from tillstar.model.facts import build_facts
from tillstar.model.lines import validate_lines
from tillstar.model.rates import RATE_RULES
from tillstar.operators.nearest import find_closest_names
from tillstar.session import materialize
from tillstar.sources.responses import parse_responses, explode_rate_entries


def reconcile_staged_lines(
    staged: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Reconcile row counts and GBP totals from staging to the report per file date, in one pass."""
    is_valid = col("is_good")
    lines = validate_lines(staged).withColumn("market", when(is_valid, col("market")))
    has_country = col("country_id").isNotNull()
    has_rate = col("local_currency").isNotNull()
    conditions = {
        "fanout": col("is_extra"),
        "no_country": is_valid & ~has_country,
        "no_rate": has_country & ~has_rate,
        "report": has_rate,
    }

    def sum_amount_if(condition: Column) -> Column:
        return total(when(condition, col("amount")))

    return (
        build_facts(lines, countries, rates)
        .groupBy("file_date")
        .agg(
            count_if(~col("is_extra")).alias("staged_lines"),
            count_if(~is_valid).alias("bad_lines"),
            *(
                count_if(cond).alias(f"{name}_rows")
                for name, cond in conditions.items()
            ),
            sum_amount_if(is_valid & ~col("is_extra")).alias("source_total"),
            *(
                sum_amount_if(cond).alias(f"{name}_total")
                for name, cond in conditions.items()
            ),
        )
    )


def find_unmatched_markets(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Return markets with no matching country row, their revenue and the closest country name."""
    markets = lines.groupBy("market").agg(
        count("*").alias("line_count"),
        total("amount").alias("base_total"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    entities = materialize(countries.select("entity"), "entities")
    unmatched = markets.join(entities, col("market") == col("entity"), "left_anti")
    unmatched = materialize(unmatched, "markets")
    suggestions = find_closest_names(unmatched.select("market"), entities)
    return unmatched.join(
        suggestions.toDF("market", "closest_entity", "distance"), "market", "left"
    )


def find_fan_out_markets(facts: DataFrame) -> DataFrame:
    """Return markets that fan out in the country join, with the extra facts and GBP revenue."""
    is_extra = col("is_extra")
    markets = facts.groupBy("market").agg(
        count_distinct("country_id").alias("country_rows"),
        count_if(~is_extra).alias("line_count"),
        total(when(~is_extra, col("amount"))).alias("base_total"),
        count_if(is_extra).alias("extra_facts"),
        total(when(is_extra, col("amount"))).alias("extra_total"),
    )
    return markets.filter(col("extra_facts") > 0)


def compute_country_id_drift(
    facts: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compare each country id across two dimension versions, with its fact count and revenue."""

    def select_version(countries: DataFrame, name: str) -> DataFrame:
        attributes = struct("entity", "alpha_code").alias(name)
        return countries.select(col("id").alias("country_id"), attributes)

    fact_totals = facts.groupBy("country_id").agg(
        count("*").alias("fact_rows"), F.sum("amount").alias("base_total")
    )
    status = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    return (
        select_version(old, "old")
        .join(select_version(new, "new"), "country_id", "full")
        .join(fact_totals, "country_id", "left")
        .select(
            "country_id",
            col("old.entity").alias("old_entity"),
            col("old.alpha_code").alias("old_alpha_code"),
            col("new.entity").alias("new_entity"),
            col("new.alpha_code").alias("new_alpha_code"),
            status.alias("status"),
            coalesce_zero("fact_rows").alias("fact_rows"),
            coalesce_zero("base_total").cast(MONEY_TYPE).alias("base_total"),
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each rate service response's status, rate age, and invalid and null entry counts."""
    parsed = parse_responses(responses)
    is_valid = col("is_good")
    issue_counts = (
        RATE_RULES.typed(explode_rate_entries(parsed, "response_id"))
        .groupBy("response_id")
        .agg(
            count_if(~is_valid).alias("bad"),
            count_if(is_valid & isnull("rates")).alias("blank"),
        )
    )
    is_usable = col("status") != "unusable"
    return parsed.join(issue_counts, "response_id", "left").select(
        "response_id",
        "request_date",
        "status",
        when(is_usable, size("entries")).alias("entries"),
        when(is_usable, coalesce_zero("bad")).cast("int").alias("bad_entries"),
        when(is_usable, coalesce_zero("blank")).cast("int").alias("null_entries"),
        "rate_date",
        datediff("request_date", "rate_date").alias("age_days"),
    )
