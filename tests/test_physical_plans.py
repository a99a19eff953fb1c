"""Test physical plan properties that only affect performance on large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import COUNTRIES, line, create_raw_lines_df, write_extracts
from tillstar.learning.anomalies import score_invoices
from tillstar.model.lines import LINE_RULES, good_lines
from tillstar.plans.queries import extend_warehouse
from tillstar.reports import queries
from tillstar.session import default_setting
from tillstar.sources.extracts import Extracts

# Methods with more bytes of bytecode than this are interpreted by the JVM, not JIT-compiled.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield capture_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def extracts(spark, samples) -> Extracts:
    return Extracts(spark, str(samples / "sf0.1"))


def test_report_pushes_down_filters_and_does_not_shuffle_lines(
    spark, extracts, explain
):
    plan = explain(queries.multi_currency_report(spark, extracts.location))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(invoice_date,2010-01-01\)", plan
    )
    assert not re.search(r"Exchange\nInput .*stock_code", plan)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_values_are_parsed_once_and_other_filters_are_pushed_down(extracts, explain):
    lines_df = extracts.lines().filter(
        "price > 0 AND amount < 9 AND file_date = DATE'2010-03-01'"
    )
    plan = explain(lines_df)
    assert re.search(r"PushedFilters: .*EqualTo\(file_date,2010-03-01\)", plan)
    assert sum("RLIKE" in node for node in plan.split("\n\n")) == 1


def test_codegen_method_size_stays_below_jit_limit(spark, extracts, explain):
    validated_dfs = [
        validate(extracts.transaction_lines())
        for validate in (LINE_RULES.bad, LINE_RULES.staged_and_parsed)
    ]
    for df in (
        extracts.facts(),
        *validated_dfs,
        queries.round_minor_unit(spark, extracts.location),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, extracts, explain
):
    plan = explain(queries.top_products_by_country(spark, extracts.location))
    assert "row_number(), 10, Partial" in plan


def test_extend_warehouse_audit_prunes_fact_columns_before_shuffle(
    spark, tmp_path, explain
):
    country_lists = dict.fromkeys(["country_list", "country_list_next"], COUNTRIES)
    extracts_dir = write_extracts(
        tmp_path, {"transaction_lines": [line()], **country_lists}
    )
    audit_df = extend_warehouse(spark, extracts_dir)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", explain(audit_df))
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )


def test_invoice_scoring_joins_customer_profiles_once(spark, explain):
    plan = explain(score_invoices(good_lines(create_raw_lines_df(spark, line()))))
    assert len(re.findall(r"Left keys .*customer_id", plan)) == 1
