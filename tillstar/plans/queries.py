"""End-to-end runs of the load and maintenance jobs on a directory of extracts.

Each takes ``(spark, data_dir)``, runs in an isolated scratch warehouse, and returns results read
back from the stored tables. They serve as trial runs and as usage examples for the jobs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    size,
    when,
    xxhash64,
)

from tillstar.functions.calendar import (
    DateRange,
    collect_distinct_dates,
    is_in_dates,
    trunc_to_month,
    timestamp_literal,
    utc_now,
)
from tillstar.functions.money import (
    MONEY_TYPE,
    RATE_TYPE,
    coalesce_zero,
    total,
    sum_integers,
)
from tillstar.functions.text import parse_decimal
from tillstar.model.dates import build_date_dimension
from tillstar.model.lines import LINE_RULES
from tillstar.model.rates import RATE_KEY
from tillstar.plans import (
    bulk,
    compaction,
    corrections,
    exports,
    runs,
    sql_load,
    summary,
)
from tillstar.plans.feed import Feed
from tillstar.plans.runs import BadLines, LoadRun
from tillstar.quality.keys import with_foreign_key_mismatches
from tillstar.quality.lookups import find_unmatched_markets
from tillstar.session import materialize, scratch_location
from tillstar.sources.extracts import HISTORY, Extracts
from tillstar.sources.lake import Lake
from tillstar.warehouse import catalog, dimensions
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.staging import (
    STAGED_LINES,
    Staging,
    get_retained_staging,
    restage,
)
from tillstar.warehouse.store import Warehouse, with_extracted_at

PEAK_DAY = date(2010, 11, 26)
PEAK_MONTH = DateRange(date(2010, 11, 1), date(2010, 11, 30))

LINE_VALUE_COLUMNS = tuple(name for name in LINE_RULES.names if name != "country")


def daily_load(
    spark: SparkSession, data_dir: str, run_date: date = PEAK_DAY
) -> DataFrame:
    """Load one date, all or nothing, and return its facts joined to their dimensions."""
    warehouse = Warehouse.scratch(spark)
    runs.load_date(
        LoadRun(warehouse), Feed.as_listed(Extracts(spark, data_dir)), run_date
    )
    date_keys = warehouse.dim_date.read().select(col("id").alias("date_id"))
    facts = warehouse.facts().join(date_keys, "date_id")
    return facts.select(
        "id", *LINE_VALUE_COLUMNS, "date_id", "country_id", "alpha_code", "rates"
    )


def backfill_load(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Backfill a date range, each file all or nothing, and return the outcome for each date."""
    warehouse = Warehouse.scratch(spark)
    feed = Feed.as_listed(Extracts(spark, data_dir))
    runs.load_range(LoadRun(warehouse), feed, dates.first, dates.last)
    count_cols = (
        "staged_lines",
        "bad_lines",
        "rate_rows",
        "fact_rows",
        "rated_rows",
        "invoice_times",
    )
    return warehouse.load_log.read().select(
        "run_date", "status", *count_cols, "base_total"
    )


def retry_failed_dates(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Backfill, retry unloaded dates from re-sent files, and return status and totals per date."""
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    backfill = LoadRun(warehouse)
    runs.load_range(backfill, Feed.as_listed(extracts), dates.first, dates.last)
    runs.retry_from_resent(LoadRun(warehouse), extracts.resent_lines())

    first_outcomes = warehouse.load_log.read().filter(
        col("attempt") == backfill.attempt
    )
    final_outcomes = runs.get_latest_outcomes(warehouse).select(
        "run_date", "status", "delivery_id"
    )
    facts_by_date = warehouse.unpriced_facts().groupBy(
        col("file_date").alias("run_date")
    )
    return (
        first_outcomes.selectExpr("run_date", "status AS first_status")
        .join(final_outcomes, "run_date")
        .join(
            _staged_counts(get_retained_staging(warehouse).read()), "run_date", "left"
        )
        .join(facts_by_date.agg(_fact_rows(), _base_total()), "run_date", "left")
        .fillna(0, ["staged_lines", "bad_lines", "fact_rows"])
        .withColumn("base_total", coalesce_zero("base_total").cast(MONEY_TYPE))
    )


def extend_warehouse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2011, 1, 1),
    replayed: DateRange = PEAK_MONTH,
) -> DataFrame:
    """Load up to ``cutoff``, correct rates, load the rest with the next country list, and replay.

    Returns fact totals by month and currency, with counts of foreign key mismatches and changed
    ids. If the replay rewrites a date outside its scope, all facts of that date count as changed.
    """
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    feed = Feed.of(extracts)
    next_feed = replace(feed, countries=extracts.next_country_list())
    feed_dates = feed.lines.select("file_date").union(
        feed.responses.select("request_date")
    )
    all_dates = [
        cutoff - timedelta(1),
        cutoff,
        *collect_distinct_dates(feed_dates, "file_date"),
    ]

    def load(source_feed: Feed, dates: DateRange) -> None:
        run = LoadRun(warehouse, BadLines.SET_ASIDE)
        runs.load_range(
            run, source_feed.with_rates_of(dates.dates()), dates.first, dates.last
        )

    load(feed, DateRange(min(all_dates), cutoff - timedelta(1)))
    corrections.apply_rate_corrections(warehouse, extracts.resent_rates())
    load(next_feed, DateRange(cutoff, max(all_dates)))
    fact_table = warehouse.fact_transaction
    row_hash = xxhash64(*LINE_RULES.names, "country_id")
    # While the country dimension is empty, every load re-keys the facts of all dates.
    affected_dates = replayed.dates() if warehouse.dim_country.has_files() else None
    hashes_before = materialize(
        fact_table.read(affected_dates).select("id", row_hash.alias("meant")), "ids"
    )
    files_before = fact_table.data_files()
    load(next_feed, replayed)

    # Only ids are compared row by row; a date whose files are unchanged has unchanged ids.
    # Foreign keys are validated once per group of facts that share them.
    facts = warehouse.facts()
    group_cols = ["month", "local_currency"]
    month = trunc_to_month(col("invoice_date")).alias("month")
    currencies = warehouse.rates().selectExpr(
        "id AS fx_rate_id", "exchange AS local_currency"
    )
    id_changes = (
        fact_table.read(fact_table.written_since(files_before))
        .select("id", "fx_rate_id", month, row_hash.alias("means"))
        .join(hashes_before, "id", "left")
        .groupBy("month", "fx_rate_id")
        .agg(expr("count_if(means IS DISTINCT FROM meant) AS changed_ids"))
        .join(currencies, "fx_rate_id", "left")
    )
    key_cols = [
        "country_id",
        "fx_rate_id",
        "date_id",
        "market",
        "alpha_code",
        "day",
        "invoice_date",
    ]
    totals_by_key = facts.groupBy(*group_cols, *key_cols).agg(
        _fact_rows(), *(F.sum(name).alias(name) for name in ("amount", "local_amount"))
    )
    corrected_rates = warehouse.rate_corrections.read().selectExpr(
        "id AS fx_rate_id", "delivery_id"
    )

    def count_facts_where(condition: Column) -> Column:
        return sum_integers(when(condition, col("fact_rows")))

    return (
        with_foreign_key_mismatches(warehouse, totals_by_key)
        .join(corrected_rates, "fx_rate_id", "left")
        .unionByName(id_changes, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            sum_integers("fact_rows").alias("fact_rows"),
            count_facts_where(isnotnull("delivery_id")).alias("corrected_rows"),
            _base_total(),
            total("local_amount").alias("local_total"),
            count_facts_where(size("misdirected") > 0).alias("misdirected"),
            sum_integers("changed_ids").alias("changed_ids"),
        )
    )


def apply_country_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = 1
) -> DataFrame:
    """Run a full load and fuzzy-match unmatched markets to countries within ``max_distance``.

    Returns the resulting country and totals for the facts that previously had no country.
    """
    warehouse = bulk.build_scratch_warehouse(Extracts(spark, data_dir))
    unmatched = materialize(
        find_unmatched_markets(warehouse.lines(), warehouse.countries()), "unlisted"
    )
    matches = unmatched.filter(col("distance") <= max_distance)
    corrections.apply_aliases(
        warehouse, matches.selectExpr("market", "closest_entity AS entity")
    )
    return (
        warehouse.facts()
        .join(
            unmatched.selectExpr("market AS unlisted"),
            expr("market <=> unlisted"),
            "left_semi",
        )
        .join(
            warehouse.countries().selectExpr("id AS country_id", "entity"),
            "country_id",
            "left",
        )
        .groupBy("market", "local_currency", "entity")
        .agg(_fact_rows(), _base_total(), total("local_amount").alias("local_total"))
    )


def replay_dates(
    spark: SparkSession, data_dir: str, dates: DateRange = PEAK_MONTH
) -> DataFrame:
    """Run a full load, replay ``dates``, and count each table's rows and distinct ids by month."""
    extracts = Extracts(spark, data_dir)
    warehouse = bulk.build_scratch_warehouse(extracts)
    runs.load_dates(
        LoadRun(warehouse, BadLines.SET_ASIDE), Feed.of(extracts), dates.dates()
    )

    def count_by_month(
        name: str, df: DataFrame, date_col: Column, rated_count: Column
    ) -> DataFrame:
        return df.groupBy(
            lit(name).alias("table_name"), trunc_to_month(date_col).alias("month")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            rated_count.cast("bigint").alias("rated_rows"),
        )

    null_col = lit(None)
    table_counts = [
        count_by_month("dim_country", warehouse.countries(), null_col, null_col),
        count_by_month("dim_date", warehouse.dim_date.read(), col("date"), null_col),
        count_by_month("dim_fx_rate", warehouse.rates(), col("file_date"), null_col),
        count_by_month(
            "fact_transaction", warehouse.facts(), col("day"), count("local_currency")
        ),
    ]
    return warehouse.summarized(reduce(DataFrame.unionByName, table_counts))


def parallel_date_loads(
    spark: SparkSession, data_dir: str, run_count: int = 4
) -> DataFrame:
    """Load interleaved dates in concurrent runs and return row counts and totals per day."""
    warehouse = Warehouse.scratch(spark)
    feed = Feed.of(Extracts(spark, data_dir))
    dates = collect_distinct_dates(feed.lines, "file_date")
    date_groups = [
        [day for day in dates if day.day % run_count == k] for k in range(run_count)
    ]
    runs.load_in_parallel(warehouse, feed, date_groups, BadLines.SET_ASIDE)
    times_by_day = warehouse.dim_date.read().groupBy(col("date").alias("day"))
    fact_totals = (
        warehouse.facts()
        .groupBy("day")
        .agg(_fact_rows(), _distinct_ids(), _base_total())
    )
    return times_by_day.agg(count("*").alias("date_rows")).join(
        fact_totals, "day", "full"
    )


def land_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each date's current rate response in the lake as a flat CSV file and read it back."""
    lake = Lake(spark, scratch_location(spark, "lake"))
    lake.land_rates(Extracts(spark, data_dir).responses())
    return lake.rates().withColumns(
        {
            "rates": parse_decimal(col("rates"), RATE_TYPE),
            "date": col("date").cast("date"),
            "file_date": col("file_date").cast("date"),
        }
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct invoice timestamps."""
    warehouse = Warehouse.scratch(spark)
    dim_date = build_date_dimension(Extracts(spark, data_dir).lines())
    warehouse.dim_date.replace(with_extracted_at(dim_date, utc_now()))
    return warehouse.dim_date.read().drop("extracted_at")


def merge_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarterly batches into the date dimension, replaying the last batch.

    Each batch uses its quarter start as ``extracted_at``, identifying which batch inserted a row.
    """
    warehouse = Warehouse.scratch(spark)
    history = LineBatch.of(Extracts(spark, data_dir).transaction_lines())
    quarters = [
        (start, list(dates)) for start, dates in groupby(history.dates, _quarter_start)
    ]
    for start, dates in quarters + quarters[-1:]:
        dimensions.merge_dates(
            warehouse, history.on(dates), datetime.combine(start, time())
        )
    dim_date = warehouse.dim_date.read()
    return dim_date.selectExpr(
        "id", "date_time", "date", "date(extracted_at) AS first_batch"
    )


def load_dim_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rate files, stage them and load the rate dimension."""
    warehouse = Warehouse.scratch(spark)
    dates = warehouse.lake.land_rates(Extracts(spark, data_dir).responses())
    staging = Staging(warehouse)
    staged_rates = staging.stage_rates(warehouse.lake.rates())
    dimensions.replace_rates(warehouse, staged_rates, dates, utc_now())
    staging.drop()
    return warehouse.dim_fx_rate.read().drop("extracted_at", "file_year")


def load_fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines and return the stored facts with the FX rates they reference."""
    facts = bulk.build_scratch_warehouse(Extracts(spark, data_dir)).facts()
    key_cols = ("id", "country_id", "date_id", "fx_rate_id")
    return facts.select(*key_cols, *LINE_VALUE_COLUMNS, "local_currency", "rates")


def split_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into daily gzip CSV files, then read them back and profile each one."""
    lake = Lake(spark, scratch_location(spark, "lake"))
    lake.split_by_day(Extracts(spark, data_dir).transaction_lines())
    fields = [col(name) for name in LINE_RULES.names]
    record_text = concat_ws("", *fields)
    return (
        LINE_RULES.staged(lake.transactions())
        .groupBy("file_date")
        .agg(
            count("*").alias("records"),
            sum_integers(sum(field.isNull().cast("int") for field in fields)).alias(
                "blank_fields"
            ),
            sum_integers(length(record_text)).alias("characters"),
            count_if(record_text.contains("\n")).alias("multiline_records"),
        )
    )


def stage_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the peak weekend into one table, its last day twice, and return a snapshot per run."""
    extracts = Extracts(spark, data_dir)
    lines = extracts.transaction_lines()
    delivered_dates = extracts.delivered_dates()
    table = Warehouse.scratch(spark).table(STAGED_LINES)
    weekend = DateRange(date(2010, 11, 25), date(2010, 11, 28)).dates()
    snapshots = []
    for run_number, run_date in enumerate(weekend + weekend[-1:], start=1):
        restage(table, lines, run_date, delivered_dates)
        run_cols = lit(run_number).alias("run_number"), lit(run_date).alias("run_date")
        snapshots.append(table.snapshot().select(*run_cols, *LINE_RULES.names))
    return reduce(DataFrame.unionByName, snapshots)


def drop_staging(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Stage every delivered date, drop partitions with no bad lines, and count what remains."""
    extracts = Extracts(spark, data_dir)
    run_dates = set(dates.dates())
    delivered_dates = run_dates & set(extracts.delivered_dates())
    staging = Staging(Warehouse.scratch(spark))
    batch = LineBatch.of(
        staging.stage_lines(extracts.transaction_lines(), delivered_dates)
    )
    dates_to_drop = (set(batch.dates) - set(batch.bad_counts)) | (
        run_dates - delivered_dates
    )
    for _ in range(2):
        staging.drop_dates(dates_to_drop)
    return _staged_counts(staging.lines.read())


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files, a batch with a missing source, and every re-sent file."""
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    is_delivered = is_in_dates("file_date", extracts.delivered_dates())
    delivered_lines = extracts.transaction_lines().filter(is_delivered)
    bulk.load_lookups(warehouse, Feed.of(extracts))
    bulk.append_lines(warehouse, delivered_lines, "history", datetime(2011, 12, 10, 7))
    bulk.append_lines(warehouse, None, "absent")
    bulk.append_lines(
        warehouse, extracts.resent_lines(), "resent", datetime(2011, 12, 11, 7)
    )
    return warehouse.summarized(
        warehouse.facts()
        .withColumn("is_unique", count("*").over(Window.partitionBy("id")) == 1)
        .groupBy("file_date", "extracted_at")
        .agg(_fact_rows(), count_if("is_unique").alias("unique_ids"), _base_total())
    )


def load_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert monthly market totals via SQL three times, truncating the table before the second."""
    lines = Extracts(spark, data_dir).lines()
    daily_totals = lines.groupBy("day", "market").agg(
        count("*").alias("line_count"), _base_total()
    )
    statement = """
        INSERT INTO {schema}.{table}
        SELECT :call, trunc(day, 'month'), market, sum(line_count), sum(base_total)
        FROM {schema}.market_days
        GROUP BY trunc(day, 'month'), market
    """
    with catalog.scratch_schema(spark) as schema:
        daily_totals.write.saveAsTable(f"{schema}.market_days", format="parquet")
        spark.sql(
            f"CREATE TABLE {schema}.market_months (load_number int, month date, market string, "
            "line_count bigint, base_total decimal(38,2)) USING parquet"
        )
        for load_number, truncate in enumerate((False, True, False), start=1):
            sql_load.load_table(
                spark,
                schema,
                "market_months",
                statement,
                truncate,
                {"call": load_number},
            )
        return materialize(spark.table(f"{schema}.market_months"), "market-months")


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily fact table, compact it by month, and audit the compaction."""
    warehouse = bulk.build_scratch_warehouse(Extracts(spark, data_dir))
    compaction.compact_facts(warehouse)
    return compaction.audit_compaction(warehouse)


def export_currency_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full-history report as CSV extracts and return their control totals."""
    facts = Extracts(spark, data_dir).facts()
    return exports.compute_control_totals(
        exports.export_reports(facts, scratch_location(spark, "export"))
    )


def replace_resent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, apply re-sent files, and return each date's current delivery and totals."""
    extracts = Extracts(spark, data_dir)
    warehouse = bulk.build_scratch_warehouse(extracts)
    corrections.apply_resent_files(warehouse, extracts.resent_lines())
    return (
        totals_by_file_date(warehouse)
        .join(warehouse.deliveries.read(), "file_date", "left")
        .select("file_date", "delivery_id", "fact_rows", "rated_rows", "base_total")
    )


def upsert_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rates, upsert the re-sent ones, and return each rate with its merge action."""
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    bulk.load_responses(warehouse, extracts.responses(), utc_now())
    merged_rates = dimensions.merge_rates(warehouse, extracts.resent_rates(), utc_now())
    previous_rate = when(col("action").isNull(), col("rates")).otherwise(
        col("previous_rates")
    )
    return (
        warehouse.rates()
        .join(
            merged_rates.select(*RATE_KEY, "previous_rates", "action"), RATE_KEY, "left"
        )
        .select(
            "id",
            *RATE_KEY,
            "rates",
            "date",
            previous_rate.alias("previous_rates"),
            "action",
        )
        .fillna({"action": "kept"})
    )


def revalue_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, apply the re-sent rates, and report the change in local revenue."""
    extracts = Extracts(spark, data_dir)
    warehouse = bulk.build_scratch_warehouse(extracts)
    merged_rates = corrections.apply_rate_corrections(
        warehouse, extracts.resent_rates()
    )
    return corrections.compute_revaluation(warehouse.facts(), merged_rates)


def reload_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, apply the next country list, and compare each market before and after."""
    extracts = Extracts(spark, data_dir)
    warehouse = bulk.build_scratch_warehouse(extracts)
    facts_by_market = warehouse.facts().groupBy("market")
    before_df = facts_by_market.agg(
        count("*").alias("facts_before"), count("local_currency").alias("rated_before")
    )
    before_df = materialize(
        before_df.withColumnRenamed("market", "market_before"), "markets"
    )
    corrections.apply_country_list(warehouse, extracts.next_country_list())
    countries = warehouse.countries().select(col("id").alias("country_id"), "entity")
    is_mismatched = col("country_id").isNotNull() & ~col("entity").eqNullSafe(
        col("market")
    )
    after_df = (
        warehouse.facts()
        .join(countries, "country_id", "left")
        .groupBy("market")
        .agg(
            count("*").alias("facts_after"),
            count("local_currency").alias("rated_after"),
            F.min("country_id").alias("first_country_id"),
            count_if(is_mismatched).alias("misdirected"),
        )
    )
    return after_df.join(
        before_df, col("market").eqNullSafe(col("market_before")), "full"
    ).select(
        coalesce("market", "market_before").alias("market"),
        "facts_before",
        "facts_after",
        "rated_before",
        "rated_after",
        "first_country_id",
        "misdirected",
    )


def refresh_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue summary, then recompute only the days affected by re-sent files."""
    extracts = Extracts(spark, data_dir)
    warehouse = bulk.build_scratch_warehouse(extracts)
    table = warehouse.table(summary.REVENUE_SUMMARY)
    summary.build_summary(table, warehouse.facts(), utc_now())
    replaced_dates = corrections.apply_resent_files(warehouse, extracts.resent_lines())
    refreshed_at = utc_now()
    summary.refresh_summary(table, warehouse, replaced_dates, refreshed_at)
    is_refreshed = col("extracted_at") == timestamp_literal(refreshed_at)
    return (
        table.read().withColumn("refreshed", is_refreshed).drop("extracted_at", "month")
    )


def totals_by_file_date(warehouse: Warehouse) -> DataFrame:
    rated_rows = count("local_currency").alias("rated_rows")
    return (
        warehouse.facts()
        .groupBy("file_date")
        .agg(_fact_rows(), rated_rows, _base_total())
    )


def _staged_counts(staged_lines: DataFrame) -> DataFrame:
    return (
        LINE_RULES.typed(staged_lines)
        .groupBy(col("file_date").alias("run_date"))
        .agg(
            count("*").alias("staged_lines"),
            count_if(~col("is_good")).alias("bad_lines"),
        )
    )


def _fact_rows() -> Column:
    return count("*").alias("fact_rows")


def _distinct_ids() -> Column:
    return count_distinct("id").alias("distinct_ids")


def _base_total() -> Column:
    return total("amount").alias("base_total")


def _quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)
