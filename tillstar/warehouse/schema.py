"""Warehouse table definitions."""

from tillstar.model.countries import COUNTRY_RULES
from tillstar.model.lines import LINE_RULES
from tillstar.model.rates import RATE_RULES
from tillstar.tables import WriteDistribution, TableSpec

DIM_COUNTRY = TableSpec(
    "dim_country",
    "id bigint, entity string, currency string, alpha_code string, numeric_code smallint, "
    "minor_unit smallint, extracted_at timestamp_ntz",
    sort_by=("id",),
    spread=WriteDistribution.AS_GIVEN,
    required=("id",),
)

DIM_DATE = TableSpec(
    "dim_date",
    "id bigint, date_time timestamp_ntz, date date, hour smallint, day smallint, week smallint, "
    "month smallint, year smallint, week_day smallint, extracted_at timestamp_ntz",
    sort_by=("id",),
    spread=WriteDistribution.BY_RANGE,
    required=("id", "date"),
)

DIM_FX_RATE = TableSpec(
    "dim_fx_rate",
    "id bigint, exchange string, base string, rates decimal(18,10), date timestamp_ntz, "
    "file_date timestamp_ntz, extracted_at timestamp_ntz, file_year int",
    partition_by=("file_year",),
    sort_by=("date", "exchange"),
    required=("id",),
)

# ``country`` and ``is_extra`` allow the source lines to be reconstructed from facts for rekeying.
# ``batch`` identifies the append that wrote a row, and ``object_key`` its source file, if any.
FACT_TRANSACTION = TableSpec(
    "fact_transaction",
    "id bigint, country_id bigint, customer_id bigint, date_id bigint, fx_rate_id bigint, "
    "invoice_id string, invoice_date timestamp_ntz, stock_code string, description string, "
    "quantity int, price decimal(12,2), extracted_at timestamp_ntz, country string, "
    "is_extra boolean, batch string, object_key string, file_date date",
    partition_by=("file_date",),
    sort_by=("date_id",),
    spread=WriteDistribution.AS_GIVEN,
    required=("id",),
    optional=("batch", "object_key"),
)

# Every invoice date ever seen for each file date. Readers use it for partition pruning.
BILLED_DAYS = TableSpec("billed_days", "file_date date, day date")

# ``id`` is the last sort key so that even a single skewed timestamp can be split across files.
FACT_BY_MONTH = TableSpec(
    "fact_by_month",
    f"{FACT_TRANSACTION.columns}, month date",
    partition_by=("month",),
    sort_by=("date_id", "id"),
    spread=WriteDistribution.BY_RANGE,
)

# For each compacted month, a digest of the names of its daily source files.
COMPACTIONS = TableSpec("compactions", "month date, sources string")

# Each row is either an invalid line with its ``bad_columns`` or a raw CSV ``malformed_record``.
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    f"file_date date, {LINE_RULES.text_schema}, bad_columns string, malformed_record string, "
    "object_key string, batch string",
    partition_by=("file_date",),
    optional=("malformed_record", "object_key", "batch"),
)

QUARANTINED_COUNTRIES = TableSpec(
    "quarantined_countries",
    f"{COUNTRY_RULES.text_schema}, bad_columns string",
    spread=WriteDistribution.AS_GIVEN,
)

QUARANTINED_RATES = TableSpec(
    "quarantined_rates", f"{RATE_RULES.text_schema}, bad_columns string"
)

DELIVERIES = TableSpec("deliveries", "file_date date, delivery_id bigint")

# Active corrections from re-sent rates. They override loaded rates for the same currency and date.
RATE_CORRECTIONS = TableSpec(
    "rate_corrections",
    "id bigint, exchange string, base string, rates decimal(18,10), date date, file_date date, "
    "delivery_id bigint, extracted_at timestamp_ntz",
)

COUNTRY_ALIASES = TableSpec("country_aliases", "market string, entity string")

# Landed files that have already been ingested, by either a batch load or a stream.
LOADED_FILES = TableSpec(
    "loaded_files",
    "object_key string, file_date date, stored_at timestamp_ntz",
    sort_by=("file_date",),
)

LOAD_LOG = TableSpec(
    "load_log",
    "run_date date, attempt int, status string, staged_lines bigint, bad_lines bigint, "
    "rate_rows bigint, fact_rows bigint, rated_rows bigint, invoice_times bigint, "
    "base_total decimal(38,2), failed_checks array<string>, has_file boolean, has_rates boolean, "
    "has_countries boolean, delivery_id bigint, extracted_at timestamp_ntz",
    optional=("delivery_id",),
)
