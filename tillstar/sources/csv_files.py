"""The CSV dialect of the shop's files, and positional parsing into string columns."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    substr,
    to_csv,
    when,
)

from tillstar.functions.text import blank_to_null
from tillstar.model.rules import RowRules
from tillstar.session import materialize

# Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal, and
# whitespace is preserved.
_QUOTING = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An explicit line separator stops the parser from normalizing line breaks inside quoted fields.
CSV_DIALECT = {**_QUOTING, "header": "true", "multiLine": "true", "lineSep": "\n"}

# Spark infers the compression codec from the file extension.
FILE_EXTENSIONS = {"gzip": ("gz",), "bzip2": ("bz2",), "none": ("csv", "tsv", "txt")}


class NullPolicy(Enum):
    """Which fields are staged as null."""

    BLANK = "blank"
    EMPTY = "empty"
    NONE = "none"

    def applied_to(self, field: Column) -> Column:
        if self is NullPolicy.BLANK:
            return blank_to_null(field)
        return when(field != "", field).otherwise(
            None if self is NullPolicy.EMPTY else ""
        )


@dataclass(frozen=True)
class FileOptions:
    """CSV format options for a source. The defaults match the shop's exports."""

    delimiter: str = ","
    header_rows: int = 1
    compression: str = "gzip"
    nulls: NullPolicy = NullPolicy.BLANK

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\\\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate fields.")
        if self.header_rows < 0:
            raise ValueError("The number of header rows cannot be negative.")
        if self.compression not in FILE_EXTENSIONS:
            raise ValueError(
                f"The compression must be one of {', '.join(FILE_EXTENSIONS)}."
            )

    @property
    def endings(self) -> tuple[str, ...]:
        return tuple(f".{extension}" for extension in FILE_EXTENSIONS[self.compression])

    @property
    def name_glob(self) -> str:
        return f"*{{{','.join(self.endings)}}}"

    def for_reader(self) -> dict[str, str]:
        """Return reader options for :func:`record_schema`. At most one header row is skipped."""
        return {
            **CSV_DIALECT,
            "sep": self.delimiter,
            "header": str(self.header_rows > 0),
            "columnNameOfCorruptRecord": "record",
            "columnPruning": "false",
            "recursiveFileLookup": "true",
        }


def read_records(spark: SparkSession, path: str, rules: RowRules) -> DataFrame:
    """Read a plain or gzip CSV file, or a directory of them; see :func:`as_records`."""
    reader = spark.read.options(**FileOptions().for_reader())
    return as_records(reader.csv(path, record_schema(rules)), rules)


def record_schema(rules: RowRules) -> str:
    """Return a schema without the last field, so complete records also yield their raw text.

    The raw text is the only way to distinguish a carriage return at the end of a quoted value from
    one that terminates the row.
    """
    return ", ".join(f"{name} string" for name in (*rules.names[:-1], "record"))


def as_records(
    parsed: DataFrame, rules: RowRules, options: FileOptions = FileOptions()
) -> DataFrame:
    """Extract the last field from the CSV reader's output and apply the null policy.

    A record with the wrong field count gets null values, with its text in ``malformed_record``.
    """
    *leading_cols, last_col = rules.names
    record, tail = col("record"), col("tail")
    sep_re = rf"\x{{{ord(options.delimiter):x}}}"
    field_re = f'(?>(?:"[^"]*+")++|[^{sep_re}]*)'
    record_re = rf"\A{field_re}(?:{sep_re}{field_re}){{{len(leading_cols) - 1}}}({sep_re}{field_re})\z"
    non_empty = parsed.filter(~record.eqNullSafe(""))
    with_tail = non_empty.withColumn("tail", regexp_extract(record, record_re, 1))
    unquoted = replace(tail.substr(lit(3), length(tail) - 3), lit('""'), lit('"'))
    is_quoted = tail.startswith(f'{options.delimiter}"')
    values = {name: col(name) for name in leading_cols}
    values[last_col] = when(is_quoted, unquoted).otherwise(substr(tail, lit(2)))
    is_well_formed = coalesce(tail != "", lit(False))
    # A record missing exactly one field matches the schema, so its raw text must be reconstructed.
    raw_text = coalesce(
        record, to_csv(struct(*leading_cols), {**_QUOTING, "sep": options.delimiter})
    )
    fields = {
        name: when(is_well_formed, options.nulls.applied_to(col(name)))
        for name in values
    }
    records = with_tail.withColumns(values).withColumn(
        "malformed_record", when(~is_well_formed, raw_text)
    )
    return records.withColumns(fields).drop("record", "tail")


def materialize_records(records: DataFrame) -> DataFrame:
    """Materialize records as evenly sized Parquet files, regardless of the input file sizes."""
    return materialize(records.hint("rebalance"), "records")


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(col("malformed_record").isNull()).drop("malformed_record")


def filter_malformed(records: DataFrame) -> DataFrame:
    return records.filter(col("malformed_record").isNotNull())
