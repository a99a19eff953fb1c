"""Declarative row rules that define a text source's schema and separate valid from invalid rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from tillstar.functions.text import blank_to_null, is_within_length, is_blank


@dataclass(frozen=True)
class Field:
    """A string column. ``read`` parses it, returning null for blank or malformed values."""

    name: str
    read: Callable[[Column], Column]
    required: bool = False
    is_text: bool = False

    def accepts(self, value: Column) -> Column:
        if self.required:
            return value.isNotNull()
        return value.isNotNull() | is_blank(col(self.name))


def text_field(name: str, max_length: int, required: bool = False) -> Field:
    """Define a string field that is kept as is. Overlong values are rejected, never truncated."""

    def parse(text: Column) -> Column:
        return when(~is_blank(text) & is_within_length(text, max_length), text)

    return Field(name, parse, required, is_text=True)


class RowRules:
    """Validation rules for a source's fields, in file order. Other columns pass through unchanged.

    Building the expressions takes hundreds of JVM calls, so each is cached.
    """

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.names = tuple(field.name for field in fields)
        self._converted = tuple(field.name for field in fields if not field.is_text)
        self.text_schema = ", ".join(f"{name} string" for name in self.names)

    def staged(self, df: DataFrame) -> DataFrame:
        """Return the rows in staging format: all strings, with blanks converted to null."""
        return df.withColumns(self._without_blanks)

    def staged_and_parsed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`staged`, but add a ``parsed`` struct of non-string values and ``is_good``.

        Storing it with the raw text lets :meth:`typed` and :meth:`bad` avoid reparsing rows.
        """
        values = [self._values[name].alias(name) for name in self._converted]
        parsed = struct(*values, self._is_good.alias("is_good"))
        return df.withColumns({**self._without_blanks, "parsed": parsed})

    def typed(self, df: DataFrame) -> DataFrame:
        """Return all rows with typed values and an ``is_good`` validity flag.

        The values and the flag share one projection, so Spark compiles each parser once, into a
        method small enough for the JVM to optimise.
        """
        if "parsed" in df.columns:
            parsed_cols = {
                name: col("parsed")[name] for name in (*self._converted, "is_good")
            }
            return df.withColumns(parsed_cols).drop("parsed")
        passthrough_cols = [name for name in df.columns if name not in self.names]
        parsed = df.withColumns({**self._values, "is_good": self._is_good})
        return parsed.select(
            _pushdown_barrier(*self.names, "is_good"), *passthrough_cols
        )

    def good(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with typed values."""
        return self.typed(df).filter("is_good").drop("is_good")

    def bad(self, df: DataFrame) -> DataFrame:
        """Return invalid rows as text, with ``bad_columns`` listing failed fields in file order."""
        if "parsed" in df.columns:
            df = df.filter("NOT parsed.is_good").drop("parsed")
        annotated = df.withColumn("bad_columns", self._bad_columns)
        annotated = annotated.select(*df.columns, _pushdown_barrier("bad_columns"))
        return self.staged(annotated.filter("bad_columns != ''"))

    @cached_property
    def _without_blanks(self) -> dict[str, Column]:
        return {name: blank_to_null(col(name)) for name in self.names}

    @cached_property
    def _values(self) -> dict[str, Column]:
        return {field.name: field.read(col(field.name)) for field in self.fields}

    @cached_property
    def _verdicts(self) -> dict[str, Column]:
        return {
            field.name: field.accepts(self._values[field.name]) for field in self.fields
        }

    @cached_property
    def _is_good(self) -> Column:
        return reduce(and_, self._verdicts.values())

    @cached_property
    def _bad_columns(self) -> Column:
        failed_fields = (
            when(~is_valid, name) for name, is_valid in self._verdicts.items()
        )
        return concat_ws(",", *failed_fields)


def _pushdown_barrier(*names: str) -> Column:
    """Pass the columns unchanged through a generator to block predicate pushdown.

    Spark would otherwise inline a parser into every downstream filter on its value, and reparse
    for each. Filters on other columns are still pushed down to the scan.
    """
    return expr(f"inline(array(struct({', '.join(names)})))")
