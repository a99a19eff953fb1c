"""Find regex matches and their offsets using native column expressions, with no Python UDFs.

Offsets are zero-based code point positions with exclusive ends. A span is a struct of ``start``,
``rank``, ``end`` and ``kind``, so spans sort by start and then by the rank of their kind. Run time
is near-linear in text length, regardless of the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    ceil,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost matches of the Java regex ``pattern``.

    Matches rejected by ``accepts`` are dropped and their text is not rescanned.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start``, ``end`` and the text ``before`` and ``after`` it.

    The context on each side extends to the adjacent match. The pattern must not produce
    zero-length matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda bound: build_matches(values, bound))

    return bind(extract_match_values(text, pattern), locate_matches)


def extract_match_values(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def span(start: Column, end: Column, kind: Column, rank: Column) -> Column:
    return struct(
        start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind")
    )


def find(text: Column, rules: Sequence[Rule]) -> Column:
    """Return sorted spans for all rules, ranked in rule order. Different kinds may overlap."""

    def apply_rule(rank: int, rule: Rule) -> Column:
        accepted = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.accepts(match["value"])
        )
        kind = lit(rule.kind)
        return transform(
            accepted, lambda match: span(match["start"], match["end"], kind, lit(rank))
        )

    return sort_array(
        concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )


def drop_covered_spans(spans: Column, kind: str) -> Column:
    """Drop spans of ``kind`` contained in an earlier span. ``spans`` must be sorted."""

    def null_if_covered(s: Column, max_end: Column) -> Column:
        return when((s["kind"] != kind) | (s["end"] > max_end), s)

    return bind(
        spans,
        lambda bound: array_compact(_transform_with_max_end(bound, null_if_covered)),
    )


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans share one placeholder."""

    def replace_spans(sorted_spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so an offset can be indexed without scanning from the start.
            encoded = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\N{BOM}".encode("utf-32-be")), encoded), "UTF-32")

        def redact_segment(s: Column, max_end: Column) -> Column:
            placeholder = format_string("[%s]", upper(s["kind"]))
            return when(
                s["start"] >= max_end,
                concat(slice_text(max_end, s["start"]), placeholder),
            )

        suffix = slice_text(array_max(sorted_spans["end"]), length(text))
        return concat_ws(
            "", _transform_with_max_end(sorted_spans, redact_segment), suffix
        )

    def redact_if_matched(sorted_spans: Column) -> Column:
        redacted = bind(
            encode(text, "UTF-32"),
            lambda utf32_text: replace_spans(sorted_spans, utf32_text),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_matched)


def _transform_with_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each span and the maximum end offset of the preceding spans."""
    return bind(
        _prefix_scan(spans["end"], greatest),
        lambda max_ends: transform(
            spans, lambda s, i: func(s, _element_or_zero(max_ends, i - 1))
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by doubling strides; appending per element would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, _element_or_zero(acc, i - stride))
        )

    def scan(bound: Column) -> Column:
        num_steps = ceil(log2(size(bound) + 1)).cast("int")
        strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
        return aggregate(F.slice(strides, 1, num_steps), bound, scan_step)

    return bind(values.cast("array<int>"), scan)


def _element_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))
