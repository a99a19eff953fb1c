"""Detect secrets in text using known patterns and randomness tests on long tokens.

A token's encoding is the smallest alphabet containing all its symbols. Four tests check whether the
symbols could be independent, uniform draws from that alphabet: chi-squared on symbol counts,
chi-squared on common letters versus the rest, a runs test around the middle symbol, and serial
correlation. Words, paths and identifiers fail these tests; keys do not. A candidate that matches no
alphabet, such as a path with both ``/`` and ``_``, is split into subtokens tested separately.

Statistical power grows with token length, so tokens are bucketed by length. Within each bucket, the
Benjamini-Hochberg procedure over the corpus's distinct tokens decides which are non-random. At most
``false_discovery_rate`` of those are expected to actually be random; the remaining tokens are
reported. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    call_function,
    cbrt,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.llm import spans
from tillstar.llm.corpus import text_or_empty
from tillstar.llm.spans import Rule, bind

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda text: length(regexp_extract(text, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.01

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
}

# The most frequent letters in western European languages.
_COMMON_LETTERS = "aeilnorst"
# Below 20 characters, the tests cannot distinguish a key from a word.
_CANDIDATE_TEMPLATE = "(?<![A-Za-z0-9{0}])[A-Za-z0-9{0}]{{20,}}"
_CANDIDATE_PATTERN = _CANDIDATE_TEMPLATE.format("+/_-")
# A key may itself contain one set of separators, so split candidates on each set and on both.
_SUBTOKEN_PATTERNS = tuple(
    _CANDIDATE_TEMPLATE.format(allowed) for allowed in ("+/", "_-", "")
)
_EXPECTED_PER_CELL = 5
_GRID_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-18


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id``, the ``base`` spans matched by ``RULES``, and all ``spans``.

    ``spans`` adds a ``random`` span for each reported token not covered by a base span. Null and
    empty texts have no spans. Duplicate rows are preserved but count once towards the thresholds.
    Empty input produces empty output.
    """
    detections = documents.select(
        "doc_id", _secret_spans(documents, false_discovery_rate).alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    return detections.select("doc_id", base_spans.alias("base"), "spans")


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace secrets in ``text`` with placeholders such as ``[HEX]``. Null text stays null."""
    secret_spans = _secret_spans(documents, false_discovery_rate)
    return documents.withColumn("text", spans.redact_spans(col("text"), secret_spans))


def randomness_p_values(token: Column) -> Column:
    """Return a struct of p-values: ``uniformity``, ``runs``, ``serial`` and ``letters``.

    ``letters`` is null if the encoding has no letters. The struct is null if no encoding matches.
    """

    def run_tests(alphabet: Column) -> Column:
        radix = length(alphabet)
        symbols = transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - 1
        )
        p_values = bind(
            symbols,
            lambda bound: _run_randomness_tests(
                bound, radix, _letter_frequency_p_value(token, alphabet)
            ),
        )
        return when(radix > 0, p_values)

    return bind(_detect_alphabet(token), run_tests)


def combined_p_value(token: Column) -> Column:
    """Combine the p-values using Simes' method, which allows for correlated tests."""

    def sort_p_values(results: Column) -> Column:
        p_values = (
            results[name] for name in ("uniformity", "runs", "serial", "letters")
        )
        return sort_array(array_compact(array(*p_values)))

    def apply_simes(sorted_p: Column) -> Column:
        return array_min(transform(sorted_p, lambda p, i: p * size(sorted_p) / (i + 1)))

    return bind(bind(randomness_p_values(token), sort_p_values), apply_simes)


def compute_fdr_thresholds(
    documents: DataFrame, false_discovery_rate: float
) -> dict[int, float]:
    """Return, per length bucket, the largest p-value at which a token is classified non-random.

    P-values are rounded up to a fine logarithmic grid so they can be ranked with a fixed-size
    histogram instead of sorting all tokens. Rounding can only classify fewer tokens as non-random.
    """
    candidates = documents.select(
        explode(spans.extract_match_values(text_or_empty(), _CANDIDATE_PATTERN)).alias(
            "run"
        )
    )
    candidate = col("run")
    subtokens = concat(
        *(
            spans.extract_match_values(candidate, pattern)
            for pattern in _SUBTOKEN_PATTERNS
        )
    )
    candidate_tokens = when(_has_mixed_separators(candidate), subtokens).otherwise(
        array(candidate)
    )
    tokens = candidates.select(explode(candidate_tokens).alias("token"))
    p_value = explode(array_compact(array(combined_p_value(col("token"))))).alias("p")
    scored = tokens.distinct().select(
        _length_bucket(col("token")).alias("family"), p_value
    )
    grid_step = ceil(log10(greatest("p", lit(_MIN_P_VALUE))) * _GRID_STEPS_PER_DECADE)
    rounded_p = F.pow(10, grid_step / _GRID_STEPS_PER_DECADE)
    histogram = scored.groupBy("family", rounded_p.alias("p")).count()
    window = Window.partitionBy("family")
    rank_fraction = F.sum("count").over(window.orderBy("p")) / F.sum("count").over(
        window
    )
    significant = histogram.withColumn(
        "allowed", rank_fraction * false_discovery_rate
    ).filter("p <= allowed")
    return dict(significant.groupBy("family").agg(F.max("p")).collect())


def _secret_spans(documents: DataFrame, false_discovery_rate: float) -> Column:
    threshold_by_bucket = compute_fdr_thresholds(documents, false_discovery_rate)
    thresholds = lit([threshold_by_bucket.get(bucket, -1.0) for bucket in range(64)])

    def is_random(token: Column) -> Column:
        return (
            combined_p_value(token["value"])
            > thresholds[_length_bucket(token["value"])]
        )

    def find_random_spans(candidate: Column) -> Column:
        def to_span(token: Column) -> Column:
            start, end = (
                candidate["start"] + token[field] for field in ("start", "end")
            )
            return spans.span(start, end, lit(RANDOM), lit(len(RULES)))

        return transform(
            F.filter(_candidate_tokens(candidate["value"]), is_random), to_span
        )

    def keep_longest_per_start(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: ~span["start"].eqNullSafe(
                get(sorted_spans, i + 1)["start"]
            ),
        )

    flagged_spans = flatten(
        transform(
            spans.find_matches(text_or_empty(), _CANDIDATE_PATTERN), find_random_spans
        )
    )
    random_spans = bind(sort_array(flagged_spans), keep_longest_per_start)
    all_spans = sort_array(concat(spans.find(text_or_empty(), RULES), random_spans))
    return spans.drop_covered_spans(all_spans, RANDOM)


def _candidate_tokens(candidate: Column) -> Column:
    """Return the candidate, or its subtokens if it mixes separators, with relative offsets."""
    subtokens = concat(
        *(spans.find_matches(candidate, pattern) for pattern in _SUBTOKEN_PATTERNS)
    )
    return when(_has_mixed_separators(candidate), subtokens).otherwise(
        spans.find_matches(candidate, _CANDIDATE_PATTERN)
    )


def _has_mixed_separators(candidate: Column) -> Column:
    """Check for both base64 and base64url separators, in which case no alphabet matches."""
    return candidate.rlike("[+/]") & candidate.rlike("[_-]")


def _length_bucket(token: Column) -> Column:
    """Return the token's log-scale length bucket. Each bucket spans a factor of sqrt(2)."""
    return floor(2 * log2(length(token))).cast("int")


def _detect_alphabet(token: Column) -> Column:
    """Return the smallest alphabet matching the token, or null if none does.

    Single-case letters alone are weak evidence, so alphabets of up to 36 symbols require a digit.
    """
    cases = []
    for alphabet in ENCODINGS.values():
        digit_lookahead = "" if len(alphabet) > 36 else "(?=[^0-9]*+[0-9])"
        cases.append(
            when(token.rlike(f"^{digit_lookahead}[{re.escape(alphabet)}]++$"), alphabet)
        )
    return coalesce(*cases)


def _run_randomness_tests(
    symbols: Column, radix: Column, letters_p_value: Column
) -> Column:
    num_pairs = size(symbols) - 1
    mean = (radix - 1) / 2
    variance = (radix * radix - 1) / 12

    def z_score(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(
            F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), term_fn
        )
        return F.abs(_array_sum(terms)) / sqrt(num_pairs)

    # Adjacent symbols on the same side of the mean continue a run; crossing it starts a new one.
    runs_z = z_score(lambda a, b: signum((a - mean) * (b - mean)))
    serial_z = z_score(lambda a, b: (a - mean) * (b - mean) / variance)
    return struct(
        _uniformity_p_value(symbols, radix).alias("uniformity"),
        (2 * _normal_tail(runs_z)).alias("runs"),
        (2 * _normal_tail(serial_z)).alias("serial"),
        letters_p_value.alias("letters"),
    )


def _uniformity_p_value(symbols: Column, radix: Column) -> Column:
    """Run Pearson's chi-squared test, binning adjacent symbols for sufficient expected counts."""
    num_cells = greatest(
        least(radix, (size(symbols) / _EXPECTED_PER_CELL).cast("int")), lit(2)
    )

    def p_value(binned: Column) -> Column:
        def chi_squared_term(cell: Column) -> Column:
            width = ceil((cell + 1) * radix / num_cells) - ceil(
                cell * radix / num_cells
            )
            observed = size(F.filter(binned, lambda x: x == cell))
            expected = size(binned) * width / radix
            return F.pow(observed - expected, 2) / expected

        chi_squared = _array_sum(
            transform(sequence(lit(0), num_cells - 1), chi_squared_term)
        )
        # Wilson-Hilferty approximation: the cube root of chi-squared is close to normal.
        variance = 2 / (9 * (num_cells - 1))
        return _normal_tail(
            (cbrt(chi_squared / (num_cells - 1)) - 1 + variance) / sqrt(variance)
        )

    return bind(
        transform(symbols, lambda symbol: floor(symbol * num_cells / radix)), p_value
    )


def _letter_frequency_p_value(token: Column, alphabet: Column) -> Column:
    """Run Pearson's test on common letters versus the rest; effective on short identifiers."""
    common_letters = when(alphabet.contains("a"), _COMMON_LETTERS).otherwise(
        _COMMON_LETTERS.upper()
    )

    def common_fraction(text: Column) -> Column:
        return 1 - length(
            call_function("translate", text, common_letters, lit(""))
        ) / length(text)

    def p_value(expected: Column) -> Column:
        std_error = sqrt(expected * (1 - expected) / length(token))
        return when(
            expected > 0,
            2 * _normal_tail(F.abs(common_fraction(token) - expected) / std_error),
        )

    return bind(common_fraction(alphabet), p_value)


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail within 0.3% (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z < 0, 1 - tail_prob).otherwise(tail_prob)

    return bind(z_score, upper_tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
