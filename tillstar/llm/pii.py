"""Detect and redact PII using strict rules and bootstrapped context patterns.

The rules match well-formed addresses and numbers. Their matches seed a graph that links every
identifier-like string in the corpus to the words around its mentions. Patterns and instances score
each other iteratively (as in Agichtein and Gravano, "Snowball", 2000): "call me on _" gains
confidence from seed phone numbers and propagates it to ``555-0100``, which can then support further
patterns.

Only built-in DataFrame functions are used. Edges are deduplicated, so a text copied a million times
counts once. The graph is only aggregated and joined, so a very common pattern is not concentrated
in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm import spans
from tillstar.llm.corpus import join_documents, text_hash, text_or_empty
from tillstar.llm.spans import Rule, bind
from tillstar.session import materialize


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    octets = split(address, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        doubled = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        return aggregate(
            doubled, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )

    def is_valid(digits: Column) -> Column:
        return when(
            length(digits).between(14, 19), luhn_sum(digits) % 10 == 0
        ).otherwise(False)

    return bind(_extract_digits(value), is_valid)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of matching characters.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
)

# Candidate identifiers: a number of seven or more digits with optional separators, or a word of six
# or more characters containing a digit, an underscore or an at sign ("@" or "[at]").
_WORD_CHAR = r"[A-Za-z0-9._%+@\[\]-]"
_CANDIDATE_PATTERN = (
    rf"(?<!{_WORD_CHAR})(?:[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,}}+(?![A-Za-z@_\[])"
    rf"|(?=[A-Za-z.%+-]*+(?:[0-9@_]|\[at\])){_WORD_CHAR}{{5,}}[A-Za-z0-9])"
)
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for up to ``iterations`` bootstrap rounds. A pattern needs ``min_confidence`` to be used.

    A pattern's confidence for a PII kind is the summed confidence of its instances of that kind,
    divided by the sum of its instance count and the smoothing term ``doubt``. An unlabeled instance
    may be undiscovered PII, so it counts only as ``unknown_weight``. Seeds have confidence 1, and a
    discovered instance takes the confidence of its best pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``base`` spans from ``RULES``, and ``spans`` including discovered ones.

    Null and empty texts have no spans, duplicate rows are preserved, and empty input gives empty
    output. If two kinds tie for a discovered instance, the alphabetically last one is used.
    """
    return _with_spans(documents, config).select("doc_id", "base", "spans")


def redact_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved, and null texts stay null.
    """
    redacted = col("row").withField(
        "text", spans.redact_spans(col("row.text"), col("spans"))
    )
    return _with_spans(documents, config).select(inline(array(redacted)))


def discover_instances(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of new instances matched by trusted patterns.

    ``edges`` holds distinct (``pattern``, ``value``) pairs; ``seeds`` labels values with a ``kind``.
    """
    seeds = seeds.select("value", "kind", lit(1.0).alias("confidence"))
    unlabeled_edges = materialize(edges.join(seeds, "value", "left_anti"), "edges")
    discovered_df, count = seeds.limit(0), 0
    for _ in range(config.iterations):
        labeled_df = (
            materialize(seeds.unionByName(discovered_df), "instances")
            if count
            else seeds
        )
        patterns_df = materialize(
            _trusted_patterns(edges, labeled_df, config), "patterns"
        )
        matches_by_value = unlabeled_edges.join(patterns_df, "pattern").groupBy("value")
        best_match_df = matches_by_value.agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        discovered_df = materialize(
            best_match_df.select("value", "best.*"), "instances"
        )
        prev_count = count
        if (count := discovered_df.count()) == prev_count:
            break
    return discovered_df


def _trusted_patterns(
    edges: DataFrame, labeled_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    weight = when(isnull("kind"), config.unknown_weight).otherwise(1.0)

    def score_kind(kind: str) -> Column:
        support = F.sum(when(col("kind") == kind, col("confidence")))
        confidence = F.round(support / (F.sum(weight) + config.doubt), 9)
        return struct(lit(kind).alias("kind"), confidence.alias("confidence"))

    kind_scores = array(*(score_kind(rule.kind) for rule in RULES)).alias("kinds")
    scored_df = (
        edges.join(labeled_df, "value", "left").groupBy("pattern").agg(kind_scores)
    )
    scored_df = scored_df.select("pattern", inline("kinds"))
    return scored_df.filter(col("confidence") >= config.min_confidence)


def _with_spans(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(_extract_mentions(documents), "mentions")
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    seeds = mentions.filter("seed IS NOT NULL").select(
        "value", col("seed").alias("kind")
    )
    discovered_df = discover_instances(
        materialize(edges, "edges"), materialize(seeds.distinct(), "seeds"), config
    )

    rank = (
        array_position(lit([rule.kind for rule in RULES]), col("kind")).cast("int") - 1
    )
    span = spans.span(col("start"), col("end"), col("kind"), rank)
    new_spans = (
        mentions.filter("seed IS NULL")
        .join(discovered_df, "value")
        .groupBy("doc_id", "text_hash")
    )
    new_spans = materialize(
        new_spans.agg(collect_set(span).alias("added")), "discoveries"
    )
    base_spans_df = documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        struct("*").alias("row"),
        spans.find(text_or_empty(), RULES).alias("base"),
    )
    joined_df = join_documents(base_spans_df, new_spans, "left")
    return joined_df.withColumn(
        "spans", coalesce(sort_array(concat("base", "added")), "base")
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract each candidate with its offsets, context ``patterns`` and, if a rule matches, ``seed`` kind."""
    candidates = inline(spans.find_matches(text_or_empty(), _CANDIDATE_PATTERN))
    mentions = documents.select("doc_id", text_hash().alias("text_hash"), candidates)
    seed_kinds = (
        when(
            exists(
                spans.extract_match_values(col("value"), rule.pattern), rule.accepts
            ),
            rule.kind,
        )
        for rule in RULES
    )
    context_chars = lit(_CONTEXT_CHARS)
    mentions = mentions.withColumns(
        {
            "before": reverse(
                spans.extract_match_values(
                    lower(right("before", context_chars)), r"\p{L}+"
                )
            ),
            "after": spans.extract_match_values(
                lower(left("after", context_chars)), r"\p{L}+"
            ),
        }
    )
    patterns = expr("""array_compact(array(
            get(before, 0) || ' _',
            get(before, 1) || ' ' || get(before, 0) || ' _',
            get(before, 0) || ' _ ' || get(after, 0),
            '_ ' || get(after, 0) || ' ' || get(after, 1)))""")
    annotated_df = mentions.withColumns(
        {"seed": coalesce(*seed_kinds), "patterns": patterns}
    )
    return annotated_df.drop("before", "after")
