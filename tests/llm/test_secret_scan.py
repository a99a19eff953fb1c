"""Tests for pattern-based and randomness-based secret detection. All keys and passwords are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import array, col, inline

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, places
from tests.support import sort_rows, rows
from tillstar.llm import secret_scan
from tillstar.llm.secret_scan import ENCODINGS, find_secrets, redact_secrets

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
}
REFERENCE_RULES["hex"] = "[0-9a-f]+", 0, 32

NON_SECRET_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONSTRATEGY",
    "/usr/local/share/applications/editor",
    "the-quick-brown-fox-jumps-over",
    "abstract_singleton_proxy_factory",
    "getElementsByClassName",
    "createOrReplaceTempView",
    "IllegalStateException",
    "parseIso8601DateTimeString",
    "0123456789012345678901234ABCDEF0123456789ABCDEF",
    "AAAAAAAAAAAAAAAA1111111111111111",
    "10000000000000000000000",
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_reference_regexes_on_random_text(spark, chance):
    fragments = [
        *"\"' :=é\N{GRINNING FACE}",
        "Token",
        "API_key=",
        "secret: ",
        "to\N{KELVIN SIGN}en=",
    ]
    fragments += ["AKIA", "QWERTY12", "0123456789abcdef", "abc"]
    texts = [
        "".join(chance.choices(fragments, k=chance.randrange(40))) for _ in range(1500)
    ]
    texts += [*EDGE_CASE_TEXTS, "f" * 200_000, "é token=12345678 " * 9000]
    records = [*enumerate(texts), *[(None, "passwd = 'open-sesame'")] * 2]
    actual = find_secrets(create_documents_df(spark, records)).collect()
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in records)
    assert sort_rows((row.doc_id, places(row.base)) for row in actual) == expected


def test_randomness_tests_reject_random_tokens_near_nominal_rate(spark, chance):
    keys = [
        "".join(chance.choices(alphabet, k=80))
        for alphabet in [*ENCODINGS.values()] * 150
    ]
    tokens_df = spark.createDataFrame(zip(keys), "token string")
    p_values_df = tokens_df.select(
        inline(array(secret_scan.randomness_p_values(col("token"))))
    )
    (rejection_rates,) = rows(
        p_values_df, *(f"avg(int({name} < 0.1))" for name in p_values_df.columns)
    )
    assert all(0.07 < rate < 0.14 for rate in rejection_rates)


def test_detects_keys_in_every_encoding_and_ignores_non_secret_tokens(spark, chance):
    key_specs = [
        (alphabet, size) for alphabet in ENCODINGS.values() for size in (24, 31, 64)
    ] * 10
    keys = ["".join(chance.choices(alphabet, k=size)) for alphabet, size in key_specs]
    texts = [f"é {token}." for token in NON_SECRET_TOKENS + keys]
    actual = sorted(
        find_secrets(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.spans for row in actual[: len(NON_SECRET_TOKENS)]] == [[]] * len(
        NON_SECRET_TOKENS
    )
    key_spans = [
        [span[1:] for span in places(row.spans)]
        for row in actual[len(NON_SECRET_TOKENS) :]
    ]
    hits = sum(spans == [(2, 2 + len(key))] for spans, key in zip(key_spans, keys))
    assert hits >= 0.98 * len(keys)


def test_detects_keys_in_mixed_alphabet_runs(spark):
    # These keys and URLs are synthetic.
    key = "q7ZfK2mXw9BtR4vLc8HsJ1nYd6GpU3eWa5TkM0xV"
    base64_key, base64url_key = (
        f"{key[:13]}{a}{key[13:26]}{b}{key[26:]}" for a, b in ("/+", "-_")
    )
    path = "/usr/local/share/applications" * 3
    slug = "-internationalisation-notes" * 3
    cases = {
        f"é example.com/api_keys/{key} ok": "é example.com/api_[RANDOM] ok",
        f"my_{base64_key}-old": "my_[RANDOM]-old",
        f"example.com/{base64url_key}/edit": "example.com/[RANDOM]/edit",
        f"a/b_{key}/x-y": "a/[RANDOM]-y",
        f"{key}/x_y": "[RANDOM]_y",
        f"{path}/{key}{slug}": f"{path}/[RANDOM]{slug}",
        path + slug: path + slug,
    }
    docs_df = create_documents_df(spark, enumerate(cases))
    assert rows(redact_secrets(docs_df), "doc_id", "text") == list(
        enumerate(cases.values())
    )
    actual = sorted(find_secrets(docs_df).collect())
    assert [len(row.spans) for row in actual] == [1, 1, 1, 2, 1, 1, 0]


def test_fdr_threshold_approximates_benjamini_hochberg_on_distinct_tokens(
    spark, chance
):
    alphabet = ENCODINGS["base62"]
    tokens = ["".join(chance.choices(alphabet[n % 30 :], k=40)) for n in range(400)]
    docs_df = create_documents_df(spark, enumerate(tokens))
    p_values = [
        p for (p,) in rows(docs_df.select(secret_scan.combined_p_value(col("text"))))
    ]
    cutoff_rank = max(
        rank for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)
    )

    with_duplicates_df = create_documents_df(
        spark, enumerate(tokens + tokens[:1] * 2000)
    )
    (threshold,) = secret_scan.compute_fdr_thresholds(with_duplicates_df, 0.05).values()
    assert cutoff_rank - 3 <= sum(p <= threshold for p in p_values) <= cutoff_rank


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'é token = "{"5e" * 20}" and AKIA{"Q7" * 8}!': 'é [ASSIGN]" and [ACCESS]!'
    }
    cases |= {text: text for text in EDGE_CASE_TEXTS}
    redacted_df = redact_secrets(create_documents_df(spark, enumerate(cases)))
    assert rows(redacted_df) == rows(
        create_documents_df(spark, enumerate(cases.values()))
    )
