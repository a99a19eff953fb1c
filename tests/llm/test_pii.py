"""Tests for rule-based and context-based PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, places, sample
from tests.support import sort_rows, rows
from tillstar.llm import queries
from tillstar.llm.pii import (
    BootstrapConfig,
    discover_instances,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_reference_regexes_on_random_text(spark, chance):
    fragments = [
        *"@.-+_( )1é\N{GRINNING FACE}",
        "a@b.c",
        "255",
        "256",
        "1.2.",
        "0000000000007",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555", "010-0199", "10.0.0.1"]
    texts = [
        "".join(chance.choices(fragments, k=chance.randrange(40))) for _ in range(1500)
    ]
    records = [*enumerate(texts + EDGE_CASE_TEXTS), *[(None, "a@b.c_d@e.f")] * 2]
    actual = find_personal_data(
        create_documents_df(spark, records), BootstrapConfig(iterations=1)
    ).collect()
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in records)
    assert sort_rows((row.doc_id, places(row.base)) for row in actual) == expected
    assert all(set(row.base) <= set(row.spans) for row in actual)


def test_long_runs_and_many_matches_do_not_hang_or_overflow(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "x@y" + ".z" * 100_000]
    texts.append("é a@b.c " * 9000)
    pii_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    assert rows(pii_df, "size(spans)", "array_max(spans.end)") == [
        *[(0, None)] * 3,
        (1, 200_003),
        (9000, 71_999),
    ]


def test_bootstrapping_iteratively_discovers_new_formats_from_seed_contexts(spark):
    seed_texts = [f"Call me on +44 20 7946 0{n:03} today" for n in range(60)]
    seed_texts += [f"Write to user{n}@example.org" for n in range(20)]
    first_pass_texts = [
        f"{prefix} 555-01{n:02}" for n in range(20) for prefix in ("call me on", "Fax:")
    ]
    cases = {
        "é fax (020) 555 0199.": "é fax [PHONE].",
        "write to kim[at]example.org": "write to [EMAIL]",
        "\N{BYTE ORDER MARK}a@b.c\N{GRINNING FACE}": "\N{BYTE ORDER MARK}[EMAIL]\N{GRINNING FACE}",
        "x 1.2.3.4@b.c y": "x [EMAIL] y",
        "order 555-7777 shipped": "order 555-7777 shipped",
        None: None,
    }
    docs_df = create_documents_df(
        spark, enumerate([*cases, *seed_texts, *first_pass_texts])
    )
    redacted_df = redact_personal_data(docs_df).filter(f"doc_id < {len(cases)}")
    assert rows(redacted_df) == rows(
        create_documents_df(spark, enumerate(cases.values()))
    )


def test_pattern_shared_by_multiple_pii_types_discovers_no_instances(spark):
    seeds = [(str(n), "phone" if n % 2 else "card") for n in range(100)]
    edges = [("the _", value) for value in ("new", *dict(seeds))]
    seeds_df = spark.createDataFrame(seeds, "value string, kind string")
    assert (
        rows(
            discover_instances(
                spark.createDataFrame(edges, "pattern string, value string"), seeds_df
            )
        )
        == []
    )


def test_sample_corpus_counts_and_digests_match_reference(spark, corpus):
    expected = []
    for doc_id, text in sample(corpus, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows(queries.personal_data(spark, corpus)) == sorted(expected)
