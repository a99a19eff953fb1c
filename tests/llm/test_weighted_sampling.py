"""Tests comparing sample collision rates with the weighted Jaccard similarity of word counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, words
from tests.support import rows
from tillstar.llm.weighted_sampling import (
    NUM_SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
)


def weighted_jaccard(a: list[str], b: list[str]) -> float:
    return (Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total()


def test_collision_rate_approximates_weighted_jaccard(spark, chance):
    shared_words = words(chance, 200)
    cases = [
        (["a"], ["a"] * 3),
        (["a"] * 90 + ["b"], ["a"] * 10 + ["b"] * 30),
        (["a"] * 50 + shared_words[:50], ["a"] * 50 + ["c"]),
        (shared_words, shared_words * 2),
        (shared_words, shared_words[:130] + words(chance, 70)),
        (shared_words, shared_words[::-1]),
        (["a"], ["b"]),
    ]
    num_trials = 100
    records = [
        (
            2 * (case * num_trials + trial) + side,
            " ".join(f"{word}{trial}" for word in pair[side]),
        )
        for case, pair in enumerate(cases)
        for trial in range(num_trials)
        for side in (0, 1)
    ]
    pairs = compute_fingerprints(create_documents_df(spark, records)).groupBy(
        expr("doc_id DIV 2 AS pair")
    )
    similarity_df = pairs.agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("near")
    )
    collision_rates = rows(
        similarity_df.groupBy(expr(f"pair DIV {num_trials}")).avg("near")
    )
    expected = [weighted_jaccard(*pair) for pair in cases]
    assert [rate for _, rate in collision_rates] == pytest.approx(expected, abs=0.02)


def test_fingerprints_handle_edge_cases_and_match_for_identical_texts(spark, chance):
    long_text = prose(chance, 20_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (None, long_text),
    ]
    actual = dict(rows(compute_fingerprints(create_documents_df(spark, records))))
    assert actual[0] == actual[1] == actual[2] and actual[20] == actual[None]
    assert len(set(actual.values())) == len(EDGE_CASE_TEXTS) - 1
    assert {len(fingerprint) for fingerprint in actual.values()} == {8 * NUM_SAMPLES}
    assert (
        rows(compute_fingerprints(create_documents_df(spark, []), ["band", "words"]))
        == []
    )
