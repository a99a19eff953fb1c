"""Tests for benchmark decontamination against a brute-force reference, using synthetic items."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, frame, words
from tests.support import rows, values
from tillstar.llm.decontamination import (
    SearchConfig,
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)


def reference_edit_distance(
    item: list, text: list, match_substring: bool = True
) -> int:
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(chance, item: list[str], n_edits: int) -> list[str]:
    edited = list(item)
    for _ in range(n_edits):
        position = chance.randrange(len(edited))
        n_removed, n_added = chance.choice([(1, 1), (1, 0), (0, 1)])
        edited[position : position + n_removed] = words(chance, n_added)
    return edited


def test_find_closest_passage_returns_exact_distance_and_span(chance):
    for _ in range(300):
        item, text = (
            chance.choices(range(3), k=chance.randint(1, size)) for size in (8, 20)
        )
        edits, start, end = find_closest_passage(np.array(item), np.array(text))
        assert (
            edits
            == reference_edit_distance(item, text)
            == reference_edit_distance(item, text[start:end], False)
        )


def test_high_recall_at_max_edit_distance_without_false_positives(spark, chance):
    items = [words(chance, size) for size in (5, 7, 10, 15, 20, 31, 40, 60, 90, 200)]
    texts = [
        words(chance, chance.randrange(9))
        + apply_random_edits(chance, item, len(item) // 5)
        + words(chance, n)
        for item in items
        for n in range(30)
    ]
    texts += [
        apply_random_edits(chance, item, len(item) // 2)
        for item in items
        for _ in range(3)
    ]
    distances = (
        (doc_id, item_id, reference_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = {match for match in distances if match[2] <= len(items[match[1]]) // 5}
    benchmark_df = frame(spark, "benchmark", enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    actual = set(rows(leaks_df, "doc_id", "item_id", "edits"))
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) >= 294


@pytest.mark.parametrize("index_bytes", [1 << 20, 60])
def test_single_and_multi_pass_search_agree_on_edge_case_rows(
    spark, chance, index_bytes
):
    item = "Où est la clé, disait-il à l'école?"
    variant = "OÙ est  la\nclé “disait il” à l’École"
    filler = " ".join(words(chance, 250_000))
    contaminated_rows = [
        (1, f"é {variant} é"),
        (None, item),
        (2, f"{filler} {item}"),
        *[(3, item * 2)] * 2,
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, item[:13]),
        (21, item[13:]),
        (1, "same id"),
    ]
    docs = create_documents_df(spark, contaminated_rows + clean_rows)
    items = [(7, item), (7, item), (None, item), (8, None), (9, "?")]
    benchmark_df = frame(spark, "benchmark", items)
    config = SearchConfig(index_bytes=index_bytes)

    leaks_df = find_leaks(docs, benchmark_df, config)
    assert rows(leaks_df.filter("item_id = 7"), "doc_id", "edits", "start", "end") == [
        (None, 0, 0, len(item) - 1),
        (1, 0, 2, 2 + len(variant)),
        (2, 0, len(filler) + 1, len(filler) + len(item)),
        *[(3, 0, 0, len(item) - 1)] * 2,
    ]
    assert values(leaks_df, "item_id") == [None] * 5 + [7] * 5
    assert rows(drop_contaminated(docs, benchmark_df, config)) == rows(
        create_documents_df(spark, clean_rows)
    )


def test_drops_nothing_for_empty_benchmark_or_null_text(spark):
    for text, items in (("some words", []), (None, [(1, "some words")])):
        docs = create_documents_df(spark, [(1, text)])
        assert rows(drop_contaminated(docs, frame(spark, "benchmark", items))) == rows(
            docs
        )
