"""Tests comparing SimHash fingerprints, trie joins and duplicate groups with brute-force results."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, sample
from tests.support import sort_rows, rows
from tillstar.llm import queries, simhash
from tillstar.llm.simhash import SimHashConfig, Tries


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(keys, max_distance: int = 4) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(keys)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def reference_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def clustered_keys(rng) -> list[int]:
    def flip_random_bits(centre: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    return sorted(
        {flip_random_bits(centre) for centre in centres * 6 + centres[-1:] * 400}
    )


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_trie_traversal_finds_each_close_pair_once(chance, distance):
    keys = clustered_keys(chance)
    tries = Tries(np.array(keys, np.uint64), np.array([0, 1, 300]))
    index_pairs = [
        sorted(pair) for a, b in tries.close_pairs(distance) for pair in zip(a, b)
    ]
    expected = close_pairs(keys[1:300], distance) | close_pairs(keys[300:], distance)
    assert sorted((keys[a], keys[b]) for a, b in index_pairs) == sorted(expected)


@pytest.mark.parametrize(
    "likeness", [SimHashConfig(), SimHashConfig(exact_blocks=1, slice_size=20)]
)
def test_spanning_edges_preserve_components_with_and_without_slicing(
    spark, chance, likeness
):
    keys = [key - 2**63 for key in clustered_keys(chance)]
    edges_df = simhash.find_spanning_edges(
        spark.createDataFrame(zip(keys), "fingerprint long"), likeness
    )
    assert reference_components(keys, rows(edges_df)) == reference_components(
        keys, close_pairs(keys)
    )


def expected_groups(records) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    keys = {key for _, key in fingerprints}
    components = reference_components(keys, close_pairs(keys))

    def get_min_doc_id(key: int) -> int | None:
        return min(
            (i for i, k in fingerprints if i is not None and k in components[key]),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{key:016x}", get_min_doc_id(key)) for doc_id, key in fingerprints
    )


def test_sample_corpus_groups_match_brute_force(spark, corpus):
    expected = expected_groups(sample(corpus, "documents", "doc_id", "text"))
    assert rows(queries.near_duplicates(spark, corpus)) == expected


def test_edge_case_rows_are_grouped_and_deduplicated(spark, chance):
    long_text = prose(chance, 8000)
    duplicate_text = prose(chance, 9)
    null_id_text = prose(chance, 9)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} more"),
        (21, long_text),
        (None, long_text),
    ]
    records += [
        (30, duplicate_text),
        (30, duplicate_text),
        (30, "another text"),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = create_documents_df(spark, records)
    groups_df = simhash.near_duplicate_groups(docs_df)
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    assert rows(groups_df, "doc_id", hex_expr, "component_id") == expected_groups(
        records
    )

    expected = [
        records[0],
        *records[3:8],
        (30, duplicate_text),
        (30, "another text"),
        (None, null_id_text),
    ]
    assert rows(simhash.drop_near_duplicates(docs_df)) == rows(
        create_documents_df(spark, expected)
    )
