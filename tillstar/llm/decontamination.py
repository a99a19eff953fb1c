"""Detect benchmark contamination in documents using fuzzy word-level matching.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a string:
each step emits the current symbol, then advances or stays based on a hash of the step and symbol.
Walks misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming
distance. Sampled output positions form a locality-sensitive hashing (LSH) key. Document windows
that share a key with an item are verified by exact edit distance, so there are no false positives.

Symbols are words, compared ignoring case and punctuation. A lossless prefilter skips windows that
share too few bigrams with the benchmark to match. Documents are not shuffled: each task holds an
index of one bounded benchmark partition, and a larger benchmark requires more passes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit, pmod, struct, xxhash64

from tillstar.llm.corpus import join_documents, text_hash, text_or_empty
from tillstar.llm.words import PUNCTUATION_DROPPED, TokenizedTexts, map_blocks
from tillstar.session import materialize

# Each item is indexed with the largest window size that does not exceed its word count.
WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])

_LEAKS_TYPE = "array<struct<item_id: bigint, item_words: int, edits: int, start: bigint, end: bigint>>"
# Typographic spaces, dashes and quotes (U+2000 to U+203F) in UTF-8.
_UNICODE_PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\xbf]")
_NO_BREAK_SPACE = "\xa0".encode()
_TRIALS = 500
_WALK_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    A passage matches if it is within ``max_edit_rate`` word edits per word of the item. Exact
    matches are always found; matches at the maximum edit distance are found with probability
    ``target_recall``. Each LSH key samples ``key_symbols`` positions. Each pass over the documents
    covers about ``index_bytes`` of benchmark text.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    key_symbols: int = 4
    index_bytes: int = 4 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate <= 1 / 3 and 0 < self.target_recall < 1):
            raise ValueError(
                "The edit rate must be at most a third, and the recall below 1."
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``item_words`` and the closest passage's ``edits``,
    ``start`` and exclusive ``end``, with offsets in code points. Ties go to the earliest passage.
    Documents and items that are null or have no words never match, and items are deduplicated.
    The result is empty if either input is empty.
    """
    return _scan_for_leaks(
        documents, _partition_benchmark(benchmark, config), config
    ).drop("text_hash")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds a match, preserving all columns."""
    partitions = _partition_benchmark(benchmark, config)
    if len(partitions) == 1:
        return documents.filter(F.size(_leaks_column(partitions[0], config)) == 0)
    keyed = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    return join_documents(
        keyed, _scan_for_leaks(documents, partitions, config), "left_anti"
    ).select("row.*")


def _partition_benchmark(benchmark: DataFrame, config: SearchConfig) -> list[DataFrame]:
    items = benchmark.select("item_id", text_or_empty().cast("binary").alias("text"))
    items = items.filter(length("text") > 0).distinct()
    num_partitions = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / config.index_bytes
    )
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
    return [items.filter(partition_id == i) for i in range(num_partitions)]


def _leaks_column(items: DataFrame, config: SearchConfig) -> Column:
    table = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = _BenchmarkIndex(
        table["item_id"].to_pylist(), table["text"].to_pylist(), config
    )
    return map_blocks(index.leaks, _LEAKS_TYPE, text_or_empty())


def _scan_for_leaks(
    documents: DataFrame, partitions: list[DataFrame], config: SearchConfig
) -> DataFrame:
    """Scan once per benchmark partition, materializing each pass so only one index is held at a time."""
    key_cols = "doc_id", text_hash().alias("text_hash")
    passes = (
        documents.select(*key_cols, inline(_leaks_column(items, config)))
        for items in partitions
    )
    return reduce(
        DataFrame.unionByName, (materialize(leaks, "leaks") for leaks in passes)
    )


class CgkEmbeddings:
    """Independent CGK embeddings for one window size, each with its own sampled positions."""

    def __init__(self, size: int, repetitions: int, config: SearchConfig) -> None:
        rng = np.random.default_rng([config.seed, size])
        num_steps = 2 * size
        self.repetitions = repetitions
        self.coins = rng.integers(0, 2**32, (num_steps, repetitions, 1), np.uint32) | 1
        self.mixers = np.zeros((num_steps, repetitions, 1), np.uint64)
        sampled_steps = rng.integers(0, num_steps, (config.key_symbols, repetitions))
        # The first output is never padding, so sampling it guarantees every item a key.
        sampled_steps[0, 0] = 0
        multipliers = rng.integers(0, 2**64, (*sampled_steps.shape, 1), np.uint64) | 1
        self.mixers[sampled_steps, np.arange(repetitions)] = multipliers

    @classmethod
    def reaching_recall(cls, size: int, config: SearchConfig) -> CgkEmbeddings:
        """Increase repetitions until recall on randomly edited strings reaches ``target_recall``."""
        rng = np.random.default_rng(config.seed)
        originals = rng.integers(1, 2**32, (_TRIALS, 2 * size), np.uint32)
        edited = originals.copy()
        for row in edited:
            edit_positions = rng.choice(
                size, round(config.max_edit_rate * size), replace=False
            )
            for pos in np.sort(edit_positions)[::-1]:
                shift = rng.integers(-1, 2)
                row[pos:] = np.roll(row[pos:], shift)
                row[pos if shift >= 0 else -1] = rng.integers(1, 2**32)
        embeddings = cls(size, 1, config)
        while True:
            collisions = embeddings.keys(originals[:, :size]) == embeddings.keys(
                edited[:, :size]
            )
            if collisions.any(axis=0).mean() >= config.target_recall:
                return embeddings
            embeddings = cls(size, math.ceil(embeddings.repetitions * 1.3), config)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute an LSH key per repetition and window. Walks never advance past padding (symbol 0)."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.repetitions, 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for step_multipliers, key_multipliers in zip(self.coins, self.mixers):
            symbols = padded.take(positions)
            sampled_reps = np.flatnonzero(key_multipliers)
            keys[sampled_reps] += symbols[sampled_reps] * key_multipliers[sampled_reps]
            positions += (symbols * step_multipliers) >> 31
        return keys


def find_closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of ``text`` closest to ``item``.

    Each dynamic programming cell packs ``edits * edit_cost + start``, so taking the minimum also
    propagates the start offset.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for symbol in item:
        row = np.concatenate(
            [
                row[:1] + edit_cost,
                np.minimum(
                    row[:-1] + edit_cost * (text != symbol), row[1:] + edit_cost
                ),
            ]
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


class _HashedTexts(TokenizedTexts):
    """Tokenized texts with word and bigram hashes that ignore case and punctuation."""

    def __init__(self, texts: list[bytes]) -> None:
        normalized = [
            _UNICODE_PUNCTUATION.sub(b" ", text).replace(_NO_BREAK_SPACE, b" ")
            for text in texts
        ]
        super().__init__(normalized, PUNCTUATION_DROPPED)
        self.values = self.hashes(
            lambda word: (
                word
                if word.isascii()
                else word.decode(errors="replace").lower().encode()
            )
        )
        self.pairs = ((self.values * 3 + np.roll(self.values, -1)) >> 1).view(np.int64)
        self.text_ends = self.bounds[1:][self.owner]

    def windows(self, starts: np.ndarray, size: int) -> np.ndarray:
        positions = starts[:, None] + np.arange(size)
        symbols = self.values.take(positions, mode="clip").astype(np.uint32) | 1
        return symbols * (positions < self.text_ends[starts, None])


class _WindowTable:
    """LSH table for the items assigned to one window size. Longer items span multiple windows."""

    def __init__(
        self,
        items: _HashedTexts,
        item_indices: np.ndarray,
        size: int,
        config: SearchConfig,
    ) -> None:
        self.size = size
        self.walks = CgkEmbeddings.reaching_recall(size, config)
        ranges = zip(items.bounds[item_indices], items.bounds[item_indices + 1] - size)
        starts = np.concatenate(
            [[*range(first, last, size), last] for first, last in ranges]
        )
        keys = self.walks.keys(items.windows(starts, size)).ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        self.keys = keys[order]
        self.starts = starts[order % len(starts)].astype(np.int32)

        lengths = items.counts[item_indices]
        max_window_edits = (
            _max_edit_distances(lengths, config) // (lengths // size)
        ).max()
        self.least_pairs = size - 1 - 2 * max_window_edits
        bigrams = items.pairs[starts[:, None] + np.arange(size - 1)]
        self.has_pair = np.zeros(32 << bigrams.size.bit_length(), bool)
        self.has_pair[bigrams & (len(self.has_pair) - 1)] = True

    def collisions(
        self, texts: _HashedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text and item start offsets for windows that share an LSH key."""
        starts = self._worth_embedding(texts)
        batch_size = max(1, _WALK_BATCH_SIZE // self.walks.repetitions)
        for batch in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            keys = self.walks.keys(texts.windows(batch, self.size)).ravel()
            bucket_starts = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
            counts = (
                np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
            )
            entries = np.repeat(bucket_starts[hits] + counts - counts.cumsum(), counts)
            entries += np.arange(len(entries))
            yield batch[np.repeat(hits, counts) % len(batch)], self.starts[entries]

    def _worth_embedding(self, texts: _HashedTexts) -> np.ndarray:
        """Return the start offsets of windows that pass the bigram prefilter.

        An edit changes at most two bigrams, which gives a lower bound on the number of bigrams a
        matching window shares with the items.
        """
        cumulative_hits = np.r_[
            0, self.has_pair[texts.pairs & (len(self.has_pair) - 1)].cumsum()
        ]
        last_positions = (
            np.minimum(np.arange(self.size, len(texts) + self.size), texts.text_ends)
            - 1
        )
        return np.flatnonzero(
            cumulative_hits[last_positions] - cumulative_hits[:-1] >= self.least_pairs
        )


class _BenchmarkIndex:
    def __init__(
        self, item_ids: list[int | None], texts: list[bytes], config: SearchConfig
    ) -> None:
        items = _HashedTexts(texts)
        self.item_ids = item_ids
        self.budgets = _max_edit_distances(items.counts, config)
        self.values = items.values
        self.bounds = items.bounds
        self.lengths = items.counts
        sizes = np.r_[0, WINDOW_SIZES][
            np.searchsorted(WINDOW_SIZES, items.counts, "right")
        ]
        self.tables = [
            _WindowTable(items, np.flatnonzero(sizes == size), size, config)
            for size in np.unique(sizes[sizes > 0]).tolist()
        ]

    def leaks(self, block: list[bytes]) -> list[list[tuple]]:
        texts = _HashedTexts(block)
        closest: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, low, high in self._candidates(texts):
            item_hashes = self.values[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            edits, start, end = find_closest_passage(
                item_hashes, texts.values[low:high]
            )
            if edits <= self.budgets[item_idx]:
                passage = edits, low + start, low + end - 1
                closest[text_idx, item_idx] = min(
                    passage, closest.get((text_idx, item_idx), passage)
                )
        edits, first, last = np.array(list(closest.values()), np.int64).reshape(-1, 3).T
        leaks_by_text = [[] for _ in block]
        for (text_idx, item_idx), passage in zip(
            closest, np.c_[edits, texts.spans(first, last)].tolist()
        ):
            leaks_by_text[text_idx].append(
                (self.item_ids[item_idx], self.lengths[item_idx], *passage)
            )
        return leaks_by_text

    def _candidates(self, texts: _HashedTexts) -> list[list[int]]:
        """Return ``[text_idx, item_idx, low, high]`` word ranges to verify, merging any overlaps."""
        ranges = set()
        for table in self.tables:
            for text_offsets, item_offsets in table.collisions(texts):
                text_idx = texts.owner[text_offsets]
                item_idx = np.searchsorted(self.bounds, item_offsets, "right") - 1
                start = text_offsets - (item_offsets - self.bounds[item_idx])
                margin = self.budgets[item_idx] + table.size // 2
                low = np.maximum(start - margin, texts.bounds[text_idx])
                high = np.minimum(
                    start + self.lengths[item_idx] + margin, texts.bounds[text_idx + 1]
                )
                ranges.update(
                    zip(
                        text_idx.tolist(),
                        item_idx.tolist(),
                        low.tolist(),
                        high.tolist(),
                    )
                )
        merged = []
        for text_idx, item_idx, low, high in sorted(ranges):
            if (
                merged
                and merged[-1][:2] == [text_idx, item_idx]
                and low <= merged[-1][3]
            ):
                merged[-1][3] = max(high, merged[-1][3])
            else:
                merged.append([text_idx, item_idx, low, high])
        return merged


def _max_edit_distances(lengths: np.ndarray, config: SearchConfig) -> np.ndarray:
    return np.floor(np.round(lengths * config.max_edit_rate, 9)).astype(np.int64)
