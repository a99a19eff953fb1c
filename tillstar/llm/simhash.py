"""Detect near-duplicate documents using SimHash and a self-join of binary tries.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single leaf. The 64
bits are split into blocks. Two similar fingerprints match exactly on several blocks, so they share
a subtrie in the trie that tests those blocks first. Spark partitions the subtries across tasks,
slicing large ones. Each task traverses pairs of nodes, tracks the Hamming distance between their
paths, and prunes pairs that exceed the maximum distance. It emits a spanning forest rather than
every matching pair, and Spark merges the forests into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillstar.llm.corpus import join_documents, text_hash, text_or_empty
from tillstar.llm.words import map_blocks
from tillstar.operators.components import connected_components
from tillstar.session import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_SUBTRIE_KEY_COLUMNS = ("mask", "prefix", "slices")


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` is the number of words per shingle, and ``max_distance`` is the maximum
    Hamming distance between matching fingerprints.

    The other two only affect performance. ``exact_blocks`` is the number of blocks in a subtrie's
    prefix: higher values give more, smaller subtries, and 3 suits billions of texts. A task joins
    about ``2 * slice_size`` fingerprints at a time.
    """

    shingle_words: int = 4
    max_distance: int = 4
    exact_blocks: int = 2
    slice_size: int = 16_384


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a non-null text's SimHash as a long: the bits set in over half its shingles' XXH64.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms one shingle, and one with no words has fingerprint zero.
    """
    return map_blocks(
        lambda block: [_simhash(doc, shingle_words) for doc in block], "bigint", text
    )


def near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null texts and texts with no words have fingerprint zero and are matched normally. Duplicate
    rows are preserved. Rows with a null id still connect other rows; ``component_id`` is null only
    if every id in the group is null.
    """
    fingerprints = _compute_fingerprints(documents, config)
    representatives = _select_representatives(fingerprints, config).select(
        "fingerprint", col("keeper.doc_id").alias("id")
    )
    grouped = fingerprints.join(representatives, "fingerprint")
    return grouped.select("doc_id", "fingerprint", col("id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each group, preserving all columns.

    Ties on id are broken deterministically by row values, so exactly one row is kept per group.
    """
    representatives = _select_representatives(
        _compute_fingerprints(documents, config), config
    )
    representatives = representatives.filter(
        col("fingerprint") == col("keeper.fingerprint")
    ).select("keeper.*")
    keyed = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    deduplicated = join_documents(
        keyed, representatives.filter("copies = 1"), "left_semi"
    )
    duplicate_keys = materialize(representatives.filter("copies > 1"), "repeated")
    if not duplicate_keys.isEmpty():
        ties = join_documents(keyed, duplicate_keys, "left_semi").groupBy(
            "doc_id", "text_hash"
        )
        deduplicated = deduplicated.unionByName(
            ties.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each component of the distinct ``fingerprint`` values."""
    masks = explode(lit(_block_masks(config)).cast("array<bigint>"))
    entries = fingerprints.select("fingerprint", masks.alias("mask"))
    entries = entries.withColumn("prefix", expr("fingerprint & mask"))
    slice_counts = entries.groupBy("mask", "prefix").agg(
        ceil(count("*") / config.slice_size).alias("parts")
    )
    skewed_subtries = materialize(slice_counts.filter("parts > 2"), "subtries")

    # Co-locate every pair of a subtrie's slices in some task. An unskewed subtrie is a single pair.
    num_slices = coalesce("parts", lit(2))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    slice_pair_ids = transform(
        array_remove(sequence(lit(0), num_slices - 1), slice_id),
        lambda other_id: least(slice_id, other_id) * num_slices
        + greatest(slice_id, other_id),
    )
    sliced = entries.join(skewed_subtries, ["mask", "prefix"], "left")
    sliced = sliced.select(
        "mask", "prefix", explode(slice_pair_ids).alias("slices"), "fingerprint"
    )
    sliced = sliced.repartition(*_SUBTRIE_KEY_COLUMNS).sortWithinPartitions(
        *_SUBTRIE_KEY_COLUMNS, "fingerprint"
    )
    max_distance = config.max_distance
    return sliced.mapInArrow(
        lambda batches: _build_spanning_forests(batches, max_distance),
        "a bigint, b bigint",
    )


def _compute_fingerprints(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(), config.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = documents.select(
        "doc_id", text_hash().alias("text_hash"), fingerprint_col
    )
    return materialize(fingerprints, "fingerprints")


def _select_representatives(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, its component's minimum-id document."""
    row_counts = fingerprints.groupBy(*fingerprints.columns).agg(
        count("*").alias("copies")
    )
    sort_key = expr(
        "struct(doc_id IS NULL AS last, doc_id, text_hash, copies, fingerprint)"
    )
    leaves = materialize(
        row_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("own")), "leaves"
    )
    components = connected_components(find_spanning_edges(leaves, config)).toDF(
        "fingerprint", "component"
    )
    linked = materialize(leaves.join(components, "fingerprint"), "linked")
    component_mins = materialize(
        linked.groupBy("component").agg(F.min("own").alias("first")), "firsts"
    )
    representatives = leaves.join(
        linked.drop("own").join(component_mins, "component"), "fingerprint", "left"
    )
    representatives = representatives.select(
        "fingerprint", coalesce("first", "own").alias("keeper")
    )
    return materialize(representatives, "keepers")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_length + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE]
            for i in range(start, start + shingle_length)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _block_masks(config: SimHashConfig) -> list[int]:
    """Return a bit mask for each combination of ``exact_blocks`` blocks.

    Matching fingerprints differ in at most ``max_distance`` blocks, so they are equal under at
    least one mask.
    """
    num_blocks = config.max_distance + config.exact_blocks
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, config.exact_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for keys, starts in _iter_complete_subtries(batches):
        roots = np.arange(len(keys))
        for a, b in Tries(keys.view(np.uint64), starts).close_pairs(max_distance):
            roots = _union_sets(roots, a, b)
        non_root = roots != np.arange(len(keys))
        yield pa.record_batch({"a": keys[roots[non_root]], "b": keys[non_root]})


def _iter_complete_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted fingerprints and subtrie start offsets, buffering subtries that span batches."""
    buffer = np.empty((len(_SUBTRIE_KEY_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        starts = np.flatnonzero(
            np.r_[True, (buffer[:-1, 1:] != buffer[:-1, :-1]).any(axis=0)]
        )
        if len(starts) > 1:
            yield buffer[-1, : starts[-1]], starts[:-1]
            buffer = buffer[:, starts[-1] :]
    if buffer.size:
        yield buffer[-1], np.array([0])


class Tries:
    """Path-compressed binary tries, one per segment of sorted distinct keys.

    Node ``i`` is the leaf for key ``i``, and node ``len(keys) + i`` is the internal node splitting
    keys ``i - 1`` and ``i``. A node's ``path`` is any key in its subtree; ``free`` masks the bits
    after the subtree's common prefix.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray) -> None:
        self.path = np.tile(keys, 2)
        self.free = np.zeros_like(self.path)
        self.children = np.zeros((2, len(self.path)), np.int64)
        low = starts
        high = np.r_[starts[1:], len(keys)] - 1
        parents = None
        while len(low):
            is_internal = low < high
            nodes = low.copy()
            low = low[is_internal]
            high = high[is_internal]
            suffix_mask = keys[low] ^ keys[high]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            left, right = low, high
            while (right - left > 1).any():
                middle = (left + right) // 2
                in_right_child = (keys[middle] ^ keys[low]) > suffix_mask >> 1
                left = np.where(in_right_child, left, middle)
                right = np.where(in_right_child, middle, right)
            nodes[is_internal] = len(keys) + right
            if parents is not None:
                self.children[:, parents] = nodes.reshape(2, -1)
            parents = nodes[is_internal]
            self.free[parents] = suffix_mask
            low, high = np.r_[low, right], np.r_[left, high]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of leaves in the same trie within Hamming distance ``max_distance``.

        The traversal is depth-first in bounded batches. Any two leaves diverge at exactly one
        internal node, so it starts from the children of every internal node.
        """
        stack = [tuple(self.children[:, self.free > 0])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIR_BATCH_SIZE:
                stack.append((a[_PAIR_BATCH_SIZE:], b[_PAIR_BATCH_SIZE:]))
                a, b = a[:_PAIR_BATCH_SIZE], b[:_PAIR_BATCH_SIZE]
            suffix_mask = self.free[a] | self.free[b]
            within_distance = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & ~suffix_mask)
                <= max_distance
            )
            is_match = within_distance & (suffix_mask == 0)
            should_expand = within_distance & (suffix_mask > 0)
            yield a[is_match], b[is_match]
            if should_expand.any():
                a, b = a[should_expand], b[should_expand]
                shallower = np.where(self.free[a] >= self.free[b], a, b)
                stack.append(
                    (self.children[:, shallower].ravel(), np.tile(a + b - shallower, 2))
                )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``a``, ``b`` pair using union-find with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
