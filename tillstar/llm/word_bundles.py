"""Count words and encode texts as vocabulary ids (units), tokenizing each text only once.

Each task groups its texts into bundles, dictionary-encoded against a bundle-local vocabulary. That
vocabulary is hash-partitioned into one shard per bucket, and the shards are shuffled by bucket:
once to count words and once to look up their unit ids. A word is therefore sent once per bundle
regardless of its frequency, which avoids hot keys and never explodes tokens into rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    count_if,
    expr,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.words import PUNCTUATION_ATTACHED, TokenizedTexts, block_slices
from tillstar.session import cluster_size

END, UNKNOWN = 0, 1

# Each row is either a text with its ``tokens``, or a vocabulary shard for one ``bucket``.
_BUNDLE_SCHEMA = (
    "held_out boolean, row bigint, tokens binary, bundle bigint, "
    "bucket int, words binary, codes binary, counts binary"
)
_UNIT_LOOKUP_SCHEMA = "bundle bigint, codes binary, units binary"
_BLOCKS_PER_BUNDLE = 16
_BUNDLES_PER_TASK = 3
_COUNT_BATCH_SIZE = 1 << 20
_KEY_BYTES = 8
_MIN_BUCKETS = 1024
# Row and bundle ids are the partition id followed by this many bits of index within the partition.
_INDEX_BITS = 33


@dataclass(frozen=True)
class Bundles:
    """Materialized bundle ``rows``, with the bundle ``count`` and number of source ``partitions``."""

    rows: DataFrame
    count: int
    partitions: int
    training_texts: int

    @classmethod
    def of(cls, rows: DataFrame) -> Bundles:
        totals = rows.where("bucket IS NULL").agg(
            count_distinct("bundle"),
            F.max(shiftright("bundle", _INDEX_BITS)) + 1,
            count_if(~col("held_out")),
        )
        count, partitions, training_texts = totals.first()
        return cls(rows, count, partitions or 0, training_texts)

    def by_bucket(self, shards: DataFrame) -> DataFrame:
        """Repartition and sort vocabulary shards by bucket.

        The partition count scales with the bundle count, as each costs a shuffle file per map task.
        """
        spark = shards.sparkSession
        num_partitions = max(
            ceil(self.count / _BUNDLES_PER_TASK), spark.sparkContext.defaultParallelism
        )
        shards = shards.repartitionById(
            min(num_partitions, _num_buckets(spark)), "bucket"
        )
        # Spark sorts fastest on a single numeric key. Null bundles sort first within each bucket.
        return shards.sortWithinPartitions(expr("2 * bucket + int(bundle IS NOT NULL)"))


def build_bundles(texts: DataFrame) -> DataFrame:
    """Build bundles from ``doc_id``, ``held_out`` and ``text``. Materialize the result before use."""
    num_buckets = _num_buckets(texts.sparkSession)
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_BUNDLE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, blocks in enumerate(
            batched(_iter_blocks(batches), _BLOCKS_PER_BUNDLE)
        ):
            bundle_id = (
                blocks[0]["row"][0].as_py() >> _INDEX_BITS << _INDEX_BITS
            ) + index
            for batch in _build_bundle_batches(blocks, num_buckets):
                columns = {
                    field.name: pa.nulls(len(batch), field.type)
                    for field in arrow_schema
                }
                columns.update(
                    zip(batch.column_names, batch.columns),
                    bundle=[bundle_id] * len(batch),
                )
                yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    row_id = monotonically_increasing_id().alias("row")
    text = col("text").cast("binary")
    return texts.select("doc_id", "held_out", row_id, text).mapInArrow(
        bundle_partition, schema
    )


def count_words(bundles: Bundles) -> DataFrame:
    """Return each ``word`` with its exact ``count`` and ``bucket``, excluding held-out texts."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", False)
            .aggregate([("count", "sum")])
        )
        return totals.select(["word", "count_sum"]).rename_columns(["word", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in _group_sorted_batches(batches, "bucket"):
            tables = []
            for shards in bucket_batches:
                counts = _unpack_int32(shards["counts"])[0].astype(np.int64)
                tables.append(
                    pa.table({"word": _flatten_words(shards), "count": counts})
                )
                if sum(map(len, tables[1:])) >= _COUNT_BATCH_SIZE:
                    tables = [merge_counts(tables)]
            totals = merge_counts(tables)
            yield from totals.append_column(
                "bucket", pa.repeat(bucket, len(totals))
            ).to_batches()

    shards = bundles.rows.where("bucket IS NOT NULL").select(
        "bucket", "bundle", "words", "counts"
    )
    word_counts = bundles.by_bucket(shards).mapInArrow(
        count_partition, "word binary, count bigint, bucket int"
    )
    return word_counts.where("count > 0")


def encode_bundles(
    bundles: Bundles, vocab: DataFrame, broadcast_vocab: bool
) -> DataFrame:
    """Encode each text as ``doc_id``, ``held_out``, a unique ``row`` id, ``size`` and ``units``.

    ``vocab`` maps each ``word`` to its ``bucket`` and ``unit``; other words become ``UNKNOWN``.
    ``broadcast_vocab`` sends all of it to every task. Units are 32-bit and terminated by ``END``.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bundle_batches in _group_sorted_batches(batches, "bundle"):
            code_to_unit = np.array([END], "<u4")
            for batch in bundle_batches:
                lookups, texts = _split_null_keys(batch, "row")
                if len(lookups):
                    codes, _ = _unpack_int32(lookups["codes"])
                    code_to_unit = np.pad(
                        code_to_unit,
                        (0, max(int(codes.max()) + 1 - len(code_to_unit), 0)),
                    )
                    code_to_unit[codes] = _unpack_int32(lookups["units"])[0]
                if len(texts):
                    codes, offsets = _unpack_int32(texts["tokens"])
                    texts = texts.select(["doc_id", "held_out", "row"])
                    yield texts.append_column(
                        "units", _pack_int32(code_to_unit.take(codes), offsets)
                    )

    texts = bundles.rows.where("bucket IS NULL")
    texts = texts.select("bundle", "doc_id", "held_out", "row", "tokens")
    partition_id = shiftright("bundle", _INDEX_BITS)
    index = col("bundle") % (1 << _INDEX_BITS)
    schema = texts.selectExpr("doc_id", "held_out", "row", "tokens AS units").schema
    return (
        texts.unionByName(
            _lookup_units(bundles, vocab, broadcast_vocab), allowMissingColumns=True
        )
        .repartitionById(
            bundles.count or 1, (index * bundles.partitions + partition_id).cast("int")
        )
        .sortWithinPartitions("bundle", asc_nulls_first("row"))
        .mapInArrow(encode_partition, schema)
        .selectExpr("doc_id", "held_out", "row", "length(units) DIV 4 AS size", "units")
    )


def _num_buckets(spark: SparkSession) -> int:
    return max(_MIN_BUCKETS, cluster_size(spark))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows] for rows in block_slices(pc.binary_length(batch["text"]))
        )


def _build_bundle_batches(
    blocks: Sequence[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bundle's texts, then its vocabulary shards. Word codes start at 1; 0 ends a text."""
    indices, words, word_counts = _dictionary_encode(
        block["text"].to_pylist() for block in blocks
    )
    texts = pa.concat_batches([block.drop_columns("text") for block in blocks])
    tokens = np.insert(indices + 1, np.cumsum(word_counts), 0)
    yield texts.append_column(
        "tokens", _pack_int32(tokens, np.r_[0, np.cumsum(word_counts + 1)])
    )

    is_training = np.repeat(
        ~texts["held_out"].to_numpy(zero_copy_only=False), word_counts
    )
    frequencies = np.bincount(indices[is_training], minlength=len(words))
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    bucket_ids = (np.fromiter(hashes, np.uint64) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    offsets = np.r_[0, np.cumsum(bucket_sizes[nonempty_buckets])].astype(np.int32)
    shards = {
        "bucket": nonempty_buckets.astype(np.int32),
        "words": pc.binary_join(
            pa.ListArray.from_arrays(offsets, words.take(order)), b" "
        ),
        "codes": _pack_int32(order + 1, offsets),
        "counts": _pack_int32(frequencies.take(order), offsets),
    }
    yield pa.record_batch(shards)


def _dictionary_encode(
    blocks: Iterable[list[bytes]],
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each word's dictionary index, the dictionary, and the word count of each text.

    Most words fit in an integer key along with their length, and integer lookups are faster.
    """
    is_short, keys, long_words, word_counts = zip(*map(_split_words_by_length, blocks))
    short_encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    long_encoded = pa.concat_arrays(long_words).dictionary_encode()
    is_short = np.concatenate(is_short)
    indices = np.empty(len(is_short), np.int32)
    indices[np.flatnonzero(is_short)] = short_encoded.indices.to_numpy()
    indices[np.flatnonzero(~is_short)] = long_encoded.indices.to_numpy() + len(
        short_encoded.dictionary
    )
    distinct_keys = short_encoded.dictionary.to_numpy().astype("<i8")
    ends = np.arange(1, len(distinct_keys) + 1) * _KEY_BYTES
    short_words = _extract_byte_ranges(
        distinct_keys.tobytes(), ends - (distinct_keys & 0xFF), ends
    )
    return (
        indices,
        pa.concat_arrays([short_words, long_encoded.dictionary]),
        np.concatenate(word_counts),
    )


def _split_words_by_length(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return a short-word mask, the short words' keys, the long words, and word counts per text.

    A key packs the word into its high bytes and the length into its lowest byte.
    """
    words = TokenizedTexts(texts, PUNCTUATION_ATTACHED)
    lengths = words.ends - words.starts
    is_short = lengths < _KEY_BYTES
    short_idx = np.flatnonzero(is_short)
    long_idx = np.flatnonzero(~is_short)
    byte_windows = np.ndarray(
        len(words.data), "<i8", words.data + bytes(_KEY_BYTES), strides=1
    )
    lengths = lengths.take(short_idx)
    keys = (
        byte_windows[words.starts.take(short_idx)] << 8 * (_KEY_BYTES - lengths)
        | lengths
    )
    long_words = _extract_byte_ranges(
        words.data, words.starts.take(long_idx), words.ends.take(long_idx)
    )
    return is_short, keys, long_words, words.counts


def _extract_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[starts[i]:ends[i]]`` for each ``i``. Ranges must be sorted and not overlap."""
    offsets = np.append(np.stack([starts, ends], axis=1), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments.take(np.arange(0, len(segments), 2)).cast(pa.binary())


def _lookup_units(
    bundles: Bundles, vocab: DataFrame, broadcast_vocab: bool
) -> DataFrame:
    """Return each vocabulary shard's ``bundle`` with the ``codes`` and ``units`` of its words."""

    def lookup_batch(shards: pa.RecordBatch, vocab_table: pa.Table) -> pa.RecordBatch:
        indices = pc.index_in(
            _flatten_words(shards), vocab_table["word"].combine_chunks()
        )
        units = vocab_table["unit"].take(indices).fill_null(UNKNOWN).to_numpy()
        _, offsets = _unpack_int32(shards["codes"])
        return shards.select(["bundle", "codes"]).append_column(
            "units", _pack_int32(units, offsets)
        )

    shards_df = bundles.rows.where("bucket IS NOT NULL").select(
        "bucket", "bundle", "words", "codes"
    )
    if broadcast_vocab:
        full_vocab = vocab.select("word", "unit").toArrow()
        return shards_df.mapInArrow(
            lambda batches: (lookup_batch(batch, full_vocab) for batch in batches),
            _UNIT_LOOKUP_SCHEMA,
        )

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in _group_sorted_batches(batches, "bucket"):
            vocab_batches = []
            for batch in bucket_batches:
                words, shards = _split_null_keys(batch, "bundle")
                if len(words):
                    vocab_batches.append(words)
                if len(shards):
                    yield lookup_batch(
                        shards, pa.Table.from_batches(vocab_batches, batch.schema)
                    )

    combined = shards_df.unionByName(vocab, allowMissingColumns=True)
    return bundles.by_bucket(combined).mapInArrow(lookup_partition, _UNIT_LOOKUP_SCHEMA)


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Scalar, Iterator[pa.RecordBatch]]]:
    """Group rows into ``(value, batches)`` pairs by a sorted, non-negative ``key`` column."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch[key].to_numpy(), prepend=-1)).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return groupby(
        (run for batch in batches for run in split_by_key(batch)),
        lambda run: run[key][0],
    )


def _split_null_keys(
    batch: pa.RecordBatch, key: str
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into rows with a null and a non-null ``key``. Nulls must be sorted first."""
    return batch[: batch[key].null_count], batch[batch[key].null_count :]


def _flatten_words(shards: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(shards["words"], " ").flatten()


def _pack_int32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` as 32-bit integers, one binary value per pair of consecutive ``offsets``."""
    buffers = map(pa.py_buffer, [(4 * offsets).astype(np.int64), values.astype("<u4")])
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return packed.cast(pa.binary())


def _unpack_int32(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets packed by :func:`_pack_int32`."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(packed).to_numpy())] // 4
    return (
        np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), "<u4"),
        offsets,
    )
