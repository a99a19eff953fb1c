"""Batch a task's texts into size-bounded blocks and tokenize them into flat NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstar.llm.corpus import text_or_empty

BLOCK_BYTES = 1 << 20


def _byte_classes(punctuation_class: int) -> bytes:
    overrides = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation_class
    )
    return bytes(overrides.get(chr(byte), 1) for byte in range(256))


# A word is a run of bytes of the same non-zero class. These tables differ only in ASCII punctuation.
PUNCTUATION_DROPPED = _byte_classes(0)
PUNCTUATION_ATTACHED = _byte_classes(1)
PUNCTUATION_SEPARATED = _byte_classes(2)


class TokenizedTexts:
    """UTF-8 texts tokenized into one flat sequence of words, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``, or equivalently ``distinct[codes[i]]``, and belongs
    to text ``owner[i]``. Text ``t`` has ``counts[t]`` words, starting at index ``bounds[t]``.
    """

    def __init__(self, texts: list[bytes], classes: bytes) -> None:
        self.data = b"\n".join([b"", *texts, b""]).lower()
        byte_classes = np.frombuffer(self.data.translate(classes), np.uint8)
        run_offsets = np.flatnonzero(np.r_[True, byte_classes[1:] != byte_classes[:-1]])
        word_runs = np.flatnonzero(byte_classes.take(run_offsets) != 0)
        self.starts = run_offsets.take(word_runs)
        self.ends = run_offsets.take(word_runs + 1)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self._edges = run_offsets
        self._word_runs = word_runs

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return all words in order as an Arrow array, without creating per-word Python objects."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(self._edges) - 1, buffers)
        return runs.take(self._word_runs)

    @cached_property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy().astype(np.intp)

    @cached_property
    def distinct(self) -> np.ndarray:
        return self._encoded.dictionary.to_numpy(zero_copy_only=False)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings().dictionary_encode()

    def hashes(self, normalize: Callable[[bytes], bytes] | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, applying ``normalize`` first if given."""
        words = map(normalize, self.distinct) if normalize else self.distinct
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[self.codes]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return np.bincount(self.owner, values[self.codes], len(self.counts))

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the ``[start, end)`` code point offsets of each word range within its text."""
        continuation_idx = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        offsets = np.c_[
            self.text_starts[self.owner[first]], self.starts[first], self.ends[last]
        ]
        offsets -= np.searchsorted(continuation_idx, offsets)
        return offsets[:, 1:] - offsets[:, :1]


def block_slices(sizes: pa.Array) -> Iterator[slice]:
    """Return slices that group rows into blocks of about ``BLOCK_BYTES``. Rows are never split."""
    block_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
    offsets = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(block_ids)]
    return map(slice, offsets, offsets[1:])


def iter_blocks(values: pa.Array) -> Iterator[list[bytes]]:
    return (values[rows].to_pylist() for rows in block_slices(pc.binary_length(values)))


def map_blocks(
    func: Callable[[list[bytes]], Iterable], return_type: str, values: Column
) -> Column:
    """Apply ``func`` to blocks of non-null ``values`` in an Arrow UDF returning ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [pa.array(func(block), arrow_type) for block in iter_blocks(batch)]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(values.cast("binary"))


def summarise_partitions(
    documents: DataFrame,
    summarise: Callable[[Iterator[list[bytes]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``summarise`` to the text blocks of each partition and return the resulting rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summarise(
            block for batch in batches for block in iter_blocks(batch["text"])
        )

    return documents.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        process_partition, schema
    )
