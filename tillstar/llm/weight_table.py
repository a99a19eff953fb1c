"""A weight table distributed across Spark in row blocks, so it need not fit on one machine.

A part is a record holding the ``cells`` for some ``rows`` of one block, identified by ``piece``.
Cells are integers, so their sums do not depend on task completion order. Missing rows are all zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

PARTS_SCHEMA = "shard bigint, piece bigint, rows binary, cells binary"

_ROWS_PER_PIECE = 512
_PARTS_ARROW_SCHEMA = pa.schema(
    {"shard": "int64", "piece": "int64", "rows": "binary", "cells": "binary"}
)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a signed integer matrix with zigzag encoding, byte-plane splitting and zstd."""
    # Zigzag encoding leaves the high bytes mostly zero, so they compress best as separate planes.
    zigzag = matrix << 1 ^ matrix >> 8 * matrix.itemsize - 1
    shifts = range(0, max(int(zigzag.max()).bit_length(), 1), 8)
    data = b"".join((zigzag >> shift).astype(np.uint8).tobytes() for shift in shifts)
    return bytes([len(shifts)]) + pa.compress(data, "zstd", asbytes=True)


def decompress_matrix(data: bytes, height: int, width: int) -> np.ndarray:
    """Restore a matrix compressed by :func:`compress_matrix`."""
    planes = pa.decompress(data[1:], data[0] * height * width, "zstd", asbytes=True)
    # Use the narrowest dtype that fits the values to keep each pass fast.
    zigzag = np.zeros((height, width), np.min_scalar_type(256 ** data[0] - 1))
    for plane in np.frombuffer(planes, np.uint8).reshape(-1, height, width)[::-1]:
        zigzag <<= 8
        zigzag |= plane
    return (zigzag >> 1 ^ -(zigzag & 1)).view(f"i{zigzag.itemsize}").astype(np.int64)


def piece_slices(rows: np.ndarray) -> Iterator[slice]:
    """Return slices that split ascending row ids at block boundaries."""
    bounds = [
        *np.flatnonzero(np.diff(rows // _ROWS_PER_PIECE, prepend=-1)).tolist(),
        len(rows),
    ]
    return map(slice, bounds, bounds[1:])


def pack_part(
    rows: np.ndarray, cells: np.ndarray | None, shard: int | None = None
) -> pa.RecordBatch:
    """Serialize rows of one block as a part. Without ``cells``, it is a shard's lookup request."""
    part = {"shard": shard, "piece": int(rows[0]) // _ROWS_PER_PIECE}
    part["rows"] = (rows % _ROWS_PER_PIECE).astype("<u2").tobytes()
    if cells is not None:
        part["cells"] = compress_matrix(cells)
    return pa.RecordBatch.from_pylist([part], _PARTS_ARROW_SCHEMA)


def unpack_row_ids(part: dict) -> np.ndarray:
    return (
        np.frombuffer(part["rows"], "<u2").astype(np.int64)
        + part["piece"] * _ROWS_PER_PIECE
    )


def unpack_cells(part: dict, width: int) -> np.ndarray:
    return decompress_matrix(part["cells"], len(part["rows"]) // 2, width)


def summed(parts: DataFrame, width: int) -> DataFrame:
    """Sum ``parts`` into a table with one part per non-zero block."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, group in groupby(records(batches), itemgetter("piece")):
            total = np.zeros((_ROWS_PER_PIECE, width), np.int64)
            for part in group:
                total[unpack_row_ids(part) % _ROWS_PER_PIECE] += unpack_cells(
                    part, width
                )
            if len(nonzero_rows := np.flatnonzero(total.any(axis=1))):
                yield pack_part(
                    nonzero_rows + block_id * _ROWS_PER_PIECE, total[nonzero_rows]
                )

    return (
        parts.repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(sum_partition, PARTS_SCHEMA)
    )


def lookup_weights(table: DataFrame, requests: DataFrame, width: int) -> DataFrame:
    """Fill in the ``cells`` of each request. Each block is decompressed once for all shards."""

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(records(batches), itemgetter("piece")):
            cells = np.zeros((_ROWS_PER_PIECE, width), np.int64)
            for part in group:
                row_ids = unpack_row_ids(part)
                if part["cells"] is None:
                    yield pack_part(
                        row_ids, cells[row_ids % _ROWS_PER_PIECE], part["shard"]
                    )
                else:
                    cells[row_ids % _ROWS_PER_PIECE] = unpack_cells(part, width)

    combined = table.unionByName(requests).repartition("piece")
    return combined.sortWithinPartitions("piece", isnull("cells")).mapInArrow(
        lookup, PARTS_SCHEMA
    )
