"""Shared training utilities: bounded sampling of labelled texts and per-task table aggregation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, octet_length

from tillstar.llm.corpus import text_hash, text_or_empty

TABLE_CHUNK_SCHEMA = "task int, place int, width int, cells binary"

_CELLS_PER_CHUNK = 1 << 15
_TASKS_PER_SUM = 256


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct labelled texts and total bytes in a training sample."""

    texts: int = 20_000
    text_bytes: int = 48 << 20


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, untruncated texts with their ``label``, selected in ``text_hash`` order.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels and ids are ignored. If
    duplicate texts or rows give a text several labels, they are averaged.
    """
    texts = documents.select(
        "doc_id", text_or_empty().alias("text"), text_hash().alias("text_hash")
    )
    doc_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    doc_sizes = texts.select(
        "doc_id", "text_hash", octet_length("text").alias("size")
    ).distinct()
    deduped = (
        doc_sizes.join(doc_labels, "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
    )
    candidates = (
        deduped.filter(col("size") <= limits.text_bytes)
        .orderBy("text_hash")
        .limit(limits.texts)
    )
    candidates = candidates.toArrow().sort_by("text_hash")
    num_selected = np.count_nonzero(
        np.cumsum(candidates["size"].to_numpy()) <= limits.text_bytes
    )
    selected = documents.sparkSession.createDataFrame(candidates.slice(0, num_selected))
    sample = texts.join(broadcast(selected), ["doc_id", "text_hash"])
    return sample.select("text_hash", "label", "text").distinct()


def serialize_table_chunks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize a task's integer table as ``TABLE_CHUNK_SCHEMA`` rows, skipping all-zero chunks."""
    cells = table.ravel()
    for offset in range(0, len(cells), _CELLS_PER_CHUNK):
        if (chunk := cells[offset : offset + _CELLS_PER_CHUNK]).any():
            yield _serialize_chunk(offset, chunk)


def sum_table_chunks(chunks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task tables with a two-level tree aggregation and collect the resulting table.

    The cells are integers, so the sum does not depend on task completion order.
    """
    task_group = floor(col("task") / _TASKS_PER_SUM)
    chunks = chunks.repartition("place", task_group).mapInArrow(
        _merge_chunks, TABLE_CHUNK_SCHEMA
    )
    chunks = chunks.repartition("place").mapInArrow(_merge_chunks, TABLE_CHUNK_SCHEMA)
    table = np.zeros(shape, np.int64)
    for offset, cells in _deserialize_chunks(chunks.toArrow()):
        table.ravel()[offset : offset + len(cells)] = cells
    return table


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.moments = [np.zeros((2, *param.shape)) for param in parameters]

    def step(self, *gradients: np.ndarray) -> None:
        self.steps += 1
        step_size = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for param, (mean, mean_sq), gradient in zip(
            self.parameters, self.moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _serialize_chunk(offset: int, cells: np.ndarray) -> pa.RecordBatch:
    downcast = cells.astype(np.min_scalar_type(-int(np.abs(cells).max()) - 1))
    metadata = TaskContext.get().partitionId(), offset, downcast.itemsize
    columns = [
        *(pa.array([value], pa.int32()) for value in metadata),
        [downcast.tobytes()],
    ]
    return pa.record_batch(columns, ["task", "place", "width", "cells"])


def _deserialize_chunks(
    chunks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for offset, width, cells in zip(chunks["place"], chunks["width"], chunks["cells"]):
        yield offset.as_py(), np.frombuffer(
            cells.as_buffer(), f"i{width.as_py()}"
        ).astype(np.int64)


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, cells in _deserialize_chunks(batch):
            sums[offset] = cells + sums.get(offset, 0)
    return (_serialize_chunk(offset, cells) for offset, cells in sums.items())
