"""A quality classifier on random-indexing word vectors (Kanerva, Kristofersson and Holst, 2000).

Each word has a fixed sparse index vector with a few +1/-1 entries. Its word vector is the sum of
its context words' index vectors over the whole corpus, computed in one unsupervised pass. Words
are hashed into a fixed-size table, so model size is independent of corpus size. Word vectors are
pooled into document features and scored by a two-layer network. Temperature scaling, fitted on a
held-out calibration set, converts the logits to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstar.llm.corpus import text_or_empty
from tillstar.llm.training import (
    TABLE_CHUNK_SCHEMA,
    Adam,
    SampleLimits,
    sample_labelled_texts,
    sigmoid,
    sum_table_chunks,
    serialize_table_chunks,
)
from tillstar.llm.words import (
    PUNCTUATION_SEPARATED,
    TokenizedTexts,
    map_blocks,
    summarise_partitions,
)

THRESHOLD = 0.3
WORD_BITS = 16
DIMENSIONS = 64
INDEX_SIGNS = 4
WINDOW = 2
HIDDEN_UNITS = 32

_WORD_BATCH_SIZE = 2048
_NUM_FEATURES = 2 * DIMENSIONS + WINDOW + 4
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3
_CALIBRATION_SHARE = 6


@dataclass(frozen=True)
class WordVectors:
    """Mean-centred, unit-length context vectors and log frequencies, indexed by hash bucket."""

    directions: np.ndarray
    log_shares: np.ndarray

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(texts, PUNCTUATION_SEPARATED)
        return np.array(
            [
                self._pool(buckets)
                for buckets in np.split(_hash_buckets(words), words.bounds[1:-1])
            ]
        )

    def _pool(self, buckets: np.ndarray) -> np.ndarray:
        """Pool one document's word vectors into a feature vector.

        Features are the vectors' mean and standard deviation, the cosine similarity of nearby
        words, word count statistics and the mean log word frequency.
        """
        moments = np.zeros((2, DIMENSIONS))
        similarity_sums = np.zeros(WINDOW)
        for start in range(0, len(buckets), _WORD_BATCH_SIZE):
            vectors = self.directions.take(
                buckets[start : start + _WORD_BATCH_SIZE + WINDOW], axis=0
            )
            batch = vectors[:_WORD_BATCH_SIZE]
            moments += np.einsum("ij->j", batch), np.einsum("ij,ij->j", batch, batch)
            for offset in range(1, WINDOW + 1):
                shifted = vectors[offset : offset + _WORD_BATCH_SIZE]
                similarity_sums[offset - 1] += np.einsum(
                    "ij,ij->", batch[: len(shifted)], shifted
                )
        count = max(len(buckets), 1)
        mean, mean_square = moments / count
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        count_features = np.log(count), count**-0.5, len(np.unique(buckets)) / count
        return np.r_[
            mean,
            std,
            similarity_sums / count,
            count_features,
            self.log_shares[buckets].sum() / count,
        ]


class Network:
    """A binary classifier with standardised inputs, one ReLU layer and temperature scaling."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, seed: int = 42
    ) -> None:
        rng = np.random.default_rng(seed)
        self.centre = 0.0
        self.scale = 1.0
        self.temperature = 1.0
        self.hidden = rng.normal(0, 0.02, (_NUM_FEATURES, HIDDEN_UNITS))
        self.hidden_bias, self.output, self.bias = map(
            np.zeros, (HIDDEN_UNITS, HIDDEN_UNITS, 1)
        )
        if len(labels):
            self.centre = features.mean(axis=0)
            self.scale = features.std(axis=0) + 1e-3
            held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_SHARE == 0
            self._fit(features[~held_out], labels[~held_out], rng)
            self.temperature = _fit_temperature(
                self._forward(features[held_out])[-1], labels[held_out]
            )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, activations, activations @ self.output + self.bias

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train with Adam and a per-input group lasso penalty to limit overfitting on few labels."""
        optimiser = Adam(
            [self.hidden, self.hidden_bias, self.output, self.bias], rate=0.01
        )
        for batch in rng.integers(
            0, len(labels), (_TRAINING_STEPS, min(_BATCH_SIZE, len(labels)))
        ):
            inputs, activations, logits = self._forward(features[batch])
            logit_grads = (sigmoid(logits) - labels[batch]) / len(batch)
            hidden_grads = np.outer(logit_grads, self.output) * (activations > 0)
            weight_norms = np.linalg.norm(self.hidden, axis=1, keepdims=True) + 1e-3
            optimiser.rate *= 0.998
            optimiser.step(
                inputs.T @ hidden_grads + _WEIGHT_DECAY * self.hidden / weight_norms,
                hidden_grads.sum(axis=0),
                activations.T @ logit_grads + _WEIGHT_DECAY * self.output,
                logit_grads.sum(keepdims=True),
            )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score texts, rounding because a matrix product's last digits vary with the batch."""
        return self.network.probabilities(self.vectors.pooled(texts)).round(9)


def train(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train word vectors on all documents and the network on a size-limited labelled sample.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality). Null labels are ignored
    and conflicting ones averaged. With no labels, every text scores 0.5, so nothing is rejected.
    """
    vectors = train_word_vectors(documents)
    features_col = map_blocks(
        lambda texts: list(vectors.pooled(texts)), "array<double>", col("text")
    )
    sample = sample_labelled_texts(documents, labels, limits)
    examples = sample.select(
        "text_hash", "label", features_col.alias("features")
    ).toArrow()
    examples = examples.sort_by("text_hash")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(vectors, Network(features, examples["label"].to_numpy()))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that the full ``text`` is high quality, treating null as empty."""
    return map_blocks(model.scores, "double", text_or_empty())


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns and duplicate rows."""
    return documents.filter(quality_score(model) >= threshold)


def train_word_vectors(documents: DataFrame) -> WordVectors:
    """Train word vectors by random indexing over the full corpus."""
    chunks = summarise_partitions(documents, _context_sums, TABLE_CHUNK_SCHEMA)
    table = sum_table_chunks(chunks, (1 << WORD_BITS, DIMENSIONS + 1)).astype(
        np.float32
    )
    contexts, counts = table[:, :-1], table[:, -1:]
    frequencies = counts / max(counts.sum(), 1)
    contexts = contexts - frequencies * contexts.sum(axis=0)
    contexts /= np.linalg.norm(contexts, axis=1, keepdims=True) + 1e-6
    return WordVectors(contexts, np.log(frequencies.ravel() + 1e-9))


def _hash_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() >> (64 - WORD_BITS)).astype(np.int32)


def _context_sums(blocks: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Sum context index vectors per hash bucket, with the word count in the last column."""
    table = np.zeros((1 << WORD_BITS, DIMENSIONS + 1), np.int32)
    rng = np.random.default_rng(0)
    nonzero_dims = rng.integers(0, DIMENSIONS, (INDEX_SIGNS, len(table)), np.int32)
    for texts in blocks:
        words = TokenizedTexts(texts, PUNCTUATION_SEPARATED)
        buckets = _hash_buckets(words)
        table[:, -1] += np.bincount(buckets, minlength=len(table))
        for offset in range(1, WINDOW + 1):
            same_document = words.owner[offset:] == words.owner[:-offset]
            left = buckets[:-offset][same_document]
            right = buckets[offset:][same_document]
            row_offsets = np.r_[left, right] * table.shape[1]
            neighbours = np.r_[right, left]
            for i, dims in enumerate(nonzero_dims):
                np.add.at(
                    table.ravel(),
                    row_offsets + dims.take(neighbours),
                    np.int32((-1) ** i),
                )
    return serialize_table_chunks(table)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature minimising log loss, regularised towards 1 for small samples."""
    temperatures = np.geomspace(0.25, 16, 61)
    scaled = logits / temperatures[:, None]
    losses = (np.logaddexp(0, scaled) - labels * scaled).sum(axis=1) + np.log(
        temperatures
    ) ** 2
    return float(temperatures[losses.argmin()])
