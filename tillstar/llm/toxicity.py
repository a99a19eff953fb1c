"""Toxicity classification by multiple-instance learning: document labels, sentence-level scores.

A sentence's toxicity probability is a logistic function of its hashed words and word stems. A
document is toxic if any of its sentences is (noisy-OR). Fitting this to document labels attributes
toxicity to the few sentences unlike those in clean documents, so a single insult can be detected
and located in a text of any length.

Some toxic labels cannot be attributed to any word: the label is wrong, or the insult occurs only
once. During training, a per-document leak probability and a per-sentence background probability
absorb these cases. Neither is evidence of toxicity, so scoring excludes both, and length alone
never makes a text toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from tillstar.llm.corpus import text_or_empty
from tillstar.llm.training import Adam, SampleLimits, sample_labelled_texts, sigmoid
from tillstar.llm.words import (
    PUNCTUATION_DROPPED,
    TokenizedTexts,
    iter_blocks,
    map_blocks,
)

THRESHOLD = 0.3
STEM_BYTES = (4, 6)
SAMPLE_LIMITS = SampleLimits(texts=10_000, text_bytes=24 << 20)

_SENTENCE_ENDS = list(b".!?\n")
_SENTENCE_TYPE = "struct<start: bigint, end: bigint, score: double>"
_TRAINING_STEPS = 300
_WEIGHT_DECAY = 0.005
_UNCERTAINTY_DECAY = 6
_EXPECTED_FALSE_POSITIVES = 300


class _Sentences:
    """Sentences and their hashed features, split on ``.``, ``?``, ``!`` and newlines."""

    def __init__(self, texts: list[bytes]) -> None:
        self.words = words = TokenizedTexts(texts, PUNCTUATION_DROPPED)
        end_offsets = np.flatnonzero(
            np.isin(np.frombuffer(words.data, np.uint8), _SENTENCE_ENDS)
        )
        self.bounds = np.unique(np.searchsorted(words.starts, end_offsets))
        self.owner = words.owner[self.bounds[:-1]]
        stems = [words.hashes(lambda word: word[:size]) + size for size in STEM_BYTES]
        self.features = np.stack([words.hashes(), *stems], axis=1)

    def uses(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocab`` index of each matching feature occurrence."""
        indices = (
            pc.index_in(self.features.ravel(), pa.array(vocab)).fill_null(-1).to_numpy()
        )
        word_idx = np.flatnonzero(indices >= 0) // self.features.shape[1]
        return (
            np.searchsorted(self.bounds, word_idx, "right") - 1,
            indices[indices >= 0],
        )

    def spans(self, indices: np.ndarray) -> list[list[int]]:
        return self.words.spans(
            self.bounds[indices], self.bounds[indices + 1] - 1
        ).tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and stem features that indicate toxicity, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def verdicts(self, texts: list[bytes], threshold: float) -> list[tuple]:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.uses(self.features)
        weight_sums = np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.owner)
        )
        logits = np.where(weight_sums > 0, self.bias + weight_sums, -np.inf)
        predictions = [
            (score, []) for score in _noisy_or(logits, sentences.owner, len(texts))
        ]
        toxic_idx = np.flatnonzero(sigmoid(logits) >= threshold)
        for i, span in zip(toxic_idx, sentences.spans(toxic_idx)):
            predictions[sentences.owner[i]][1].append((*span, sigmoid(logits[i])))
        return predictions


def train(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> ToxicityModel:
    """Fit on a bounded sample of full texts; ``labels`` has ``doc_id`` and ``label`` (1 if toxic).

    Null labels are ignored and conflicting ones averaged. With no toxic examples, the model scores
    every text 0.
    """
    sample = (
        sample_labelled_texts(documents, labels, limits).toArrow().sort_by("text_hash")
    )
    return fit(
        sample["text"].cast(pa.binary()).combine_chunks(), sample["label"].to_numpy()
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and the ``sentences`` scoring at least ``threshold``.

    Each sentence has a ``start`` and exclusive ``end`` in code points, and a ``score``. Null texts
    and texts without words have no sentences and score 0. Duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    schema = f"struct<score: double, sentences: array<{_SENTENCE_TYPE}>>"
    prediction = map_blocks(
        lambda texts: model.verdicts(texts, threshold), schema, text_or_empty()
    )
    return documents.select("doc_id", inline(array(prediction)))


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Maximise the leaky noisy-OR likelihood of the labels, subject to non-negative weights."""
    if not labels.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features, uncertainties = _select_toxic_features(texts, labels)
    decay = _WEIGHT_DECAY + _UNCERTAINTY_DECAY * uncertainties
    occurrences, sentence_counts = [], []
    for sentences in map(_Sentences, iter_blocks(texts)):
        sentence_idx, feature_idx = sentences.uses(features)
        occurrences.append([sentence_idx + sum(sentence_counts), feature_idx])
        sentence_counts.extend(
            np.bincount(sentences.owner, minlength=len(sentences.words.counts))
        )
    sentence_idx, feature_idx = np.hstack(occurrences)
    doc_idx = np.repeat(np.arange(len(texts)), sentence_counts)

    weights = np.zeros(len(features))
    bias = np.log([labels.sum() / (len(doc_idx) + 1)])
    optimiser = Adam([weights, bias], rate=0.1)
    leak = labels.mean() / 4
    for _ in range(_TRAINING_STEPS):
        logits = bias + np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        doc_probs = leak + (1 - leak) * _noisy_or(logits, doc_idx, len(texts))
        # Re-estimate the leak as the expected fraction of texts it explains, smoothed into (0, 1).
        leak = ((labels * leak / doc_probs).sum() + 0.5) / (len(labels) + 1)
        errors = sigmoid(logits) * (1 - labels / doc_probs)[doc_idx]
        gradient = (
            np.bincount(feature_idx, errors[sentence_idx], len(features))
            + decay * weights
        )
        optimiser.step(gradient, errors.sum(keepdims=True))
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias[0]))


def _select_toxic_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly associated with toxic texts, and their uncertainty in [0, 1].

    Only these features get a weight. Uncertain ones are regularised more strongly, because a long
    text matches many spuriously correlated features.
    """
    block_stats, doc_offset = [], 0
    for sentences in map(_Sentences, iter_blocks(texts)):
        doc_idx = doc_offset + np.repeat(
            sentences.words.owner, sentences.features.shape[1]
        )
        postings = pa.table(
            [sentences.features.ravel(), doc_idx, labels[doc_idx]],
            ["hash", "text", "label"],
        )
        postings = postings.group_by(
            postings.column_names, use_threads=False
        ).aggregate([])
        stats = postings.group_by("hash", use_threads=False)
        block_stats.append(stats.aggregate([("label", "sum"), ("label", "count")]))
        doc_offset += len(sentences.words.counts)
    stats = pa.concat_tables(block_stats)
    features, inverse = np.unique(stats["hash"], return_inverse=True)
    toxic_freq, doc_freq = (
        np.bincount(inverse, stats[name]) for name in ("label_sum", "label_count")
    )
    prior, rate = (
        np.clip(p, 1e-9, 1 - 1e-9) for p in (labels.mean(), toxic_freq / doc_freq)
    )
    # Chernoff bound on the probability that this many of a feature's texts are toxic by chance.
    kl_divergence = rate * np.log(rate / prior) + (1 - rate) * np.log(
        (1 - rate) / (1 - prior)
    )
    expected_fp = np.exp(-doc_freq * kl_divergence) * np.count_nonzero(doc_freq > 1)
    selected = (
        (doc_freq > 1) & (rate > prior) & (expected_fp <= _EXPECTED_FALSE_POSITIVES)
    )
    return features[selected], expected_fp[selected] / _EXPECTED_FALSE_POSITIVES


def _noisy_or(logits: np.ndarray, doc_idx: np.ndarray, num_docs: int) -> np.ndarray:
    return -np.expm1(
        -np.bincount(doc_idx, np.logaddexp(0, logits), num_docs).astype(float)
    )
