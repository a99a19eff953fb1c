"""Score texts with a hashed maximum-entropy language model and an add-one unigram baseline.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every
training word has its own token ID (``unit``), both as an output and in contexts, so the model is a
distribution over all known words, the end token and one unknown token. A token's probability is
that of its class times its probability within the class (Goodman, 2001), and classes nest as deeply
as the vocabulary requires. Each factor is a softmax of the unigram log-odds plus hashed weights for
n-gram and skip-gram contexts.

Training makes a single pass over the tokens. For the trunk of the class hierarchy, tasks run
gradient descent on shards from the same initial weights, and Spark averages their deltas in each
iteration (McDonald, Hall and Mann, 2010). The trunk weight table is broadcast, or joined to the
shards if the config makes it too large. Branch weights, which grow with the vocabulary, are never
shuffled: each branch is owned by one task, which receives the branch's tokens, trains on them and
scores them. Shuffle volume per token therefore does not grow with the vocabulary size.

Word counting and ID encoding use the bundles in :mod:`tillstar.llm.word_bundles`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm import weight_table, word_bundles
from tillstar.llm.corpus import text_or_empty
from tillstar.llm.weight_rows import (
    LOG2_E,
    ROWS_IN_CACHE,
    RowScatterAdd,
    aligned_zeros,
    cached_columns,
    cached_parts,
    relative_odds_base2,
    put_rows,
    relative_odds,
    as_row_view,
)
from tillstar.llm.weight_table import (
    PARTS_SCHEMA,
    unpack_cells,
    pack_part,
    piece_slices,
    records,
    unpack_row_ids,
)
from tillstar.llm.word_classes import ClassHierarchy, HierarchySection, UnitCounts
from tillstar.session import default_setting, materialize, scratch_scope

_FIRST_WORD_ID = 2
# A row holds either a text's partial scores or a payload of rare tokens for an ``owner`` partition.
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "place", "row", "n_tokens", "n_known", "owner"], "int64")
    | {
        "base_score": "double",
        "score": "double",
        "held_out": "bool",
        "tokens": "binary",
    }
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TOKENS_PER_STEP = 2048
_TOKENS_PER_CONTEXT = 4
_CACHE_BLOCK_TOKENS = 8 * _TOKENS_PER_STEP
_TOKEN_BATCH_SIZE = 1 << 17
_SCORING_BATCH_SIZE = 2 * ROWS_IN_CACHE
_RARE_TOKEN_BATCH_SIZE = 1 << 20
_WEIGHT_STEP = 2.0**-10
_SCORE_STEP = 2.0**-24
_DAMPING = 16
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_32 = np.uint32(_GOLDEN_RATIO_64 >> 32)


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training settings.

    There are ``classes`` classes with that many members each; a member is a token or a nested
    class. A context is a tuple of backward offsets, so ``(1, 2)`` is a trigram and ``(2,)`` skips a
    word. The trunk and each branch partition have a weight table. In it, each context has
    ``2**hash_bits`` rows plus one weight per output, once for top-level classes and once for members.

    The last two settings do not affect scores: vocabularies of up to ``listed_words`` words and
    weights of up to ``broadcast_bytes`` are broadcast to tasks.
    """

    classes: int = 48
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    hash_bits: int = 13
    iterations: int = 3
    shard_tokens: int = 2_000_000
    listed_words: int = 1 << 17
    broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if self.classes % 2 or not 2 <= self.classes <= 256:
            raise ValueError("The number of classes must be even, and at most 256.")

    @property
    def distances(self) -> list[int]:
        return sorted(set().union(*self.contexts))

    def region_rows(self, num_outputs: int) -> int:
        return (1 << self.hash_bits) + math.ceil(num_outputs / self.classes)

    def shape(self, num_outputs: int) -> tuple[int, int]:
        return 2 * len(self.contexts) * self.region_rows(num_outputs), self.classes


@dataclass(frozen=True)
class _MiniBatch:
    """The hierarchical softmax decisions for a batch of tokens.

    Decision ``i`` belongs to the token at index ``token[i]``. It uses the weight rows
    ``rows[:, i]`` to predict the target ``member[i]`` within class ``prior[i]``.
    """

    token: np.ndarray
    rows: np.ndarray
    prior: np.ndarray
    member: np.ndarray

    def cut(self, boundaries: np.ndarray) -> Iterator[_MiniBatch]:
        """Split into mini-batches at the token ``boundaries``, preserving token indices."""
        for start, end in pairwise(np.searchsorted(self.token, boundaries).tolist()):
            part = slice(start, end)
            yield _MiniBatch(
                self.token[part],
                self.rows[:, part],
                self.prior[part],
                self.member[part],
            )


class _WeightUpdates:
    """Learning rates for the weight rows of a mini-batch. Increments ``row_counts`` in place.

    Decision ``i`` represents ``multiplicity[i]`` identical decisions. A row must not change before
    its last occurrence in the batch, so only that occurrence has a nonzero entry in ``rates``.
    Updates from earlier occurrences are deferred to ``owed``. ``last_seen`` is a scratch buffer
    with one entry per weight row.
    """

    def __init__(
        self,
        batch: _MiniBatch,
        multiplicity: np.ndarray,
        row_counts: np.ndarray,
        last_seen: np.ndarray,
    ) -> None:
        rows = batch.rows.ravel()
        multiplicity = np.concatenate([multiplicity] * len(batch.rows))
        prev_counts = row_counts.take(rows)
        np.add.at(row_counts, rows, multiplicity)
        rates = (
            LOG2_E
            * multiplicity
            / (prev_counts - row_counts.take(rows) - _DAMPING - np.sqrt(prev_counts))
        )
        last_seen[rows] = positions = np.arange(len(rows), dtype=last_seen.dtype)
        last_positions = last_seen.take(rows)
        (deferred,) = (last_positions != positions).nonzero()
        deferred = deferred.take(last_positions.take(deferred).argsort(kind="stable"))
        decision_idx = deferred - deferred // len(batch.token) * len(batch.token)
        self.owed = RowScatterAdd(
            rows.take(deferred), decision_idx, rates.take(deferred)
        )
        rates[deferred] = 0
        self.rates = rates.reshape(batch.rows.shape)


class MaxEnt:
    """A maximum-entropy token model, or its factors for one ``section`` of the class hierarchy.

    ``weights`` is the full table, or only the rows listed in ascending order in ``row_ids``.
    """

    def __init__(
        self,
        config: ModelConfig,
        counts: UnitCounts | np.ndarray,
        weights: np.ndarray,
        row_ids: np.ndarray | None = None,
        section: HierarchySection | None = None,
    ) -> None:
        if isinstance(counts, np.ndarray):
            counts = UnitCounts(counts, np.ones_like(counts))
        self.design = config
        self.weights = weights
        self.held = row_ids
        self.section = section or ClassHierarchy(config.classes, counts.units).whole()
        self.priors = self.section.priors(counts)
        self._ones = np.ones(config.classes, np.float32)
        max_decisions = _TOKENS_PER_STEP * len(self.section.levels)
        self._first_cells = np.arange(max_decisions) % ROWS_IN_CACHE * config.classes
        # Every chunk of every mini-batch reuses the start of the scratch buffer to keep it in CPU cache.
        buffer = aligned_zeros(
            (1 + 3 * len(config.contexts)) * max_decisions, config.classes
        )
        self._errors = buffer[:max_decisions]
        self._room = buffer[max_decisions:]

    def log10_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the log10 probability of each text, encoded as 32-bit token IDs ending in ``END``."""
        return self.log10_sums(
            _build_context_matrix(texts, self.design), _text_offsets(texts)
        )

    def log10_sums(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum the log10 probabilities of the tokens between consecutive ``offsets``.

        ``tokens`` uses the layout of :func:`_build_context_matrix`.
        """
        return np.add.reduceat(self.log10_chances(tokens), offsets[:-1])

    def log10_chances(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a :func:`_build_context_matrix` matrix."""
        log_probs, hierarchy = [], self.section.tree
        for block in np.array_split(
            tokens, tokens.shape[1] // _TOKEN_BATCH_SIZE or 1, axis=1
        ):
            canonical_idx, unique_idx = _deduplicate_tokens(block, block.shape[1])
            unique_tokens = block.take(unique_idx, axis=1)
            probs = np.ones(len(unique_idx))
            context_hashes = _hash_contexts(unique_tokens, self.design)
            # The indices for a single level are small enough to sort within the CPU cache.
            for token_idx, classes, targets in hierarchy.choices_by_level(
                unique_tokens[0], self.section.levels
            ):
                rows = _rows(
                    context_hashes,
                    token_idx,
                    classes,
                    self.design,
                    self.section,
                    self.held,
                )
                probs[token_idx] *= self._chances(
                    rows, self.section.places(classes), targets
                )
            block_log_probs = np.empty(len(canonical_idx))
            block_log_probs[unique_idx] = np.log(probs)
            log_probs.append(block_log_probs.take(canonical_idx))
        return np.concatenate(log_probs) / math.log(10)

    def learn(self, token_blocks: Iterable[np.ndarray]) -> None:
        """Run mini-batch gradient steps on the log-likelihood.

        A row's learning rate decays with the number of times it has been seen.
        """
        vars(self).pop("_exponentials", None)
        row_counts = np.zeros(len(self.weights), np.float32)
        max_updates = len(self._errors) * len(self.design.contexts)
        last_seen = np.empty(len(self.weights), np.min_scalar_type(max_updates))
        # Keep the weights in base 2 during training to save one pass per softmax.
        self.weights *= LOG2_E
        for tokens in token_blocks:
            canonical_idx, unique_idx = _deduplicate_tokens(tokens, _TOKENS_PER_STEP)
            multiplicity = (
                np.bincount(canonical_idx).take(unique_idx).astype(np.float32)
            )
            decisions = _build_mini_batch(
                tokens.take(unique_idx, axis=1), self.design, self.section, self.held
            )
            batches = list(
                decisions.cut(
                    np.searchsorted(
                        unique_idx,
                        _batch_boundaries(len(canonical_idx), _TOKENS_PER_STEP),
                    )
                )
            )
            # Compute all learning rates first, since the weights evict everything else from the CPU cache.
            updates = [
                _WeightUpdates(
                    batch, multiplicity.take(batch.token), row_counts, last_seen
                )
                for batch in batches
            ]
            for batch, batch_updates in zip(batches, updates):
                self._descend(batch, batch_updates)
        self.weights /= LOG2_E

    def _chances(
        self, rows: np.ndarray, prior_idx: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's probability, evaluating decisions in the row order of one context."""
        (exp_priors, exp_weights), width = self._exponentials, self.design.classes
        odds, scratch = self._room[: 2 * _SCORING_BATCH_SIZE].reshape(2, -1, width)
        # 16-bit keys sort in linear time. Padding to equal-sized chunks keeps summation consistent.
        order = rows[len(rows) // 2].astype(np.uint16).argsort(kind="stable")
        order = np.pad(order, (0, -len(order) % len(odds))).reshape(-1, len(odds))
        target_odds, totals = np.empty((2, *order.shape), np.float32)
        at_root = not (self.section.top or prior_idx.any())
        first_table, lookups = (
            (exp_weights, rows) if at_root else (exp_priors, [prior_idx, *rows])
        )
        indices = np.stack(
            [targets, *lookups], axis=1, dtype=np.uint32, casting="unsafe"
        )
        target_idx, *lookups = np.moveaxis(indices.take(order, 0), 2, 0).astype(
            np.intp, order="C"
        )
        target_idx += np.arange(0, odds.size, width)
        for chunk_targets, chunk_odds, sums, first_rows, *other_rows in zip(
            target_idx, target_odds, totals, *lookups
        ):
            # In its default mode, ``take`` would buffer the output and then copy it.
            first_table.take(first_rows, 0, odds, "clip")
            for context_rows in other_rows:
                odds *= exp_weights.take(context_rows, 0, scratch, "clip")
            odds.take(chunk_targets, None, chunk_odds, "clip")
            odds.dot(self._ones, sums)
        probs = np.empty(len(targets), np.float32)
        probs[order.ravel()] = (target_odds / totals).ravel()
        return probs

    def _descend(self, batch: _MiniBatch, updates: _WeightUpdates) -> None:
        """Gather, update and write back each decision's rows. The gradient is ``errors / totals``."""
        (num_contexts, num_decisions), chunk_size, table = (
            batch.rows.shape,
            0,
            as_row_view(self.weights),
        )
        errors = self._errors[:num_decisions]
        totals = np.empty(num_decisions, np.float32)
        target_idx = self._first_cells[:num_decisions] + batch.member
        for rows, rates, prior_idx, chunk_targets, odds, sums in zip(
            *map(cached_columns, (batch.rows, updates.rates)),
            *map(cached_parts, (batch.prior, target_idx, errors, totals)),
        ):
            # Reuse views across chunks: creating one costs as much as a pass over so few rows.
            if chunk_size != len(sums):
                chunk_size = len(sums)
                weights, deltas = self._room[: 2 * len(rows)].reshape(
                    2, num_contexts, chunk_size, -1
                )
                gathered = self._room[: len(rows)]
                weights_by_context = list(weights)
                logits, scratch = self._room[
                    len(rows) : len(rows) + 2 * chunk_size
                ].reshape(2, chunk_size, -1)
                gathered_view = as_row_view(gathered)
                scales = np.empty((num_contexts, chunk_size), np.float32)
                flat_scales = scales.ravel()
                column_scales = scales[:, :, None]
            self.weights.take(rows, 0, gathered, "clip")
            self._prior_bits.take(prior_idx, 0, logits, "clip")
            for context_weights in weights_by_context:
                logits += context_weights
            relative_odds_base2(logits, odds, scratch).dot(self._ones, sums)
            # Wraparound in the odds shows up in their sum, so detecting it needs no extra pass.
            if not sums[sums.argmin()] > 0:
                relative_odds(
                    self.priors[prior_idx] + sum(weights_by_context) / LOG2_E, odds
                )
                odds.dot(self._ones, sums)
            odds.ravel()[chunk_targets] -= sums
            scales[:] = sums
            np.divide(rates, flat_scales, flat_scales)
            weights += np.multiply(column_scales, odds, deltas)
            put_rows(table, rows, gathered_view)
        updates.owed.factors /= totals.take(updates.owed.sources)
        updates.owed.add_to(self.weights, errors, self._room)

    @cached_property
    def _prior_bits(self) -> np.ndarray:
        return np.multiply(self.priors, LOG2_E, aligned_zeros(*self.priors.shape))

    @cached_property
    def _exponentials(self) -> tuple[np.ndarray, np.ndarray]:
        """The exponentiated priors and weights. The odds for any token are products of these.

        The root has dedicated rows, so its prior is folded into the rows of its first context.
        """
        tables = self.priors, self.weights
        exp_priors, exp_weights = (
            np.exp(table, out=aligned_zeros(*table.shape)) for table in tables
        )
        if not self.section.top:
            region_size = self.design.region_rows(self.section.outputs)
            exp_weights[
                : (
                    region_size
                    if self.held is None
                    else np.searchsorted(self.held, region_size)
                )
            ] *= exp_priors[0]
        return exp_priors, exp_weights


@dataclass(frozen=True)
class Vocabulary:
    """A histogram of training word frequencies: ``sharing[i]`` words occur ``counts[i]`` times each."""

    counts: np.ndarray
    sharing: np.ndarray
    ends: int

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.sharing) + self.ends

    @property
    def units(self) -> int:
        return _FIRST_WORD_ID + int(self.sharing.sum())

    @property
    def mass(self) -> int:
        """The total count after add-one smoothing."""
        return self.tokens + self.units - (self.ends == 0)

    def unit_counts(self) -> UnitCounts:
        return UnitCounts(
            np.r_[self.ends, 0, self.counts] + 1, np.r_[1, 1, self.sharing]
        )


_ShardFunction = Callable[[MaxEnt, Iterator[dict]], Iterator[pa.RecordBatch]]


def score_texts(
    documents: DataFrame, held_out: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probabilities ``base_score`` and ``score``. A null or empty text
    contains only the end token. Duplicate rows are all counted and preserved. A null ``held_out``
    is treated as true. With no training data, no token is known and the base score is 0.
    """
    labeled_df = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        coalesce(held_out, lit(True)).alias("held_out"),
    )
    # Only the encoded texts outlive the scratch scope.
    outer_context = copy_context()
    with scratch_scope(documents.sparkSession):
        bundles = word_bundles.Bundles.of(
            _materialize_pass(word_bundles.build_bundles(labeled_df), "bundles")
        )
        counts = _materialize_pass(word_bundles.count_words(bundles), "counts")
        vocabulary = _build_vocabulary(counts, bundles.training_texts)
        broadcast_vocabulary = vocabulary.units <= _FIRST_WORD_ID + config.listed_words
        encoded_df = word_bundles.encode_bundles(
            bundles, _assign_word_ids(counts), broadcast_vocabulary
        )
        texts = outer_context.run(_materialize_pass, encoded_df, "encoded")

    # Shard assignment and sort order depend on row content, not storage layout. Duplicates with a
    # null ID differ only by position, so salt them with it to avoid skewing a single shard.
    sort_key = xxhash64("doc_id", when(isnull("doc_id"), col("row")), "units")
    total_shards = _shards(vocabulary, config) * max(config.iterations, 1)
    texts = texts.withColumns(
        {"turn": sort_key, "shard": pmod(sort_key, lit(total_shards))}
    )
    weights_df = _train(texts.where("NOT held_out"), vocabulary, config)

    trunk_df = _materialize_pass(
        _score_trunk(texts, weights_df, vocabulary, config), "scores"
    )
    branch_df = _materialize_pass(
        _train_and_score_branches(
            trunk_df.where("owner IS NOT NULL"), vocabulary, config
        ),
        "rare",
    )
    scores_df = (
        trunk_df.where("owner IS NULL")
        .drop("held_out")
        .join(branch_df, ["shard", "place"], "left")
    )
    train_tokens = lit(vocabulary.tokens).cast("bigint").alias("train_tokens")
    score = expr("score + nvl(branch_score, 0) AS score")
    return texts.join(scores_df, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", score
    )


def _materialize_pass(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` using small Arrow batches, since workers retain their peak memory.

    Shuffle files are removed when the pass ends rather than at a later garbage collection. Parquet
    dictionary encoding is disabled because values rarely repeat.
    """
    with (
        default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"),
        default_setting(
            rows.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "2000"
        ),
        default_setting(
            rows.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
        ),
        default_setting(rows.sparkSession, "parquet.compression.codec.zstd.level", "1"),
        default_setting(rows.sparkSession, "parquet.enable.dictionary", "false"),
    ):
        return materialize(rows, label)


def _build_vocabulary(counts: DataFrame, num_end_tokens: int) -> Vocabulary:
    """Collect the word frequency histogram, which has under ``sqrt(2 * n)`` rows for ``n`` tokens."""
    histogram_df = counts.groupBy("count").agg(F.count("*").alias("words"))
    frequencies, num_words = (
        histogram_df.toArrow().sort_by([("count", "descending")]).columns
    )
    return Vocabulary(frequencies.to_numpy(), num_words.to_numpy(), num_end_tokens)


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign word IDs by descending frequency without moving all words to one partition.

    Returns ``word``, ``bucket`` and the ID as ``unit``.
    """
    # Spark sorts fastest when the first key's 8-byte prefixes differ, but most words tie on count.
    # The sort key is therefore the inverted count, in one byte if it fits, followed by the word.
    inverted_count = (
        "if(count < 255, lpad(hex(255 - count), 2, '0'), '00' || hex(~count))"
    )
    # Store the key as a column so it is computed once per word rather than once per comparison.
    keyed_df = counts.withColumn("key", concat(unhex(expr(inverted_count)), "word"))
    sorted_df = keyed_df.orderBy("key").select("word", "bucket")
    sorted_df = _materialize_pass(
        sorted_df.withColumn("id", monotonically_increasing_id()), "words"
    )
    # The upper bits of ``id`` hold the partition ID, and the lower 33 bits the offset within it.
    partition_id = shiftright("id", 33).cast("int")
    offset = col("id") % (1 << 33)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ids = np.cumsum(
        [_FIRST_WORD_ID, *(sizes.get(n, 0) for n in range(max(sizes, default=0)))]
    )
    return sorted_df.select(
        "word", "bucket", (lit(start_ids.tolist())[partition_id] + offset).alias("unit")
    )


def _shards(vocabulary: Vocabulary, config: ModelConfig) -> int:
    """Return the number of shards per training iteration."""
    return (
        math.ceil(vocabulary.tokens / max(config.iterations, 1) / config.shard_tokens)
        or 1
    )


def _num_branch_partitions(vocabulary: Vocabulary, config: ModelConfig) -> int:
    """Return the number of branch partitions, sized so each trains on about one shard of tokens."""
    hierarchy = ClassHierarchy(config.classes, vocabulary.units)
    frequent, total = vocabulary.unit_counts().before(
        np.array([hierarchy.first_rare, vocabulary.units])
    )
    return (
        min(math.ceil((total - frequent) / config.shard_tokens), hierarchy.branch_count)
        or 1
    )


def _train(
    train_df: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> DataFrame:
    """Train the trunk and return the summed weight deltas of all shards, in ``_WEIGHT_STEP`` units."""
    num_shards = _shards(vocabulary, config)

    def compute_weight_deltas(
        model: MaxEnt, shard: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        initial_weights = model.weights.copy()
        model.learn(_iter_token_blocks(shard, config))
        rows = np.arange(len(initial_weights)) if model.held is None else model.held
        for piece in piece_slices(rows):
            deltas = np.rint(
                (model.weights[piece] - initial_weights[piece]) / _WEIGHT_STEP
            ).astype(np.int32)
            if (is_changed := deltas.any(axis=1)).any():
                yield pack_part(rows[piece][is_changed], deltas[is_changed])

    weights_df = train_df.sparkSession.createDataFrame([], PARTS_SCHEMA).limit(0)
    for iteration in range(config.iterations):
        texts = train_df.where(floor(col("shard") / num_shards) == iteration)
        deltas_df = _map_shards_with_model(
            texts,
            num_shards,
            weights_df,
            vocabulary,
            config,
            compute_weight_deltas,
            PARTS_SCHEMA,
        )
        weights_df = _materialize_pass(
            weight_table.summed(weights_df.union(deltas_df), config.classes), "weights"
        )
    return weights_df


def _score_trunk(
    texts: DataFrame, table: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> DataFrame:
    """Return trunk scores and rare-token payloads as ``_SCORE_SCHEMA`` rows.

    A text is keyed by its ``shard`` and its position in it, ``place``. Shards are range-partitioned
    on ``turn``, so branch partitions receive tokens in the same order regardless of the shard count.
    """
    hierarchy = ClassHierarchy(config.classes, vocabulary.units)
    num_owners = _num_branch_partitions(vocabulary, config)

    def score_shard(model: MaxEnt, shard: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        counts, num_scored, pending = vocabulary.unit_counts(), 0, []
        for block in _batch_by_token_count(shard):
            shard_id = block[0]["shard"]
            encoded_texts = [text["units"] for text in block]
            tokens = _build_context_matrix(encoded_texts, config)
            offsets = _text_offsets(encoded_texts)
            smoothed_counts = counts.of(tokens[0])
            yield _build_score_batch(
                shard_id,
                place=num_scored + np.arange(len(block)),
                row=[text["row"] for text in block],
                n_tokens=np.diff(offsets),
                n_known=np.add.reduceat(
                    smoothed_counts > 1, offsets[:-1], dtype=np.int64
                ),
                base_score=np.add.reduceat(
                    np.log10(smoothed_counts / vocabulary.mass), offsets[:-1]
                ),
                score=model.log10_sums(tokens, offsets),
            )
            rare_idx = np.flatnonzero(tokens[0] >= hierarchy.first_rare)
            tokens = tokens.take(rare_idx, axis=1)
            rare_per_text = np.diff(np.searchsorted(rare_idx, offsets))
            held_out = np.repeat([text["held_out"] for text in block], rare_per_text)
            positions = np.repeat(num_scored + np.arange(len(block)), rare_per_text)
            routing_keys = hierarchy.branch_of(tokens[0]) % num_owners * 2 + held_out
            pending.append(
                np.vstack(
                    [routing_keys, positions, tokens], dtype="u4", casting="unsafe"
                )
            )
            num_scored += len(block)
            if sum(part.shape[1] for part in pending) >= _RARE_TOKEN_BATCH_SIZE:
                yield _pack_rare_tokens(shard_id, np.hstack(pending))
                pending = []
        if pending:
            yield _pack_rare_tokens(shard_id, np.hstack(pending))

    min_partitions = math.ceil(
        (texts.agg(F.sum("size")).first()[0] or 0) / config.shard_tokens
    )
    num_partitions = max(
        min_partitions, texts.sparkSession.sparkContext.defaultParallelism
    )
    texts = texts.withColumn(
        "shard", shiftright((shiftright("turn", 32) + 2**31) * num_partitions, 32)
    )
    return _map_shards_with_model(
        texts,
        num_partitions,
        table,
        vocabulary,
        config,
        score_shard,
        from_arrow_schema(_SCORE_SCHEMA),
    )


def _build_score_batch(shard: int, **columns: Sequence) -> pa.RecordBatch:
    num_rows = len(columns["place"])
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _SCORE_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"shard": [shard] * num_rows}, schema=_SCORE_SCHEMA
    )


def _pack_rare_tokens(shard: int, rare_tokens: np.ndarray) -> pa.RecordBatch:
    """Pack rare tokens into one compressed payload per routing key.

    ``rare_tokens`` has one column per token: routing key, text position, token ID and context. The
    routing key is ``2 * owner + held_out``. Text positions are delta-encoded.
    """
    key_counts = np.bincount(rare_tokens[0])
    # Keys of up to 16 bits sort in linear time.
    order = np.argsort(
        rare_tokens[0].astype(np.min_scalar_type(len(key_counts))), kind="stable"
    )
    routing_keys = np.flatnonzero(key_counts)
    sizes = key_counts[routing_keys]
    starts, payloads = np.cumsum(sizes) - sizes, []
    for start, size in zip(starts, sizes):
        tokens = (
            rare_tokens[1:].take(order[start : start + size], axis=1).astype(np.int64)
        )
        tokens[0] = np.diff(tokens[0], prepend=0)
        payloads.append(weight_table.compress_matrix(tokens))
    metadata = {
        "owner": routing_keys // 2,
        "held_out": routing_keys % 2 == 1,
        "n_tokens": sizes,
    }
    return _build_score_batch(
        shard, place=rare_tokens[1, order[starts]], tokens=payloads, **metadata
    )


def _train_and_score_branches(
    payloads_df: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> DataFrame:
    """Train the branches and return each text's ``branch_score``, keyed by ``shard`` and ``place``."""
    hierarchy = ClassHierarchy(config.classes, vocabulary.units)
    num_owners = _num_branch_partitions(vocabulary, config)

    def unpack_tokens(payload: dict) -> np.ndarray:
        shape = 2 + len(config.distances), payload["size"]
        return weight_table.decompress_matrix(payload["tokens"], *shape).astype(
            np.uint32
        )

    def score_payloads(model: MaxEnt, block: list[dict]) -> Iterator[dict]:
        tokens = np.hstack([unpack_tokens(payload) for payload in block])
        quantized_scores = np.rint(
            model.log10_chances(tokens[1:]) / _SCORE_STEP
        ).astype(np.int64)
        splits = np.cumsum([payload["size"] for payload in block])
        for payload, position_deltas, scores in zip(
            block, np.split(tokens[0], splits), np.split(quantized_scores, splits)
        ):
            starts = np.r_[0, np.flatnonzero(position_deltas[1:]) + 1]
            sums = weight_table.compress_matrix(
                np.vstack([position_deltas[starts], np.add.reduceat(scores, starts)])
            )
            yield {"shard": payload["shard"], "size": len(starts), "sums": sums}

    def train_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, owner_payloads in groupby(records(batches), itemgetter("owner")):
            section = hierarchy.branches(owner, num_owners)
            weights = aligned_zeros(*config.shape(section.outputs))
            model = MaxEnt(config, vocabulary.unit_counts(), weights, section=section)
            for held_out, payloads in groupby(owner_payloads, itemgetter("held_out")):
                if config.iterations and not held_out:
                    payloads = list(payloads)
                    model.learn(
                        _rebatch(unpack_tokens(payload)[1:] for payload in payloads)
                    )
                for block in _batch_by_token_count(payloads):
                    yield pa.RecordBatch.from_pylist(list(score_payloads(model, block)))

    def sum_branch_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, partial_scores in groupby(records(batches), itemgetter("shard")):
            parts = [
                weight_table.decompress_matrix(record["sums"], 2, record["size"])
                for record in partial_scores
            ]
            positions = np.concatenate(
                [np.cumsum(position_deltas) for position_deltas, _ in parts]
            )
            sums = np.bincount(
                positions, np.concatenate([scores for _, scores in parts])
            )
            keys = {"shard": np.full(len(sums), shard), "place": np.arange(len(sums))}
            yield pa.record_batch(keys | {"branch_score": sums * _SCORE_STEP})

    return (
        payloads_df.selectExpr(
            "owner", "held_out", "shard", "place", "n_tokens AS size", "tokens"
        )
        .repartitionById(num_owners, col("owner").cast("int"))
        .sortWithinPartitions("owner", "held_out", "shard", "place")
        .mapInArrow(train_and_score, "shard bigint, size bigint, sums binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            sum_branch_scores, "shard bigint, place bigint, branch_score double"
        )
    )


def _map_shards_with_model(
    texts: DataFrame,
    num_partitions: int,
    table: DataFrame,
    vocabulary: Vocabulary,
    config: ModelConfig,
    shard_fn: _ShardFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard, with a separate trunk model holding the weights it needs."""
    scale = _WEIGHT_STEP / _shards(vocabulary, config)
    width = config.classes
    # Every shard exchanges this table, so cap its size at what one shard's tokens can populate.
    num_contexts = min(vocabulary.units, config.shard_tokens // _TOKENS_PER_CONTEXT)
    trunk = ClassHierarchy(width, vocabulary.units).trunk(num_contexts)
    shape = config.shape(trunk.outputs)
    texts = texts.select("shard", "turn", "row", "held_out", "size", "units")

    def partition_by_shard(rows: DataFrame) -> DataFrame:
        rows = rows.repartitionById(num_partitions, col("shard").cast("int"))
        return rows.sortWithinPartitions("shard", asc_nulls_first("turn"))

    if 4 * math.prod(shape) <= config.broadcast_bytes:
        broadcast_weights = texts.sparkSession.sparkContext.broadcast(
            table.toArrow().to_pylist()
        )

        def map_with_broadcast_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard in groupby(records(batches), itemgetter("shard")):
                weights = aligned_zeros(*shape)
                for part in broadcast_weights.value:
                    weights[unpack_row_ids(part)] = unpack_cells(part, width) * scale
                model = MaxEnt(config, vocabulary.unit_counts(), weights, section=trunk)
                yield from shard_fn(model, shard)

        return partition_by_shard(texts).mapInArrow(map_with_broadcast_weights, schema)

    def request_weight_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in groupby(records(batches), itemgetter("shard")):
            is_used = np.zeros(shape[0], bool)
            for tokens in _iter_token_blocks(shard, config):
                for mini_batch in _steps(tokens, _TOKEN_BATCH_SIZE, config, trunk):
                    is_used[mini_batch.rows] = True
            row_ids = np.flatnonzero(is_used)
            yield from (
                pack_part(row_ids[piece], None, shard_id)
                for piece in piece_slices(row_ids)
            )

    def map_with_joined_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(records(batches), itemgetter("shard")):
            # Weight parts have a null ``turn``, so they sort before the texts that requested them.
            parts = []
            while (record := next(shard))["units"] is None:
                parts.append(record)
            parts.sort(key=itemgetter("piece"))
            row_ids = np.concatenate([unpack_row_ids(part) for part in parts])
            weights = aligned_zeros(len(row_ids), width)
            for piece, part in zip(piece_slices(row_ids), parts):
                weights[piece] = unpack_cells(part, width) * scale
            model = MaxEnt(config, vocabulary.unit_counts(), weights, row_ids, trunk)
            yield from shard_fn(model, chain([record], shard))

    shard_weights_df = weight_table.lookup_weights(
        table,
        partition_by_shard(texts).mapInArrow(request_weight_rows, PARTS_SCHEMA),
        width,
    )
    combined_df = texts.unionByName(shard_weights_df, allowMissingColumns=True)
    return partition_by_shard(combined_df).mapInArrow(map_with_joined_weights, schema)


def _iter_token_blocks(
    texts: Iterable[dict], config: ModelConfig
) -> Iterator[np.ndarray]:
    for block in _batch_by_token_count(texts):
        tokens = _build_context_matrix([text["units"] for text in block], config)
        for start, end in pairwise(
            _batch_boundaries(tokens.shape[1], _CACHE_BLOCK_TOKENS)
        ):
            yield np.ascontiguousarray(tokens[:, start:end])


def _build_context_matrix(texts: list[bytes], config: ModelConfig) -> np.ndarray:
    """Build a matrix with one column per token: its ID, then the preceding IDs at ``config.distances``.

    Positions before the start of a text are padded with ``END``.
    """
    token_ids = np.frombuffer(b"".join(texts), "<u4")
    starts = _text_offsets(texts)[:-1, None]
    tokens = np.stack(
        [np.roll(token_ids, distance) for distance in (0, *config.distances)]
    )
    for lagged_ids, distance in zip(tokens[1:], config.distances):
        lagged_ids.put(starts + np.arange(distance), word_bundles.END, "clip")
    return tokens


def _rebatch(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup columns into blocks of ``_CACHE_BLOCK_TOKENS``. The last block may be smaller."""
    pending, size = [], 0
    for part in parts:
        pending.append(part)
        if (size := size + part.shape[1]) >= _CACHE_BLOCK_TOKENS:
            splits = range(_CACHE_BLOCK_TOKENS, size + 1, _CACHE_BLOCK_TOKENS)
            *full_blocks, remainder = np.split(np.hstack(pending), splits, axis=1)
            yield from full_blocks
            pending, size = [remainder], remainder.shape[1]
    if size:
        yield np.hstack(pending)


def _deduplicate_tokens(tokens: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate token columns within each window of ``span`` tokens.

    Returns the index of each token's canonical copy, and the indices of all canonical tokens. On a
    hash collision a token maps to itself, so some duplicates may remain.
    """
    positions = np.arange(tokens.shape[1], dtype=np.uint32)
    bits = span.bit_length() + 1
    # For small inputs, deduplication costs more than it saves.
    if len(positions) <= ROWS_IN_CACHE:
        return positions, positions
    hashes = np.zeros(len(positions), np.uint32)
    for token_ids in tokens:
        hashes ^= hashes >> 16 ^ token_ids
        hashes *= _GOLDEN_RATIO_32
    slots = (positions // span << bits | hashes >> 32 - bits).astype(np.intp)
    hash_table = np.empty(math.ceil(len(positions) / span) << bits, np.uint32)
    hash_table[slots] = positions
    canonical_idx = hash_table.take(slots)
    candidates = np.flatnonzero(canonical_idx != positions)
    mismatches = tokens.take(candidates, axis=1) != tokens.take(
        canonical_idx.take(candidates), axis=1
    )
    candidates = candidates.compress(mismatches.any(axis=0))
    canonical_idx[candidates] = candidates
    return canonical_idx, np.flatnonzero(canonical_idx == positions)


def _batch_boundaries(count: int, span: int) -> np.ndarray:
    return np.arange(0, count + span, span)


def _steps(
    tokens: np.ndarray, span: int, config: ModelConfig, section: HierarchySection
) -> Iterator[_MiniBatch]:
    """Split ``tokens`` into mini-batches of up to ``span`` tokens."""
    return _build_mini_batch(tokens, config, section).cut(
        _batch_boundaries(tokens.shape[1], span)
    )


def _build_mini_batch(
    tokens: np.ndarray,
    config: ModelConfig,
    section: HierarchySection,
    row_ids: np.ndarray | None = None,
) -> _MiniBatch:
    """Build one mini-batch from all ``tokens``. If ``row_ids`` is given, weight rows index into it."""
    token_idx, classes, targets = section.tree.choices(tokens[0], section.levels)
    rows = _rows(
        _hash_contexts(tokens, config), token_idx, classes, config, section, row_ids
    )
    return _MiniBatch(token_idx, rows, section.places(classes), targets)


def _hash_contexts(tokens: np.ndarray, config: ModelConfig) -> list[np.ndarray]:
    """Return per-token hashes for each configured context. Shared prefixes are hashed once."""
    lagged_ids = dict(zip(config.distances, tokens[1:]))
    hashes = {(): np.ones(1, np.uint64)}
    for distances in config.contexts:
        for length, distance in enumerate(distances, 1):
            if (prefix := distances[:length]) not in hashes:
                hashes[prefix] = _mix_hash(
                    _mix_hash(hashes[prefix[:-1]]) + lagged_ids[distance]
                )
    return [
        np.broadcast_to(hashes[distances], tokens.shape[1])
        for distances in config.contexts
    ]


def _rows(
    contexts: list[np.ndarray],
    token_idx: np.ndarray | slice,
    classes: np.ndarray,
    config: ModelConfig,
    section: HierarchySection,
    row_ids: np.ndarray | None,
) -> np.ndarray:
    """Return the weight row index for each context and each (token, class) decision."""
    rows = np.empty((len(contexts), len(classes)), np.int64)
    region_size = config.region_rows(section.outputs)
    salt = _mix_hash(classes.view(np.uint64))
    # Each context has separate table regions for top-level classes and for members.
    region_offset = (classes > 0) * region_size
    for context_rows, context_hashes in zip(rows, contexts):
        hashed = np.bitwise_xor(
            context_hashes[token_idx], salt, context_rows.view(np.uint64)
        )
        hashed *= _GOLDEN_RATIO_64
        hashed >>= 32
        hashed *= region_size
        hashed >>= 32
        context_rows += region_offset
        region_offset += 2 * region_size
    return rows if row_ids is None else np.searchsorted(row_ids, rows)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO_64
    return mixed ^ mixed >> 32


def _text_offsets(texts: list[bytes]) -> np.ndarray:
    """Return each text's start offset in the concatenated tokens, followed by the total length."""
    return np.cumsum([0, *map(len, texts)]) // 4


def _batch_by_token_count(items: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch texts or payloads, flushing once their total ``size`` reaches ``_TOKEN_BATCH_SIZE``."""
    batch, num_tokens = [], 0
    for item in items:
        batch.append(item)
        if (num_tokens := num_tokens + item["size"]) >= _TOKEN_BATCH_SIZE:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch
