"""Language model tests: unigram parity with SQL, normalization and learning from context."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit, udf

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, write_corpus
from tests.support import sort_rows, rows
from tillstar.llm import (
    language_model,
    queries,
    weight_rows,
    weight_table,
    word_bundles,
)
from tillstar.llm.corpus import in_fold
from tillstar.llm.language_model import ModelConfig, MaxEnt, score_texts
from tillstar.llm.weight_rows import relative_odds
from tillstar.llm.word_classes import ClassHierarchy, UnitCounts
from tillstar.session import materialize

UNIGRAM_SCORES_SQL = (files("tillstar.llm") / "sql" / "unigram_scores.sql").read_text()
SMALL_CONFIG = ModelConfig(
    classes=4, hash_bits=10, iterations=2, shard_tokens=15_000, listed_words=30
)


def assert_base_matches_sql(scored: list[tuple], corpus_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = sort_rows(conn.sql(UNIGRAM_SCORES_SQL).fetchall())
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row[5] for row in scored] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(spark, corpus):
    scored = rows(queries.language_model_scores(spark, corpus))
    assert_base_matches_sql(scored, corpus)
    held_out = [row for row in scored if row[1]]
    assert sum(score - base_score for *_, base_score, score in held_out) > 0.05 * sum(
        r[2] for r in held_out
    )


def test_edge_case_rows_are_counted_and_untrained_model_matches_baseline(
    spark, chance, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS * 4,
        prose(chance, 25_000),
        *(prose(chance, 3) for _ in range(30)),
    ]
    records = [*enumerate(texts), (None, "one unnamed"), *[(1, "twice over")] * 2]
    untrained_config = ModelConfig(classes=4, iterations=0, listed_words=30)
    scored = rows(
        score_texts(
            create_documents_df(spark, records), in_fold(7, 2), untrained_config
        )
    )
    assert_base_matches_sql(scored, write_corpus(tmp_path, documents=records))
    assert [row[6] for row in scored] == pytest.approx(
        [row[5] for row in scored], rel=1e-5
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_texts(
        create_documents_df(spark, [(1, "a b")]), lit(True), SMALL_CONFIG
    )
    assert rows(scored_df, "n_tokens", "n_known", "base_score", "score < 0") == [
        (3, 0, 0, True)
    ]


@pytest.mark.parametrize("units", [3, 16, 17, 1000])
def test_next_token_probabilities_sum_to_one_for_random_weights(units):
    rng = np.random.default_rng(1)
    weights = rng.normal(size=SMALL_CONFIG.shape(units)).astype(np.float32)
    model = MaxEnt(SMALL_CONFIG, rng.integers(1, 99, units), weights)
    prefix = [5 % units, 9 % units]
    texts = [
        np.array([*prefix, *suffix], "<u4").tobytes()
        for suffix in [(), *zip(range(units))]
    ]
    prefix_log_prob, *extended_log_probs = model.log10_probabilities(texts)
    assert (
        10 ** (np.array(extended_log_probs) - prefix_log_prob)
    ).sum() == pytest.approx(1, rel=1e-5)


def test_learns_skip_gram_dependency_regardless_of_partitioning(spark, chance):
    def generate_text(matching: bool) -> str:
        pair_ids = chance.choices(range(4), k=40)
        return " ".join(
            f"a{n} {chance.choice('uvw')} b{(n + 1 - matching) % 4}" for n in pair_ids
        )

    docs = create_documents_df(
        spark,
        [
            (-2, generate_text(False)),
            *((n, generate_text(True)) for n in range(-1, 700)),
        ],
    )
    scores, repartitioned_scores = (
        rows(
            score_texts(df, col("doc_id") < 0, SMALL_CONFIG),
            "doc_id",
            "score - base_score",
        )
        for df in (docs, docs.repartition(2))
    )
    assert scores[0][1] + 20 < scores[1][1] and scores[1][1] > 50
    assert dict(repartitioned_scores) == pytest.approx(dict(scores), rel=1e-9)


def test_distinguishes_rare_words_as_outputs_and_contexts(spark, chance):
    def generate_text() -> str:
        frequent_words = [f"f{n}" for n in chance.choices(range(40), k=60)]
        pairs = [f"a{n} b{n} f{n % 2}" for n in chance.choices(range(60), k=20)]
        return " ".join(frequent_words + pairs)

    def build_eval_text(shift: int) -> str:
        return " ".join(f"a{n} b{(n + shift) % 60} f{n % 2}" for n in range(60))

    docs = create_documents_df(
        spark,
        [
            (-2, build_eval_text(7)),
            (-1, build_eval_text(0)),
            *((n, generate_text()) for n in range(400)),
        ],
    )
    scored_df = score_texts(docs, col("doc_id") < 0, SMALL_CONFIG)
    permuted_row, matching_row, *_ = rows(scored_df, "doc_id", "base_score", "score")
    assert permuted_row[1] == pytest.approx(matching_row[1])
    assert permuted_row[2] + 30 < matching_row[2]


def test_weight_table_has_capacity_for_every_word_and_context():
    for vocab_size in (10**3, 10**6, 10**9):
        assert np.prod(ModelConfig().shape(vocab_size)) >= vocab_size * len(
            ModelConfig().contexts
        )


def test_join_and_broadcast_lookups_give_same_scores(spark, chance):
    docs = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *(prose(chance, 20) for _ in range(300))])
    )
    broadcast_rows, joined_rows = (
        rows(score_texts(docs, in_fold(7, 2), config))
        for config in (
            replace(SMALL_CONFIG, listed_words=10**6),
            replace(SMALL_CONFIG, broadcast_bytes=0),
        )
    )
    assert [row[:6] for row in joined_rows] == [row[:6] for row in broadcast_rows]
    assert [row[6] for row in joined_rows] == pytest.approx(
        [row[6] for row in broadcast_rows], rel=1e-9
    )


def test_weight_shuffle_size_does_not_grow_with_vocabulary(spark, monkeypatch):
    original_summed = weight_table.summed
    block_counts = []

    def spy_summed(partials_df, width):
        block_counts.append(partials_df.select("piece").distinct().count())
        return original_summed(partials_df, width)

    monkeypatch.setattr(weight_table, "summed", spy_summed)
    for vocab_size in (5000, 10_000):
        texts = (
            " ".join(f"w{(50 * n + k) % vocab_size}" for k in range(50))
            for n in range(200)
        )
        docs = create_documents_df(spark, enumerate(texts))
        score_texts(docs, lit(False), replace(SMALL_CONFIG, iterations=1))
    assert block_counts[0] == block_counts[1] > 0


def test_trunk_and_sharded_branch_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    tree = ClassHierarchy(SMALL_CONFIG.classes, 1000)
    units = np.arange(1000)
    counts = UnitCounts(np.array([90, 7, 2]), np.array([10, 290, 700]))
    tokens = np.array([units, [700] * 1000, [3] * 1000], np.uint32)

    def compute_log_probs(section, indices):
        weights = rng.normal(size=SMALL_CONFIG.shape(section.outputs)).astype(
            np.float32
        )
        return MaxEnt(SMALL_CONFIG, counts, weights, section=section).log10_chances(
            tokens[:, indices]
        )

    log_probs = compute_log_probs(tree.trunk(), units)
    rare_units = units[tree.first_rare :]
    for shard in range(5):
        shard_units, section = rare_units[
            tree.branch_of(rare_units) % 5 == shard
        ], tree.branches(shard, 5)
        assert section.outputs == len(shard_units)
        log_probs[shard_units] += compute_log_probs(section, shard_units)
    assert (10**log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_adding_held_out_texts_does_not_affect_other_scores(spark, chance):
    records = [(n, prose(chance, 200)) for n in range(900)]
    subset_scores, all_scores = (
        rows(
            score_texts(
                create_documents_df(spark, dataset), col("doc_id") >= 40, SMALL_CONFIG
            ),
            "doc_id",
            "score",
        )
        for dataset in (records[:50], records)
    )
    assert dict(all_scores[:50]) == pytest.approx(dict(subset_scores), rel=1e-9)


def test_exp_evaluations_do_not_grow_with_token_count(monkeypatch):
    original_exp = np.exp
    element_counts = []
    rng = np.random.default_rng(3)

    def spy_exp(values, **kwargs):
        element_counts[-1] += values.size
        return original_exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", spy_exp)
    for n_tokens in (100, 50_000):
        element_counts.append(0)
        tokens = rng.integers(0, 1000, (3, n_tokens), np.uint32)
        model = MaxEnt(
            SMALL_CONFIG,
            np.ones(1000, int),
            np.zeros(SMALL_CONFIG.shape(1000), np.float32),
        )
        model.learn([tokens])
        model.log10_chances(tokens)
    assert element_counts[0] == element_counts[1]


def test_relative_odds_are_proportional_to_exp_and_near_zero_for_very_negative_logits():
    logits = np.linspace(-60, 60, 100_001, dtype=np.float32)
    ratios = relative_odds(logits.copy(), np.empty_like(logits)) / np.exp(
        logits, dtype=float
    )
    assert ratios.max() == pytest.approx(ratios.min(), rel=1e-5)
    extreme_logits = np.array([-100, -1e9], np.float32)
    assert all(
        0 <= odds < 1e-34
        for odds in relative_odds(extreme_logits, np.empty_like(extreme_logits))
    )


@pytest.mark.parametrize("copies", [1, 1500])
def test_every_duplicate_token_in_batch_contributes_to_weight_update(copies):
    model = MaxEnt(
        SMALL_CONFIG, np.ones(16, int), np.zeros(SMALL_CONFIG.shape(16), np.float32)
    )
    token = np.array([[6], [2], [3]], np.uint32)
    assert 10 ** model.log10_chances(token) == pytest.approx(1 / 16)
    model.learn([token.repeat(copies, axis=1)])
    odds = np.exp(len(SMALL_CONFIG.contexts) * copies / (16 + copies))
    assert 10 ** model.log10_chances(token) == pytest.approx(
        (odds / (odds + 3)) ** 2, rel=1e-4
    )


def test_reads_each_text_once_without_exploding_tokens(
    spark, chance, monkeypatch, capsys
):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(language_model, "materialize", explain_and_materialize)
    docs = create_documents_df(spark, enumerate(prose(chance, 20) for _ in range(50)))
    docs = docs.withColumn("text", udf(count_read, "string")("text"))
    assert (
        score_texts(docs, in_fold(7, 2), replace(SMALL_CONFIG, iterations=0)).count()
        == 50
    )
    assert read_count.value == 50
    assert "posexplode" not in capsys.readouterr().out


def test_word_counts_and_ids_are_consistent_across_bundles_and_arrow_batches(
    spark, chance, tmp_path
):
    records = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(f"{prose(chance, 6)} own{n}" for n in range(120))]
        )
    )
    docs = create_documents_df(spark, records).repartition(2)
    untrained_config = replace(SMALL_CONFIG, iterations=0)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "1")
    try:
        scored = rows(score_texts(docs, in_fold(7, 2), untrained_config))
    finally:
        spark.conf.unset(conf_key)
    assert_base_matches_sql(scored, write_corpus(tmp_path, documents=records))


def test_blank_texts_contain_only_end_of_text_token(spark):
    scored_df = score_texts(
        create_documents_df(spark, [(1, ""), (2, None), (3, " ")]),
        lit(False),
        SMALL_CONFIG,
    )
    assert rows(scored_df, "n_tokens", "n_known", "train_tokens") == [(1, 1, 3)] * 3


def test_training_step_does_not_copy_all_updated_rows():
    config = ModelConfig()
    tokens = np.random.default_rng(4).integers(0, 2000, (3, 2048), np.uint32)
    model = MaxEnt(config, np.ones(2000, int), np.zeros(config.shape(2000), np.float32))
    model.learn([tokens])
    tracemalloc.start()
    try:
        model.learn([tokens])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 2048 * len(config.contexts) * model.weights[0].nbytes


def test_training_matches_reference_gradient_descent_with_repeated_rows():
    tokens = (np.random.default_rng(5).zipf(1.3, (3, 5000)) % 1000).astype(np.uint32)
    model = MaxEnt(
        SMALL_CONFIG, np.ones(1000, int), np.zeros(SMALL_CONFIG.shape(1000), np.float32)
    )
    weights = np.zeros(model.weights.shape)
    total_counts = np.zeros(len(model.weights))
    for step in language_model._steps(tokens, 2048, SMALL_CONFIG, model.section):
        odds = np.exp(model.priors[step.prior] + weights[step.rows].sum(axis=0))
        errors = (
            odds / odds.sum(axis=1, keepdims=True)
            - np.eye(SMALL_CONFIG.classes)[step.member]
        )
        step_counts = np.bincount(step.rows.ravel(), minlength=len(total_counts))
        np.subtract.at(
            weights,
            step.rows,
            errors / (16 + step_counts + np.sqrt(total_counts))[step.rows, None],
        )
        total_counts += step_counts
    model.learn([tokens])
    assert model.weights == pytest.approx(weights, abs=1e-4)


def test_writes_weight_rows_for_all_contexts_in_one_pass(monkeypatch):
    original_put_rows = language_model.put_rows
    write_sizes = []

    def spy_put_rows(table, row_indices, values):
        write_sizes.append(len(row_indices))
        original_put_rows(table, row_indices, values)

    monkeypatch.setattr(language_model, "put_rows", spy_put_rows)
    model = MaxEnt(
        SMALL_CONFIG, np.ones(16, int), np.zeros(SMALL_CONFIG.shape(16), np.float32)
    )
    model.learn([np.random.default_rng(6).integers(0, 16, (3, 100), np.uint32)])
    assert write_sizes == [2 * 100 * len(SMALL_CONFIG.contexts)]


def skewed_tokens(count: int) -> np.ndarray:
    return (np.random.default_rng(7).zipf(1.3, (3, count)) % 1000).astype(np.uint32)


def train_weights(
    tokens: np.ndarray, initial_weights: float | list[float] = 0
) -> np.ndarray:
    model = MaxEnt(
        SMALL_CONFIG,
        np.ones(1000, int),
        np.full(SMALL_CONFIG.shape(1000), initial_weights, np.float32),
    )
    model.learn([tokens])
    return model.weights


def test_applies_updates_to_shared_rows_in_one_pass(monkeypatch):
    original_put_rows = weight_rows.put_rows
    writes = []

    def spy_put_rows(table, row_indices, values):
        writes.append(row_indices.tolist())
        original_put_rows(table, row_indices, values)

    monkeypatch.setattr(weight_rows, "put_rows", spy_put_rows)
    train_weights(skewed_tokens(2048))
    assert len(writes) == 1 and len(set(writes[0])) == len(writes[0])


def test_in_range_logits_skip_relative_odds_fallback(monkeypatch):
    expected = train_weights(skewed_tokens(5000))
    monkeypatch.setattr(
        language_model, "relative_odds", lambda *_: pytest.fail("A further pass.")
    )
    assert (train_weights(skewed_tokens(5000)) == expected).all()


@pytest.mark.parametrize("lengths", [[], [1], [3, 1, 2, 700, 1, 4, 5, 33]])
def test_scatter_add_matches_numpy_for_any_run_length(lengths):
    rng = np.random.default_rng(8)
    targets = np.arange(len(lengths))[::-1].repeat(lengths)
    sources = rng.integers(0, 50, len(targets))
    factors = rng.random(len(targets), np.float32)
    table, errors = rng.normal(size=(2, 50, 6)).astype(np.float32)
    expected = table.astype(float)
    buffer = np.empty((3 * len(targets), 6), np.float32)
    np.add.at(expected, targets, errors[sources] * factors[:, None])
    weight_rows.RowScatterAdd(targets, sources, factors).add_to(table, errors, buffer)
    assert table == pytest.approx(expected, abs=1e-4)


def test_training_matches_with_and_without_vectorized_exp2(monkeypatch):
    monkeypatch.setattr(weight_rows, "_has_vector_exp2", lambda: True)
    expected = train_weights(skewed_tokens(5000))
    monkeypatch.setattr(weight_rows, "_has_vector_exp2", lambda: False)
    assert train_weights(skewed_tokens(5000)) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("weight", [-29, -35, -50])
def test_training_treats_float32_underflow_as_zero(weight, monkeypatch):
    monkeypatch.setattr(weight_rows, "_has_vector_exp2", lambda: False)
    reference_deltas, underflow_deltas = (
        train_weights(skewed_tokens(2048), initial) - initial
        for initial in ([0, 0, 0, -9], [0, 0, 0, weight])
    )
    assert underflow_deltas == pytest.approx(reference_deltas, abs=1e-4)


def test_sorts_words_by_precomputed_key(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(language_model, "materialize", explain_and_materialize)
    counts = [
        (b"b", 2, 0),
        (b"a", 2, 1),
        (b"d", 255, 0),
        (b"c", 254, 1),
        (b"e", 9000, 0),
    ]
    counts = spark.createDataFrame(counts, "word binary, count bigint, bucket int")
    indexed_words = rows(
        language_model._assign_word_ids(counts), "unit", "string(word)"
    )
    assert indexed_words == list(enumerate("edcab", 2))
    (sort_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    )
    assert "hex" not in sort_node


def test_encodes_short_words_as_integers_without_collisions():
    # Synthetic words that differ only in length or by a zero or high byte.
    stems = [byte * size for byte in (b"a", b"\0", b"\xff") for size in range(1, 11)]
    words = [stem + suffix for stem in stems for suffix in (b"", b"\0", b"\x07")]
    blocks = [[b" ".join(words), b""], [b""], [b"\t".join(words[::-1]), b"a"]]
    indices, dictionary, word_counts = word_bundles._dictionary_encode(blocks)
    assert dictionary.take(indices).to_pylist() == [*words, *words[::-1], b"a"]
    assert len(dictionary) == len(set(words))
    assert word_counts.tolist() == [len(words), 0, 0, len(words), 1]
    _, _, long_words, _ = word_bundles._split_words_by_length(blocks[0])
    assert long_words.to_pylist() == [word for word in words if len(word) > 7]


def test_scoring_processes_one_level_at_a_time_and_matches_reference_softmax(
    monkeypatch,
):
    original_method = MaxEnt._chances
    level_probs = []
    rng = np.random.default_rng(9)

    def record_probs(model, *args):
        level_probs.append(original_method(model, *args))
        return level_probs[-1]

    monkeypatch.setattr(MaxEnt, "_chances", record_probs)
    tokens = skewed_tokens(5000)
    weights = rng.normal(size=SMALL_CONFIG.shape(1000)).astype(np.float32)
    model = MaxEnt(SMALL_CONFIG, rng.integers(1, 99, 1000), weights)
    (step,) = language_model._steps(tokens, 5000, SMALL_CONFIG, model.section)
    odds = np.exp(
        model.priors[step.prior] + weights[step.rows].sum(axis=0), dtype=float
    )
    log_probs = np.log10(odds[np.arange(len(odds)), step.member] / odds.sum(axis=1))
    assert model.log10_chances(tokens) == pytest.approx(
        np.bincount(step.token, log_probs), abs=1e-5
    )
    assert max(map(len, level_probs)) <= 5000


def test_contexts_do_not_cross_document_boundaries():
    texts = [np.array(units, "<u4").tobytes() for units in ([5, 6, 7, 0], [8, 0], [0])]
    assert language_model._build_context_matrix(
        texts, replace(SMALL_CONFIG, contexts=((1,), (3,)))
    ).tolist() == [
        [5, 6, 7, 0, 8, 0, 0],
        [0, 5, 6, 7, 0, 8, 0],
        [0, 0, 0, 5, 0, 0, 0],
    ]
