"""Quality and toxicity classifier tests on held-out documents. Junk and insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    prose,
    sample,
    words,
    write_corpus,
)
from tests.support import rows, values
from tillstar.llm import quality, queries, toxicity
from tillstar.llm.training import SampleLimits, sample_labelled_texts

INSULTS = ["grubwit", "snarkle", "dolthead"]


def random_junk_text(chance) -> str:
    tokens = words(chance, chance.randint(20, 200))
    return chance.choice(
        [" | ".join(tokens), "$$$ ".join(tokens), " ".join(sorted(tokens[:9] * 12))]
    )


def insulting(chance, sentences: int) -> str:
    return (
        f"{prose(chance, sentences)} Ba {chance.choice(INSULTS)} ce! {prose(chance, 2)}"
    )


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifies_held_out_sample_documents_accurately(
    spark, samples, query, column, folds, fold
):
    corpus_dir = str(samples / "sf0.1")
    true_labels = dict(sample(corpus_dir, "labels", "doc_id", column))
    scored = query(spark, corpus_dir).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    eval_rows = [row for row in scored if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in eval_rows
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) > (
            0.98 if len(is_correct) > len(eval_rows) / 2 else 0.85
        )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in eval_rows])
        < 0.025
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, chance, tmp_path_factory, query, folds, fold
):
    texts = [
        insulting(chance, 3) if n % 2 else random_junk_text(chance) for n in range(120)
    ]

    def compute_scores(flip_held_out: bool) -> list[tuple]:
        held_out_mask = (
            zlib.crc32(str(n).encode()) % folds == fold for n in range(120)
        )
        labels = [
            (n, *[n % 2 ^ (is_held_out and flip_held_out)] * 2)
            for n, is_held_out in enumerate(held_out_mask)
        ]
        corpus_dir = tmp_path_factory.mktemp("corpus")
        return rows(
            query(
                spark,
                write_corpus(corpus_dir, documents=enumerate(texts), labels=labels),
            )
        )

    assert compute_scores(True) == compute_scores(False)


def test_sampling_respects_limits_and_merges_duplicates_and_conflicting_labels(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b" * 99), (5, "c")]
    )
    labels_df = create_labels_df(
        spark, [(1, 1), (2, 0), (3, 1), (3, 0), (4, 1), (5, None), (None, 1), (9, 1)]
    )

    def collect_sample(limits: SampleLimits) -> list[tuple]:
        return rows(sample_labelled_texts(docs, labels_df, limits), "text", "label")

    assert collect_sample(SampleLimits(text_bytes=50)) == [("", 0.5), ("a", 0.5)]
    assert len(collect_sample(SampleLimits(texts=1))) == 1


def test_word_vectors_match_for_same_context_and_are_partition_independent(spark):
    texts = [f"we feed the {pet} every day" for pet in ("cat", "dog")] + [
        "rain | snow | hail"
    ]
    docs = create_documents_df(spark, enumerate(texts * 5))
    vectors = quality.train_word_vectors(docs)
    cat, dog, snow = vectors.pooled([b"Cat", b"dog", b"snow"])[:, : quality.DIMENSIONS]
    assert cat @ dog == pytest.approx(1, abs=1e-4) and cat @ snow < 0.5
    assert np.array_equal(
        vectors.directions, quality.train_word_vectors(docs.coalesce(1)).directions
    )


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark, chance):
    texts = [
        prose(chance, chance.randint(4, 60)) if n % 3 else random_junk_text(chance)
        for n in range(450)
    ]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, *[prose(chance, 25_000)] * 2]
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    model = quality.train(
        docs, create_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(300)])
    )

    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df.filter("doc_id >= 300"), "doc_id") == [
        n for n in range(300, 450) if n % 3
    ]
    null_id_df = docs.filter("doc_id IS NULL")
    scores = rows(null_id_df.select(length("text"), quality.quality_score(model)))
    assert (
        scores[0][1] == scores[1][1]
        and scores[-1] == scores[-2]
        and scores[-1][1] > 0.5
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_locates_toxic_sentence_using_only_document_labels(spark, chance):
    texts = [
        (prose if n % 4 else insulting)(chance, chance.randint(1, 30))
        for n in range(400)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = toxicity.train(create_documents_df(spark, enumerate(texts)), labels_df)
    long_text = f"{prose(chance, 25_000)}\nHé, you Grubwits?"
    docs = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2]
    )
    first, second, *edge_case_rows = rows(toxicity.score_toxicity(docs, model))
    assert first == second and first[1] > 0.5
    assert [long_text[start:end] for start, end, _ in first[2]] == ["Hé, you Grubwits"]
    assert [score for _, score, _ in edge_case_rows[:3]] == [0, 0, 0]
    assert all(score < 0.05 and not sentences for _, score, sentences in edge_case_rows)


def test_label_noise_does_not_flag_long_clean_text_as_toxic(spark, chance):
    texts = [
        (prose if n % 8 else insulting)(chance, chance.randint(1, 30))
        for n in range(800)
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n % 8 == 0 or n % 50 == 1)) for n in range(800)]
    )
    model = toxicity.train(create_documents_df(spark, enumerate(texts)), labels_df)
    docs = create_documents_df(
        spark, [(1, prose(chance, 2000)), (2, insulting(chance, 2000))]
    )
    (_, clean_score), (_, toxic_score) = rows(
        toxicity.score_toxicity(docs, model), "doc_id", "score"
    )
    assert clean_score < toxicity.THRESHOLD < toxic_score


def test_empty_labels_give_neutral_quality_and_zero_toxicity(spark):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    empty_labels_df = create_labels_df(spark, [])
    assert set(
        rows(docs.select(quality.quality_score(quality.train(docs, empty_labels_df))))
    ) == {(0.5,)}
    assert set(
        values(
            toxicity.score_toxicity(docs, toxicity.train(docs, empty_labels_df)),
            "score",
        )
    ) == {0}


def test_handles_single_class_labels_on_blank_texts(spark):
    docs = create_documents_df(spark, [(1, None), (2, " ")])
    labels_df = create_labels_df(spark, [(1, 1), (2, 1)])
    assert quality.drop_low_quality(docs, quality.train(docs, labels_df)).count() == 2
    assert values(
        toxicity.score_toxicity(docs, toxicity.train(docs, labels_df)), "score"
    ) == [0, 0]
