"""Tests that run the pipeline stages in order and every job on empty tables. The secret is synthetic."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, prose, words, write_corpus
from tests.support import rows, values
from tillstar.llm import byte_bpe, queries
from tillstar.llm.weighted_sampling import compute_fingerprints
from tillstar.session import materialize

JOBS = [
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.personal_data,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exposed_secrets,
    queries.archived_pages,
    queries.token_round_trip,
    corpus_pipeline.run,
]


def test_each_stage_affects_only_its_target_documents(spark, chance, tmp_path):
    good_texts = {n: prose(chance, chance.randint(10, 40)) for n in range(100)}
    junk_texts = {
        n: " | ".join(words(chance, 3 * (n - 100))) or None for n in range(100, 150)
    }
    benchmark_text = prose(chance, 3)
    secret = f"password={'k9' * 9}"
    good_texts[1], good_texts[2], good_texts[3] = (
        f"{good_texts[1]} {benchmark_text}",
        f"{good_texts[2]} {secret}",
        prose(chance, 20_000),
    )
    records = [
        *good_texts.items(),
        *junk_texts.items(),
        (200, good_texts[5]),
        (None, good_texts[6]),
        (7, good_texts[7]),
    ]
    labels = [(n, int(n in good_texts)) for n in good_texts | junk_texts]
    folder = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    docs_df = create_documents_df(spark, records)
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(values(docs_df, "doc_id"))
    assert ids_by_stage[:2] == [
        [None, *sorted([*good_texts, 7, 200])],
        list(good_texts),
    ]
    del good_texts[1]
    assert ids_by_stage[2] == ids_by_stage[3] == list(good_texts)

    good_texts[2] = good_texts[2].replace(secret, "[ASSIGN]")
    assert rows(docs_df, "doc_id", "n_chars") == [
        (n, len(text)) for n, text in good_texts.items()
    ]
    decoded_df = byte_bpe.decode(
        corpus_pipeline.tokenize(spark, docs_df, folder), queries.rank_file()
    )
    assert dict(rows(decoded_df, "doc_id", "string(decoded)")) == good_texts


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_scanner_and_fingerprint_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, capsys
):
    folder = write_corpus(tmp_path, documents=[(1, "a@b.c")])
    fingerprints_df = compute_fingerprints(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    for result_df in (
        queries.personal_data(spark, folder),
        queries.exposed_secrets(spark, folder),
    ):
        result_df.explain()
    fingerprints_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
