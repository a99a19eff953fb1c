"""Predefined jobs that run the text operators on a directory of corpus tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from tillstar.llm import (
    byte_bpe,
    decontamination,
    language_model,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    toxicity,
    warc,
)
from tillstar.llm.corpus import in_fold, read_table
from tillstar.session import scratch_location

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The fold excluded from training for each model, as (number of folds, fold index).
QUALITY_HOLDOUT_FOLD = 5, 0
TOXICITY_HOLDOUT_FOLD = 4, 2
LANGUAGE_HOLDOUT_FOLD = 7, 2


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Return the multilingual vocabulary's path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = _read_training_labels(
        documents.sparkSession, data_dir, "quality", in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return quality.train(documents, labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, with the item, edit distance and position."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IPs, card and phone numbers, detected by rule and context."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_report(detections, pii.RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    documents = read_table(spark, data_dir, "documents")
    score = quality.quality_score(train_quality_model(documents, data_dir))
    scored = documents.select("doc_id", score.alias("score"))
    return scored.select(
        *_prediction_columns(in_fold(*QUALITY_HOLDOUT_FOLD), quality.THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and ``start:end`` offsets of toxic sentences."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT_FOLD)
    model = toxicity.train(
        documents, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    offsets = transform(
        "sentences", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score_toxicity(documents, model).select(
        *_prediction_columns(held_out, toxicity.THRESHOLD),
        array_join(offsets, ",").alias("sentences"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the maximum-entropy and unigram models."""
    documents = read_table(spark, data_dir, "documents")
    return language_model.score_texts(documents, in_fold(*LANGUAGE_HOLDOUT_FOLD))


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential assignments, access keys, hex strings and random tokens."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(detections, secret_scan.RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the verified records."""
    archive_dir = scratch_location(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return byte_bpe.encode(documents, rank_file(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_column).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _span_report(detections: DataFrame, rules: Sequence[spans.Rule]) -> DataFrame:
    """Return per-rule match counts, a digest of the rule-based spans, and all spans as text."""
    return detections.select(
        "doc_id",
        *(
            spans.count_spans(col("base"), rule.kind).alias(f"n_{rule.kind}")
            for rule in rules
        ),
        sha2(spans.format_spans(col("base")), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
