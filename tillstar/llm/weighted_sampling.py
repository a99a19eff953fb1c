"""Fingerprinting by consistent weighted sampling (Ioffe, ICDM 2010), using only DataFrame functions.

A document is a bag of words weighted by term frequency. For each sample, a word draws ``r`` and
``c`` from Gamma(2, 1) and ``beta`` from Uniform(0, 1), all seeded by its hash. With ``t = floor(ln
weight / r + beta)``, the word that minimises ``c / exp(r * (t - beta + 1))`` is selected, along
with its ``t``. The probability that two documents' samples collide is exactly their generalised
Jaccard similarity: the sum of per-word minimum weights divided by the sum of the maximum weights.

Words are counted within each row and reduced to minima by map-side aggregation, so at most the
samples are shuffled, never the words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    zip_with,
)

from tillstar.llm.corpus import text_or_empty

NUM_SAMPLES = 64

_HEX_DIGITS = 8
# Samples are drawn in bands, which keeps the generated code small enough for the JVM to compile.
_BAND_SIZE = 32
# The minimum is exponentially distributed with the total weight as its rate. A word whose lower
# bound exceeds this multiple of the mean is selected once in 10 million samples, so it is pruned
# without computing its logarithm.
_PRUNE_THRESHOLD = 16


def compute_fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return one row per distinct ``keys``, with a ``fingerprint`` of eight hex digits per sample.

    Texts are split on ASCII whitespace, without normalisation. Identical texts get identical
    fingerprints; null texts and texts without words share a dedicated one. Null keys are grouped
    like any other value. Rows with the same keys are merged into one document using each word's
    maximum weight, so duplicate rows have no effect. Empty input returns an empty DataFrame.
    """
    if num_samples <= 0 or num_samples % _BAND_SIZE:
        raise ValueError(
            f"The number of samples must be a positive multiple of {_BAND_SIZE}."
        )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(*keys, text_or_empty()).toDF(*key_aliases, "text")
    terms = _weighted_terms(texts, key_aliases, num_samples // _BAND_SIZE)
    min_exprs = [
        f"min({_sample_hash_sql(sample_idx)})" for sample_idx in range(_BAND_SIZE)
    ]
    # The minimum depends only on the word and its t, so it identifies that pair.
    hex_exprs = (
        f"lpad(hex(xxhash64({expr}) >>> 32), {_HEX_DIGITS}, '0')" for expr in min_exprs
    )
    bands = terms.groupBy(*key_aliases, "band").agg(
        F.expr(" || ".join(hex_exprs)).alias("digits")
    )
    band_digits = sort_array(collect_list(struct("band", "digits")))["digits"]
    fingerprints = bands.groupBy(*key_aliases).agg(concat_ws("", band_digits))
    return fingerprints.toDF(*keys, "fingerprint")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of samples on which two fingerprints collide, from 0 to 1."""
    samples_a, samples_b = (
        regexp_extract_all(col, lit("." * _HEX_DIGITS), 0) for col in (a, b)
    )
    collisions = F.filter(
        zip_with(samples_a, samples_b, lambda x, y: x == y), lambda equal: equal
    )
    return size(collisions) * _HEX_DIGITS / length(a)


def _weighted_terms(texts: DataFrame, keys: list[str], num_bands: int) -> DataFrame:
    """Run-length encode each document's sorted word hashes into a row per band and distinct word."""
    words_sql = r"regexp_extract_all(text, '\\S+', 0)"
    hashed = texts.selectExpr(
        *keys, f"sort_array(transform({words_sql}, w -> xxhash64(w))) AS words"
    )
    hashed = hashed.selectExpr(*keys, "if(size(words) = 0, array(0L), words) AS words")
    run_starts_sql = (
        "transform(words, (word, at) -> if(at = 0 OR word != words[at - 1], at, -1))"
    )
    runs = hashed.selectExpr("*", f"array_remove({run_starts_sql}, -1) AS starts")
    banded = runs.selectExpr("*", f"explode(sequence(0, {num_bands - 1})) AS band")
    # Without "outer", Spark would infer a non-empty array filter that repeats the sort per word.
    return banded.selectExpr(
        "*", "posexplode_outer(starts) AS (run, start)"
    ).selectExpr(
        *keys,
        "band",
        "xxhash64(words[start], band) AS term",
        "double(coalesce(get(starts, run + 1), size(words)) - start) AS weight",
        f"{_PRUNE_THRESHOLD}D / greatest(size(words), 1) AS hopeless",
    )


def _sample_hash_sql(sample_idx: int) -> str:
    """Build the SQL expression for a word's weighted hash value in one sample.

    A Gamma(2, 1) variate is the negative log of the product of two uniforms, and the fraction the
    first contributes is an independent uniform. So ``r = -ln(low * high)`` and
    ``beta = -ln(low) / r``, and the hash value is ``c * high * (low * high) ^ t``. The case
    ``t = 0`` can be detected without computing a logarithm.
    """

    def uniform_sql(stream: int, shift: int, bits: int) -> str:
        hash_bits = f"(xxhash64(term ^ {2 * sample_idx + stream}) >> {shift}) & {(1 << bits) - 1}"
        return f"((({hash_bits}) + 0.5D) * {2.0**-bits}D)"

    low = uniform_sql(1, 0, 32)
    high = uniform_sql(0, 0, 24)
    product = f"({uniform_sql(0, 24, 20)} * {uniform_sql(0, 44, 20)})"
    t = f"floor(ln({low} / weight) / ln({low} * {high}))"
    return f"""CASE
        WHEN weight * {high} >= 1 THEN -ln({product}) * {high} * pow({low} * {high}, {t})
        WHEN (1 - {product}) * {high} <= hopeless THEN -ln({product}) * {high}
    END"""
