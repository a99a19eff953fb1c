"""Tests that chunked BPE encoding matches unchunked tiktoken output and round-trips exactly."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, sample
from tests.support import sort_rows, rows
from tillstar.llm import byte_bpe, queries
from tillstar.llm.byte_bpe import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="module")
def rank_lines() -> bytes:
    return Path(queries.rank_file()).read_bytes()


@pytest.fixture(scope="module")
def whole(rank_lines):
    entries = map(bytes.split, rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("whole", **options).encode_ordinary


def test_chunking_preserves_token_ids(chance, rank_lines, whole):
    fragments = [
        *" \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}'.,!7é漢か。",
        "  ",
        "'s",
        "'ll",
        "the",
        "e",
    ]
    tokenizer = Tokenizer(rank_lines, chunk_chars=1)
    for _ in range(3000):
        text = "".join(chance.choices(fragments, k=chance.randrange(30)))
        assert tokenizer.encode(text).tolist() == whole(text)


def test_encodes_texts_without_safe_chunk_boundary(rank_lines, whole):
    tokenizer = Tokenizer(rank_lines)
    whitespace_runs = " \n" * 50_000, " " * 99_999
    for text in (
        "ab" * 100_000,
        *whitespace_runs,
        *(f"a{run}b" for run in whitespace_runs),
    ):
        assert tokenizer.encode(text).tolist() == whole(text)
    long_text = "a" + " " * 1_500_000 + "b"
    assert tokenizer.decode(tokenizer.encode(long_text)) == long_text.encode()


def test_edge_case_rows_round_trip(spark, chance, whole):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, prose(chance, 25_000)]),
        *[(None, "<|endoftext|>")] * 2,
    ]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, records), queries.rank_file()
    )
    assert rows(encoded_df) == sort_rows(
        (doc_id, whole(text or "")) for doc_id, text in records
    )
    decoded_df = byte_bpe.decode(encoded_df, queries.rank_file())
    assert rows(decoded_df) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in records
    )


def test_decodes_partial_character_to_bytes_and_unknown_id_to_null(spark, whole):
    char = "\N{GOTHIC LETTER AHSA}"
    records = enumerate([whole(char)[:1], None, [10**6], [None]])
    encoded_df = spark.createDataFrame(records, "doc_id long, ids array<int>").coalesce(
        1
    )
    partial_bytes, *others = dict(
        rows(byte_bpe.decode(encoded_df, queries.rank_file()))
    ).values()
    assert 0 < len(partial_bytes) < 4 and char.encode().startswith(partial_bytes)
    assert others == [b"", None, None]


def test_sample_corpus_digests_match_unchunked_encoding(spark, corpus, whole):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows(queries.token_round_trip(spark, corpus)) == sorted(
        (
            doc_id,
            len(ids := whole(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in sample(corpus, "documents", "doc_id", "text")
    )
