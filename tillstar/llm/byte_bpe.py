"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

No shuffle is required. The rank file is read once on the driver and shipped in the task closure.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.llm.corpus import text_or_empty
from tillstar.llm.words import block_slices

# Pre-tokenization: contractions, words, numbers, symbols and whitespace are merged separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 64 << 20
CHUNK_CHARS = 1 << 16

# Characters with the Unicode White_Space property, which \s matches in the split pattern.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Boundaries that no pre-token or lookahead crosses: before a whitespace run, and between an ASCII
# letter or digit, a kana or an ideograph and the punctuation that follows it.
_CHUNK_BOUNDARY = re.compile(
    rf"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[!-/:-@、。，])"
)
# Matches the pre-token for a whitespace run long enough to overflow tiktoken's backtracking stack.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{CHUNK_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)


class Tokenizer:
    """A BPE tokenizer with no special tokens; special-token strings are encoded as plain text."""

    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS) -> None:
        entries = (line.split() for line in rank_data.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, one chunk at a time."""
        ids = [
            np.array(self._encoding(pattern).encode_ordinary(part), np.int32)
            for chunk in split_into_chunks(text, self._chunk_chars)
            for part, pattern in _assign_split_patterns(chunk)
        ]
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ids to bytes, which may not be valid UTF-8; return ``None`` for an unknown id."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split at the first safe boundary after every ``chunk_chars`` chars, preserving token ids."""
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(
    documents_df: DataFrame, rank_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``; null or empty text gives an empty array.

    ``with_decoded`` adds a ``decoded`` column of round-tripped bytes in the same pass.
    """

    def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
        ids = [
            tokenizer.encode(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        encoded = {"ids": pa.array(ids, pa.list_(pa.int32()))}
        return encoded | (
            _decode_token_ids(tokenizer, encoded["ids"]) if with_decoded else {}
        )

    texts_df = documents_df.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    )
    output_ddl = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return _map_with_tokenizer(
        texts_df, rank_file, pc.binary_length, encode_texts, output_ddl
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the raw bytes of its ``ids`` as ``decoded``.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    """
    ids = expr("transform(coalesce(ids, array()), id -> coalesce(id, -1))")
    ids_df = encoded_df.select("doc_id", ids.alias("ids"))
    return _map_with_tokenizer(
        ids_df, rank_file, pc.list_value_length, _decode_token_ids, "decoded binary"
    )


def _assign_split_patterns(chunk: str) -> list[tuple[str, str]]:
    """Split a chunk into (part, pattern) pairs, keeping long whitespace runs as one pre-token."""
    parts = _LONG_WHITESPACE_RUN.split(chunk) if len(chunk) >= CHUNK_CHARS else [chunk]
    return [
        (part, r"\s+" if index % 2 else SPLIT_PATTERN)
        for index, part in enumerate(parts)
    ]


def _decode_token_ids(tokenizer: Tokenizer, lists: pa.Array) -> dict[str, pa.Array]:
    decoded = [tokenizer.decode(ids.values.to_numpy()) for ids in lists]
    return {"decoded": pa.array(decoded, pa.binary())}


def _map_with_tokenizer(
    df: DataFrame,
    rank_file: str,
    size_fn: Callable[[pa.Array], pa.Array],
    transform_fn: Callable[[Tokenizer, pa.Array], dict[str, pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace the second column of ``df`` by applying ``transform_fn`` in bounded-size blocks."""
    if Path(rank_file).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a vocabulary.")
    rank_data = Path(rank_file).read_bytes()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(rank_data)
        for doc_ids, values in (batch.columns for batch in batches):
            for block in block_slices(size_fn(values)):
                output_cols = transform_fn(tokenizer, values[block])
                yield pa.record_batch({"doc_id": doc_ids[block], **output_cols})

    return df.mapInArrow(transform_batches, f"doc_id {df.dtypes[0][1]}, {output_ddl}")
