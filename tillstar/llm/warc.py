"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Each file is streamed sequentially by a single task, one record at a time. Tasks open files through
Arrow, so a folder may be on any shared mount, HDFS or object store that Arrow supports.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nullif, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.folders import Folder
from tillstar.llm.corpus import text_or_empty
from tillstar.llm.words import BLOCK_BYTES
from tillstar.session import materialize

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, target_uri string, "
    "date string, page_id bigint, refers_to_record string, refers_to_page bigint, "
    "payload binary, payload_bytes bigint, payload_digest string, problem string"
)
MAX_RECORD_BYTES = 256 << 20

# Standard profile URI for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_ROW_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per page and return each ``file`` with its ``records`` count.

    ``pages`` has ``page_id``, ``url`` and ``html``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Null ids rank lowest; rows tied for the largest id are
    all responses and share a record id. Null html is written as an empty payload and a null url as
    ``about:blank``. Empty input writes no archives. The folder must not already contain archives.

    Files are renamed into place only when complete, and a retried task writes the same file names.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.matching("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives.")
    output_dir.touch("_archives")
    location = output_dir.qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch.slice(offset, 64).to_pylist()
        )
        members = (zlib.compress(_record(row, date), 4, _GZIP_WBITS) for row in rows)
        for file_idx, first_member in enumerate(members):
            name = f"pages-{TaskContext.get().partitionId():06}-{file_idx:04}.warc.gz"
            num_records = _write_file(
                location, name, chain([first_member], members), file_bytes
            )
            yield pa.record_batch(
                {"file": [f"{location}/{name}"], "records": [num_records]}
            )

    records = _with_originals(pages, min_revisit_bytes)
    records = records.sortWithinPartitions("page_id", "content", "url")
    return materialize(
        records.mapInArrow(write_partition, "file string, records bigint"), "archives"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all ``.warc.gz`` files under ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    A revisit record has a null ``payload`` but carries the original's length and digest. In
    ``strict`` mode, the job fails if a record cannot be decompressed, exceeds ``max_record_bytes``
    when decompressed, has invalid framing or fails digest verification. Otherwise the record yields
    a row with its ``file``, ``offset`` and ``problem``, and reading resumes at the next member.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, path = _resolve_filesystem(file)
            with BufferedReader(
                filesystem.open_input_file(path), BLOCK_BYTES
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and "problem" in record:
                        raise ValueError(
                            f"{file} at byte {record['offset']}: {record['problem']}"
                        )
                    rows.append(record | {"file": file})
                    batch_bytes += _ROW_BYTES + len(record.get("payload") or b"")
                    if batch_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.load(folder, "binaryFile")
        .select("path")
        .mapInArrow(read_partition, schema)
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield each gzip member's ``offset`` with its parsed fields, or a ``problem`` if invalid."""
    for offset, content, error_message in _iter_gzip_members(stream, max_record_bytes):
        try:
            fields = (
                {"problem": error_message} if error_message else _parse_record(content)
            )
        except ValueError as error:
            fields = {"problem": str(error)}
        yield {"offset": offset, **fields}


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id that each duplicate revisits. Groups by digest, not payload."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    by_digest = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    originals = materialize(
        digest_stats.where("copies > 1").drop("copies"), "originals"
    )
    joined = pages.join(originals, "content", "left")
    return joined.withColumn("original", nullif("original", "page_id"))


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Block-Digest": _sha1_digest(block),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, page["content"])
        fields["Refers-To-Page-ID"] = original_id
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{content_hash.hex()}').urn}>"


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _write_file(
    folder: str, name: str, members: Iterable[bytes], file_bytes: int
) -> int:
    """Write gzip members until the file reaches ``file_bytes`` and return the record count.

    Output is staged in a hidden temporary file, which readers skip.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        for num_records, member in enumerate(members, 1):
            stream.write(member)
            if stream.tell() >= file_bytes:
                break
    filesystem.move(temp_path, f"{path}/{name}")
    return num_records


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (scheme-qualified, unescaped) to an Arrow filesystem and path."""
    scheme, _, path = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _iter_gzip_members(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes, str | None]]:
    """Decompress gzip members incrementally, yielding each one's offset, content and any error."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = stream.tell() - len(buffer)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        remaining_bytes = max_bytes + 1
        try:
            while True:
                parts.append(decompressor.decompress(buffer, remaining_bytes))
                remaining_bytes -= len(parts[-1])
                if not remaining_bytes:
                    raise zlib.error(f"it unpacks to more than {max_bytes} bytes")
                if decompressor.eof:
                    break
                if not (chunk := stream.read(_READ_BYTES)):
                    raise zlib.error("the file ends inside it")
                buffer = chunk
        except zlib.error as error:
            yield offset, b"", f"unreadable gzip member: {error}"
            at_member_start = stream.tell() - len(buffer) == offset
            buffer = _skip_to_next_member(
                stream, buffer[1:] if at_member_start else buffer
            )
        else:
            yield offset, b"".join(parts), None
            buffer = decompressor.unused_data


def _skip_to_next_member(stream: BinaryIO, buffer: bytes) -> bytes:
    while (start := buffer.find(_GZIP_MAGIC)) < 0:
        if not (chunk := stream.read(_READ_BYTES)):
            return b""
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
    return buffer[start:]


def _parse_record(content: bytes) -> dict:
    if not content.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields, body = _split_headers(content)
    length = _parse_int64(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("Content-Length does not frame the block")
    payload = block = body[:length]
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(block)
    payload_bytes = len(payload)
    if fields.get("warc-type") == "revisit":
        payload = None
        payload_bytes = _parse_int64(http_headers.get("content-length"))
    elif not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": _parse_int64(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": fields.get("warc-payload-digest"),
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers, keyed by lowercase name, and body. Skips the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _parse_int64(text: str | None) -> int | None:
    is_integer = text is not None and text.removeprefix("-").isdecimal()
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _verify_digest(data: bytes, expected: str | None, section: str) -> None:
    """Verify ``data`` against an optional ``algorithm:value`` digest in base32 or hex."""
    if expected is None:
        return
    algorithm, _, value = expected.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise ValueError(f"the {section} digest has the unknown algorithm {algorithm}")
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    if value.upper().rstrip("=") not in encoded_digests:
        raise ValueError(f"the {section} does not match its digest")
