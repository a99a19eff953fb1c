"""Tests for WARC writing, reading and corruption handling. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark import TaskContext

from tests.llm.support import EDGE_CASE_TEXTS, frame, prose, write_corpus
from tests.support import sort_rows, rows, values
from tillstar.llm import queries, warc


def member(block: bytes, length: int | None = None, digest: str | None = None) -> bytes:
    """Build a gzip member containing one WARC record, as a third-party tool might write it."""
    digest = digest or f"sha256:{hashlib.sha256(block).hexdigest()}"
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:///a\r\n"
    header += (
        f"WARC-Block-Digest: {digest}\r\ncontent-length: {length or len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", mtime=0)


def test_edge_case_pages_round_trip_exactly_across_rolled_files(
    spark, chance, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        prose(chance, 40_000),
    ]
    pages = [(n, f"http://a.test/é {n}\r\nX: y", text) for n, text in enumerate(texts)]
    pages += [(None, None, None), *[(-5, "u", "twice")] * 2]
    folder = str(tmp_path / "odd name, 100%")
    manifest_df = warc.write_archives(
        frame(spark, "pages", pages), folder, file_bytes=700
    )

    records_df = warc.read_archives(spark, folder)
    expected = sort_rows((page_id, (html or "").encode()) for page_id, _, html in pages)
    assert rows(records_df, "page_id", "payload") == expected
    assert (
        rows(records_df.groupBy("file").count()) == rows(manifest_df)
        and manifest_df.count() > 3
    )
    assert "http://a.test/%C3%A9%200%0D%0AX:%20y" in values(records_df, "target_uri")
    for file, offset in rows(records_df, "file", "offset"):
        with open(file.removeprefix("file:"), "rb") as stream:
            assert gzip.decompress(stream.read()[offset:]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(spark, "pages", pages), folder)


def test_duplicate_payloads_become_revisits_of_page_with_largest_id(spark, tmp_path):
    def get_size_and_digest(html: str) -> tuple[int, str]:
        return (
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )

    pages = [
        (1, "u", "é"),
        (7, "u", "é"),
        (None, "u", "é"),
        (2, "u", None),
        (3, "u", ""),
    ]
    assert rows(queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))) == [
        (None, *get_size_and_digest("é"), "revisit", 7),
        (1, *get_size_and_digest("é"), "revisit", 7),
        (2, *get_size_and_digest(""), "revisit", 3),
        (3, *get_size_and_digest(""), "response", None),
        (7, *get_size_and_digest("é"), "response", None),
    ]


def test_revisits_skip_small_payloads_and_reference_original_record(spark, tmp_path):
    pages_df = frame(
        spark, "pages", [(1, "u", "a"), (2, "u", "a"), (3, "u", "bb"), (4, "u", "bb")]
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    records_df = warc.read_archives(spark, str(tmp_path))
    actual = rows(records_df, "page_id", "record_id", "refers_to_record")
    assert [refers_to for *_, refers_to in actual] == [None, None, actual[3][1], None]


def test_retried_write_task_stores_each_page_exactly_once(spark, tmp_path, monkeypatch):
    serialize_record = warc._record

    def fail_on_first_attempt(page: dict, date: str) -> bytes:
        if page["page_id"] % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")
        return serialize_record(page, date)

    monkeypatch.setattr(warc, "_record", fail_on_first_attempt)
    pages_df = frame(spark, "pages", [(n, "u", str(n)) for n in range(30)])
    warc.write_archives(pages_df, str(tmp_path), file_bytes=1200)
    assert values(warc.read_archives(spark, str(tmp_path)), "page_id") == list(
        range(30)
    )


def test_reader_reports_corrupt_records_and_continues(chance):
    valid_member = member(b"sound")
    large_member = member(chance.randbytes(100_000))
    corrupt_members = {
        "does not match its digest": member(b"text", digest="sha1:AAAA"),
        "does not frame": member(b"text", length=3),
        "not a WARC record": gzip.compress(b"hello"),
        "header check": b"no gzip at all",
        "data check": large_member[:-8] + bytes(4) + large_member[-4:],
        "more than 200000 bytes": member(bytes(10**7)),
    }
    archive = (
        b"".join(corrupt + valid_member for corrupt in corrupt_members.values())
        + large_member[:50_000]
    )
    records = list(warc.read_records(io.BytesIO(archive), max_record_bytes=200_000))
    assert [record["payload"] for record in records[1::2]] == [b"sound"] * len(
        corrupt_members
    )
    assert records[1]["target_uri"] == "file:///a"
    for record, expected_error in zip(
        records[::2], [*corrupt_members, "ends inside"], strict=True
    ):
        assert expected_error in record["problem"]


def test_corrupt_record_fails_job_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(member(b"sound") + member(b"text", length=3))
    assert warc.read_archives(spark, str(tmp_path), strict=False).count() == 2
    with pytest.raises(Exception, match="a.warc.gz at byte"):
        warc.read_archives(spark, str(tmp_path)).count()
