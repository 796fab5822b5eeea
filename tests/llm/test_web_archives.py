"""Web archive tests. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import frame, text, with_conflicting_columns
from tests.support import values
from tillhouse.llm.warc_records import parse_record
from tillhouse.llm.web_archives import read_index, read_records, write_archives
from tillhouse.llm.zip_directory import read_directory

SCHEMA = "page_id long, url string, html string"
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 6\r\n\r\na\r\n\r\nb\r\n\r\n"


def make_zip(
    members: dict[str, bytes], deflated: str = "", comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(name, content, zipfile.ZIP_DEFLATED * (name == deflated))
    return buffer.getvalue()


def make_third_party_members() -> dict[str, bytes]:
    """Build a gzipped index and an uncompressed WARC member that is valid only in the indexed range."""
    entry = {
        "url": "u",
        "filename": "data.warc",
        "offset": "9",
        "length": str(len(RESOURCE_RECORD)),
    }
    index = f"!meta 0 {{}}\nkey 20240101000000 {json.dumps(entry)}\n".encode()
    return {
        "archive/data.warc": bytes(9) + RESOURCE_RECORD,
        "indexes/index.cdx.gz": gzip.compress(index),
    }


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "empty": b"",
        "größe": b"PK\x05\x06" * 9,
        "packed": b"x" * 999,
        "tiny": b"y",
    }
    content = make_zip(members, deflated="packed", comment=b"PK\x05\x06" + b"z" * 30)
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    assert {
        member.name: member.read(file) for member in read_directory(file)
    } == members
    assert read_directory(pa.BufferReader(make_zip({}))) == []


@pytest.mark.parametrize("length", [0, 10, -1])
def test_rejects_truncated_zip(length):
    with pytest.raises(ValueError, match="no ZIP directory"):
        read_directory(pa.BufferReader(make_zip({"a": b"b"})[:length]))


def test_rejects_truncated_warc_record():
    with pytest.raises(ValueError, match="no whole WARC record"):
        parse_record(RESOURCE_RECORD[:-6])


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = text(0, 200_000) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "a", large_html),
        (1, "a", large_html),
        (9, "b c\r\nWARC-Type: x", large_html),
        (None, "c", large_html),
    ]
    rows += [
        (2, "d", small_html),
        (3, None, small_html),
        (4, "", None),
        (5, "é", ""),
        (-6, "f", huge_html),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "payload digest original"
    )
    output_dir = tmp_path / "my crawl"
    assert write_archives(pages_df, str(output_dir), member_bytes=600) == len(rows)
    records = read_records(read_index(spark, str(output_dir))).collect()
    assert Counter(
        (
            row.page_id,
            row.url,
            row.record_type,
            row.refers_to_page,
            row.payload_bytes,
            row.payload,
        )
        for row in records
    ) == {
        (1, "a", "revisit", 9, 1000, None): 2,
        (
            9,
            "b%20c%0D%0AWARC-Type:%20x",
            "response",
            None,
            1000,
            large_html.encode(),
        ): 1,
        (None, "c", "response", None, 1000, large_html.encode()): 1,
        (2, "d", "response", None, 999, small_html.encode()): 1,
        (3, "about:blank", "response", None, 999, small_html.encode()): 1,
        (4, "about:blank", "response", None, 0, b""): 1,
        (5, "%C3%A9", "response", None, 0, b""): 1,
        (-6, "f", "response", None, len(huge_html.encode()), huge_html.encode()): 1,
    }
    records_by_page = {row.page_id: row for row in records}
    assert records_by_page[1].refers_to_record == records_by_page[9].record_id
    assert {zipfile.ZipFile(path).testzip() for path in output_dir.iterdir()} == {None}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path, configure):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    configure("spark.tillhouse.maxBroadcastBytes", 0)
    pages_df = frame(
        spark, [(i, "u", text(i % 30, 3_000)) for i in range(60)], SCHEMA
    ).coalesce(1)
    write_archives(pages_df.mapInArrow(fail_first_attempt, SCHEMA), str(tmp_path))
    records_df = read_records(read_index(spark, str(tmp_path)))
    assert sorted(values(records_df, "page_id", "refers_to_page")) == [
        (i, i + 30 if i < 30 else None) for i in range(60)
    ]


def test_reads_only_indexed_ranges_of_third_party_zip64_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    (tmp_path / "a+b 100%.zip").write_bytes(
        make_zip(make_third_party_members(), "indexes/index.cdx.gz")
    )
    records_df = read_records(read_index(spark, str(tmp_path)))
    actual = values(records_df, "record_type", "page_id", "payload")
    assert actual == [("resource", None, b"a\r\n\r\nb")]


def test_archive_without_range_read_support_fails_with_file_name(spark, tmp_path):
    (tmp_path / "packed.wacz").write_bytes(
        make_zip(make_third_party_members(), "archive/data.warc")
    )
    with pytest.raises(PythonException, match="packed.wacz: range reads need"):
        read_index(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(frame(spark, [], SCHEMA), str(tmp_path)) == 0
    assert read_records(read_index(spark, str(tmp_path))).collect() == []
