"""Write WACZ web archives (ZIP packages) in parallel and read them with byte-range requests.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. The ZIP central directory locates each WARC file in the package and the index
locates each record in its WARC file, so any record can be fetched without extracting the package:

    index = read_index(spark, folder)
    records = read_records(index.where(index.url.contains("example.org")))

Tasks open the packages through PyArrow, which supports shared filesystems, HDFS, S3 and GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import pieces
from tillhouse.llm.warc_records import Capture, format_record, parse_record
from tillhouse.llm.zip_directory import STORED, read_directory
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.files import Folder, join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.workers import map_batches

INDEX_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "stated_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# Records that start in the same chunk of this size are coalesced into one range request.
_READ_CHUNK_BYTES = 2**20
_INDEX_BATCH_ROWS = 10_000
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_HOST_AND_PATH_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)/?([^#]*)")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    member_bytes: int = 16 * 2**20,
) -> int:
    """Write one WARC record per page to a new or empty ``folder`` and return the record count.

    The payload is the full ``html`` as UTF-8, or empty if it is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes the
    response record and the others become revisit records. Duplicate rows each get a record, all of
    the same type. A page with a null ID is always a response, and a null ``url`` is written as
    ``about:blank``. Other columns are ignored. Empty input leaves the folder empty.

    Each task writes one package and renames it to its final name only once it is complete, so task
    retries neither lose nor duplicate records.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    target_uri = target.uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in pieces(batches, "payload")
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():06}"
            with _create_package(target_uri, name) as package:
                record_count = _write_package_contents(
                    package, name, chain([first_row], rows), warc_date, member_bytes
                )
            yield pa.record_batch({"records": [record_count]})

    counts_df = map_batches(
        _with_originals(pages_df, min_revisit_bytes), write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all ``.wacz`` and ``.zip`` files in ``folder``.

    Each entry has a ``url`` and the ``package``, ``offset`` and ``length`` of its record. Only ZIP
    directories and indexes are read. A package that is corrupt, has no index or has compressed
    WARC members is never skipped: it fails the job with an error that names the package.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package_paths = chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        )
        entries = chain.from_iterable(map(_read_index_entries, package_paths))
        while rows := list(islice(entries, _INDEX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)

    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{wacz,zip}")
    return map_batches(
        files_df.select("path"), read_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the record for each index entry. Reads are parallel even within a single package."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for package_uri, package_entries in groupby(entries, itemgetter("package")):
            with _open_package(package_uri) as file:
                for _, chunk_entries in groupby(package_entries, itemgetter("stretch")):
                    yield _read_record_batch(
                        file,
                        [(entry["offset"], entry["end"]) for entry in chunk_entries],
                    )

    ranges_df = index_df.select(
        "package",
        "offset",
        (col("offset") + col("length")).alias("end"),
        floor(col("offset") / _READ_CHUNK_BYTES).alias("stretch"),
    )
    # Without an explicit count, Spark would size partitions by the tiny entries, not the records.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = ranges_df.repartition(
        num_partitions, "package", "stretch"
    ).sortWithinPartitions(*ranges_df.columns)
    return map_batches(partitioned_df, read_partition, from_arrow_schema(RECORD_SCHEMA))


def _with_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``digest`` and, for revisits, ``original`` page."""
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha1(payload).alias("digest")
    hashed_df = pages_df.select("page_id", "url", payload.alias("payload"), digest)
    originals_df = (
        hashed_df.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined_df = join_lookup(
        hashed_df, materialize(originals_df.drop("copies")), ["digest"]
    )
    is_revisit = col("page_id") < col("original.page_id")
    return joined_df.withColumn("original", when(is_revisit, col("original")))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI (unescaped, with ``s3a`` for S3) to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", address), safe=":/@"))


@contextmanager
def _create_package(folder: str, name: str) -> Iterator[zipfile.ZipFile]:
    filesystem, path = _resolve_filesystem(folder)
    temp_path = join(path, f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        yield package
    filesystem.move(temp_path, join(path, f"{name}.wacz"))


@contextmanager
def _open_package(address: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(address)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"cannot read the package {address}: {error}") from error


def _write_package_contents(
    package: zipfile.ZipFile,
    name: str,
    rows: Iterator[dict],
    warc_date: str,
    member_bytes: int,
) -> int:
    """Write WARC members of about ``member_bytes``, an index for each, and the manifest."""
    resources, record_count = [], 0

    def add_resource(path: str, content: bytes) -> None:
        package.writestr(path, content)
        digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
        resources.append(
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": digest,
                "bytes": len(content),
            }
        )

    for member_idx, first_row in enumerate(rows):
        member = f"{name}-{member_idx:05}"
        warc = bytearray()
        index_lines = []
        for row in chain([first_row], rows):
            page = Capture(row["page_id"], row["url"], row["digest"])
            original = row["original"] and Capture(
                **row["original"], digest=page.digest
            )
            record = gzip.compress(
                format_record(page, row["payload"], original, warc_date), 1, mtime=0
            )
            location = {
                "filename": f"{member}.warc.gz",
                "offset": len(warc),
                "length": len(record),
            }
            mime = "warc/revisit" if original else "text/html"
            index_lines.append(_format_index_line(page, mime, warc_date, location))
            warc += record
            if len(warc) >= member_bytes:
                break
        add_resource(f"archive/{member}.warc.gz", warc)
        add_resource(f"indexes/{member}.cdxj", "".join(sorted(index_lines)).encode())
        record_count += len(index_lines)
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return record_count


def _format_index_line(page: Capture, mime: str, warc_date: str, location: dict) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host so a site's URLs sort together."""
    url = page.uri
    host, path = _HOST_AND_PATH_PATTERN.match(url.lower()).groups()
    key = f"{','.join(reversed(host.split('.')))})/{path}"
    fields = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": f"sha1:{page.digest}",
        **location,
    }
    return f"{key} {re.sub('[-T:Z]', '', warc_date)} {json.dumps(fields)}\n"


def _read_index_entries(listed_path: str) -> Iterator[dict]:
    package_uri = unquote(listed_path)
    with _open_package(package_uri) as file:
        members = [
            member for member in read_directory(file) if not member.name.endswith("/")
        ]
        warcs = [member for member in members if member.name.startswith("archive/")]
        indexes = [
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes or any(warc.method != STORED for warc in warcs):
            raise ValueError(
                "range reads need an index and WARC members that are stored as is"
            )
        warc_offsets = {
            warc.name.removeprefix("archive/"): warc.data_offset(file) for warc in warcs
        }
        for index in indexes:
            content = io.BytesIO(index.read(file))
            lines = gzip.open(content) if index.name.endswith(".gz") else content
            for timestamp, fields in _parse_index(lines):
                yield {
                    "url": fields.get("url"),
                    "timestamp": timestamp,
                    "mime": fields.get("mime"),
                    "package": package_uri,
                    "offset": warc_offsets[fields["filename"]] + int(fields["offset"]),
                    "length": int(fields["length"]),
                }


def _parse_index(lines: Iterable[bytes]) -> Iterator[tuple[str, dict]]:
    for line in lines:
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, fields = line.decode().split(" ", 2)
            yield timestamp, json.loads(fields)


def _read_record_batch(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> pa.RecordBatch:
    base_offset = ranges[0][0]
    chunk = file.read_at(max(end for _, end in ranges) - base_offset, base_offset)
    records = [
        parse_record(chunk[start - base_offset : end - base_offset])
        for start, end in ranges
    ]
    return pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
