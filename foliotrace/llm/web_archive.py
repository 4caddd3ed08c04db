"""Write WARC records to ZIP packages and read them in place.

Packages follow the WACZ layout: WARC files under ``archive/``, stored without ZIP compression, and CDXJ
indexes under ``indexes/``. The reader locates both through the ZIP directory, converts index lines to absolute
byte ranges, and reads only those ranges. Nothing is extracted, and filtering the index prunes the reads.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import json
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.llm import files
from foliotrace.llm.batches import Columns, map_batches, chunk_by_size
from foliotrace.llm.documents import broadcast_if_small
from foliotrace.llm.zip_directory import STORED, read_directory, read_lines
from foliotrace.operators.skew import num_partitions_for_calls
from foliotrace.sources.workspace import materialize, qualify_path, scratch_tables

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
INDEX_NAME_PATTERN = r"(?:.*/)?indexes/[^/]*\.cdxj?(?:\.gz)?"
ARCHIVE_NAME_PATTERN = r".*\.warc(?:\.gz)?"
# The WARC 1.1 profile for a revisit record whose payload duplicates another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"

MAX_RECORDS_PER_PACKAGE = 200_000
INDEX_ROWS_PER_BATCH = 5_000
SPLIT_BYTES = 2 << 20
TASK_BYTES = 128 << 20
READ_BYTES = 1 << 20

INDEX_SCHEMA = "package STRING, member STRING, offset BIGINT, length BIGINT, url STRING, timestamp STRING, mime STRING"
RECORD_SCHEMA = "package STRING, offset BIGINT, headers MAP<STRING, STRING>, http_status INT, payload BINARY"


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) as one record per row and return each package's ``path``.

    The payload is the UTF-8 html, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` gets a response record and the rest get revisit records. Rows tied for
    that id are all responses, and null ids rank last. The id is stored in the ``Page-ID`` header. A null url is
    written as ``about:blank``. Other columns are ignored, and an empty input produces no packages.
    """
    folder = qualify_path(pages.sparkSession, folder)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = coalesce(pages["html"], lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    ).filter("copies > 1")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        captures = (row for batch in batches for row in batch.to_pylist())
        for first_capture in captures:
            name = files.unique_file_name(".wacz")
            with files.create_file(folder, name) as out:
                n_records = _write_package(
                    out,
                    itertools.chain([first_capture], captures),
                    capture_time,
                    package_bytes,
                )
            yield [[name], [n_records]]

    is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("page_id")
    )
    with scratch_tables(pages.sparkSession, "payloads") as store:
        captures = hashed_pages.join(
            broadcast_if_small(store(duplicates)), "digest", "left"
        ).select(
            "page_id",
            "url",
            "digest",
            F.length("payload").alias("size"),
            when(~is_revisit, col("payload")).alias("payload"),
            _record_id("page_id").alias("record_id"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
        )
        files.write_manifest(
            map_batches(captures, write_partition, "file STRING, n_records BIGINT"),
            folder,
        )
    return list_packages(pages.sparkSession, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package that ``write_packages`` committed to the folder."""
    path = concat(lit(f"{qualify_path(spark, folder)}/"), "file")
    return files.read_manifest(spark, folder).select(path.alias("path"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index of each package in ``path``, returning one row per record with its byte range.

    Null paths are skipped. Raises an error if a package has archives but no index, or if its archives are
    ZIP-compressed, which prevents range reads.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with files.open_random_access(path) as file:
                entries = _read_index_entries(file, path)
                while chunk := list(itertools.islice(entries, INDEX_ROWS_PER_BATCH)):
                    yield list(zip(*chunk))

    return map_batches(
        files.repartition_by_file(packages.select("path").dropna()),
        read_partition,
        INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Range-read the records referenced by rows from ``read_index``.

    Packages are divided into splits of a few megabytes, so a large one is read in parallel. Returns the common
    WARC fields as columns, all fields in ``headers`` under lower-case names, ``http_status`` and ``payload``:
    the HTTP body as captured, or the entire content block for a non-HTTP record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, entries in itertools.groupby(
                batch.to_pylist(), itemgetter("package")
            ):
                ranges = [(entry["offset"], entry["length"]) for entry in entries]
                with files.open_random_access(path) as file:
                    for records in _read_ranges(file, ranges):
                        yield list(
                            zip(
                                *(
                                    (path, offset, *parse_record(data))
                                    for offset, data in records
                                )
                            )
                        )

    ranges = materialize(index.select("package", "offset", "length"), "ranges")
    # Index rows are tiny, so derive the partition count from the size of the records they reference.
    (n_bytes,) = ranges.agg(coalesce_zero(F.sum("length"))).first()
    n_partitions = num_partitions_for_calls(
        ranges, math.ceil(n_bytes / SPLIT_BYTES), TASK_BYTES / SPLIT_BYTES
    )
    ranges = ranges.repartition(
        n_partitions, "package", floor(col("offset") / SPLIT_BYTES)
    )
    headers = col("headers")
    return map_batches(
        ranges.sortWithinPartitions("package", "offset"), read_partition, RECORD_SCHEMA
    ).select(
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-date"].try_cast("timestamp").alias("captured_at"),
        headers["warc-refers-to"].alias("refers_to"),
        "*",
    )


def parse_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Parse a WARC record, optionally gzipped, into its headers, HTTP status and payload."""
    head, _, rest = (
        gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    ).partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("The range does not hold a whole WARC record.")
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, rest[:length]
    http_head, _, payload = rest[:length].partition(BLANK_LINE)
    status = re.match(rb"HTTP/\S+ (\d{3})", http_head)
    return headers, status and int(status[1]), payload


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its response's id."""
    name_hash = md5(concat_ws(":", id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(capture: dict[str, Any], url: str, date: str) -> bytes:
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}"
    block = http_head.encode() + BLANK_LINE + (capture["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if capture["refers_to"] else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Refers-To": capture["refers_to"],
        "WARC-Profile": capture["refers_to"] and IDENTICAL_PAYLOAD_PROFILE,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _escape_url(url: str | None) -> str:
    """Percent-encode spaces and control characters, which would terminate a header or an index key."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _index_key(url: str) -> str:
    """Convert the url to the SURT sort key used by web archives: ``org,example)/path``."""
    parts = re.match(r"https?://(?:www\.)?([^/?#]*)/?([^#]*)", url.lower())
    return f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}" if parts else url


def _write_package(
    out: pa.NativeFile,
    captures: Iterable[dict[str, Any]],
    capture_time: datetime,
    target_bytes: int,
) -> int:
    """Write captures until the package is full, and return the number of records written."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    lines = []
    offset = 0
    archive_hash = hashlib.sha256()
    with zipfile.ZipFile(out, "w") as package:
        with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
            for capture in captures:
                url = _escape_url(capture["url"])
                record = gzip.compress(
                    _format_record(capture, url, date), compresslevel=1, mtime=0
                )
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if capture["refers_to"] else "text/html",
                    "status": 200,
                    "digest": f"sha256:{capture['digest']}",
                    "offset": offset,
                    "length": len(record),
                    "filename": posixpath.basename(ARCHIVE_MEMBER),
                }
                lines.append(
                    f"{_index_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
                )
                archive_hash.update(record)
                offset += archive.write(record)
                if offset >= target_bytes or len(lines) == MAX_RECORDS_PER_PACKAGE:
                    break
        index = b"".join(sorted(lines))
        package.writestr(INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, compresslevel=1)
        members = (
            (ARCHIVE_MEMBER, archive_hash, offset),
            (INDEX_MEMBER, hashlib.sha256(index), len(index)),
        )
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for path, digest, size in members
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(lines)


def _read_index_entries(file: pa.NativeFile, path: str) -> Iterator[tuple]:
    members = read_directory(file)
    archives = {
        posixpath.basename(m.name): m
        for m in members
        if re.fullmatch(ARCHIVE_NAME_PATTERN, m.name)
    }
    indexes = [m for m in members if re.fullmatch(INDEX_NAME_PATTERN, m.name)]
    if archives and not indexes:
        raise ValueError(f"{path} has no index of its records.")
    for line in (line for index in indexes for line in read_lines(file, index)):
        if not line.strip() or line.startswith(b"!meta 0 "):
            continue
        _, timestamp, fields = line.decode().split(" ", 2)
        entry = json.loads(fields)
        archive = archives.get(posixpath.basename(entry["filename"]))
        offset = int(entry["offset"])
        length = int(entry["length"])
        if (
            archive is None
            or archive.method != STORED
            or not 0 <= offset <= archive.length - length
        ):
            raise ValueError(
                f"{path} has no stored member {entry['filename']} with a record at {offset}."
            )
        yield path, archive.name, archive.offset + offset, length, entry.get(
            "url"
        ), timestamp, entry.get("mime")


def _read_ranges(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[list[tuple[int, bytes]]]:
    """Read ranges sorted by offset, merging those that start within ``READ_BYTES`` of each other into one request."""
    offsets = np.array([offset for offset, _ in ranges])
    for first, last in chunk_by_size(np.diff(offsets, append=offsets[-1]), READ_BYTES):
        chunk, start = ranges[first:last], ranges[first][0]
        data = files.read_range(
            file, start, max(offset + length for offset, length in chunk) - start
        )
        yield [
            (offset, data[offset - start : offset - start + length])
            for offset, length in chunk
        ]
