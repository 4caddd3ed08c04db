"""Test WACZ package round trips, and the ZIP reader against files written by ``zipfile``."""

import gzip
import hashlib
import json
import zipfile

import pytest

from foliotrace.llm import files, queries, web_archive, zip_directory
from tests.llm.support import generate_text
from tests.support import assert_rows, make_df, to_sorted_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING, payload STRING"
SHARED, SMALL = "<p>" + "é" * 48 + "!", "x" * 99
# Synthetic page containing WARC headers and a ZIP signature.
TEXT_WITH_ARCHIVE_MARKERS = (
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\r\n\r\n"
)
ROWS = [
    (7, "http://example.com/a", SHARED),
    (3, "http://example.com/a", SHARED),
    (3, "http://example.com/a", SHARED),
    (None, None, SHARED),
    (4, "http://example.com/b c\r\nWARC-Type: x", SMALL),
    (5, "", SMALL),
    (8, "http://example.org/é", None),
    (9, "http://example.org/empty", ""),
    (10, "http://example.org/tricky", TEXT_WITH_ARCHIVE_MARKERS),
    (11, "http://example.org/long", generate_text("long", 400_000)),
]


def test_round_trip_preserves_all_page_payloads(spark, tmp_path):
    make_df(spark, PAGE_SCHEMA, ROWS).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 3
        record_fields = ("revisit", 3) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_rows(queries.archive_round_trip(spark, str(tmp_path)), expected)


def test_packages_are_valid_zip_files_and_support_partial_reads(spark, tmp_path):
    output_dir = f"{tmp_path}/a [b]"
    packages_df = web_archive.write_packages(
        make_df(spark, PAGE_SCHEMA, ROWS).coalesce(1), output_dir, package_bytes=1_000
    )
    paths = [path.removeprefix("file:") for (path,) in to_sorted_tuples(packages_df)]
    assert len(paths) > 2
    for path in paths:
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "a [b]" / "stray.wacz").write_bytes(b"half a package")
    index_df = web_archive.read_index(web_archive.list_packages(spark, output_dir))
    records_df = web_archive.read_records(index_df.filter("url LIKE '%tricky'"))
    assert_rows(
        records_df,
        [("response", 200, TEXT_WITH_ARCHIVE_MARKERS.encode())],
        "record_type",
        "http_status",
        "payload",
    )


def test_reads_package_from_third_party_writer(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  urn:x\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entries = [
        {"filename": name, "offset": "4", "length": str(len(record))}
        for name in ("a.warc", "b.warc")
    ]
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as package:
        lines = [
            gzip.compress(f"urn:x 20250101000000 {json.dumps(entry)}\n".encode())
            for entry in entries
        ]
        package.writestr("indexes/index.cdx.gz", b"".join(lines))
        package.writestr("archive/a.warc", b"\r\n\r\n" + record)
        package.writestr("archive/b.warc", b"\r\n\r\n" + record)
    packages_df = make_df(
        spark, "path STRING", [(f"file://{tmp_path}/other.zip",), (None,)]
    )
    records_df = web_archive.read_records(web_archive.read_index(packages_df))
    assert_rows(
        records_df,
        [("resource", "urn:x", None, b"hi")] * 2,
        "record_type",
        "url",
        "http_status",
        "payload",
    )


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 150, 0])
def test_central_directory_locates_all_members(tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "first": b"1\n2",
        "große/b": b"line\n" * 100 + b"end",
        "empty": b"",
        "packed": b"abc\n" * 500_000,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and then some more than eighteen bytes"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_limit <= 150)
    with files.open_random_access(f"{tmp_path}/a.zip") as file:
        actual = {
            member.name: list(zip_directory.read_lines(file, member))
            for member in zip_directory.read_directory(file)
        }
    assert actual == {name: content.splitlines() for name, content in contents.items()}


def test_reads_member_at_offset_beyond_four_gigabytes(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as output_file:
        output_file.seek(5 << 30)
        with zipfile.ZipFile(output_file, "w") as package:
            package.writestr("far", b"away")
    with files.open_random_access(f"{tmp_path}/sparse.zip") as file:
        [member] = zip_directory.read_directory(file)
        assert (
            member.offset > 5 << 30
            and files.read_range(file, member.offset, member.length) == b"away"
        )


def test_truncated_input_raises_value_error(tmp_path):
    # Both inputs are intentionally truncated.
    (tmp_path / "cut.zip").write_bytes(b"PK\x03\x04 and PK\x05\x06")
    with files.open_random_access(f"{tmp_path}/cut.zip") as file, pytest.raises(
        ValueError, match="not a ZIP"
    ):
        zip_directory.read_directory(file)
    with pytest.raises(ValueError, match="whole WARC record"):
        web_archive.parse_record(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")


def test_empty_input(spark, tmp_path):
    make_df(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).isEmpty()
