"""Test ZIP-packaged WARC files: round trips and compatibility with third-party packages."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from scentboard.llm import zip_directory
from scentboard.llm.archive_reader import read_index, read_records, resolve_revisits
from scentboard.llm.archive_writer import write_packages
from scentboard.llm.locations import to_arrow_uri
from scentboard.llm.warc import parse_record
from scentboard.sources.scratch import materialize
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 2, tzinfo=timezone.utc)


def make_crawler_record(body: bytes, headers: bytes = b"") -> bytes:
    """Build a synthetic WARC response record as a crawler would write it."""
    block = b"HTTP/1.1 404 Not Found\r\n" + headers + b"\r\n" + body
    fields = (
        "WARC-Type: response\r\nContent-Type: application/http;\r\n msgtype=response"
    )
    return (
        f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block
    )


def make_index_line(member: str, offset: int, length: int) -> bytes:
    location = {"filename": member, "offset": str(offset), "length": str(length)}
    return f"example,a)/ 2026 {json.dumps(location)}\n".encode()


def test_edge_case_pages_round_trip(spark, like_a_cluster, tmp_path):
    duplicate_html = "é" * 50
    short_html = "s" * 99
    delimiter_html = "\r\n\r\nWARC/1.1\r\nPK\x05\x06\0"
    responses = [
        (2, "u:2", duplicate_html),
        (2, "u:2", duplicate_html),
        (3, None, short_html),
        (4, "", short_html),
    ]
    responses += [
        (5, "u:5", None),
        (6, "u:6", ""),
        (7, "u:7\r\nPage-ID: 0", delimiter_html),
    ]
    responses += [(None, "u:8", prose("long", 200_000))]
    revisits = [
        (9, "u:9", duplicate_html),
        (None, "u:2", duplicate_html),
        (10, None, duplicate_html),
    ]
    pages_df = with_conflicting_columns(
        table(spark, revisits + responses, PAGES_SCHEMA), "digest", "payload"
    )
    output_dir = f"{tmp_path}/an [odd] näme"
    assert write_packages(pages_df, output_dir, CAPTURED_AT, member_records=2) == 11

    def make_expected_row(page, record_type, refers_to):
        payload, url = (page[2] or "").encode(), page[1]
        url = url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        return (
            page[0],
            url,
            payload,
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
            None,
        )

    records_df = resolve_revisits(
        materialize(read_records(read_index(spark, output_dir)), "records")
    )
    columns = "page_id url payload payload_digest record_type refers_to error".split()
    expected = [make_expected_row(page, "response", None) for page in responses]
    expected += [make_expected_row(page, "revisit", 2) for page in revisits]
    assert_rows(records_df.select(*columns), expected)
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir, CAPTURED_AT)


def test_package_supports_standard_tools_and_random_access(spark, tmp_path):
    rows = [(n, f"https://a.example/{n}", prose(n, 30)) for n in range(20)]
    write_packages(
        table(spark, rows, PAGES_SCHEMA).coalesce(1), f"{tmp_path}/out", CAPTURED_AT
    )
    with zipfile.ZipFile(tmp_path / "out/part-00000.wacz") as package:
        assert package.testzip() is None
        assert (
            package.getinfo("archive/data-00000.warc.gz").compress_type
            == zipfile.ZIP_STORED
        )
        assert (
            gzip.decompress(package.read("archive/data-00000.warc.gz")).count(
                b"WARC/1.1"
            )
            == 20
        )
    entry_df = read_index(spark, f"{tmp_path}/out").filter(col("url") == rows[7][1])
    assert_rows(
        read_records(entry_df).select("page_id", "payload"), [(7, rows[7][2].encode())]
    )


def test_single_package_indexes_are_read_in_parallel(spark, tmp_path):
    rows = [(n, f"https://a.example/{n}", prose(n, 30)) for n in range(60)]
    pages_df = table(spark, rows, PAGES_SCHEMA).coalesce(1)
    write_packages(pages_df, f"{tmp_path}/out", CAPTURED_AT, member_records=2)
    entries = (
        read_index(spark, f"{tmp_path}/out")
        .select("url", spark_partition_id())
        .collect()
    )
    assert sorted(url for url, _ in entries) == sorted(url for _, url, _ in rows)
    assert len({partition_id for _, partition_id in entries}) > 3


def test_corrupt_index_does_not_block_later_indexes(spark, tmp_path):
    # Synthetic package whose first 20 indexes have a .gz extension but are not valid gzip.
    record = make_crawler_record(b"body")
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/a.warc", record)
        for i in range(20):
            package.writestr(f"indexes/{i}.cdx.gz", b"nonsense, and no gzip")
        package.writestr("indexes/last.cdxj", make_index_line("a.warc", 0, len(record)))
    index_df = read_index(spark, str(tmp_path)).select(
        "length", col("error").isNotNull()
    )
    assert_rows(index_df, [(len(record), False), *[(None, True)] * 20])


def test_converts_hadoop_uri_schemes_to_arrow():
    assert to_arrow_uri("s3a://bucket/s3a:%20b.wacz") == "s3://bucket/s3a:%20b.wacz"
    assert to_arrow_uri("hdfs://host:8020/a.wacz") == "hdfs://host:8020/a.wacz"


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"å.txt": b"first" * 9, "empty": b"", "packed": bytes(range(256)) * 999}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"a decoy: PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.members(file)
    assert {
        m.name: b"".join(zip_directory.chunks(file, m)) for m in members
    } == contents


class FakeLargeFile(io.BytesIO):
    """Simulate a large file by storing only the bytes from offset 5 GiB onward."""

    START = 5 << 30

    def tell(self):
        return self.START + super().tell()

    def seek(self, position):
        return super().seek(position - self.START)

    def size(self):
        return self.START + len(self.getvalue())

    def read_at(self, length, offset):
        padding = max(self.START - offset, 0)
        return (bytes(padding) + self.getvalue()[offset + padding - self.START :])[
            :length
        ]


def test_reads_member_at_offset_beyond_4_gib():
    with zipfile.ZipFile(file := FakeLargeFile(), "w") as package:
        package.writestr("far", b"away")
    (member,) = zip_directory.members(file)
    assert member.header_offset == 5 << 30
    assert list(zip_directory.chunks(file, member)) == [b"away"]


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    # Synthetic packages, intentionally corrupted.
    record = make_crawler_record(b"body")
    lines = [
        b"!meta 0 {}\n",
        make_index_line("a.warc", 0, len(record)),
        make_index_line("a.warc", 3, 9),
    ]
    lines += [
        make_index_line("a.warc", 0, 9999),
        make_index_line("packed.warc", 0, 9),
        b"nonsense",
    ]
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/a.warc", record)
        package.writestr("archive/packed.warc", record, zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdx.gz", b"".join(map(gzip.compress, lines)))
    (tmp_path / "cut-off.wacz").write_bytes(
        (tmp_path / "foreign.zip").read_bytes()[:-9]
    )
    zipfile.ZipFile(tmp_path / "no-index.wacz", "w").close()
    records = read_records(read_index(spark, str(tmp_path))).collect()
    assert [(row.http_status, row.payload) for row in records if not row.error] == [
        (404, b"body")
    ]
    assert len(records) == 7


@pytest.mark.parametrize("body", [b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", b"abc"])
def test_decodes_chunked_transfer_encoding(body):
    assert (
        parse_record(
            make_crawler_record(body, b"Transfer-Encoding: chunked\r\n")
        ).payload
        == b"abc"
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        write_packages(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out", CAPTURED_AT)
        == 0
    )
    assert (
        resolve_revisits(read_records(read_index(spark, f"{tmp_path}/out"))).collect()
        == []
    )


def test_reports_error_for_zero_byte_package(spark, tmp_path):
    (tmp_path / "no bytes.wacz").touch()
    (row,) = read_records(read_index(spark, str(tmp_path))).collect()
    assert row.package.endswith("/no%20bytes.wacz") and row.error
