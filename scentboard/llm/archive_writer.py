"""Write pages as ZIP packages of WARC files and CDXJ indexes, following the WACZ layout."""

import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when

from scentboard.llm.locations import resolve_executor_filesystem
from scentboard.llm.rows import to_utf8_bytes
from scentboard.llm.warc import serialize_record
from scentboard.operators.skew import skew_safe_join
from scentboard.sources import filesystem
from scentboard.sources.scratch import discarding_intermediates, materialize

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    member_records: int = 50_000,
) -> int:
    """Write one record per row into a new folder, and return the number of records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes
    a response and the others revisits of it. Each task streams one package, rolling over to a new
    WARC file and index every ``member_records`` records. A package is renamed into place only once
    complete, and a retried task overwrites it; the folder is marked as finished at the end.

    Null html becomes an empty payload, and long pages are not truncated. A null url or id is
    omitted from its record; spaces and control characters in urls are percent-encoded. A null id
    never counts as the lowest, and rows tied for the lowest id are all responses. Other columns are
    ignored, and empty input produces a folder without packages.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    fs, folder_path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(folder_path)
    writer = _PackageWriter(
        fs.makeQualified(folder_path).toUri().toASCIIString(),
        captured_at.astimezone(timezone.utc),
        member_records,
    )
    hashed_pages = pages.select(
        col(id_column).cast("long").alias("id"),
        col(url_column).alias("url"),
        to_utf8_bytes(html_column).alias("payload"),
        sha2(to_utf8_bytes(html_column), 256).alias("digest"),
    )
    with discarding_intermediates(spark):
        originals = materialize(
            _find_duplicate_payloads(hashed_pages, min_revisit_bytes), "shared-payloads"
        )
        records = skew_safe_join(hashed_pages, originals, "digest", how="left")
        package_counts = records.mapInArrow(writer.write, "records long")
        count = package_counts.agg(F.sum("records")).first()[0] or 0
    filesystem.mark_finished(spark, folder)
    return count


def _find_duplicate_payloads(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` (lowest-id) page of each duplicate payload of ``min_bytes`` or more."""
    original = F.min(when(col("id").isNotNull(), struct("id", "url")))
    by_digest = hashed_pages.filter(F.length("payload") >= min_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    return digest_counts.filter(col("copies") > 1).drop("copies")


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    member_records: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, folder = resolve_executor_filesystem(self.folder)
        temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            with zipfile.ZipFile(stream, "w") as package:
                count = self._fill(package, chain([first_row], rows))
        fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():05d}.wacz")
        yield pa.record_batch({"records": [count]})

    def _fill(self, package: zipfile.ZipFile, rows: Iterator[dict]) -> int:
        count = 0
        for file_no, first_row in enumerate(rows):
            warc_name = f"data-{file_no:05d}.warc.gz"
            index_lines = []
            offset = 0
            with package.open(f"archive/{warc_name}", "w", force_zip64=True) as member:
                for row in chain([first_row], islice(rows, self.member_records - 1)):
                    length = member.write(self._record(row))
                    index_lines.append(self._index_line(row, warc_name, offset, length))
                    offset += length
            index = "".join(sorted(index_lines))
            package.writestr(
                f"indexes/index-{file_no:05d}.cdxj", index, zipfile.ZIP_DEFLATED, 1
            )
            count += len(index_lines)
        resources = [
            {"path": entry.filename, "bytes": entry.file_size}
            for entry in package.infolist()
        ]
        manifest = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(manifest))
        return count

    def _record(self, row: dict) -> bytes:
        date = f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        original = row["original"]
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(row, row["digest"]),
            "WARC-Date": date,
            "WARC-Target-URI": _escape_url_whitespace(row["url"]),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            PAGE_ID_FIELD: row["id"],
        }
        if original is None or original["id"] == row["id"]:
            return serialize_record(headers, row["payload"], len(row["payload"]))
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _escape_url_whitespace(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        return serialize_record(headers | revisit_headers, b"", len(row["payload"]))

    def _record_id(self, page: dict, digest: str) -> str:
        name = f"{self.captured_at} {page['id']} {page['url']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def _index_line(self, row: dict, warc_name: str, offset: int, length: int) -> str:
        url = _escape_url_whitespace(row["url"])
        entry = {"url": url, "filename": warc_name, "offset": offset, "length": length}
        return f"{_to_surt_key(url or '-')} {self.captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def _escape_url_whitespace(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _to_surt_key(url: str) -> str:
    """Convert a url to its SURT sort key: lowercased, scheme removed, and host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
