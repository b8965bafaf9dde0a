"""Build input table rows with defaults, so tests only specify the fields they care about."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scentboard.schemas import FILE_KEY_MAPPING, TABLE_SCHEMAS

SITE_URL = "https://hundsok.example"


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def search(**overrides) -> dict:
    """Build a ``participants`` row."""
    blank_fields = dict.fromkeys(
        ("plats", "arrangor", "anordnare", "domare", "forare", "hund_namn"), ""
    )
    defaults = {
        "klass": "NW1",
        "datum": "2024-05-11",
        "typ": "TSM",
        "typ_av_sok": "total",
    }
    dog = {"stamtavlenamn": "Rex", "hundras": "Tax"}
    return {
        **blank_fields,
        **defaults,
        **dog,
        "comp_id": 1,
        "collected_at": at(0),
        **overrides,
    }


def result_set(search_type="total", *entries: dict, domare=("Anna Ek",)) -> dict:
    """Build a result set for a competition record."""
    return {"sok": search_type, "domare": list(domare), "tabell": list(entries)}


def record(url="?arr=1", *result_sets: dict, **overrides) -> dict:
    """Build a competition record. Pass it to ``stored`` to get a ``competitions`` row."""
    details = {"datum": "2024-05-11", "plats": "Ort", "typ": "TSM", "klass": "NW1"}
    clubs = {"arrangor": "Klubben", "anordnare": "Sektionen"}
    return {"url": url, **details, **clubs, "resultat": list(result_sets), **overrides}


def stored(competition: dict, hours: float = 0) -> dict:
    """Build a ``competitions`` row from a competition record."""
    return {**competition, "collected_at": at(hours)}


def to_file_format(value):
    """Convert a record or list of records to result file keys, dropping null fields."""
    if isinstance(value, list):
        return [to_file_format(item) for item in value]
    if isinstance(value, dict):
        non_null = {name: item for name, item in value.items() if item is not None}
        return {
            FILE_KEY_MAPPING.get(name, name): to_file_format(item)
            for name, item in non_null.items()
        }
    return value


def result_file(hours: float, content: list | str | None) -> dict:
    """Build a ``result_files`` row from a list of records or raw text."""
    if isinstance(content, list):
        content = json.dumps(to_file_format(content), ensure_ascii=False, indent=2)
    file_name = f"competition_results_{at(hours):%Y%m%d_%H%M%S}.json"
    return {"file_name": file_name, "written_at": at(hours), "file_text": content}


def fetch(url: str, html: str | None, hours: float = 0, **overrides) -> dict:
    """Build a ``competition_pages`` or ``result_pages`` row."""
    return {
        "url": url,
        "html": html,
        "fetched_at": at(hours),
        "http_status": 200,
        **overrides,
    }


def response(body: str, hours: float = 0, **overrides) -> dict:
    """Build a ``listing_responses`` row."""
    request = {"list_year": 2024, "list_type": "alla", "fetched_at": at(hours)}
    return {
        **request,
        "http_status": 200,
        "response_text": json.dumps({"body": body}),
        **overrides,
    }


def subpage_record(text: str, *pages: tuple, **overrides) -> dict:
    """Build a ``subpage_records`` row. Each page is a (URL, button text) tuple."""
    subpages = [{"url": url, "page_type": page_type} for url, page_type in pages]
    listing = {
        "main_url": "?page=x",
        "original_text": text,
        "list_year": 2024,
        "list_type": "alla",
    }
    return {**listing, "subpages": subpages, "saved_at": at(0), **overrides}


def _to_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame with an input table's schema. IDs default to the 1-based row position."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_part(path: Path, table_name: str, rows) -> None:
    """Write rows of the input table ``table_name`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(tables_dir: Path, **rows_by_table) -> str:
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_part(
            tables_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(tables_dir)
