"""Explicit DDL schemas for the input tables and the collector's JSON files.

Tables use ASCII column names. The files name three fields differently (``arrangör``, ``sök`` and
``time``) but use the same field order, so a cast converts between the two schemas.
"""

from collections.abc import Iterable, Mapping

FILE_KEY_MAPPING = {"arrangor": "arrangör", "sok": "sök", "time_text": "time"}

# Fields of one dog's entry in a result set.
ENTRY_FIELDS = {
    "placement": "bigint",
    "dog_call_name": "string",
    "points": "bigint",
    "faults": "bigint",
    "time_text": "string",
    "start_number": "bigint",
    "handler": "string",
    "dog_full_name": "string",
    "dog_breed": "string",
}


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def with_file_keys(ddl: str) -> str:
    """Replace the field names in a DDL string with the keys used in the JSON files."""
    for name, file_key in FILE_KEY_MAPPING.items():
        ddl = ddl.replace(f"`{name}`", f"`{file_key}`")
    return ddl


def result_sets(entry_fields: Iterable[str] = tuple(ENTRY_FIELDS)) -> str:
    """Return the DDL type of a record's result sets, optionally with a subset of entry fields."""
    entry_ddl = _to_ddl({name: ENTRY_FIELDS[name] for name in entry_fields})
    fields = {
        "sok": "string",
        "domare": "array<string>",
        "tabell": f"array<struct<{entry_ddl}>>",
    }
    return f"array<struct<{_to_ddl(fields)}>>"


DETAIL_COLUMNS = ("datum", "plats", "typ", "klass", "arrangor", "anordnare")
RECORD_COLUMNS = ("url", *DETAIL_COLUMNS, "resultat")

RESULT_SETS_SCHEMA = result_sets()
RECORD_SCHEMA = _to_ddl(
    {**dict.fromkeys(RECORD_COLUMNS, "string"), "resultat": RESULT_SETS_SCHEMA}
)
FILE_RESULT_SETS_SCHEMA = with_file_keys(RESULT_SETS_SCHEMA)
FILE_RECORD_SCHEMA = with_file_keys(RECORD_SCHEMA)

SUBPAGES_SCHEMA = (
    "array<struct<url string, page_type string, button_id string, onclick string>>"
)

# Flattened schema for analysis: one row per dog and result set.
_SEARCH_FIELDS = {
    "klass": "string",
    "datum": "string",
    "plats": "string",
    "typ": "string",
    "arrangor": "string",
    "anordnare": "string",
    "typ_av_sok": "string",
    "domare": "string",
    "forare": "string",
    "hund_namn": "string",
    "stamtavlenamn": "string",
    "hundras": "string",
    "start_position": "bigint",
    "placering": "bigint",
    "poang": "bigint",
    "fel": "bigint",
    "tid": "double",
}
SEARCH_COLUMNS = tuple(_SEARCH_FIELDS)
SEARCH_SCHEMA = _to_ddl(_SEARCH_FIELDS)

# Rows that match on these columns are duplicates: the same search collected more than once.
SEARCH_DEDUP_KEY = ("comp_id", *SEARCH_COLUMNS)

LOADED_SEARCH_SCHEMA = (
    f"file_name string, record_no int, set_no int, entry_no int, {SEARCH_SCHEMA}"
)

PAGE_FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string"
)

TABLE_SCHEMAS = {
    "listing_responses": (
        "fetch_id bigint, list_year int, list_type string, fetched_at timestamp, "
        "http_status int, response_text string"
    ),
    "competition_pages": PAGE_FETCH_SCHEMA,
    "result_pages": PAGE_FETCH_SCHEMA,
    "subpage_records": (
        f"record_id bigint, main_url string, subpages {SUBPAGES_SCHEMA}, fetch_error string, "
        "original_text string, list_year int, list_type string, saved_at timestamp"
    ),
    "result_files": "file_name string, written_at timestamp, file_text string",
    "competitions": f"record_id bigint, {RECORD_SCHEMA}, collected_at timestamp",
    "participants": f"search_id bigint, comp_id bigint, {SEARCH_SCHEMA}, collected_at timestamp",
}
