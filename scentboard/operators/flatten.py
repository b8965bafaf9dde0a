"""Flatten nested competition records into rows. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from scentboard.functions.clock import clock_seconds
from scentboard.functions.text import null_to_empty
from scentboard.operators.lists import unnest
from scentboard.schemas import DETAIL_COLUMNS, SEARCH_COLUMNS

# Map each column of the analysis schema to its source field in a record.
TEXT_COLUMN_MAPPING = {
    **{name: name for name in DETAIL_COLUMNS},
    "typ_av_sok": "sok",
    "domare": "domare",
    "forare": "handler",
    "hund_namn": "dog_call_name",
    "stamtavlenamn": "dog_full_name",
    "hundras": "dog_breed",
}
NUMERIC_COLUMN_MAPPING = {
    "start_position": "start_number",
    "placering": "placement",
    "poang": "points",
    "fel": "faults",
}


def explode_result_sets(
    records: DataFrame, keep: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per result set with ``keep``, ``set_no``, ``sok``, ``domare`` and ``tabell``."""
    return unnest(records, keep, "resultat", "set_no", keep_empty).select(
        *keep, "set_no", "item.*"
    )


def explode_entries(
    records: DataFrame, keep: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per entry with its set number, search type and comma-separated judges.

    Nulls are preserved. With ``keep_empty``, a record or set without entries also yields one row.
    """
    return _explode_set_entries(
        explode_result_sets(records, keep, keep_empty), keep, keep_empty
    )


def _explode_set_entries(
    result_sets: DataFrame, keep: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    with_judges = result_sets.withColumn("domare", array_join("domare", ", "))
    set_columns = [*keep, "set_no", "sok", "domare"]
    entries = unnest(with_judges, set_columns, "tabell", "entry_no", keep_empty)
    return entries.select(*set_columns, "entry_no", "item.*")


def flatten(
    records: DataFrame, keep: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entry with ``keep``, ``set_no``, ``entry_no`` and the 17 search columns.

    Null strings become ``''``, which is counted and grouped like any other value. Null numbers
    stay null so that averages ignore them.

    ``sort_by`` sorts each partition by text columns shared by all entries of a result set. The sets
    are sorted before they are exploded, which is much cheaper than sorting their entries.
    """
    columns = {
        name: null_to_empty(source) for name, source in TEXT_COLUMN_MAPPING.items()
    }
    columns |= {name: col(source) for name, source in NUMERIC_COLUMN_MAPPING.items()}
    columns["tid"] = clock_seconds(col("time_text"))
    result_sets = explode_result_sets(records, [*keep, *DETAIL_COLUMNS])
    if sort_by:
        result_sets = result_sets.sortWithinPartitions(
            *[columns[name] for name in sort_by]
        )
    return _explode_set_entries(result_sets, [*keep, *DETAIL_COLUMNS]).select(
        *keep,
        "set_no",
        "entry_no",
        *[columns[name].alias(name) for name in SEARCH_COLUMNS]
    )
