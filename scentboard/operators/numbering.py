"""Assign sequential ids, starting at 1, to records and searches in collection order.

Only keys and counts are sorted; the ids are then joined back to the full records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, element_at, lit, sort_array, when

from scentboard.functions.arrays import size_of
from scentboard.functions.urls import competition_id
from scentboard.operators.flatten import flatten, explode_result_sets
from scentboard.operators.ordered import with_running_total
from scentboard.schemas import RECORD_COLUMNS, SEARCH_COLUMNS


def to_competitions_table(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert records with a unique ``key`` to the ``competitions`` table schema."""
    order_by = ["collected_at", *key]
    record_ids = with_running_total(
        records.select(*order_by), [], order_by, lit(1), "record_id"
    )
    return records.join(record_ids, order_by).select(
        "record_id", *RECORD_COLUMNS, "collected_at"
    )


def to_participants_table(competitions: DataFrame) -> DataFrame:
    """Flatten competition entries into the ``participants`` table schema.

    ``comp_id`` is null unless the URL's competition id is numeric.
    """
    order_by = ["collected_at", "record_id"]
    entry_count = size_of("tabell").alias("entries")
    result_sets = explode_result_sets(competitions, order_by).select(
        *order_by, "set_no", entry_count
    )
    offset = col("last_id") - col("entries")
    offsets = (
        with_running_total(result_sets, [], [*order_by, "set_no"], "entries", "last_id")
        .groupBy("record_id")
        .agg(sort_array(collect_list(offset)).alias("set_offsets"))
    )
    comp_id = competition_id("url")
    numeric_comp_id = when(comp_id.rlike(r"\A[0-9]+\z"), comp_id.try_cast("bigint"))
    records = competitions.join(offsets, "record_id").withColumn(
        "comp_id", numeric_comp_id
    )
    search_id = element_at("set_offsets", col("set_no")) + col("entry_no")
    return flatten(records, keep=["comp_id", "collected_at", "set_offsets"]).select(
        search_id.alias("search_id"), "comp_id", *SEARCH_COLUMNS, "collected_at"
    )
