"""Data quality checks for the nested archive: validity, completeness and consistency."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_size,
    bit_get,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    inline_outer,
    length,
    lit,
    rank,
    sequence,
    struct,
    transform,
    try_sum,
    when,
    zip_with,
)

from scentboard.functions.arrays import size_of, let_bind
from scentboard.functions.clock import clock_hundredths, clock_seconds
from scentboard.functions.dates import real_date, trunc_to_utc_month
from scentboard.functions.records import count_entries
from scentboard.functions.text import null_to_empty
from scentboard.functions.urls import competition_id
from scentboard.operators.flatten import explode_entries, explode_result_sets
from scentboard.operators.selection import drop_null_measures
from scentboard.operators.skew import skew_safe_join
from scentboard.schemas import ENTRY_FIELDS
from scentboard.vocabulary import CLASSES, COMPETITION_TYPES, TOTAL

SUMMED_MEASURES = ("points", "faults")

# An entry's score fields in order of precedence; lower is better for each.
_SCORE_FIELDS = ("lost", "faults", "time")


def with_validation_errors(records_df: DataFrame) -> DataFrame:
    """Add ``problems``: a comma-separated list of failed validation rules, or ``''`` if valid."""
    ids_df = drop_null_measures(
        records_df.select("record_id", competition_id("url").alias("comp_id")),
        "comp_id",
    )
    first_ids_df = ids_df.groupBy("comp_id").agg(F.min("record_id").alias("first_id"))
    duplicates_df = skew_safe_join(ids_df, first_ids_df, "comp_id").filter(
        col("record_id") > col("first_id")
    )

    validation_rules = {
        "no_id": competition_id("url").isNotNull(),
        "bad_date": real_date(col("datum")).isNotNull(),
        "bad_type": col("typ").isin(*COMPETITION_TYPES),
        "bad_class": col("klass").isin(*CLASSES),
        "no_entries": count_entries() > 0,
        "no_search_type": size_of(
            F.filter(
                "resultat.sok", lambda search_type: null_to_empty(search_type) == ""
            )
        )
        == 0,
        "repeated": col("first_id").isNull(),
    }
    errors = [
        when(is_valid, None).otherwise(error_code)
        for error_code, is_valid in validation_rules.items()
    ]
    # Join full records on their unique id so a heavily duplicated competition isn't a hot key.
    flagged_df = records_df.join(
        duplicates_df.select("record_id", "first_id"), "record_id", "left"
    )
    return flagged_df.select(
        *records_df.columns, concat_ws(",", *errors).alias("problems")
    )


def summarize_clock_texts(records_df: DataFrame) -> DataFrame:
    """Return each distinct time string with its seconds (null if unparseable) and entry count."""
    entries_df = drop_null_measures(explode_entries(records_df, []), "time_text")
    counts_df = entries_df.groupBy("time_text").agg(count("*").alias("entries"))
    seconds = clock_seconds(col("time_text")).alias("seconds")
    return counts_df.select("time_text", seconds, "entries")


def compute_field_completeness(records_df: DataFrame) -> DataFrame:
    """Compute missing rates per entry field and collection month; a spike signals a layout change."""

    def is_missing(name: str) -> Column:
        return (
            null_to_empty(name) == ""
            if ENTRY_FIELDS[name] == "string"
            else col(name).isNull()
        )

    missing_counts = [count_if(is_missing(name)).alias(name) for name in ENTRY_FIELDS]
    missing_share = (col("missing") / col("entries")).alias("missing_share")
    return (
        explode_entries(
            records_df.withColumn("month_start", trunc_to_utc_month("collected_at")),
            ["month_start"],
        )
        .groupBy("month_start")
        .agg(count("*").alias("entries"), *missing_counts)
        .unpivot(["month_start", "entries"], list(ENTRY_FIELDS), "field", "missing")
        .select("month_start", "field", "entries", "missing", missing_share)
    )


def find_unreconciled_totals(records_df: DataFrame) -> DataFrame:
    """Find dogs whose total points or faults differ from the sum of their individual searches.

    Reconciliation is limited to records with one total and at least one other result set, start
    numbers that occur exactly once in every set, and measures without nulls.
    """
    num_sets = size_of("resultat")
    num_totals = size_of(
        F.filter("resultat.sok", lambda search_type: search_type == TOTAL)
    )
    eligible_df = records_df.filter((num_totals == 1) & (num_sets > 1)).withColumn(
        "sets", num_sets
    )
    is_total = col("sok").eqNullSafe(TOTAL)

    def build_comparison(measure: str) -> Column:
        computed_total = try_sum(when(~is_total, col(measure)))
        return struct(
            lit(measure).alias("measure"),
            F.max(when(is_total, col("dog_full_name"))).alias("dog_full_name"),
            F.max(when(is_total, col(measure))).alias("published"),
            when(count(measure) == count("*"), computed_total).alias("summed"),
        )

    num_distinct_sets = array_size(collect_set("set_no"))
    occurs_once_per_set = (count("*") == col("sets")) & (
        num_distinct_sets == col("sets")
    )
    return (
        drop_null_measures(
            explode_entries(eligible_df, ["record_id", "sets"]), "start_number"
        )
        .groupBy("record_id", "sets", "start_number")
        .agg(
            when(
                occurs_once_per_set, array(*map(build_comparison, SUMMED_MEASURES))
            ).alias("compared")
        )
        .select("record_id", "start_number", inline("compared"))
        .filter(col("published") != col("summed"))
    )


def find_placement_conflicts(records_df: DataFrame) -> DataFrame:
    """Find entries that outscore others with an equal or better placement, and count the conflicts.

    Inversions are counted without a self-join. Placements are recursively halved into blocks by
    binary prefix, and any two distinct placements fall in opposite halves of exactly one block. An
    entry's conflicts are the running count of worse entries in the first half, summed over its blocks.
    """
    result_set_key = ["record_id", "set_no"]
    unsorted_entries = let_bind(
        _filter_complete_entries(col("tabell")), _null_if_sorted
    ).alias("suspect")
    num_bits = length(F.bin(array_max("suspect.placement")))
    level = col("level")
    in_first_half = col("in_front")
    entries_df = (
        explode_result_sets(records_df, ["record_id"])
        .select(*result_set_key, unsorted_entries)
        .withColumn("level", explode(sequence(lit(0), num_bits)))
        .select(*result_set_key, level, inline_outer("suspect"))
        .withColumn("block", expr("shiftright(placement, level)"))
        .withColumn("in_front", when(level > 0, bit_get("placement", level - 1) == 0))
    )

    # Level 0 has one block per placement and no halves, so every worse entry in it is a conflict.
    block_window = Window.partitionBy(*result_set_key, level, "block")
    worst_first_window = block_window.orderBy(*map(desc, _SCORE_FIELDS), in_first_half)
    conflict_count = when(level == 0, rank().over(worst_first_window) - 1).when(
        ~in_first_half, count_if(in_first_half).over(worst_first_window)
    )
    return (
        entries_df.withColumn("beaten", conflict_count)
        .filter(col("beaten") > 0)
        .groupBy(*result_set_key, "entry_no", "placement")
        .agg(F.sum("beaten").alias("conflicts"))
    )


def _filter_complete_entries(entries: Column) -> Column:
    """Return each entry's number, placement and score, dropping entries with nulls in these fields."""

    def to_scored_entry(entry: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("entry_no"),
            entry["placement"].alias("placement"),
            (-entry["points"]).alias("lost"),
            entry["faults"].alias("faults"),
            clock_hundredths(entry["time_text"]).alias("time"),
        )

    def is_complete(entry: Column) -> Column:
        return reduce(
            and_, [entry[name].isNotNull() for name in ("placement", *_SCORE_FIELDS)]
        )

    return F.filter(transform(entries, to_scored_entry), is_complete)


def _null_if_sorted(entries: Column) -> Column:
    """Return null if ``entries`` is sorted consistently by score and placement, else the array.

    Sorted arrays are the common case and have no conflicts, so they can skip the shuffle.
    """

    def build_score_key(entry: Column) -> Column:
        return struct(*[entry[name].alias(name) for name in _SCORE_FIELDS])

    def is_ordered(entry: Column, next_entry: Column) -> Column:
        is_ahead = (entry["placement"] < next_entry["placement"]) & (
            build_score_key(entry) <= build_score_key(next_entry)
        )
        is_tied = (entry["placement"] == next_entry["placement"]) & (
            build_score_key(entry) == build_score_key(next_entry)
        )
        return next_entry.isNull() | is_ahead | is_tied

    next_entries = F.slice(entries, 2, array_size(entries))
    return when(
        array_contains(zip_with(entries, next_entries, is_ordered), False), entries
    )
