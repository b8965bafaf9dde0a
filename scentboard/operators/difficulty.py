"""Estimate each search's difficulty from the same dogs' scores at other competitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, try_divide, when

from scentboard.functions.text import null_to_empty
from scentboard.functions.urls import merge_key
from scentboard.operators.flatten import explode_entries
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize
from scentboard.vocabulary import ANONYMOUS_DOGS, MAX_SEARCH_SCORE, SEARCH_TYPES

_SEARCH_KEY = ("record_id", "set_no", "klass", "sok")
_BASELINE_KEY = ("dog", "klass", "sok")


def compute_search_difficulty(records: DataFrame) -> DataFrame:
    """Compute actual and baseline scores for each search in each competition's latest record.

    A dog's baseline is its mean in the same class and search type at all other competitions.
    ``compared`` counts the entries with a baseline; a search was hard if their ``compared_points``
    are below their ``usual_points``. This leave-one-out mean subtracts the current record from the
    dog's totals, which avoids a pairwise join of searches.
    """
    dog_points = materialize(
        _aggregate_dog_points(_get_latest_records(records)), "dog-tallies"
    )
    totals = dog_points.dropna(subset="dog").groupBy(*_BASELINE_KEY)
    totals = totals.agg(
        F.sum("entries").alias("all_entries"), F.sum("points").alias("all_points")
    )
    named_dogs = skew_safe_join(dog_points.dropna(subset="dog"), totals, *_BASELINE_KEY)
    other_entries = col("all_entries") - col("record_entries")
    baseline = try_divide(
        (col("all_points") - col("record_points")).cast("double"), other_entries
    )
    compared_count = F.sum(when(other_entries > 0, col("entries")).otherwise(0))
    points_sum = F.sum(when(other_entries > 0, col("points"))).cast("double")
    return (
        named_dogs.unionByName(
            dog_points.filter(isnull("dog")), allowMissingColumns=True
        )
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            (F.sum("full_scores") / F.sum("entries")).alias("full_score_share"),
            compared_count.alias("compared"),
            try_divide(points_sum, compared_count).alias("compared_points"),
            try_divide(F.sum(baseline * col("entries")), compared_count).alias(
                "usual_points"
            ),
        )
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Keep each competition's latest record and all records with no URL, comparing only ids."""
    dedup_key = merge_key("url").alias("key"), when(
        isnull("url"), col("record_id")
    ).alias("alone")
    latest_id = F.max(struct("collected_at", "record_id"))["record_id"].alias(
        "record_id"
    )
    return records.join(
        records.groupBy(*dedup_key).agg(latest_id), "record_id", "left_semi"
    )


def _aggregate_dog_points(records: DataFrame) -> DataFrame:
    """Aggregate each dog's entries and points per search, and per record, class and search type."""
    entries = explode_entries(records, ["record_id", "klass"])
    dog_name = col("dog_full_name")
    scored_entries = entries.filter(
        col("sok").isin(*SEARCH_TYPES) & col("points").isNotNull()
    )
    key_columns = {
        "klass": null_to_empty("klass"),
        "dog": when(~dog_name.isin(*ANONYMOUS_DOGS), dog_name),
    }
    # A record's entries come from one row, so the aggregation and the window can share this shuffle.
    dog_points = (
        scored_entries.withColumns(key_columns)
        .repartition("record_id")
        .groupBy(*_SEARCH_KEY, "dog")
        .agg(
            count("*").alias("entries"),
            count_if(col("points") >= MAX_SEARCH_SCORE).alias("full_scores"),
            # Sum as decimal so that subtracting a huge misparsed score loses no precision.
            F.sum(col("points").cast("decimal(19, 0)")).alias("points"),
        )
    )
    record_window = Window.partitionBy("record_id", *_BASELINE_KEY)
    record_totals = {
        f"record_{measure}": F.sum(measure).over(record_window)
        for measure in ("entries", "points")
    }
    return dog_points.withColumns(record_totals)
