"""Summary metrics and filter choices for the searches table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from scentboard.functions.means import (
    mean_from_partial_aggregates,
    points_partial_aggregates,
)
from scentboard.operators.ordered import with_running_total
from scentboard.operators.selection import OPTIONAL_FILTERS, aggregate_by_selection
from scentboard.operators.skew import estimate_num_tasks
from scentboard.sources.scratch import materialize_with_metrics
from scentboard.vocabulary import ALL

# Maps each overview metric to the column whose distinct values it counts.
DISTINCT_COUNT_COLUMNS = {
    "dogs": "stamtavlenamn",
    "handlers": "forare",
    "breeds": "hundras",
    "places": "plats",
    "organisers": "arrangor",
}
APPROX_COUNT_METRICS = ("dogs", "handlers", "breeds", "organisers")

# 2**14 HLL registers give a standard error of 0.8%, so a 5% error exceeds six standard errors.
SKETCH_PRECISION = 14

# A task holds up to four selections per cube cell, so this many cells use a few hundred megabytes.
CELLS_PER_TASK = 200_000


def overview_counts(
    searches_df: DataFrame,
    metric_names: Sequence[str] = tuple(DISTINCT_COUNT_COLUMNS),
    *aggregates: Column,
) -> DataFrame:
    """Return one row with the search count and exact distinct counts of dogs, handlers, etc."""
    distinct_counts = [
        count_distinct(DISTINCT_COUNT_COLUMNS[name]).alias(name)
        for name in metric_names
    ]
    return searches_df.agg(count("*").alias("searches"), *distinct_counts, *aggregates)


def estimate_overview_counts(searches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of dogs, etc. per search type and class; either may be ``All``.

    HyperLogLog sketches are built once per search type and class, then merged for the totals.
    """
    group_cols = ["typ_av_sok", "klass"]
    # Hash the values first: HLL sketches ignore empty strings, which are valid values here.
    sketches = [
        hll_sketch_agg(xxhash64(DISTINCT_COUNT_COLUMNS[name]), SKETCH_PRECISION).alias(
            name
        )
        for name in APPROX_COUNT_METRICS
    ]
    cells_df = searches_df.groupBy(*group_cols).agg(
        count("*").alias("searches"), *sketches
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in APPROX_COUNT_METRICS
    ]
    return aggregate_by_selection(
        cells_df, [], group_cols, F.sum("searches").alias("searches"), *estimates
    )


def value_counts(
    searches_df: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count ``searches`` per ``field`` and value (``choice``) for multiple fields at once."""
    id_cols = [name for name in searches_df.columns if name not in fields]
    unpivoted_df = searches_df.unpivot(id_cols, list(fields), "field", "choice")
    return unpivoted_df.groupBy("field", "choice").agg(
        count("*").alias("searches"), *aggregates
    )


def _build_filter_choices(
    searches_df: DataFrame, fields: Sequence[str], load_order: Column | str
) -> DataFrame:
    choices_df = value_counts(
        searches_df, fields, F.min(load_order).alias("first_seen")
    )
    numbered_df = with_running_total(
        choices_df, ["field"], ["first_seen"], lit(1), "choice_no"
    )
    return numbered_df.select("field", "choice", "choice_no", "searches")


def filter_choices(
    searches_df: DataFrame, load_order: Column | str = "search_id"
) -> DataFrame:
    """Return the values of the five sidebar filters, numbered in order of first appearance."""
    return _build_filter_choices(
        searches_df, ["typ_av_sok", *OPTIONAL_FILTERS], load_order
    )


def get_dog_choices(
    searches_df: DataFrame, load_order: Column | str = "search_id"
) -> DataFrame:
    """Return the distinct dogs in the given searches, numbered in order of first appearance."""
    choices_df = _build_filter_choices(searches_df, ["stamtavlenamn"], load_order)
    return choices_df.select(
        "choice_no", col("choice").alias("stamtavlenamn"), "searches"
    )


def compute_selection_totals(
    searches_df: DataFrame, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Compute the search count and mean points for every filter selection with matching rows.

    High-cardinality filters are expanded first. That leaves a few rows per judge and breed,
    including ``All``, so types and classes are expanded after the last shuffle. Its partition count
    scales with the number of cells (observed value combinations), keeping per-task memory bounded.
    """
    high_cardinality_cols = ["domare", "hundras"]
    low_cardinality_cols = ["typ", "klass"]
    partial_aggs_df = searches_df.groupBy("typ_av_sok", *OPTIONAL_FILTERS).agg(
        count("*").alias("searches"), *points_partial_aggregates()
    )
    cells_df, metrics = materialize_with_metrics(
        partial_aggs_df, "cells", cells=count("*")
    )
    search_count, *points_aggs = [
        F.sum(name).alias(name) for name in ("searches", "scored", "points")
    ]
    # Cells for a specific judge and breed already exist; only the `All` subtotals need aggregating.
    is_subtotal = col("domare").eqNullSafe(ALL) | col("hundras").eqNullSafe(ALL)
    cube_df = aggregate_by_selection(
        cells_df,
        ["typ_av_sok", *low_cardinality_cols],
        high_cardinality_cols,
        search_count,
        *points_aggs,
    )
    cells_df = cells_df.filter(~is_subtotal).unionByName(cube_df.filter(is_subtotal))

    partition_cols = ["typ_av_sok", *high_cardinality_cols]
    num_partitions = estimate_num_tasks(
        searches_df.sparkSession, metrics["cells"], cells_per_task
    )
    avg_points = mean_from_partial_aggregates().alias("avg_points")
    totals_df = aggregate_by_selection(
        cells_df.repartition(num_partitions, *partition_cols),
        partition_cols,
        low_cardinality_cols,
        search_count,
        avg_points,
    )
    return totals_df.select("typ_av_sok", *OPTIONAL_FILTERS, "searches", "avg_points")
