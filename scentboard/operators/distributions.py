"""Aggregations for the dashboard's charts, grouped by search type.

When bins depend on the data range, searches are first aggregated to one row per distinct value.
Both the range and the bins are derived from those rows, so the table is scanned only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    count,
    element_at,
    expr,
    format_string,
    greatest,
    lit,
    log10,
    pmod,
    printf,
    rint,
    struct,
    when,
)

from scentboard.functions.arrays import find_first
from scentboard.functions.means import (
    mean_from_partial_aggregates,
    points_partial_aggregates,
)
from scentboard.operators.selection import drop_null_measures
from scentboard.operators.skew import skew_safe_join

NUM_BINS = 10
MIN_SEARCHES_PER_BIN = 5
NICE_BIN_WIDTHS = [step * 10**power for power in range(19) for step in (1, 2, 5)]

# Fixed search time buckets, mapping each label to its exclusive lower bound in seconds.
TIME_BANDS = {"<30s": 0, "30-60s": 30, "1-2min": 60, "2-5min": 120, ">5min": 300}


def _aggregate_by_value(
    searches: DataFrame, measure: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by search type and ``value``, adding each type's ``least`` and ``greatest``."""
    values = searches.groupBy("typ_av_sok", col(measure).alias("value")).agg(
        *aggregates
    )
    # Using full rows makes both join sides need the same columns, so they share a scan and shuffle.
    row = struct(*values.columns)
    ranges = values.groupBy("typ_av_sok").agg(
        F.min(row)["value"].alias("least"), F.max(row)["value"].alias("greatest")
    )
    return skew_safe_join(values, ranges, "typ_av_sok")


def _count_true(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def compute_histogram(searches: DataFrame, measure: str) -> DataFrame:
    """Count an integer measure in about ten bins of a round width (1, 2, 5, 10, 20, ...)."""
    values = _aggregate_by_value(
        drop_null_measures(searches, measure), measure, count("*").alias("searches")
    )
    width_threshold = expr(f"(greatest - least - 1) div {NUM_BINS}")
    bin_width = find_first(lit(NICE_BIN_WIDTHS), lambda width: width > width_threshold)
    return (
        values.withColumn("bin_width", bin_width)
        .withColumn("bin_start", col("value") - pmod("value", "bin_width"))
        .groupBy("typ_av_sok", "bin_start", "bin_width")
        .agg(F.sum("searches").alias("searches"))
    )


def time_buckets(searches: DataFrame) -> DataFrame:
    """Count searches per fixed time bucket. Upper bounds are inclusive; a time of 0 is excluded."""
    bucket_no = _count_true(
        [col("tid") > lower_bound for lower_bound in TIME_BANDS.values()]
    )
    label = element_at(lit(list(TIME_BANDS)), col("bucket_no"))
    return (
        searches.filter(col("tid") > 0)
        .groupBy("typ_av_sok", bucket_no.alias("bucket_no"))
        .agg(count("*").alias("searches"))
        .select("typ_av_sok", "bucket_no", label.alias("bucket"), "searches")
    )


def points_by_time_bin(
    searches: DataFrame, min_searches: int = MIN_SEARCHES_PER_BIN
) -> DataFrame:
    """Compute mean points in ten equal-width bins between the minimum and maximum time.

    Bins include their upper edge. The first edge is reported slightly lower so that the minimum
    time visibly falls in the first bin. If all times are equal, the range is padded on both sides.
    """
    values = _aggregate_by_value(
        drop_null_measures(searches, "tid", "poang"),
        "tid",
        *points_partial_aggregates(),
    )
    padding_ratio = 0.001
    min_time = col("least")
    max_time = col("greatest")
    bin_no = col("bin_no")
    padding = (
        when(min_time < max_time, 0.0)
        .when(min_time == 0, padding_ratio)
        .otherwise(min_time * padding_ratio)
    )
    low, high = col("low"), col("high")
    bin_width = (high - low) / NUM_BINS

    first_edge_offset = when(
        (bin_no == 1) & (min_time < max_time), (high - low) * padding_ratio
    ).otherwise(0.0)
    lower = low + (bin_no - 1) * bin_width - first_edge_offset
    upper = when(bin_no == NUM_BINS, high).otherwise(low + bin_no * bin_width)
    edges_below = _count_true(
        [col("value") > low + edge * bin_width for edge in range(1, NUM_BINS)]
    )
    return (
        values.withColumns({"low": min_time - padding, "high": max_time + padding})
        .groupBy(
            "typ_av_sok",
            min_time,
            max_time,
            low,
            high,
            (edges_below + 1).alias("bin_no"),
        )
        .agg(
            mean_from_partial_aggregates().alias("avg_points"),
            F.sum("scored").alias("searches"),
        )
        .filter(col("searches") >= min_searches)
        .select(
            "typ_av_sok",
            "bin_no",
            lower.alias("lower_edge"),
            upper.alias("upper_edge"),
            _interval_label(lower, upper, bin_width).alias("label"),
            "avg_points",
            "searches",
        )
    )


def _interval_label(lower: Column, upper: Column, bin_width: Column) -> Column:
    """Format ``(lower, upper]`` in seconds, with decimals only as needed to distinguish edges."""
    decimals = greatest(ceil(-log10(bin_width)), lit(0))
    scale = F.pow(lit(10.0), decimals)
    # Adding zero normalizes a rounded -0 to 0.
    start, end = (rint(edge * scale) / scale + 0.0 for edge in (lower, upper))
    return printf(format_string("(%%.%1$df, %%.%1$df]", decimals), start, end)


def placement_by_start_bin(
    searches: DataFrame, min_searches: int = MIN_SEARCHES_PER_BIN
) -> DataFrame:
    """Compute mean placement in about ten start position bins, labeled by their first position."""
    values = _aggregate_by_value(
        drop_null_measures(searches, "start_position", "placering"),
        "start_position",
        count("*").alias("searches"),
        F.sum(col("placering").cast("double")).alias("placements"),
    )
    start_position = col("value")
    bin_width = greatest(expr(f"greatest div {NUM_BINS}"), lit(1))

    def mean_per_search(partial_sum: Column) -> Column:
        return bround(F.sum(partial_sum) / F.sum("searches"), 1)

    return (
        values.groupBy(
            "typ_av_sok",
            (start_position - pmod(start_position - 1, bin_width)).alias(
                "start_binned"
            ),
        )
        .agg(
            mean_per_search(col("placements")).alias("avg_placement"),
            F.sum("searches").alias("searches"),
            mean_per_search(start_position.cast("double") * col("searches")).alias(
                "avg_start_pos"
            ),
        )
        .filter(col("searches") >= min_searches)
    )
