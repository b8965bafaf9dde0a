"""Performance statistics by class, search type, start position and judge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from scentboard.functions.arrays import size_of
from scentboard.functions.means import mean_from_partial_aggregates
from scentboard.functions.text import null_to_empty
from scentboard.operators.flatten import explode_result_sets
from scentboard.operators.ordered import with_running_total
from scentboard.operators.selection import drop_null_measures
from scentboard.operators.skew import skew_safe_join
from scentboard.vocabulary import UNKNOWN_JUDGE

PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_GROUP_COLUMNS = ("klass", "typ_av_sok")


def compute_exact_median(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values from cumulative value counts."""
    counts_df = (
        drop_null_measures(df, measure)
        .groupBy(*group_cols, measure)
        .agg(count("*").alias("copies"))
    )
    cumulative_df = with_running_total(
        counts_df, group_cols, [measure], "copies", "up_to_here"
    )
    group_sizes_df = cumulative_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("size")
    )
    cumulative_count = col("up_to_here")
    contains_midpoint = col("size").between(
        2 * (cumulative_count - col("copies")), 2 * cumulative_count
    )
    middle_values_df = skew_safe_join(
        cumulative_df, group_sizes_df, *group_cols
    ).filter(contains_midpoint)
    return middle_values_df.groupBy(*group_cols).agg(avg(measure).alias("median"))


def class_performance(searches_df: DataFrame) -> DataFrame:
    """Compute counts, mean points, faults and time, and median time per class and search type."""
    means_df = searches_df.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("searches"),
        count_distinct("stamtavlenamn").alias("dogs"),
        avg("poang").alias("avg_points"),
        avg("fel").alias("avg_faults"),
        avg("tid").alias("avg_seconds"),
        avg((col("fel") == 0).cast("int")).alias("fault_free_share"),
    )
    *leading_cols, share_col = means_df.columns
    joined_df = means_df.join(
        compute_exact_median(searches_df, _GROUP_COLUMNS, "tid"),
        list(_GROUP_COLUMNS),
        "left",
    )
    return joined_df.select(
        *leading_cols, col("median").alias("median_seconds"), share_col
    )


def estimate_time_quantiles(
    searches_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of positive search times per class and search type."""
    estimates = percentile_approx(
        "tid", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    exploded_percentiles = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        searches_df.filter(col("tid") > 0)
        .groupBy(*_GROUP_COLUMNS)
        .agg(estimates.alias("estimates"), count("*").alias("searches"))
        .select(
            *_GROUP_COLUMNS, exploded_percentiles.alias("pct", "seconds"), "searches"
        )
    )


def compute_start_position_effect(
    searches_df: DataFrame, min_searches: int = 5
) -> DataFrame:
    """Fit a least-squares regression of points on start position per class and search type."""
    y, x = col("poang"), col("start_position")
    slope = regr_slope(y, x)
    ss_total = regr_syy(y, x)
    raw_ss_residual = ss_total - slope * regr_sxy(y, x)
    # For a perfect fit the residual is floating-point noise, which the square root would amplify.
    ss_residual = when(raw_ss_residual > ss_total * 1e-12, raw_ss_residual).otherwise(
        0.0
    )
    std_error = sqrt(try_divide(ss_residual, (count("*") - 2) * regr_sxx(y, x)))
    regression_stats = {
        "intercept": regr_intercept(y, x),
        "slope": slope,
        "slope_std_error": std_error,
    }
    return (
        searches_df.filter(y.isNotNull() & (x >= 1))
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("searches"),
            *[
                _snap_to_zero(value).alias(name)
                for name, value in regression_stats.items()
            ],
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
        )
        .filter(col("varies") & (col("searches") >= min_searches))
        .drop("varies")
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def compute_judge_scoring_profile(
    records_df: DataFrame, min_entries: int = 10
) -> DataFrame:
    """Compare each judge's mean points per search type with the baseline for the classes they judged.

    An entry's baseline is the mean for its class and search type across all judges. Result sets are
    aggregated with array functions, so individual entries are never exploded or shuffled.
    """
    scored_entries = F.filter("tabell", lambda entry: entry["points"].isNotNull())

    def count_and_sum(field: str, count_alias: str) -> tuple[Column, Column]:
        values = array_compact(scored_entries[field])
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return size_of(values).alias(count_alias), total.alias(field)

    result_sets_df = explode_result_sets(records_df, ["klass"]).select(
        null_to_empty("klass").alias("klass"),
        null_to_empty("sok").alias("sok"),
        array_except("domare", lit(["", UNKNOWN_JUDGE])).alias("judges"),
        *count_and_sum("points", "scored"),
        *count_and_sum("faults", "with_faults"),
    )
    scored_sets_df = result_sets_df.filter(col("scored") > 0)
    baselines_df = scored_sets_df.groupBy("klass", "sok").agg(
        mean_from_partial_aggregates().alias("norm")
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("scored", "points", "with_faults", "faults")
    ]
    judge_class_totals_df = (
        scored_sets_df.withColumn("judge", explode("judges"))
        .groupBy("judge", "klass", "sok")
        .agg(count("*").alias("result_sets"), *sums)
    )
    return (
        skew_safe_join(judge_class_totals_df, baselines_df, "klass", "sok")
        .groupBy("judge", "sok")
        .agg(
            F.sum("result_sets").alias("result_sets"),
            F.sum("scored").alias("entries"),
            mean_from_partial_aggregates().alias("avg_points"),
            (F.sum(col("norm") * col("scored")) / F.sum("scored")).alias("norm_points"),
            try_divide(F.sum("faults"), F.sum("with_faults")).alias("avg_faults"),
        )
        .filter(col("entries") >= min_entries)
    )
