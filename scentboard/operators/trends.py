"""Compute trends over time. Searches without a valid date are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from scentboard.functions.means import points_partial_aggregates
from scentboard.operators.selection import filter_valid_dates


def compute_monthly_performance(searches: DataFrame) -> DataFrame:
    """Compute volume and mean points per class, search type and month.

    Means cover the month itself, a rolling 12-month window and the same month a year earlier.
    """
    group_columns = ["klass", "typ_av_sok"]
    monthly_totals = (
        filter_valid_dates(searches)
        .groupBy(*group_columns, trunc("held_on", "month").alias("month_start"))
        .agg(
            count("*").alias("searches"),
            count_distinct("comp_id").alias("competitions"),
            *points_partial_aggregates(),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")

    def compute_window_mean(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*group_columns)
            .orderBy(month_index)
            .rangeBetween(start, end)
        )
        return try_divide(F.sum("points").over(window), F.sum("scored").over(window))

    mean_columns = {
        "avg_points": try_divide("points", "scored"),
        "avg_points_12m": compute_window_mean(-11, 0),
        "avg_points_year_before": compute_window_mean(-12, -12),
    }
    return monthly_totals.withColumns(mean_columns).drop("points", "scored")


def compute_organiser_activity(searches: DataFrame) -> DataFrame:
    """Compute volume and counts of new and returning handlers per organiser and year.

    Returning handlers are those who also took part the previous year. Grouping sets aggregate at
    two grains in one scan: per competition, where ``forare`` is null, and per handler.
    """
    keys = ["arrangor", "season"]
    search_counts = (
        filter_valid_dates(searches)
        .withColumn("season", year("held_on"))
        .groupingSets(
            [[*keys, "comp_id"], [*keys, "forare"]], *keys, "comp_id", "forare"
        )
        .agg(count("*").alias("searches"))
    )
    season_window = Window.partitionBy("arrangor", "comp_id", "forare").orderBy(
        "season"
    )
    is_handler = col("forare") != ""
    years_since_previous = col("years_away")
    return (
        search_counts.withColumn(
            "years_away", col("season") - lag("season").over(season_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum(when(col("forare").isNull(), col("searches"))).alias("searches"),
            count("comp_id").alias("competitions"),
            count_if(is_handler).alias("handlers"),
            count_if(is_handler & years_since_previous.isNull()).alias("new_handlers"),
            count_if(is_handler & (years_since_previous == 1)).alias(
                "returning_handlers"
            ),
        )
    )
