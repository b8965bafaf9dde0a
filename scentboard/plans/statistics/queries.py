"""Comparison and trend queries not covered by the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from scentboard.operators import (
    difficulty,
    dog_reports,
    meetings,
    performance,
    rankings,
    trends,
)
from scentboard.sources.inputs import read_archive_fields, read_searches


def class_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate points, faults and times by class and search type."""
    return performance.class_performance(read_searches(spark, tables_dir))


def approx_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate search time quantiles per class and search type."""
    return performance.estimate_time_quantiles(read_searches(spark, tables_dir))


def start_position_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how points vary with start position, to see if starting late is a disadvantage."""
    return performance.compute_start_position_effect(read_searches(spark, tables_dir))


def judge_scoring_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each judge's scores with the baseline for the same classes and search types."""
    records = read_archive_fields(spark, tables_dir, "points", "faults")
    return performance.compute_judge_scoring_profile(records)


def search_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each search's difficulty by comparing its scores with the same dogs' other scores."""
    records = read_archive_fields(spark, tables_dir, "points", "dog_full_name")
    return difficulty.compute_search_difficulty(records)


def monthly_performance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate participation and scores by month, class and search type."""
    return trends.compute_monthly_performance(read_searches(spark, tables_dir))


def organiser_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each organiser's yearly volume and counts of new and returning handlers."""
    return trends.compute_organiser_activity(read_searches(spark, tables_dir))


def breed_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank breeds by mean points within each search type."""
    return rankings.rank_breeds(read_searches(spark, tables_dir))


def handler_season_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank handlers by total points per year and class, with start, win and podium counts."""
    return rankings.rank_handlers_by_season(read_searches(spark, tables_dir))


def dog_class_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute when each dog entered each class and how long it took to advance."""
    return dog_reports.compute_class_progression(read_searches(spark, tables_dir))


def dog_diplomas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return diploma results per dog and class: totals with full points and up to three faults."""
    return dog_reports.diplomas(read_searches(spark, tables_dir))


def dog_form_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each dog's moving average points and personal bests, per search type."""
    return dog_reports.compute_form_trend(read_searches(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of dogs that have met more than once."""
    return meetings.head_to_head(read_searches(spark, tables_dir))
