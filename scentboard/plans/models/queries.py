"""Models fitted on the flat searches table."""

from pyspark.sql import DataFrame, SparkSession

from scentboard.models import clusters, forecasts, judge_effects, strength
from scentboard.sources.inputs import read_searches


def dog_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate dogs by their wins, giving more weight to wins against strong opponents."""
    return strength.compute_strength_ratings(read_searches(spark, tables_dir))


def judge_adjusted_ability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each dog's ability, adjusted for judge strictness."""
    return judge_effects.adjusted_points(read_searches(spark, tables_dir))


def full_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict full-score probability for each search from 2025 on, training on earlier seasons."""
    return forecasts.forecast_full_scores(read_searches(spark, tables_dir)).predictions


def search_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the time of each successful search from 2025 on, training on earlier seasons."""
    return forecasts.forecast_search_times(read_searches(spark, tables_dir)).predictions


def dog_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster dogs into four groups by their relative performance across search types."""
    return clusters.cluster_profiles(
        clusters.build_dog_profiles(read_searches(spark, tables_dir))
    )
