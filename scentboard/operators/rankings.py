"""Rank dogs, breeds and handlers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    rank,
    row_number,
    struct,
    when,
    year,
)

from scentboard.functions.means import (
    mean_from_partial_aggregates,
    points_partial_aggregates,
)
from scentboard.functions.text import lower_case
from scentboard.operators.ordered import with_running_total
from scentboard.operators.selection import (
    filter_valid_dates,
    drop_null_measures,
    aggregate_by_selection,
)
from scentboard.operators.skew import skew_safe_join
from scentboard.schemas import SEARCH_DEDUP_KEY
from scentboard.sources.scratch import materialize
from scentboard.vocabulary import TOTAL

TOP_LIST_LENGTH = 10
MIN_RANKED_SEARCHES = 10
PODIUM_PLACES = 3


def _select_top_n(
    dogs_df: DataFrame, group_cols: Sequence[str], min_searches: int, top_n: int
) -> DataFrame:
    """Return the top N dogs per group. Spark applies the limit per task, so few rows are shuffled."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("avg_points"), "stamtavlenamn"
    )
    return (
        dogs_df.filter(col("searches") >= min_searches)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(*group_cols, "rank_no", "stamtavlenamn", "avg_points", "searches")
    )


def top_dogs(
    searches_df: DataFrame,
    min_searches: int = MIN_RANKED_SEARCHES,
    top_n: int = TOP_LIST_LENGTH,
) -> DataFrame:
    """Return the top dogs by mean points per search type, breaking ties by name."""
    dogs_df = (
        drop_null_measures(searches_df, "poang")
        .groupBy("typ_av_sok", "stamtavlenamn")
        .agg(avg("poang").alias("avg_points"), count("*").alias("searches"))
    )
    return _select_top_n(dogs_df, ["typ_av_sok"], min_searches, top_n)


def top_dogs_per_selection(
    searches_df: DataFrame,
    min_searches: int = MIN_RANKED_SEARCHES,
    top_n: int = TOP_LIST_LENGTH,
) -> DataFrame:
    """Return the top dogs per search type for each selection of competition type and class."""
    group_cols = ["typ_av_sok", "stamtavlenamn"]
    filter_cols = ["typ", "klass"]
    cells_df = (
        drop_null_measures(searches_df, "poang")
        .groupBy(*group_cols, *filter_cols)
        .agg(*points_partial_aggregates())
    )
    aggregates = mean_from_partial_aggregates().alias("avg_points"), F.sum(
        "scored"
    ).alias("searches")
    dogs_df = aggregate_by_selection(
        cells_df.repartition(*group_cols), group_cols, filter_cols, *aggregates
    )
    return _select_top_n(dogs_df, ["typ_av_sok", *filter_cols], min_searches, top_n)


def rank_breeds(
    searches_df: DataFrame, min_searches: int = MIN_RANKED_SEARCHES
) -> DataFrame:
    """Rank breeds (case-insensitive) by mean points within each search type.

    There are only a few hundred breeds regardless of table size, so a plain window is sufficient.
    """
    partial_aggs_df = (
        drop_null_measures(searches_df, "poang")
        .filter(col("hundras") != "")
        .groupBy("typ_av_sok", "hundras", "stamtavlenamn")
        .agg(*points_partial_aggregates())
    )
    rank_window = Window.partitionBy("typ_av_sok").orderBy(desc("avg_points"))
    return (
        partial_aggs_df.groupBy("typ_av_sok", lower_case("hundras").alias("breed"))
        .agg(
            F.sum("scored").alias("searches"),
            count_distinct("stamtavlenamn").alias("dogs"),
            mean_from_partial_aggregates().alias("avg_points"),
        )
        .filter(col("searches") >= min_searches)
        .withColumn("rank_no", rank().over(rank_window))
    )


def rank_handlers_by_season(searches_df: DataFrame) -> DataFrame:
    """Rank handlers by total points per year and class, after deduplicating searches.

    There are many handlers but few distinct point totals, so the totals are ranked, weighted by
    handler count, and the ranks are joined back to the handlers.
    """
    totals_df = searches_df.filter((col("typ_av_sok") == TOTAL) & (col("forare") != ""))
    group_cols = ["season", "klass"]
    handlers_df = (
        filter_valid_dates(totals_df.select(*SEARCH_DEDUP_KEY).distinct())
        .groupBy(year("held_on").alias("season"), "klass", "forare")
        .agg(
            count("*").alias("starts"),
            count_if(col("placering") == 1).alias("wins"),
            count_if(col("placering").between(1, PODIUM_PLACES)).alias("podiums"),
            coalesce(F.sum("poang"), lit(0)).alias("total_points"),
        )
    )
    handlers_df = materialize(handlers_df, "handlers")
    cumulative_window = Window.partitionBy(*group_cols).orderBy(desc("total_points"))
    ranks_df = (
        handlers_df.groupBy(*group_cols, "total_points")
        .agg(count("*").alias("tied"))
        .withColumn("rank_no", F.sum("tied").over(cumulative_window) - col("tied") + 1)
    )
    return skew_safe_join(handlers_df, ranks_df, *group_cols, "total_points").select(
        *handlers_df.columns, "rank_no"
    )


def compute_rank_changes(
    searches_df: DataFrame, is_new: Column, min_searches: int = MIN_RANKED_SEARCHES
) -> DataFrame:
    """Compute each dog's mean points and rank per search type, plus its rank excluding new searches.

    A dog needs at least ``min_searches`` scored searches to be ranked; ties are broken by name. Both
    rankings are computed in one ordered scan, which distributes large search types across tasks.
    """
    dog_key = ["stamtavlenamn", "typ_av_sok"]
    points = col("poang")
    scores_by_ranking = {"rank_no": points, "rank_before": when(~is_new, points)}

    def build_ranking_entry(ranking: str, scores: Column) -> Column:
        sort_key = when(count(scores) >= min_searches, -avg(scores))
        return struct(lit(ranking).alias("ranking"), sort_key.alias("lack"))

    stats_df = searches_df.groupBy(*dog_key).agg(
        count("*").alias("searches"),
        count_if(is_new).alias("new_searches"),
        avg(points).alias("avg_points"),
        array(
            *(build_ranking_entry(*item) for item in scores_by_ranking.items())
        ).alias("claims"),
    )
    dogs_df = materialize(stats_df, "standings")
    ranking_entries_df = dogs_df.select(*dog_key, inline("claims")).dropna(
        subset="lack"
    )
    order_cols = ["lack", "stamtavlenamn"]
    ranked_df = with_running_total(
        ranking_entries_df, ["ranking", "typ_av_sok"], order_cols, lit(1), "rank"
    )
    pivoted_ranks_df = (
        ranked_df.groupBy(*dog_key)
        .pivot("ranking", list(scores_by_ranking))
        .agg(F.max("rank"))
    )
    return dogs_df.drop("claims").join(pivoted_ranks_df, dog_key, "left")
