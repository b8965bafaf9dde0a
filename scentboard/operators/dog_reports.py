"""Per-dog reports. Each covers every dog in its input; filter first to report on a single dog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    reverse,
    row_number,
    struct,
    when,
)

from scentboard.functions.dates import held_on
from scentboard.operators.ordered import Scan, scan_in_order
from scentboard.operators.selection import (
    Selection,
    filter_valid_dates,
    drop_null_measures,
    filter_named_dogs,
)
from scentboard.vocabulary import CLASSES, MAX_TOTAL_SCORE, TOTAL

RECENT_SEARCHES = 10
FORM_WINDOW_SIZE = 5
DIPLOMA_MAX_FAULTS = 3

# Search types included in a dog's summary report.
REPORTED_SEARCH_TYPES = ("Inomhus", "Fordon", "Behållare")


def _has_name() -> Column:
    return col("stamtavlenamn") != ""


def compute_points_by_search_type(searches: DataFrame) -> DataFrame:
    """Compute each dog's mean points and search count per search type."""
    return searches.groupBy("stamtavlenamn", "typ_av_sok").agg(
        avg("poang").alias("avg_points"), count("*").alias("searches")
    )


def build_reports_for_selection(searches: DataFrame, selection: Selection) -> DataFrame:
    """Compute mean points per search type and the total search count for each matching dog.

    A dog matches if any of its searches passes all five filters. Its report then covers all its
    searches of the selected competition type and class.
    """
    dog_window = Window.partitionBy("stamtavlenamn")
    return (
        searches.filter(_has_name() & selection.in_dog_report())
        .groupBy("stamtavlenamn", "typ_av_sok")
        .agg(
            avg("poang").alias("avg_points"),
            F.sum(count("*")).over(dog_window).alias("dog_searches"),
            F.max(F.max(selection.matches())).over(dog_window).alias("on_offer"),
        )
        .filter("on_offer")
        .drop("on_offer")
    )


def recent_searches(
    searches: DataFrame,
    load_order: Column | str = "search_id",
    limit: int = RECENT_SEARCHES,
) -> DataFrame:
    """Return each dog's latest searches, sorting ``datum`` as a string and ties by load order.

    Spark applies the limit in each task before the shuffle, so skewed names add little cost.
    """
    recency_window = Window.partitionBy("stamtavlenamn").orderBy(
        desc("datum"), load_order
    )
    return (
        searches.filter(_has_name())
        .withColumn("recent_no", row_number().over(recency_window))
        .filter(col("recent_no") <= limit)
        .select(
            "stamtavlenamn",
            "recent_no",
            "datum",
            "plats",
            "typ_av_sok",
            "poang",
            "placering",
        )
    )


def build_fixed_category_report(
    searches: DataFrame, search_types: Sequence[str] = REPORTED_SEARCH_TYPES
) -> DataFrame:
    """Return one row per dog and given search type, with 0 searches where there is no data."""

    def summarize_search_type(search_type: str) -> Column:
        matches_type = col("typ_av_sok") == search_type
        return struct(
            lit(search_type).alias("typ_av_sok"),
            bround(avg(when(matches_type, col("poang"))), 1).alias("avg_points"),
            count_if(matches_type).alias("searches"),
        )

    summaries = array(*map(summarize_search_type, search_types)).alias("lines")
    return (
        searches.groupBy("stamtavlenamn")
        .agg(summaries)
        .select("stamtavlenamn", inline("lines"))
    )


def compute_class_progression(searches: DataFrame) -> DataFrame:
    """Compute the date range and competition count per dog and class.

    ``days_from_previous`` is the number of days between entering the previous class and this one.
    """
    class_level = array_position(lit(list(CLASSES)), col("klass"))
    previous_first_date = lag("first_date").over(
        Window.partitionBy("stamtavlenamn").orderBy(class_level)
    )
    return (
        filter_valid_dates(
            filter_named_dogs(searches).filter(col("klass").isin(*CLASSES))
        )
        .groupBy("stamtavlenamn", "klass")
        .agg(
            F.min("held_on").alias("first_date"),
            F.max("held_on").alias("last_date"),
            count_distinct("comp_id").alias("competitions"),
        )
        .withColumn("days_from_previous", datediff("first_date", previous_first_date))
    )


def diplomas(searches: DataFrame, max_faults: int = DIPLOMA_MAX_FAULTS) -> DataFrame:
    """Count competitions and diplomas per dog and class, with the date of the first diploma.

    The site does not publish diplomas, so they are inferred from totals with full points and at
    most ``max_faults`` faults. A competition collected twice is counted once.
    """
    is_diploma = (col("poang") >= MAX_TOTAL_SCORE) & (col("fel") <= max_faults)
    return (
        drop_null_measures(
            filter_named_dogs(searches).filter(col("typ_av_sok") == TOTAL), "comp_id"
        )
        .groupBy("stamtavlenamn", "klass", "comp_id")
        .agg(
            F.max(is_diploma).alias("earned"),
            F.min(when(is_diploma, held_on())).alias("date"),
        )
        .groupBy("stamtavlenamn", "klass")
        .agg(
            count("*").alias("competitions"),
            count_if("earned").alias("diplomas"),
            F.min("date").alias("first_diploma_on"),
        )
    )


def compute_form_trend(
    searches: DataFrame, window_size: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute the dog's rolling mean and previous best score at each search, by search type.

    The rolling mean covers the last ``window_size`` searches.
    """
    partition_by = ["stamtavlenamn", "typ_av_sok"]
    order_by = ["held_on", "search_id"]
    df = filter_valid_dates(
        drop_null_measures(searches, "poang").filter(_has_name())
    ).select(*partition_by, *order_by, "poang")
    rolling_sum = sum(
        coalesce(get("latest", offset), lit(0.0)) for offset in range(window_size)
    )
    return scan_in_order(
        df, partition_by, order_by, _build_history_scan(window_size)
    ).select(
        "search_id",
        *partition_by,
        "held_on",
        "start_no",
        (rolling_sum / least("start_no", lit(window_size))).alias("form_points"),
        "best_before",
        coalesce(col("poang") > col("best_before"), lit(False)).alias("personal_best"),
    )


def _build_history_scan(window_size: int) -> Scan:
    """Build a scan for each search's number, previous best and ``latest`` points, newest first."""

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            "start_no": count("*").over(preceding_window) + 1,
            "best_before": F.max("poang").over(preceding_window),
            "latest": array(
                *[lag("poang", offset).over(window) for offset in range(window_size)]
            ),
        }

    def build_carry_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_points = collect_list("latest").over(
            window.rowsBetween(-window_size, Window.currentRow)
        )
        return {
            "carried_starts": F.sum("start_no").over(window),
            "carried_best": F.max(greatest("best_before", get("latest", 0))).over(
                window
            ),
            "carried_latest": flatten(reverse(trailing_points)),
        }

    merged_columns = {
        "start_no": col("start_no") + coalesce("carried_starts", lit(0)),
        "best_before": greatest("best_before", "carried_best"),
        "latest": array_compact(concat("latest", coalesce("carried_latest", array()))),
    }
    return Scan(build_running_columns, build_carry_columns, merged_columns)
