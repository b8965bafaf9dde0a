"""Build competition scorecards with one row per team, a view the flat table does not provide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lag, try_sum, when

from scentboard.functions.clock import clock_seconds
from scentboard.functions.text import null_to_empty
from scentboard.operators.flatten import explode_entries
from scentboard.vocabulary import MAX_SEARCH_SCORE, SEARCH_TYPES, TOTAL

TEAM_KEY = ("handler", "dog_full_name", "dog_call_name")
POINTS_COLUMNS = dict(zip(("behallare", "inomhus", "utomhus", "fordon"), SEARCH_TYPES))


def scorecards(records: DataFrame) -> DataFrame:
    """Return the published total and the points by search type for each record and team.

    Entries with no handler or dog name are dropped, and only a team's first entry per result set is
    used. The total is the team's first entry in any total list, never recomputed from the searches.
    """
    detail_columns = ("datum", "typ", "klass")
    team_keys = ("record_id", *TEAM_KEY)
    entries = explode_entries(records, ["record_id", *detail_columns])
    normalized = entries.withColumns({name: null_to_empty(name) for name in TEAM_KEY})
    # A team's entries come from one row, so the window and the aggregation share a single shuffle.
    team_window = Window.partitionBy(*team_keys).orderBy("set_no", "entry_no")
    is_total = col("sok").eqNullSafe(TOTAL)
    is_search = col("is_search")
    is_first_in_set = ~lag("set_no").over(team_window).eqNullSafe(col("set_no"))
    flag_columns = {
        "is_search": ~is_total & is_first_in_set,
        "is_the_total": is_total & (count_if(is_total).over(team_window) == 1),
    }

    def get_published_total(value: Column) -> Column:
        return F.max(when(col("is_the_total"), value))

    def sum_points(search_type: str) -> Column:
        return try_sum(when(is_search & (col("sok") == search_type), col("points")))

    return (
        normalized.filter(concat(*TEAM_KEY) != "")
        .withColumns(flag_columns)
        .groupBy(*team_keys, *detail_columns)
        .agg(
            get_published_total(col("placement")).alias("placement"),
            get_published_total(col("points")).alias("total_points"),
            get_published_total(col("faults")).alias("total_faults"),
            get_published_total(clock_seconds(col("time_text"))).alias("total_seconds"),
            count_if(is_search).alias("searches"),
            count_if(is_search & (col("points") >= MAX_SEARCH_SCORE)).alias(
                "full_scores"
            ),
            *(
                sum_points(search_type).alias(name)
                for name, search_type in POINTS_COLUMNS.items()
            ),
        )
    )
