"""Clean the flat table: deduplicate searches, parse dates, and impute missing dog attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    when,
)

from scentboard.functions.dates import held_on, parse_short_date
from scentboard.operators.copies import split_duplicate_candidates
from scentboard.operators.skew import skew_safe_join
from scentboard.schemas import SEARCH_DEDUP_KEY
from scentboard.sources.scratch import materialize
from scentboard.vocabulary import ANONYMOUS_DOGS

_TEAM_KEY = ("forare", "hund_namn")
_DOG_ATTRIBUTES = ("hund_namn", "hundras")


def repair_searches(searches: DataFrame) -> DataFrame:
    """Deduplicate searches, impute dog attributes, and add a ``copies`` count and ``held_on`` date.

    Among duplicates, the row with the lowest ``search_id`` is kept. An empty pedigree name is
    imputed with the majority value for the same handler and call name. An empty call name or breed
    is then imputed with the majority value for the pedigree name, if that identifies a single dog.
    Majorities are computed from the deduplicated rows before imputation. No other values change.
    """
    deduplicated = _deduplicate_searches(searches)
    has_missing = least("stamtavlenamn", *_DOG_ATTRIBUTES) == ""
    named_teams = deduplicated.filter(least(*_TEAM_KEY) != "")
    known_dogs = deduplicated.filter(~col("stamtavlenamn").isin(*ANONYMOUS_DOGS))

    # Only the few rows with missing values go through the joins.
    imputed = _impute_by_majority(
        deduplicated.filter(has_missing), named_teams, _TEAM_KEY, "stamtavlenamn"
    )
    for attribute in _DOG_ATTRIBUTES:
        imputed = _impute_by_majority(imputed, known_dogs, ["stamtavlenamn"], attribute)
    date = coalesce(held_on(), parse_short_date(col("datum")))
    return (
        deduplicated.filter(~has_missing)
        .unionByName(imputed)
        .withColumn("held_on", date)
    )


def _deduplicate_searches(searches: DataFrame) -> DataFrame:
    """Deduplicate searches and count their copies. Most rows are unique and skip the shuffle."""
    candidates, unique_searches = split_duplicate_candidates(
        searches, SEARCH_DEDUP_KEY, "search_id"
    )
    deduplicated = candidates.groupBy(*SEARCH_DEDUP_KEY).agg(
        F.min("search_id").alias("search_id"),
        min_by("collected_at", "search_id").alias("collected_at"),
        count("*").alias("copies"),
    )
    deduplicated = materialize(deduplicated, "different-searches")
    return unique_searches.withColumn("copies", lit(1).cast("bigint")).unionByName(
        deduplicated
    )


def _impute_by_majority(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Fill an empty ``column`` with the strict majority of the key's non-empty reference values."""
    value_counts = reference_df.filter(col(column) != "").groupBy(*keys, column).count()
    majority_value = when(2 * F.max("count") > F.sum("count"), max_by(column, "count"))
    majority_df = value_counts.groupBy(*keys).agg(majority_value.alias("winner"))
    imputed = coalesce(nullif(column, lit("")), "winner", lit(""))
    return (
        skew_safe_join(df, majority_df, *keys, how="left")
        .withColumn(column, imputed)
        .drop("winner")
    )
