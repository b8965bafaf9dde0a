"""Entity resolution: match dog name variants and group handlers who share dogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    min_by,
    reverse,
    struct,
    when,
)

from scentboard.functions.names import normal_form
from scentboard.operators.components import with_connected_component
from scentboard.operators.one_edit import find_one_edit_pairs
from scentboard.operators.selection import filter_named_dogs
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize

_NAME_COLUMN = "stamtavlenamn"


def _count_searches_by_team(searches: DataFrame) -> DataFrame:
    """Count searches per dog name and handler."""
    return searches.groupBy(_NAME_COLUMN, "forare").agg(count("*").alias("searches"))


def _count_searches_by_name(teams: DataFrame) -> DataFrame:
    return teams.groupBy(_NAME_COLUMN).agg(F.sum("searches").alias("searches"))


def _filter_known_handlers(df: DataFrame) -> DataFrame:
    return df.filter(col("forare") != "")


def _most_frequent_name() -> Column:
    return min_by(_NAME_COLUMN, struct(-col("searches"), _NAME_COLUMN))


def map_name_variants(searches: DataFrame) -> DataFrame:
    """Map names that differ only in case, spacing or Unicode form to their most common spelling."""
    counts = searches.groupBy(_NAME_COLUMN).agg(count("*").alias("searches"))
    names = materialize(counts.withColumn("form", normal_form(_NAME_COLUMN)), "names")
    preferred_names = names.groupBy("form").agg(
        _most_frequent_name().alias("preferred_name"), count("*").alias("spellings")
    )
    variants = skew_safe_join(
        names,
        preferred_names.filter((col("form") != "") & (col("spellings") > 1)),
        "form",
    )
    return variants.select(_NAME_COLUMN, "preferred_name", "searches", "spellings")


def similar_names(searches: DataFrame) -> DataFrame:
    """Find all name pairs one edit apart and flag those that share a handler."""
    teams = materialize(
        _count_searches_by_team(searches.filter(col(_NAME_COLUMN) != "")), "teams"
    )
    pairs = find_one_edit_pairs(_count_searches_by_name(teams), _NAME_COLUMN).select(
        col("a")[_NAME_COLUMN].alias("name_a"),
        col("b")[_NAME_COLUMN].alias("name_b"),
        col("a.searches").alias("searches_a"),
        col("b.searches").alias("searches_b"),
    )
    pairs = materialize(pairs, "similar-names")
    handlers = _filter_known_handlers(teams).select(_NAME_COLUMN, "forare")

    # Probe with the rarer name's handlers, since the more frequent name may match most handlers.
    names = array("name_a", "name_b")
    by_frequency = when(col("searches_a") <= col("searches_b"), names).otherwise(
        reverse(names)
    )
    probes = pairs.select(
        "name_a",
        "name_b",
        by_frequency[0].alias(_NAME_COLUMN),
        by_frequency[1].alias("commoner"),
    )
    candidates = handlers.join(probes, _NAME_COLUMN).withColumn(
        _NAME_COLUMN, col("commoner")
    )
    shared_handlers = skew_safe_join(
        candidates, handlers, _NAME_COLUMN, "forare", how="left_semi"
    )
    flags = shared_handlers.select(
        "name_a", "name_b", lit(True).alias("same_handler")
    ).distinct()
    return pairs.join(flags, ["name_a", "name_b"], "left").fillna(
        {"same_handler": False}
    )


def resolve_dogs(searches: DataFrame) -> DataFrame:
    """Cluster each dog's name variants and use the most frequent one as its canonical name.

    Two names are linked if they share a handler and their normalized forms are at most one edit
    apart. Each connected component represents one dog.
    """
    teams = materialize(_count_searches_by_team(filter_named_dogs(searches)), "teams")
    spellings = materialize(
        _count_searches_by_name(teams).withColumn("form", normal_form(_NAME_COLUMN)),
        "names",
    )
    teams = skew_safe_join(teams, spellings.select(_NAME_COLUMN, "form"), _NAME_COLUMN)

    # Link names with the same handler and form to one representative to avoid pairwise edges.
    representatives = (
        _filter_known_handlers(teams)
        .groupBy("forare", "form")
        .agg(F.min(_NAME_COLUMN).alias("stand_in"))
    )
    exact_edges = skew_safe_join(teams, representatives, "forare", "form").select(
        _NAME_COLUMN, "stand_in"
    )
    fuzzy_pairs = find_one_edit_pairs(
        representatives, "form", within=["forare"], spanning=True
    )
    fuzzy_edges = fuzzy_pairs.select("a.stand_in", "b.stand_in")

    names = with_connected_component(
        spellings.drop("form"), _NAME_COLUMN, links=exact_edges.union(fuzzy_edges)
    )
    names = materialize(names, "names")
    dogs = names.groupBy("component").agg(
        _most_frequent_name().alias("dog_name"),
        count("*").alias("spellings"),
        F.sum("searches").alias("dog_searches"),
    )
    return skew_safe_join(names, dogs, "component").select(
        _NAME_COLUMN, "dog_name", "spellings", "dog_searches"
    )


def group_connected_handlers(searches: DataFrame) -> DataFrame:
    """Group handlers who are transitively connected by shared dogs.

    Each dog's handlers are linked to the one whose name sorts first (``keeper``), and the dog is
    counted only for that handler.
    """
    teams = materialize(
        _count_searches_by_team(_filter_known_handlers(filter_named_dogs(searches))),
        "teams",
    )
    representatives = teams.groupBy(_NAME_COLUMN).agg(F.min("forare").alias("keeper"))
    edges = skew_safe_join(teams, representatives, _NAME_COLUMN).select(
        "forare", "keeper"
    )

    dog_count = count_if(col("forare") == col("keeper")).alias("kept")
    handlers = with_connected_component(
        edges.groupBy("forare").agg(dog_count), "forare", edges
    )
    handlers = materialize(handlers, "handlers")
    groups = handlers.groupBy("component").agg(
        F.min("forare").alias("group_name"),
        count("*").alias("handlers"),
        F.sum("kept").alias("dogs"),
    )
    return skew_safe_join(handlers, groups, "component").select(
        "forare", "group_name", "handlers", "dogs"
    )
