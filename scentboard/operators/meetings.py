"""Head-to-head results. Two dogs meet once per competition where both have a final placement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scentboard.operators.selection import drop_null_measures, filter_named_dogs
from scentboard.operators.skew import skew_safe_join, estimate_num_tasks
from scentboard.sources.scratch import materialize, materialize_tidily
from scentboard.vocabulary import TOTAL

DOGS_PER_TILE = 128
# Pairs far outnumber the input starts, so the task count is based on the number of pairs.
PAIRS_PER_TASK = 1_000_000

_START_COLUMNS = ("comp_id", "dog_id", "place", "field_size", "dog_starts")


def get_final_placements(searches: DataFrame) -> DataFrame:
    """Return the best overall ``place`` and the ``field_size`` per competition and ``dog``."""
    totals = drop_null_measures(
        searches.filter(col("typ_av_sok") == TOTAL), "comp_id", "placering"
    )
    placements = (
        filter_named_dogs(totals)
        .groupBy("comp_id", col("stamtavlenamn").alias("dog"))
        .agg(F.min("placering").alias("place"))
    )
    field_sizes = placements.groupBy("comp_id").agg(count("place").alias("field_size"))
    return skew_safe_join(placements, field_sizes, "comp_id").filter(
        col("field_size") > 1
    )


def head_to_head(searches: DataFrame, dogs_per_tile: int = DOGS_PER_TILE) -> DataFrame:
    """Count meetings, wins and draws for each pair of dogs that have met at least twice."""

    def compute() -> DataFrame:
        dogs, starts = index_starts(searches)
        lead = col("lead")
        pairs = (
            generate_candidate_meetings(starts, dogs_per_tile)
            .groupBy("one", "other")
            .agg(
                count("*").alias("meetings"),
                count_if(lead > 0).alias("one_wins"),
                count_if(lead < 0).alias("other_wins"),
                count_if(lead == 0).alias("draws"),
            )
            .filter(col("meetings") >= 2)
        )
        for side in ("one", "other"):
            named_pairs = skew_safe_join(
                pairs, dogs.select(col("dog_id").alias(side), "dog"), side
            )
            dog_wins = struct("dog", col(f"{side}_wins").alias("wins"))
            pairs = named_pairs.withColumn(side, dog_wins).drop("dog")
        a = least("one", "other")
        b = greatest("one", "other")
        ordered_pairs = pairs.select(
            a["dog"], b["dog"], "meetings", a["wins"], b["wins"], "draws"
        )
        return ordered_pairs.toDF(
            "dog_a", "dog_b", "meetings", "wins_a", "wins_b", "draws"
        )

    return materialize_tidily(searches.sparkSession, "head-to-head", compute)


def index_starts(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return dogs with their ``dog_id`` and ``dog_starts``, and final placements keyed by id."""
    placements = materialize(get_final_placements(searches), "places")
    dogs = placements.groupBy("dog").agg(count("*").alias("dog_starts"))
    dogs = materialize(dogs.withColumn("dog_id", monotonically_increasing_id()), "dogs")
    return dogs, materialize(
        skew_safe_join(placements, dogs, "dog").drop("dog"), "starts"
    )


def generate_candidate_meetings(
    starts: DataFrame, per_tile: int = DOGS_PER_TILE
) -> DataFrame:
    """Return distinct candidate meetings, including all those between dogs that met at least twice.

    Two such dogs and two of their competitions form a 4-cycle, and each cycle is enumerated from
    its highest-degree vertex (Chiba and Nishizeki, "Arboricity and subgraph listing
    algorithms", 1985). Each start therefore costs ``min(dog_starts, field_size)``: a frequently
    competing dog is paired only in small fields, and in a large field only dogs known to share
    another competition are paired.
    """
    dog_has_higher_degree = col("dog_starts") > col("field_size")
    frequent_dog_starts = starts.filter(dog_has_higher_degree)
    dog_rank = ["dog_starts", "dog_id"]
    dog_tasks = _estimate_num_tasks(frequent_dog_starts, "field_size")
    frequent_dog_pairs = _pairs(
        frequent_dog_starts,
        starts,
        ["comp_id"],
        "field_size",
        dog_rank,
        per_tile,
        dog_tasks,
    )
    groups = materialize(
        _build_candidate_groups(
            starts.filter(~dog_has_higher_degree), starts, per_tile
        ),
        "circles",
    )
    group_key = ["comp_id", "circle"]
    group_tasks = _estimate_num_tasks(groups, "size")
    group_pairs = _pairs(
        groups, groups, group_key, "size", dog_rank, per_tile, group_tasks
    )
    meeting_columns = [
        "comp_id",
        col("high.dog_id").alias("one"),
        col("low.dog_id").alias("other"),
        (col("low.place") - col("high.place")).alias("lead"),
    ]
    candidates = frequent_dog_pairs.select(*meeting_columns).union(
        group_pairs.select(*meeting_columns)
    )
    return candidates.repartition(
        dog_tasks + group_tasks, "comp_id", "one", "other"
    ).distinct()


def _build_candidate_groups(
    large_field_starts: DataFrame, starts: DataFrame, per_tile: int
) -> DataFrame:
    """Assign starts to groups (``circle``) of ``size`` dogs that share the same two competitions.

    A competition's groups are merged if they overlap enough to yield more pairs than its full field.
    """
    comp_rank = ["field_size", "comp_id"]
    tasks = _estimate_num_tasks(large_field_starts, "dog_starts")
    comp_pairs = _pairs(
        large_field_starts, starts, ["dog_id"], "dog_starts", comp_rank, per_tile, tasks
    )
    comp_pairs = comp_pairs.select(
        array("high.comp_id", "low.comp_id").alias("circle"), "high", "low"
    )
    # Each pair of dogs in a group yields an output row, so groups are small relative to the output.
    members = (
        comp_pairs.repartition(tasks, "circle")
        .withColumn("size", count("*").over(Window.partitionBy("circle")))
        .filter(col("size") > 1)
        .select("circle", "size", inline(array("high", "low")))
    )
    members = materialize(members, "circle-members")

    pair_counts = members.groupBy("comp_id").agg(F.sum("size").alias("work"))
    should_merge = col("work") > col("field_size") ** 2
    group_id = when(should_merge, array()).otherwise(col("circle")).alias("circle")
    group_size = (
        when(should_merge, col("field_size")).otherwise(col("size")).alias("size")
    )
    members = skew_safe_join(members, pair_counts, "comp_id").select(
        *_START_COLUMNS, group_id, group_size
    )
    return members.repartition(tasks, "comp_id", "dog_id").distinct()


def _estimate_num_tasks(highs: DataFrame, size: str) -> int:
    """Estimate the number of tasks needed to pair each row with its entire group."""
    return estimate_num_tasks(
        highs.sparkSession, highs.agg(F.sum(size)).first()[0] or 0, PAIRS_PER_TASK
    )


def _pairs(
    highs: DataFrame,
    lows: DataFrame,
    group: Sequence[str],
    size: str,
    rank: Sequence[str],
    per_tile: int,
    tasks: int,
) -> DataFrame:
    """Join each row of ``highs`` to the rows of ``lows`` in the same group with a lower ``rank``.

    Groups with a large ``size`` are salted into tiles, which a shuffle join spreads over ``tasks``.
    """
    num_tiles = ceil(col(size) / per_tile)
    tile_id = pmod(xxhash64(*rank), num_tiles)
    all_tile_ids = sequence(lit(0), num_tiles - 1)
    row = struct(*rank, *(name for name in _START_COLUMNS if name not in rank))
    left = highs.select(*group, explode(all_tile_ids).alias("tile"), row.alias("high"))
    right = lows.select(*group, tile_id.alias("tile"), row.alias("low"))
    left, right = (side.repartition(tasks, *group, "tile") for side in (left, right))
    return left.join(right.hint("merge"), [*group, "tile"]).filter(
        col("high") > col("low")
    )
