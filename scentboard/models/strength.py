"""Compute Bradley-Terry strength ratings from head-to-head results.

Every pair of dogs in a competition is a matchup, but the pairs are never materialized. Wins are
derived from a dog's rank in the competition. Updating a strength ``s`` (Hunter, "MM algorithms for
generalized Bradley-Terry models", 2004) requires the sum of ``1 / (s + t)`` over the opponents'
strengths ``t``. This denominator term is stored in the ``pressure`` column.

A competition of any size is summarised by evaluating that sum at a few dozen interpolation nodes
``p``, from which each dog's value is interpolated. With ``r(x)`` the product of
``(x - p) / (x + p)`` over the nodes, the relative error in each term is exactly ``r(s) r(t)``. The
nodes are chosen to keep this below double-precision rounding error (Beckermann and Townsend, "On
the singular values of matrices with displacement structure", 2017). The summary is additive, so the
cost is linear in a competition's size, and a competition can be split across any number of tasks.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from scentboard.functions.arrays import array_literal
from scentboard.operators.meetings import get_final_placements
from scentboard.operators.ordered import with_running_total
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITERATIONS = 20
UPDATES_PER_PLAN = 5
RELATIVE_ERROR = 2.0**-52

# Approximate rows a task processes at a time. A bucket can hold whole and partial competitions.
STARTS_PER_BUCKET = 200_000


def compute_strength_ratings(
    searches: DataFrame,
    iterations: int = ITERATIONS,
    bucket_size: int = STARTS_PER_BUCKET,
) -> DataFrame:
    """Return each dog's ``meetings``, ``wins`` (a draw is half a win) and ``strength``.

    Strengths are initialized to 1. As a prior, every dog gets one win and one loss against a virtual
    opponent of strength 1, which keeps ratings finite for unbeaten dogs and positive for winless ones.
    """

    def compute_ratings() -> DataFrame:
        placements, metrics = materialize_with_metrics(
            get_final_placements(searches),
            "places",
            starts=count("*"),
            largest=F.max("field_size"),
        )
        dogs = _count_meetings_and_wins(placements).withColumn(
            "dog_id", monotonically_increasing_id()
        )
        dogs = materialize(dogs, "dogs")
        num_splits = ceil(col("field_size") / bucket_size)
        salted_key = xxhash64("comp_id", pmod(xxhash64("dog"), num_splits))
        bucket = pmod(salted_key, lit(metrics["starts"] // bucket_size + 1))
        entries = skew_safe_join(placements, dogs, "dog").select(
            "comp_id",
            "dog_id",
            bucket.alias("bucket"),
            (num_splits > 1).alias("is_spread"),
        )
        has_splits = (metrics["largest"] or 0) > bucket_size
        ratings = _iterate_ratings(
            dogs, materialize(entries, "starts"), has_splits, iterations
        )
        return dogs.join(ratings.drop("wins"), "dog_id").select(
            col("dog").alias("stamtavlenamn"), "meetings", "wins", "strength"
        )

    return materialize_tidily(searches.sparkSession, "strengths", compute_ratings)


def _count_meetings_and_wins(placements: DataFrame) -> DataFrame:
    ties = placements.groupBy("comp_id", "place").agg(count("*").alias("tied"))
    ranks = with_running_total(ties, ["comp_id"], ["place"], "tied", "not_beaten")
    wins = col("field_size") - col("not_beaten") + (col("tied") - 1) / 2
    return (
        skew_safe_join(placements, ranks, "comp_id", "place")
        .groupBy("dog")
        .agg(F.sum(col("field_size") - 1).alias("meetings"), F.sum(wins).alias("wins"))
    )


def _iterate_ratings(
    dogs: DataFrame, entries: DataFrame, has_splits: bool, iterations: int
) -> DataFrame:
    """Run the MM updates, batching several per query plan to share one shuffle of entries by dog.

    A competition split across buckets needs the same interpolation nodes in each. These depend on
    the global strength range, which is measured on write, so in that case every update is
    materialized separately.
    """
    ratings = checkpoint = dogs.select("dog_id", "wins", lit(1.0).alias("strength"))
    bounds = {"weakest": 1.0, "strongest": 1.0}
    for iteration in range(1, iterations + 1):
        ratings = _update_ratings(
            ratings,
            entries,
            _compute_interpolation_nodes(**bounds) if has_splits else None,
        )
        if has_splits or iteration % UPDATES_PER_PLAN == 0:
            ratings, bounds = materialize_with_metrics(
                ratings,
                "ratings",
                weakest=F.min("strength"),
                strongest=F.max("strength"),
            )
            discard(checkpoint)
            checkpoint = ratings
    return ratings


def _update_ratings(
    ratings: DataFrame, entries: DataFrame, shared_nodes: list[float] | None
) -> DataFrame:
    df = skew_safe_join(entries, ratings, "dog_id")
    if shared_nodes:
        totals = _sum_across_buckets(df, shared_nodes)
        df = df.unionByName(totals, allowMissingColumns=True)
    denominators = df.groupBy("bucket").applyInArrow(
        lambda bucket: _interpolate_denominators(bucket, shared_nodes),
        "dog_id bigint, wins double, strength double, pressure double",
    )
    new_strength = (col("wins") + 1) / (2 / (F.max("strength") + 1) + F.sum("pressure"))
    return denominators.groupBy("dog_id", "wins").agg(new_strength.alias("strength"))


def _sum_across_buckets(entries: DataFrame, nodes: list[float]) -> DataFrame:
    """Compute each split competition's ``total`` per node and replicate it to all its buckets."""
    split_entries = entries.filter("is_spread")
    exploded = split_entries.select(
        "*", posexplode(array_literal(nodes)).alias("probe_no", "probe")
    )
    total = F.sum(1 / (col("strength") + col("probe"))).alias("total")
    totals = exploded.groupBy("comp_id", "probe_no").agg(total)
    return totals.join(split_entries.select("comp_id", "bucket").distinct(), "comp_id")


def _interpolate_denominators(
    bucket: pa.Table, shared_nodes: list[float] | None
) -> pa.Table:
    """Compute ``pressure`` for one bucket by barycentric interpolation of the per-node sums."""
    entries = bucket.filter(bucket["dog_id"].is_valid())
    strengths = entries["strength"].to_numpy()
    nodes = shared_nodes or _compute_interpolation_nodes(
        float(strengths.min()), float(strengths.max())
    )
    comp_ids, comp_indices = np.unique(
        entries["comp_id"].to_numpy(), return_inverse=True
    )
    sums = np.array(
        [np.bincount(comp_indices, 1 / (strengths + node)) for node in nodes]
    )
    for row in bucket.filter(bucket["dog_id"].is_null()).to_pylist():
        sums[row["probe_no"], comp_ids.searchsorted(row["comp_id"])] = row["total"]

    product, terms = 1.0, 0.0
    for node, node_sums in zip(nodes, sums):
        weight = (
            2 * node * math.prod((node + p) / (node - p) for p in nodes if p != node)
        )
        # The epsilon only matters when a strength equals a node: it avoids 0/0 and cancels out.
        delta = strengths - node + 1e-100
        product = product * delta / (strengths + node)
        terms = terms + weight * node_sums[comp_indices] / delta
    # The competition's sum includes the dog itself, so subtract that term.
    denominators = pa.array(product * terms - 1 / (2 * strengths))
    return entries.select(["dog_id", "wins", "strength"]).append_column(
        "pressure", denominators
    )


def _compute_interpolation_nodes(weakest: float, strongest: float) -> list[float]:
    """Return Zolotarev nodes for the strength range, widened as Wachspress's formula requires."""
    low = min(weakest, 1 / 16)
    high = max(strongest, 16)
    num_nodes = math.ceil(
        math.log(4 / RELATIVE_ERROR) * math.log(4 * high / low) / math.pi**2
    )
    nome = (low / high / 4) ** 2

    def compute_node(fraction: float) -> float:
        numerator = 1 + nome ** (1 - fraction) + nome ** (1 + fraction)
        denominator = 1 + nome**fraction + nome ** (2 - fraction)
        return (
            math.sqrt(low * high)
            * nome ** (fraction / 2 - 1 / 4)
            * numerator
            / denominator
        )

    return [compute_node((index + 0.5) / num_nodes) for index in range(num_nodes)]
