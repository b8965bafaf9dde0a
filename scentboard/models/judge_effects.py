"""Estimate dog ability and judge strictness as separate effects.

The model is ``points = mean + dog effect + judge effect`` with a ridge penalty on the effects. For
fixed judge effects the optimal dog effects are shrunken means, so they are eliminated and the
remaining equations, one per judge, are solved by preconditioned conjugate gradients. All vectors
stay distributed; each iteration is one Spark action that returns five scalars. Dogs and judges are
assigned numeric IDs first, so the iterations never shuffle names.

The cells, one per dog-judge pair, are partitioned into blocks by dog once and cached. Each
iteration exchanges one value per judge with each block in each direction; cells are not reshuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scentboard.functions.means import (
    mean_from_partial_aggregates,
    points_partial_aggregates,
)
from scentboard.operators.selection import drop_null_measures, filter_named_dogs
from scentboard.operators.skew import skew_safe_join, estimate_num_tasks
from scentboard.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)
from scentboard.vocabulary import SEARCH_TYPES, UNKNOWN_JUDGE

L2_PENALTY = 10.0
TOLERANCE = 1e-8
MAX_ITERATIONS = 1000
# Each task holds one block in memory at a time, at about 100 bytes per cell.
CELLS_PER_BLOCK = 2_000_000

_EFFECT_TYPES = ("dog", "judge")


def adjusted_points(
    searches: DataFrame, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``avg_points`` and ``adjusted_points`` (global mean plus effect) per dog and judge.

    Only single searches with a named dog and a named judge are included. Every effect is within
    ``tolerance`` points of the exact solution.
    """
    eligible = drop_null_measures(filter_named_dogs(searches), "poang").filter(
        col("typ_av_sok").isin(*SEARCH_TYPES) & ~col("domare").isin("", UNKNOWN_JUDGE)
    )
    by_pair = eligible.groupBy(
        col("stamtavlenamn").alias("dog"), col("domare").alias("judge")
    )

    def compute_effects() -> DataFrame:
        pair_totals, metrics = materialize_with_metrics(
            by_pair.agg(*points_partial_aggregates()),
            "pairings",
            mean=mean_from_partial_aggregates(),
            cells=count("*"),
        )
        global_mean = metrics["mean"] or 0.0
        entities, cells = _index_dogs_and_judges(pair_totals)
        cells = cells.withColumn("excess", col("points") - col("scored") * global_mean)
        num_blocks = estimate_num_tasks(
            searches.sparkSession, metrics["cells"], CELLS_PER_BLOCK
        )
        judges = _solve_judge_effects(cells, num_blocks, penalty, tolerance)
        residual = col("excess") - col("scored") * col("effect")
        dog_effect = F.sum(residual) / (F.sum("scored") + penalty)
        dogs = skew_safe_join(cells, judges, "judge").groupBy("dog").agg(dog_effect)
        adjusted = (global_mean + col("effect")).alias("adjusted_points")
        effects = entities.join(dogs.union(judges).toDF("number", "effect"), "number")
        return effects.select("kind", "name", "searches", "avg_points", adjusted)

    return materialize_tidily(searches.sparkSession, "effects", compute_effects)


def _index_dogs_and_judges(pair_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each dog's and judge's ID (``number``) and totals, and the pair totals keyed by ID."""
    entity_structs = [
        struct(lit(kind).alias("kind"), col(kind).alias("name"))
        for kind in _EFFECT_TYPES
    ]
    totals = (
        pair_totals.select(inline(array(*entity_structs)), "scored", "points")
        .groupBy("kind", "name")
        .agg(
            F.sum("scored").alias("searches"),
            mean_from_partial_aggregates().alias("avg_points"),
        )
    )
    entities = materialize(
        totals.withColumn("number", monotonically_increasing_id()), "names"
    )
    for kind in _EFFECT_TYPES:
        id_lookup = entities.filter(col("kind") == kind).select(
            col("name").alias(kind), "number"
        )
        pair_totals = (
            skew_safe_join(pair_totals, id_lookup, kind)
            .drop(kind)
            .withColumnRenamed("number", kind)
        )
    return entities, materialize(pair_totals, "cells")


def _build_judge_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Build the reduced linear system, with dog effects eliminated.

    Each row holds one judge's right-hand side, diagonal entry, row sum and ``blocks``.
    """
    num_scored = col("scored")
    dog_weight = col("dog_weight")
    dogs = cells.groupBy("dog").agg(
        (F.sum(num_scored) + penalty).alias("dog_weight"),
        F.sum("excess").alias("dog_excess"),
    )
    weight_fraction = num_scored / dog_weight
    return (
        skew_safe_join(cells, dogs, "dog")
        .groupBy("judge")
        .agg(
            F.sum(col("excess") - weight_fraction * col("dog_excess")).alias(
                "residual"
            ),
            (penalty + F.sum(num_scored)).alias("weight"),
            (penalty + F.sum(num_scored * (1 - weight_fraction))).alias("diagonal"),
            (penalty * (1 + F.sum(weight_fraction))).alias("row_sum"),
            sort_array(collect_set("block")).alias("blocks"),
        )
    )


def _with_matvec_product(
    judges: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``: the system matrix times ``direction``, computed via per-dog aggregates."""

    def multiply_block(block: pa.Table, vector: pa.Table) -> pa.Table:
        vector = vector.sort_by("judge")
        num_scored = block["scored"].to_numpy()
        judge_indices = np.searchsorted(
            vector["judge"].to_numpy(), block["judge"].to_numpy()
        )
        _, dog_indices = np.unique(block["dog"].to_numpy(), return_inverse=True)
        weighted = num_scored * vector["direction"].to_numpy()[judge_indices]
        dog_means = np.bincount(dog_indices, weighted) / (
            np.bincount(dog_indices, num_scored) + penalty
        )
        partial_product = np.bincount(
            judge_indices, num_scored * dog_means[dog_indices]
        )
        return pa.table({"judge": vector["judge"], "returned": partial_product})

    directions = judges.select(explode("blocks").alias("block"), "judge", "direction")
    corrections = (
        cells.groupBy("block")
        .cogroup(directions.groupBy("block"))
        .applyInArrow(multiply_block, "judge bigint, returned double")
        .groupBy("judge")
        .agg(F.sum("returned").alias("returned"))
    )
    matvec = col("weight") * col("direction") - col("returned")
    return (
        judges.join(corrections, "judge")
        .withColumn("response", matvec)
        .drop("returned")
    )


def _solve_judge_effects(
    cells: DataFrame, num_blocks: int, penalty: float, tolerance: float
) -> DataFrame:
    cells = cells.withColumn("block", pmod(xxhash64("dog"), num_blocks).cast("int"))
    equations = materialize(_build_judge_equations(cells, penalty), "judges")
    # Use more partitions than blocks so that few tasks receive multiple blocks.
    partitioned = cells.select("block", "dog", "judge", "scored").repartition(
        2 * num_blocks, "block"
    )
    partitioned = partitioned.sortWithinPartitions("block", "dog").persist()
    try:
        # The planner only knows a cached table's partitioning once the cache is populated.
        partitioned.count()
        return _iterate_until_converged(equations, partitioned, penalty, tolerance)
    finally:
        partitioned.unpersist()


def _iterate_until_converged(
    checkpoint: DataFrame, cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "response", "diagonal")
    )
    judges = checkpoint.withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(MAX_ITERATIONS):
        judges, metrics = materialize_with_metrics(
            _with_matvec_product(judges, cells, penalty),
            "judges",
            # The matrix is diagonally dominant, which makes this a bound on every effect's error.
            error=F.max(F.abs(residual) / col("row_sum")),
            size=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            response_size=F.sum(matvec * matvec / diagonal),
        )
        discard(checkpoint)
        checkpoint = judges
        if (metrics["error"] or 0.0) <= tolerance:
            return judges.select("judge", "effect")
        step = metrics["size"] / metrics["curvature"]
        next_norm_sq = (
            metrics["size"]
            - 2 * step * metrics["overlap"]
            + step**2 * metrics["response_size"]
        )
        judges = judges.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        ).withColumn(
            "direction",
            residual / diagonal + next_norm_sq / metrics["size"] * direction,
        )
    raise RuntimeError(
        f"the judge effects did not converge in {MAX_ITERATIONS} iterations"
    )
