"""Compute connected components by iterative graph contraction.

Each node is merged into the node with the lowest random priority within two hops, and the resulting
graph is contracted again until no edges remain (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018). The graph shrinks geometrically, so a path of
any length takes a logarithmic number of iterations, and a star of any size takes one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import discard, materialize, materialize_with_metrics


def with_connected_component(
    df: DataFrame, node_column: str, links: DataFrame
) -> DataFrame:
    """Add a ``component`` label shared by all rows whose nodes are connected through ``links``.

    ``links`` is a two-column edge list. The label is one of the component's nodes; an isolated node
    forms its own component.
    """
    contractions = []
    edges, num_edges = _symmetrize_edges(links.toDF("node", "neighbour"))
    while num_edges:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        canonical_edges = edges.filter(col("node") < col("neighbour"))
        relabelled = _relabel_nodes(
            _relabel_nodes(canonical_edges, "node", representatives),
            "neighbour",
            representatives,
        )
        contracted, num_edges = _symmetrize_edges(relabelled)
        discard(edges)
        edges = contracted
    discard(edges)

    labelled = df.withColumn("component", col(node_column))
    if not contractions:
        return labelled
    *earlier_mappings, final_mapping = contractions
    for representatives in reversed(earlier_mappings):
        final_mapping = _relabel_nodes(representatives, "leader", final_mapping)
    if earlier_mappings:
        final_mapping = materialize(final_mapping, "leaders")
        discard(*contractions)
    return _relabel_nodes(labelled, "component", final_mapping)


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    without_self_loops = edges.filter(col("node") != col("neighbour"))
    symmetric = without_self_loops.select(inline(array(forward, backward))).distinct()
    materialized, metrics = materialize_with_metrics(
        symmetric, "edges", edges=count("*")
    )
    return materialized, metrics["edges"]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("node")
        )

    one_hop = edges.groupBy(col("node").alias("via")).agg(
        F.min(least(priority("node"), priority("neighbour"))).alias("best")
    )
    two_hop = skew_safe_join(
        edges.withColumnRenamed("neighbour", "via"), one_hop, "via"
    )
    return two_hop.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        col("node").alias("moved"), col("leader").alias("moved_to")
    )
    joined = skew_safe_join(
        df.withColumn("moved", col(column)), mapping, "moved", how="left"
    )
    return joined.withColumn(column, coalesce("moved_to", column)).select(*df.columns)
