"""Iterative graph algorithms on edge lists with the columns ``source`` and ``target``."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillstream.frames import materialize, union_all
from tillstream.functions.numbers import floor_div
from tillstream.operators.skew import (
    RunningAggregate,
    fits_broadcast,
    join_lookup,
    with_running_aggregates,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to its component's minimum node (``root``), omitting the roots themselves.

    Uses the large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). The edge count never grows, and long chains converge in a logarithmic number of iterations.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("other"),
    )
    # The node count never exceeds the number of edge endpoints, so if those fit a broadcast, skip later size checks.
    can_broadcast = fits_broadcast(_symmetrise_edges(links))
    while True:
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        relinked = _with_min_neighbour(_symmetrise_edges(links), can_broadcast).where(
            "other > node"
        )
        links = materialize(relinked.selectExpr("other AS node", "least AS other"))
        # Small star: do the same for the node itself and its smaller neighbours.
        relinked = _with_min_neighbour(links, can_broadcast).selectExpr(
            "explode(array(node, other)) AS moved", "least"
        )
        links = materialize(
            relinked.where("moved != least").distinct().toDF("node", "other")
        )
        if _is_star_forest(links):
            return links.toDF("node", "root")


def compute_hitting_probabilities(
    edges: DataFrame, goal: str, block_size: int = 512
) -> DataFrame:
    """Return the ``probability`` that a weighted random walk from each source ``node`` reaches ``goal``.

    A null target terminates the walk, and every walk must be able to terminate. The linear system is solved exactly
    by block elimination. Each iteration ranks the unsolved nodes by degree and splits them into blocks of
    ``block_size``. Nodes with no neighbour in an earlier block are solved together, one block per task, and
    substituted into the other equations with joins. Each iteration therefore eliminates a whole block and all
    peripheral nodes, regardless of how long walks take to terminate.
    """
    nodes = materialize(edges.select(col("source").alias("node")).distinct())
    outgoing = edges.where(
        (col("source") != goal) & ~col("source").eqNullSafe(col("target"))
    )
    total_weights = outgoing.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = join_lookup(
        outgoing.where("target IS NOT NULL"), total_weights, ["source"]
    )
    transitions = materialize(
        transitions.selectExpr("source", "target", "weight / total AS share")
    )
    unsolved = nodes.where(col("node") != goal)
    while not unsolved.isEmpty():
        pivots = materialize(_select_pivots(transitions, unsolved, block_size))
        transitions = materialize(_eliminate_pivots(transitions, pivots))
        unsolved = materialize(unsolved.join(pivots, "node", "left_anti"))
    to_goal = transitions.where(col("target") == goal).select(
        col("source").alias("node"), "share"
    )
    probability = when(col("node") == goal, 1.0).otherwise(
        least(coalesce("share", lit(0.0)), lit(1.0))
    )
    return nodes.join(to_goal, "node", "left").select(
        "node", probability.alias("probability")
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.toDF("other", "node"))


def _with_min_neighbour(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    minimums = edges.groupBy("node").agg(least(F.min("other"), "node").alias("least"))
    return (
        edges.join(broadcast(minimums), "node")
        if can_broadcast
        else join_lookup(edges, minimums, ["node"], "inner")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.where("side = 0 AND links > 1").isEmpty()


def _select_pivots(
    transitions: DataFrame, unsolved: DataFrame, block_size: int
) -> DataFrame:
    """Return each ``node`` to eliminate next, with its ``block``. No transition connects pivots in different blocks."""
    endpoint_counts = (
        transitions.select(explode(array("source", "target")).alias("node"))
        .groupBy("node")
        .count()
    )
    degrees = materialize(unsolved.join(endpoint_counts, "node", "left").fillna(0))
    ranked = with_running_aggregates(
        degrees, [], ["count", "node"], rank=RunningAggregate("sum", lit(1))
    )
    blocks = materialize(
        ranked.select("node", floor_div(col("rank") - 1, block_size).alias("block"))
    )
    cross_block = _join_endpoint_blocks(transitions, blocks).where(
        "block != target_block"
    )
    deferred = cross_block.selectExpr(
        "if(block > target_block, source, target) AS node"
    ).distinct()
    return blocks.join(deferred, "node", "left_anti")


def _join_endpoint_blocks(transitions: DataFrame, blocks: DataFrame) -> DataFrame:
    with_source_block = join_lookup(
        transitions, blocks.toDF("source", "block"), ["source"], "inner"
    )
    return join_lookup(
        with_source_block, blocks.toDF("target", "target_block"), ["target"], "inner"
    )


def _eliminate_pivots(transitions: DataFrame, pivots: DataFrame) -> DataFrame:
    """Rewrite the transitions so that none targets a pivot, preserving the probability of every outcome."""

    def compute_expected_visits(block_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.Index(block_pdf["source"].unique())
        matrix = np.eye(len(nodes))
        # The transposed matrix is inverted without row swaps, so entries for unreachable nodes stay exactly zero.
        indices = nodes.get_indexer(block_pdf["target"]), nodes.get_indexer(
            block_pdf["source"]
        )
        np.subtract.at(matrix, indices, block_pdf["share"].to_numpy())
        visits = np.linalg.inv(matrix).T
        sources, targets = (visits > 0).nonzero()
        return pd.DataFrame(
            {
                "source": nodes[sources],
                "target": nodes[targets],
                "share": visits[sources, targets],
            }
        )

    self_loops = pivots.selectExpr(
        "block", "node AS source", "node AS target", "double(0) AS share"
    )
    intra_block = (
        _join_endpoint_blocks(transitions, pivots)
        .select(*self_loops.columns)
        .union(self_loops)
    )
    visits = intra_block.groupBy("block").applyInPandas(
        compute_expected_visits, "source string, target string, share double"
    )
    to_non_pivots = join_lookup(
        transitions, pivots.selectExpr("node AS target"), ["target"], "left_anti"
    )
    solved = materialize(_compose_transitions(visits, to_non_pivots))
    from_non_pivots = join_lookup(
        transitions, pivots.selectExpr("node AS source"), ["source"], "left_anti"
    )
    unchanged = join_lookup(
        to_non_pivots, pivots.selectExpr("node AS source"), ["source"], "left_anti"
    )
    return _sum_transitions(
        union_all(solved, unchanged, _compose_transitions(from_non_pivots, solved))
    )


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose each transition in ``first`` with those that follow it in ``second`` (a sparse matrix product)."""
    incoming = first.selectExpr("source", "target AS via", "share AS so_far")
    joined = incoming.join(second.withColumnRenamed("source", "via"), "via")
    return _sum_transitions(joined.withColumn("share", col("so_far") * col("share")))


def _sum_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("source", "target").agg(F.sum("share").alias("share"))
