"""Connected components and PageRank implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from viewledger.functions.text import sum_or_zero
from viewledger.operators.skew import lookup
from viewledger.sources.scratch import Scratch

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor). Each iteration points every node at
    the lowest-hash node among itself and its neighbours, follows those pointers for a few hops,
    merges the node into the one reached and drops the resulting self-loops. Reseeding the hash
    shrinks any graph by an expected constant factor per iteration, so even a path graph needs
    only O(log n) iterations.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        pointers = scratch.save(_find_min_hash_neighbours(edges, seed=len(mappings)))
        mapping = scratch.save(
            _relabel_nodes(_relabel_nodes(pointers, "into", pointers), "into", pointers)
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).where("a <> b")
        edges = scratch.save(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )

    # Compose the mappings in reverse so the smallest tables are joined first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "into", labels)
    return scratch.save(labels.withColumnRenamed("into", "component"))


def page_rank(
    edges: DataFrame, scratch: Scratch, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from weighted edges (`source`, `target`, `weight`).

    Scores start at 1. Dangling nodes (no outgoing edges) distribute their score across all nodes.

    Each score is a base common to all nodes plus contributions from incoming edges. The base
    scores are pooled in a virtual node with a null id. A node with no incoming edges only ever
    has the base score, so its outgoing edges are merged into the virtual node's and the iterations
    only join edges between target nodes. Nothing is collected to the driver between iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    links = lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    outgoing = links.select(col("source").alias("node"), col("share").alias("passed"))
    incoming = links.select(col("target").alias("node"), col("share").alias("inflow"))
    nodes = scratch.save(
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(sum_or_zero("passed").alias("passed"), F.sum("inflow").alias("inflow"))
    )
    node_count, mean_outflow = nodes.agg(count("*"), avg("passed")).first()
    if node_count == 0:
        return nodes.select("node", lit(1.0).alias("score"))

    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    single_row = edges.sparkSession.range(1, numPartitions=1)
    targets = nodes.where(col("inflow").isNotNull())
    target_links = lookup(
        links, targets.selectExpr("node AS source"), ["source"], "left_semi"
    )
    to_virtual = targets.select("node", virtual_node, 1 - col("passed"))
    from_virtual = targets.select(virtual_node, "node", col("inflow") / node_count)
    virtual_self_loop = single_row.select(
        virtual_node, virtual_node, lit(1 - mean_outflow)
    )
    transitions = scratch.save(
        target_links.union(to_virtual).union(from_virtual).union(virtual_self_loop)
    )

    ranks = scratch.save(
        single_row.select(
            virtual_node.alias("source"), lit(float(node_count)).alias("amount")
        )
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            lookup(transitions, ranks, ["source"], "inner")
            .groupBy(col("target").alias("source"))
            .agg(F.sum(col("amount") * col("share")).alias("amount"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = scratch.save(ranks)

    base_score = ranks.where(col("source").isNull()).first()["amount"] / node_count
    contributions = nodes.join(
        ranks.withColumnRenamed("source", "node"), "node", "left"
    )
    return contributions.select(
        "node", (base_score + coalesce("amount", lit(0.0))).alias("score")
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), name), col(name).alias("node"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["node"].alias("into"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply a (`node`, `into`) mapping to `column`, leaving unmapped nodes unchanged."""
    replacements = mapping.select(col("node").alias(column), col("into").alias("moved"))
    joined = lookup(df, replacements, [column])
    return joined.withColumn(column, coalesce("moved", column)).drop("moved")
