"""Iterative graph algorithms over DataFrames of nodes and edges.

The graphs here are route networks: nodes are airports and edges are
aggregated routes, so they are small next to the flights they come from,
but every step is still a distributed join and aggregation - nothing is
collected to the driver.

Steps are unrolled in blocks: a block of several steps is built as one lazy
plan, run as one job and saved with a reliable checkpoint (in
``spark.checkpoint.dir``), which also cuts the lineage; a second small job
compares the state with the previous block's to decide whether to stop.
A lost executor therefore costs at most one block of recomputation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder

BLOCK = 16


def _iterate(state: DataFrame, step: Callable[[DataFrame], DataFrame],
             converged: Callable[[DataFrame, DataFrame], bool], block: int = BLOCK) -> DataFrame:
    shared_folder(state.sparkSession)
    state = state.checkpoint(eager=True)
    while True:
        nxt = state
        for _ in range(block):
            nxt = step(nxt)
        nxt = nxt.checkpoint(eager=True)
        done = converged(state, nxt)
        state = nxt
        if done:
            return state


def _nothing_changed(old: DataFrame, new: DataFrame) -> bool:
    """Monotone propagation is done once its last step changed no value."""
    return new.where(F.col("changed")).limit(1).count() == 0


def _self_loops(nodes: DataFrame, **extra) -> DataFrame:
    return nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                        *[F.lit(v).alias(k) for k, v in extra.items()])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Each
    step every node takes the smallest label among itself and its
    neighbours.  A self-loop per node carries its own label, so a step reads
    the previous labels once and can tell whether the label changed; labels
    only decrease, so a step without change ends the iteration.  Returns
    (node, component).
    """
    shared_folder(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = (both.where(F.col("src") != F.col("dst")).distinct().withColumn("own", F.lit(False))
             .unionByName(_self_loops(nodes, own=True)).checkpoint(eager=True))

    def step(labels: DataFrame) -> DataFrame:
        offered = links.join(labels.select(F.col("node").alias("src"), "label"), "src")
        agg = offered.groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("label"), F.min(F.when(F.col("own"), F.col("label"))).alias("_old"))
        return agg.select("node", "label", (F.col("label") < F.col("_old")).alias("changed"))

    start = nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed"))
    labels = _iterate(start, step, _nothing_changed)
    return labels.select("node", F.col("label").alias("component"))


def reachable_hops(nodes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node; returns (node, hops).

    Bellman-Ford with unit weights: each step offers hops + 1 along every
    edge out of a reached node (and hops + 0 along its self-loop) and keeps
    the minimum per node; hop counts only decrease and new nodes only
    appear, so a step that changes nothing ends the iteration.
    """
    spark = edges.sparkSession
    shared_folder(spark)
    links = (edges.select("src", "dst").distinct().withColumn("w", F.lit(1))
             .unionByName(_self_loops(nodes, w=0)).checkpoint(eager=True))

    def step(dist: DataFrame) -> DataFrame:
        offered = links.join(dist.select(F.col("node").alias("src"), "hops"), "src")
        agg = offered.groupBy(F.col("dst").alias("node")).agg(
            F.min(F.col("hops") + F.col("w")).alias("hops"), F.min(F.when(F.col("w") == 0, F.col("hops"))).alias("_old"))
        return agg.select("node", "hops", (F.col("_old").isNull() | (F.col("hops") < F.col("_old"))).alias("changed"))

    start = spark.createDataFrame([(source, 0, True)], "node string, hops int, changed boolean")
    return _iterate(start, step, _nothing_changed).select("node", "hops")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank by power iteration; returns (node, rank) summing to 1.

    ``edges`` has src, dst and weight (no self loops).  A node without
    out-edges spreads its rank evenly over all nodes.  Because that spread is
    the same uniform vector as the teleport, the PageRank vector is the
    solution r of r = (1 - d)/N + d * M r (M: the out-weight shares, with
    nothing leaving a node without out-edges) scaled to sum 1.  So a step is
    one join and one aggregation that read the previous vector once, and
    the single normalisation happens at the end.  Iteration stops once the
    L1 distance to the fixed point is provably below ``tol``.
    """
    spark = nodes.sparkSession
    shared_folder(spark)
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    links = links.unionByName(_self_loops(nodes, share=0.0)).checkpoint(eager=True)
    base = (1 - damping) / n

    def step(state: DataFrame) -> DataFrame:
        inflow = links.join(state.withColumnRenamed("node", "src"), "src")
        return inflow.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + damping * F.sum(F.col("rank") * F.col("share"))).alias("rank")
        )

    # After a block of BLOCK steps the L1 distance to the fixed point is at most
    # damping^BLOCK / (1 - damping^BLOCK) times the change over that block.
    shrink = damping ** BLOCK / (1 - damping ** BLOCK)

    def converged(old: DataFrame, new: DataFrame) -> bool:
        delta = new.join(old.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        return delta is not None and delta * shrink < tol

    start = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    r = _iterate(start, step, converged)
    total = r.agg(F.sum("rank")).first()[0]
    return r.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
