"""Connected components of very large, mostly shallow graphs.

First, every task connects the edges that it holds, up to a fixed number, and
replaces them by one edge from each node to the smallest one that it reaches.  If
one task could hold them all, that is the result.  Otherwise two steps alternate
until no edge changes: every node hands its larger neighbours the smallest node
it knows, then its smaller ones.  The number of rounds grows with the logarithm
of the longest chain.  Each step is a partial aggregation and a join, so a node
with a third of all edges spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder

EDGES_PER_TASK = 500_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges (a, b), and for each the smallest one that it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, least = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        x, y = least[a], least[b]
        if (x == y).all():
            return nodes, nodes[least]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]


def _connect_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches]
    if held:
        node, least = smallest_reachable(*(np.concatenate(c) for c in zip(*held, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(node[node != least]), pa.array(least[node != least])], ["u", "v"])


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("w"), F.least("least", "w").alias("m"))


def _hand_up(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = _least_neighbour(both)
    return (both.where("v > u").join(least, F.col("u") == F.col("w"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _hand_down(edges: DataFrame) -> DataFrame:
    least = _least_neighbour(edges)
    moved = edges.join(least, F.col("u") == F.col("w")).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("w", "m")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that reaches a smaller one.

    Edges with a null end and self-loops link nothing.  Repeated edges count once.  The result is checkpointed.
    """
    shared_folder(edges.sparkSession)
    a, b = F.col(src).cast("bigint"), F.col(dst).cast("bigint")
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = edges.checkpoint()
    tasks = 1 + edges.count() // EDGES_PER_TASK
    edges = edges.coalesce(tasks).mapInArrow(_connect_own, "u bigint, v bigint").checkpoint()
    before = None
    while tasks > 1 and (after := _state(edges)) != before:
        edges, before = _hand_down(_hand_up(edges)).checkpoint(), after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
