"""Exact top-k search by inner product over whole-number vectors.

Vectors lie in blocks, stored dimension by dimension.  For a query, scores grow
by eight dimensions at a time over all candidates of a block.  What the remaining
dimensions can still add is at most the product of the remaining lengths of both
vectors, so candidates whose best possible score is below the k-th certain one
drop out, and the next dimensions are read for the survivors only.

Every block of queries meets every block of candidates, once; what leaves such
a pair of blocks is k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.vectors import is_finite, matrix
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

CANDIDATES, QUERIES, STEP = 8192, 512, 8


def _pack(scale: float):
    def run(table: pa.Table) -> pa.Table:
        numbers = np.floor(matrix(table.column("vector")) * scale)
        ids = table.column("id").to_numpy()
        return pa.table({"ids": pa.array([ids.tobytes()], pa.binary()), "size": pa.array([len(ids)], pa.int32()),
                         "columns": pa.array([np.ascontiguousarray(numbers.T).tobytes()], pa.binary())})
    return run


def _blocks(vectors: DataFrame, size: int, scale: float) -> DataFrame:
    parts = 1 + vectors.count() // size
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
            .applyInArrow(_pack(scale), "ids binary, size int, columns binary").checkpoint().coalesce(parts))


def best_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of all candidates that may be among the ``k`` best, ties included.

    ``columns`` holds one row per dimension; ``rest[i]`` the candidates' lengths over the dimensions from i * STEP on.
    """
    alive, scores = allowed, np.zeros(len(allowed))
    ours = np.sqrt(np.concatenate((np.cumsum((query**2)[::-1])[::-1], [0.0])))
    for at in range(0, len(query), STEP):
        scores = scores + query[at : at + STEP] @ columns[at : at + STEP, alive]
        if len(alive) <= k:
            continue
        room = ours[min(at + STEP, len(query))] * rest[at // STEP + 1, alive]
        room = room + 1e-9 * (np.abs(scores) + room)  # rounding of the bound itself
        certain = scores - room
        keep = scores + room >= np.partition(certain, len(certain) - k)[len(certain) - k]
        alive, scores = alive[keep], scores[keep]
    return alive


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                columns = np.frombuffer(row["columns"]).reshape(-1, len(ids))
                queries = np.frombuffer(row["query_columns"]).reshape(-1, len(asked)).T
                shared = min(len(columns), queries.shape[1])  # a missing component is 0
                columns, queries = columns[:shared], queries[:, :shared]
                steps = -(-shared // STEP)
                rest = np.zeros((steps + 1, len(ids)))
                for s in range(steps - 1, -1, -1):
                    rest[s] = rest[s + 1] + (columns[s * STEP : (s + 1) * STEP] ** 2).sum(axis=0)
                rest = np.sqrt(rest)
                out = []
                for name, query in zip(asked, queries, strict=True):
                    place = best_of_block(query, columns, rest, np.flatnonzero(ids != name), k)
                    score = query.astype(np.int64) @ columns[:, place].astype(np.int64)
                    best = np.lexsort((ids[place], -score))[:k]
                    out.append((np.full(len(best), name), ids[place][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)],
                                                 ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256.0,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for every row for which ``queries`` holds.

    Components x become floor(scale * x); inner products are exact while they
    fit a bigint.  Returns (query_id, rank, vec_id, score), rank from 1, ties to
    the smaller id; fewer rows if there are fewer candidates.  A row is not its
    own candidate.  Vectors that are null or hold null or non-finite components
    take no part; shorter ones count as ending in zeros.  Ids must be distinct.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.where(is_finite(F.col(vector_column))).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), queries.alias("asked"))
    candidates = _blocks(rows.select("id", "vector"), CANDIDATES, scale)
    asked = _blocks(rows.where("asked").select("id", "vector"), QUERIES, scale)
    pairs = candidates.crossJoin(asked.select(F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns")))
    best = pairs.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth id."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
