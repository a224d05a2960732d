"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c.  A fixed random rotation spreads distances evenly over the dimensions,
which are then cut into blocks.  If each block has a share of that squared
distance in proportion to its dimensions, at least one block keeps within its
share.  So it suffices to look in each block for pairs within its share:

1. In every block, vectors fall into slabs along the block's first dimension,
   as wide as the share's distance.  Partners are in the same or the next slab.
2. Slabs are cut into tiles, and pairs of tiles are compared in the block's
   dimensions only, which is all that they hold.  Tiles grow with their slab, so
   that a vector is sent to few of them.
3. Of each pair of tiles, only vectors with a partner within the share are fetched
   whole and checked by their full cosine.  A link counts in the first block that
   could find it, hence once.

Equal vectors are one vector with a count.  A pair of tiles returns numbers of
links and a few edges that connect the same vectors, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.vectors import is_finite, matrix
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

BLOCKS = 4
TILES, TILE, LARGEST_TILE = 8, 16_384, 262_144  # tiles in a slab as long as they hold between TILE and LARGEST_TILE vectors
STRIP, SPAN = 512, 8192  # rows and columns compared at once

PAIR = ["block", "slab", "own_slab", "tile", "other_tile"]


def _cuts(width: int) -> np.ndarray:
    """Borders of the blocks of dimensions."""
    return np.linspace(0, width, min(BLOCKS, width) + 1).astype(int)


def _rotated(batch: pa.RecordBatch, width: int) -> np.ndarray:
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    x = matrix(batch.column("vector"))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    x /= np.abs(x).max(axis=1, keepdims=True)  # or squares may vanish or overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation


def _binary(x: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in x], pa.binary())


def _whole(width: int):
    """Rotated unit vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), _binary(_rotated(batch, width))], ["id", "n", "data"])
    return run


def _spread(width: int, budget: float):
    """A row for each block of dimensions of each vector, with its slab."""
    cuts = _cuts(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rotated(batch, width)
            for b, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                slab = np.floor(x[:, first] / (np.sqrt(budget * (last - first) / width) * (1 + 1e-9))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.full(len(x), b, np.int32)), pa.array(slab), _binary(x[:, first:last].astype(np.float32))],
                    ["id", "block", "slab", "data"])
    return run


def _tile(table: pa.Table) -> pa.Table:
    first = lambda c: pa.array([table.column(c)[0].as_py()], pa.int32())
    return pa.table({"block": first("block"), "slab": first("slab"), "tile": first("tile"), "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                     "data": pa.array([b"".join(table.column("data").to_pylist())], pa.binary())})


def _within_share(a: np.ndarray, b: np.ndarray, share: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of each tile have a partner in the other one; in one and the same tile, a later one counts."""
    half = lambda x: (x * x).sum(axis=1, keepdims=True) / 2
    # One product gives minus half the squared distance.
    a, b = np.hstack((a, -half(a), np.full((len(a), 1), -1, np.float32))), np.hstack((b, np.ones((len(b), 1), np.float32), half(b)))
    rows, columns = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for at in range(0, len(a), STRIP):
        for to in range(at if same else 0, len(b), SPAN):
            near = a[at : at + STRIP] @ b[to : to + SPAN].T >= np.float32(-share / 2 - 1e-5)
            if same and to == at:
                near &= np.arange(near.shape[1]) > np.arange(near.shape[0])[:, None]
            rows[at : at + STRIP] |= near.any(axis=1)
            columns[to : to + SPAN] |= near.any(axis=0)
    return rows, columns


def _candidates(width: int, budget: float):
    """Ids of vectors that have a partner within the block's share in a pair of tiles; ``other`` tells the second tile's."""
    shares = np.diff(_cuts(width)) / width * budget

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, other_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "other_ids"))
                data, other_data = (np.frombuffer(row[c], np.float32).reshape(len(n), -1) for c, n in (("data", ids), ("other_data", other_ids)))
                same = row["own_slab"] == row["slab"] and row["tile"] == row["other_tile"]
                rows, columns = _within_share(data, other_data, shares[row["block"]], same)
                found = (ids[rows | columns], ids[:0]) if same else (ids[rows], other_ids[columns])
                n = sum(map(len, found))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(n, row[c], np.int32)) for c in PAIR), pa.array(np.arange(n) >= len(found[0])), pa.array(np.concatenate(found))], [*PAIR, "other", "id"])
    return run


def _connect(ours: np.ndarray, theirs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a matrix of links, the smallest id that it reaches within the matrix."""
    none = np.iinfo(np.int64).max
    left, right = ours.copy(), theirs.copy()
    while True:
        new_left = np.minimum(left, np.where(links, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(links, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _links(width: int, cosine: float):
    """Numbers of links among the vectors of a pair of tiles, and edges that connect those linked."""
    cuts = _cuts(width)
    shares = np.diff(cuts) / width * (2 - 2 * cosine) * (1 + 1e-9) + 1e-12

    def linked(x: np.ndarray, y: np.ndarray, block: int) -> np.ndarray:
        links = x @ y.T >= cosine
        for k in range(block + 1 if links.any() else 0):
            u, v = x[:, cuts[k] : cuts[k + 1]], y[:, cuts[k] : cuts[k + 1]]
            within = (u * u).sum(axis=1)[:, None] + (v * v).sum(axis=1) - 2 * (u @ v.T) <= shares[k]
            links &= within if k == block else ~within
        return links

    def run(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        same = first["own_slab"] == first["slab"] and first["tile"] == first["other_tile"]
        ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
        data = np.frombuffer(b"".join(table.column("data").to_pylist())).reshape(-1, width)
        other = np.asarray(table.column("other").to_pylist(), bool)
        left = np.flatnonzero(~other)
        right = left if same else np.flatnonzero(other)
        links, reached, edges = np.zeros(len(ids), np.int64), ids.copy(), [np.empty((2, 0), np.int64)]
        for at in range(0, len(left), STRIP):
            for to in range(at if same else 0, len(right), SPAN):
                a, b = left[at : at + STRIP], right[to : to + SPAN]
                found = linked(data[a], data[b], first["block"])
                if same and to == at:
                    found &= np.arange(len(b)) > np.arange(len(a))[:, None]
                rows, columns = found.any(axis=1), found.any(axis=0)
                if not rows.any():
                    continue
                a, b, found = a[rows], b[columns], found[np.ix_(rows, columns)]
                links[a] += found @ n[b]
                links[b] += n[a] @ found
                # Only vectors that now reach a smaller id give an edge, from the one they reached before.
                before = np.concatenate((reached[a], reached[b]))
                now = np.concatenate(_connect(reached[a], reached[b], found))
                edges.append(np.unique(np.stack((before, now))[:, before != now], axis=1))
                np.minimum.at(reached, np.concatenate((a, b)), now)
        some, edges = links > 0, np.concatenate(edges, axis=1)
        return pa.table({"id": np.concatenate((ids[some], edges[0])), "links": np.concatenate((links[some], np.zeros(edges.shape[1], np.int64))),
                         "reaches": np.concatenate((reached[some], edges[1]))})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine`` (above 0).

    Returns per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (true for that smallest one).  Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing.  Shorter
    vectors count as ending in zeros.  Ids must be distinct bigints.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1

    budget, vectors = 2 - 2 * cosine, distinct.select("id", "n", "vector")
    spread = vectors.mapInArrow(_spread(width, budget), "id bigint, block int, slab int, data binary")
    size = F.least(F.greatest(F.count("*") / TILES, F.lit(TILE)), F.lit(LARGEST_TILE))
    tiles = spread.groupBy("block", "slab").agg(F.ceil(F.count("*") / size).alias("tiles"))
    tiled = (spread.join(tiles, ["block", "slab"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .repartition("block", "slab", "tile").groupBy("block", "slab", "tile").applyInArrow(_tile, "block int, slab int, tile int, ids binary, data binary").checkpoint())
    other = tiled.select("block", F.explode(F.array(F.col("slab"), F.col("slab") - 1)).alias("slab"), F.col("slab").alias("own_slab"),
                         F.col("tile").alias("other_tile"), F.col("ids").alias("other_ids"), F.col("data").alias("other_data"))
    pairs = tiled.join(other, ["block", "slab"]).where("own_slab > slab OR other_tile >= tile").repartition(*PAIR)
    candidates = pairs.mapInArrow(_candidates(width, budget), f"{', '.join(f'{c} int' for c in PAIR)}, other boolean, id bigint").checkpoint()
    found = (candidates.join(vectors.mapInArrow(_whole(width), "id bigint, n bigint, data binary"), "id").repartition(*PAIR)
             .groupBy(*PAIR).applyInArrow(_links(width, cosine), "id bigint, links bigint, reaches bigint").checkpoint())

    named = components(found, "id", "reaches").select(F.col("node").alias("id"), "component")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (distinct.join(links, "id", "left").join(named, "id", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    return (rows.join(summary, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def run_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of at least 0.9, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
