"""Near-duplicate documents by HyperMinHash sketches and exact checks.

A document is the set of its word shingles.  Every shingle hash falls into one
of 128 buckets; a bucket keeps only the floating-point form of its smallest
value, that is its count of leading zeros and ten mantissa bits.  Buckets that
stay empty borrow from others in a fixed random order.  Documents that agree in
all registers of one of 32 bands are candidates.

To find every link without listing all pairs of a large group:

1. Documents with equal sets are one document from here on.
2. Each member of a band's bucket is compared with the bucket's smallest
   document only.  Registers give a first estimate of the similarity, corrected
   for chance agreement; pairs that may reach the threshold are checked on full sets.
3. Where a group of candidates has not become one component, documents outside
   its largest component are compared exactly with the whole group, in tiles of
   bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.words import Words, scramble, signed, slices, split_words
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

REGISTERS, BAND, MANTISSA = 128, 4, 10
# Standard deviations by which an estimate may fall short of the threshold before a pair is dismissed.
SLACK = 6.0
TILE_DOCUMENTS, TILE_SHINGLES = 1024, 1_000_000

_BUCKET_SHIFT = np.uint64(57)
_BORDERS = np.arange(REGISTERS, dtype=np.uint64) << _BUCKET_SHIFT
_REST = np.uint64((1 << 57) - 1)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# In row i, the order in which empty bucket i looks for a filled one.
_LENDERS = np.argsort(scramble(np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, -1), axis=1)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words; a shorter text is one run."""
    runs = words.hashes.copy()
    for k in range(1, width):
        runs = runs[:-1] * _MULTIPLIER + words.hashes[k:] if len(runs) else runs
    runs = scramble(runs)
    for first, last in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if last - first >= width:
            run = np.sort(runs[first : last - width + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif last > first:
            whole = hashlib.blake2b(words.hashes[first:last].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: leading zeros and mantissa of each bucket's smallest value."""
    first = np.searchsorted(shingles, _BORDERS)
    filled = np.concatenate((first[1:], [len(shingles)])) > first
    least = (shingles[np.minimum(first, len(shingles) - 1)] & _REST).astype(np.float64)
    short = (least.view(np.uint64) >> np.uint64(52 - MANTISSA)).astype(np.int64) - (1022 << MANTISSA)
    short = np.maximum(short, 0).astype(np.int32)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lender = _LENDERS[empty, filled[_LENDERS[empty]].argmax(axis=1)]
        short[empty] = short[lender]
    return short


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band of registers."""
    bands = sketch.astype(np.uint64).reshape(-1, BAND)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(BAND):
        key = scramble(key * _MULTIPLIER + bands[:, k])
    return key


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, names, bands = [], [], []
                for s in shingle_sets(split_words(part.column("text")), width):
                    sizes.append(len(s))
                    names.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    bands.append(signed(band_keys(registers(s))) if len(s) else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), _lists(bands, pa.int64())],
                    ["id", "n_shingles", "set_name", "bands"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(split_words(part.column("text")), width))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _lists([signed(s) for s in sets], pa.int64()),
                     _lists([registers(s) for s in sets], pa.int32())], ["id", "shingles", "registers"])
    return run


def estimated_similarity(ours: str, theirs: str, n_ours: str, n_theirs: str) -> F.Column:
    """Jaccard similarity from two sketches, less the agreement expected by chance.

    Two unrelated smallest values share a register with probability
    0.72 * 2^-mantissa * ab / (a + b)^2, for sets of sizes a and b.
    """
    agree = F.size(F.filter(F.zip_with(ours, theirs, lambda x, y: x == y), lambda same: same)) / F.lit(float(REGISTERS))
    a, b = F.col(n_ours).cast("double"), F.col(n_theirs).cast("double")
    chance = 0.72 * 2.0**-MANTISSA * a * b / ((a + b) * (a + b))
    return (agree - chance) / (1 - chance)


def _similar(shared: F.Column, a: F.Column, b: F.Column, percent: int) -> F.Column:
    return 100 * shared >= percent * (a + b - shared)


def _tile_links(percent: int):
    """Of a tile of strays and a tile of members, which strays are similar to a member of which component."""
    def run(table: pa.Table) -> pa.Table:
        stray = np.asarray(table.column("stray").combine_chunks())
        ids, comps = (np.asarray(table.column(c).combine_chunks()) for c in ("id", "component"))
        lists = table.column("shingles").combine_chunks()
        flat, ends = np.asarray(lists.flatten()), np.cumsum([0, *np.asarray(lists.value_lengths())])
        owner = np.repeat(np.arange(len(ids)), np.diff(ends))
        sizes = np.diff(ends)
        left, right = np.flatnonzero(stray), np.flatnonzero(~stray)
        place = np.zeros(len(ids), np.int64)
        place[left], place[right] = np.arange(len(left)), np.arange(len(right))
        names, column = np.unique(flat, return_inverse=True)
        both = np.bincount(column[stray[owner]], minlength=len(names)).astype(bool)
        both &= np.bincount(column[~stray[owner]], minlength=len(names)).astype(bool)
        renamed = np.cumsum(both) - 1
        keep = both[column]
        column, owner = renamed[column[keep]], owner[keep]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        shared = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, int(both.sum()), 4096):  # counts stay far below 2^24, so float32 is exact
            a, b = np.searchsorted(column, [first, first + 4096])
            some, of = column[a:b] - first, owner[a:b]
            ours, theirs = np.zeros((len(left), 4096), np.float32), np.zeros((len(right), 4096), np.float32)
            ours[place[of[stray[of]]], some[stray[of]]] = 1
            theirs[place[of[~stray[of]]], some[~stray[of]]] = 1
            shared += ours @ theirs.T
        union = sizes[left][:, None] + sizes[right][None, :] - shared.astype(np.int64)
        i, j = np.nonzero(100 * shared.astype(np.int64) >= percent * union)
        found = np.unique(np.stack((ids[left[i]], comps[right[j]])), axis=1)
        found = found[:, found[0] != found[1]]
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})
    return run


def _stray_links(sets: DataFrame, pairs: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links that the comparison with each bucket's smallest document has left open, as (a, b)."""
    group = components(pairs, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("group"))
    group = group.union(group.select("group", "group").distinct())
    found = components(links, "a", "b").select(F.col("node").alias("id"), "component")
    members = group.join(found, "id", "left").select("id", "group", F.coalesce("component", "id").alias("component"))
    per_component = members.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = per_component.groupBy("group").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_ = (members.join(largest.select("group", "main"), "group").join(sets.select("id", "shingles"), "id")
             .withColumn("outside", F.col("component") != F.col("main")))
    size = F.sum(F.size("shingles").cast("bigint"))
    tiles = lambda n, s: F.greatest(F.ceil(n / TILE_DOCUMENTS), F.ceil(s / TILE_SHINGLES), F.lit(1)).cast("int")
    grid = open_.groupBy("group").agg(
        tiles(F.count("*"), size).alias("rows"),
        tiles(F.count_if("outside"), F.coalesce(F.sum(F.when(F.col("outside"), F.size("shingles").cast("bigint"))), F.lit(0))).alias("strays"))
    open_ = open_.join(grid, "group")
    spread = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["group", "i", "j", "id", "component", "shingles", "stray"]
    strays = open_.where("outside").withColumns({"i": spread("strays"), "stray": F.lit(True)}).withColumn("j", every("rows"))
    others = open_.withColumns({"j": spread("rows"), "stray": F.lit(False)}).withColumn("i", every("strays"))
    # Rows lie together by group here, which Spark would keep for the tiles too; dealt anew, a large group's tiles spread over tasks.
    return strays.select(columns).union(others.select(columns)).repartition("group", "i", "j").groupBy("group", "i", "j").applyInArrow(
        _tile_links(percent), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, the document's own included) and ``kept``
    (true for that smallest one).  Ids must be distinct bigints.  A null or
    blank text has no shingles and links with nothing; a text with fewer than
    ``width`` words counts as one shingle.  Other columns are ignored.
    """
    shared_folder(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(
        _sketch(width), "id bigint, n_shingles bigint, set_name binary, bands array<bigint>").checkpoint()
    first = sketches.where("n_shingles > 0").groupBy("set_name").agg(
        F.min("id").alias("class"), F.min_by("bands", "id").alias("bands")).checkpoint()

    banded = first.select("class", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    pairs = banded.join(hubs, "band").where("class <> hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = texts.join(wanted.hint("shuffle_hash"), "id", "left_semi").mapInArrow(
        _full_sets(width), "id bigint, shingles array<bigint>, registers array<int>").checkpoint()

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"),
                                    F.col("registers").alias(f"{name}_registers"), F.size("shingles").alias(f"{name}_n"))
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    links = (pairs.join(side("a"), "a").join(side("b"), "b")
             .where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
             .where(estimated_similarity("a_registers", "b_registers", "a_n", "b_n") >= least)
             .where(_similar(F.size(F.array_intersect("a_set", "b_set")), F.col("a_n"), F.col("b_n"), percent))
             .select("a", "b").checkpoint())
    links = links.union(_stray_links(sets, pairs, links, percent))

    found = components(links, "a", "b").select(F.col("node").alias("class"), "component")
    named = first.select("set_name", "class").join(found, "class", "left").select(
        "set_name", F.coalesce("component", "class").alias("component"))
    return (sketches.select("id", "n_shingles", "set_name").join(named, "set_name", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies in ``documents``: runs of four words, similarity of at least 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
