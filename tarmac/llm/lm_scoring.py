"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a word after another is a mixture of three estimates: how
often the pair occurred, how often the word occurred, and one over the number of
words.  The mixture's weights depend on how often the first word occurred.  They
are learned by expectation maximisation on a held-out part of the training
documents, against counts that leave this part out.

Counting hundreds of billions of pairs one row each would be slow, so counts
travel in bulk.  Documents are gathered in blocks; a block asks for the counts of
its distinct words and pairs with one row for each range of hashes, and gets the
totals back in the same order.  A frequent word or pair is one number in each
block, wherever it occurs, so no task receives more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import scramble, slices, split_words
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

COUNTED, DELETED, UNSEEN = 0, 1, 2  # what a document is to the model
BLOCK_BYTES = 8 << 20
KEYS_PER_RANGE = 1 << 21
FINENESS = 16  # steps between powers of two when ratios of estimates are counted

_END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, and what stands before its first word
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def shrink(x: np.ndarray) -> bytes:
    """Compress numbers with their bytes sorted by place, since most are small or close to their neighbours."""
    return len(x).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T), codec="zstd", asbytes=True)


def restore(data: bytes, kind: type) -> np.ndarray:
    """The numbers of a ``shrink`` result."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(size, n).T).view(kind).reshape(n)


def shrink_sorted(x: np.ndarray) -> bytes:
    """Compress rising numbers by their distances."""
    return shrink(np.diff(x, prepend=x.dtype.type(0)))


def restore_sorted(data: bytes, kind: type) -> np.ndarray:
    """The numbers of a ``shrink_sorted`` result."""
    return np.cumsum(restore(data, kind), dtype=kind)


def _binary(x: np.ndarray) -> pa.Array:
    return pa.array([shrink(x)], pa.binary())


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of one role, with texts as indexes into the block's own words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for role in (COUNTED, DELETED, UNSEEN):
            for some in slices(batch.filter(pc.equal(batch.column("role"), role)), "text", BLOCK_BYTES):
                words = split_words(some.column("text"))
                names, index = np.unique(np.insert(words.hashes, words.offsets[1:], _END), return_inverse=True)
                ends = (words.offsets + np.arange(len(words.offsets)))[1:]
                block += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([role], pa.int32()), pa.array([len(index)]),
                     _binary(np.asarray(some.column("id"))), _binary(ends), pa.array([shrink_sorted(names)], pa.binary()), _binary(index.astype(np.uint32))],
                    ["block", "role", "tokens", "ids", "ends", "names", "words"])


def _questions(names: bytes, words: bytes, ends: bytes):
    """A block's distinct keys in order and how often each occurs; each token's word, and its key as word, pair and context."""
    names, words, ends = restore_sorted(names, np.uint64), restore(words, np.uint32).astype(np.int64), restore(ends, np.int64)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[np.concatenate(([0], ends[:-1]))] = np.searchsorted(names, _END)
    pairs, pair = np.unique(before * len(names) + words, return_inverse=True)
    pair_names = scramble(scramble(names[pairs // len(names)] * _PAIR) + names[pairs % len(names)])
    keys = np.concatenate((scramble(names), pair_names))
    times = np.concatenate((np.bincount(words, minlength=len(names)), np.bincount(pair, minlength=len(pairs))))
    order = np.argsort(keys)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return keys[order], times[order], order < len(names), rank[words], rank[len(names) + pair], rank[before]


def _ask(ranges: int):
    borders = (np.arange(1, ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times, single, *_ = _questions(row["names"], row["words"], row["ends"])
                cut = [0, *np.searchsorted(keys, borders), len(keys)]
                asked = np.flatnonzero(np.diff(cut))  # ranges without keys get no row, so there are never more rows than keys
                spans = [(cut[i], cut[i + 1]) for i in asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked.astype(np.int32)), pa.array([row["block"]] * len(asked)), pa.array([row["role"]] * len(asked), pa.int32()),
                     pa.array([shrink_sorted(keys[a:b]) for a, b in spans], pa.binary()),
                     *(pa.array([shrink(x[a:b]) for a, b in spans], pa.binary()) for x in (times.astype(np.uint32), single))],
                    ["range", "block", "role", "keys", "times", "single"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Total counts of one range's keys for every block that asked, and the range's share of all tokens and words."""
    roles = table.column("role").to_numpy()
    parts = {"keys": [restore_sorted(x.as_py(), np.uint64) for x in table.column("keys")]}
    parts |= {c: [restore(x.as_py(), kind) for x in table.column(c)] for c, kind in (("times", np.uint32), ("single", bool))}
    sizes = np.array([len(x) for x in parts["keys"]])
    keys, times, single = (np.concatenate(x) for x in parts.values())
    role = np.repeat(roles, sizes)
    names, which = np.unique(keys, return_inverse=True)
    kept = np.bincount(which, times * (role == COUNTED), len(names)).astype(np.int64)
    total = kept + np.bincount(which, times * (role == DELETED), len(names)).astype(np.int64)
    is_word = np.zeros(len(names), bool)
    is_word[which[single]] = True
    cut = np.concatenate(([0], np.cumsum(sizes)))
    spans = list(zip(cut[:-1], cut[1:], strict=True))
    totals = [shrink(total[which[a:b]]) for a, b in spans]
    kepts = [shrink(kept[which[a:b]]) if r == DELETED else None for (a, b), r in zip(spans, roles, strict=True)]
    of = lambda *x: pa.array([*([0] * len(spans)), *map(int, x)], pa.int64())
    return pa.table({
        "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
        "role": pa.array([*roles.tolist(), None], pa.int32()),
        "range": pa.array([table.column("range")[0].as_py()] * (len(spans) + 1), pa.int32()),
        "total": pa.array([*totals, None], pa.binary()), "kept": pa.array([*kepts, None], pa.binary()),
        "all_tokens": of(total[is_word].sum()), "kept_tokens": of(kept[is_word].sum()), "distinct": of(np.count_nonzero(total[is_word]))})


def _estimates(block: pa.Table, answers: pa.Table, column: str, tokens: int, distinct: int):
    """For each token of a block: its word's count, its context's count, and the three estimates, largest order first."""
    row = block.to_pylist()[0]
    *_, word, pair, context = _questions(row["names"], row["words"], row["ends"])
    order = np.argsort(answers.column("range").to_numpy())
    counts = np.concatenate([restore(x.as_py(), np.int64) for x in answers.column(column).take(pa.array(order))])
    seen = counts[context]
    return row, counts[word], seen, np.stack((counts[pair] / np.maximum(seen, 1), counts[word] / max(tokens, 1), np.full(len(word), 1 / (distinct + 1))))


def _bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts by the power of two of their frequency; 0 for unknown ones."""
    return np.frexp(seen.astype(np.float64))[1]


def _evidence(tokens: int, distinct: int):
    """How often each bucket met which ratios of the higher estimates to the lowest."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, seen, p = _estimates(block, answers, "kept", tokens, distinct)
        with np.errstate(divide="ignore"):
            steps = np.where(p[:2] > 0, np.rint(FINENESS * np.log2(p[:2] / p[2])), -(2.0**15)).astype(np.int64)
        cell, n = np.unique((_bucket(seen) << 40) + ((steps[0] + (1 << 15)) << 20) + steps[1] + (1 << 15), return_counts=True)
        return pa.table({"cell": pa.array(cell, pa.int64()), "n": pa.array(n, pa.int64())})
    return run


def mixture_weights(cells: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates for each of 64 buckets, by expectation maximisation.

    Each bucket also counts ten tokens with the average weights, so that a rare
    bucket stays near them, and no weight is quite zero.
    """
    bucket = cells >> 40
    steps = np.stack(((cells >> 20) & 0xFFFFF, cells & 0xFFFFF)) - (1 << 15)
    ratio = np.concatenate((np.where(steps > -(1 << 15), np.exp2(steps / FINENESS), 0), np.ones((1, len(cells)))))
    weights, average = np.full((64, 3), 1 / 3), np.full(3, 1 / 3)
    for _ in range(rounds):
        share = weights[bucket].T * ratio
        share *= n / share.sum(axis=0)
        gained = np.stack([np.bincount(bucket, s, 64) for s in share], axis=1)
        average = (gained.sum(axis=0) + 1e-3) / (gained.sum() + 3e-3)
        weights = (gained + 10 * average) / (gained.sum(axis=1, keepdims=True) + 10)
    return weights


def _score(weights: np.ndarray, tokens: int, distinct: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, count, seen, p = _estimates(block, answers, "total", tokens, distinct)
        ids, ends = restore(row["ids"], np.int64), restore(row["ends"], np.int64)
        first = np.concatenate(([0], ends[:-1]))
        add = lambda x: np.add.reduceat(x, first)  # every text has a token, its end
        return pa.table({
            "id": pa.array(ids), "n_tokens": pa.array(ends - first), "n_known": pa.array(add((count > 0).astype(np.int64))),
            "base_score": pa.array(add(np.log10((count + 1) / (tokens + distinct + 1)))),
            "score": pa.array(add(np.log10((weights[_bucket(seen)].T * p).sum(axis=0))))})
    return run


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``training`` holds.

    Returns per document: the id (a bigint), ``n_tokens`` (words, plus one for
    the end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (single words with one added to every count) and ``score``.
    A null text counts as an empty one: its end alone.  A null ``training``
    counts as false.  Without training documents every token is unknown.

    A seventh of the training documents, by a hash of their ids, sets the
    mixture's weights; the counts used for scores include them.
    """
    shared_folder(documents.sparkSession)
    deleted = F.pmod(F.xxhash64(F.col(id_column).cast("bigint")), F.lit(7)) == 0
    role = F.when(~F.coalesce(training, F.lit(False)), UNSEEN).when(deleted, DELETED).otherwise(COUNTED)
    blocks = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"), role.alias("role")).mapInArrow(
        _gather, "block bigint, role int, tokens bigint, ids binary, ends binary, names binary, words binary").checkpoint()
    ranges = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // KEYS_PER_RANGE
    answers = (blocks.mapInArrow(_ask(ranges), "range int, block bigint, role int, keys binary, times binary, single binary")
               .groupBy("range").applyInArrow(_answer, "block bigint, role int, range int, total binary, kept binary, "
                                                       "all_tokens bigint, kept_tokens bigint, distinct bigint").checkpoint())
    tokens, kept, distinct = (x or 0 for x in answers.agg(F.sum("all_tokens"), F.sum("kept_tokens"), F.sum("distinct")).first())

    def with_answers(rows: DataFrame, replies: DataFrame, column: str):
        return rows.groupBy("block").cogroup(replies.select("block", "range", column).groupBy("block"))

    evidence = (with_answers(blocks.where(F.col("role") == DELETED), answers.where(F.col("role") == DELETED), "kept")
                .applyInArrow(_evidence(kept, distinct), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = mixture_weights(evidence["cell"].to_numpy(np.int64), evidence["n"].to_numpy(np.float64))
    scored = with_answers(blocks, answers.where("block IS NOT NULL"), "total").applyInArrow(
        _score(weights, tokens, distinct), "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def run_lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
