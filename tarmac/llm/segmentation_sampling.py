"""Sample distinct SentencePiece segmentations of texts, and decode them.

A text's segmentations are the paths through a lattice of vocabulary pieces.
Pieces never join a word to the space after it, so the lattice falls apart into
spans: some spaces and the word behind them.  For each distinct span, a backward
sum turns piece weights into the chance of every next piece, so a random path is
a draw from the exact distribution over all segmentations.

To draw ``k`` distinct ones, every segmentation is thought to carry its log
probability plus Gumbel noise, and the k largest are wanted.  A best-first search
finds them without listing the rest: the best path's value is drawn first; all
other paths are grouped by where they first leave it, and the best value of each
group follows a Gumbel distribution cut off at the value of its parent.  The
group with the largest one holds the next segmentation, and is split in turn.

All noise comes from the row's key, so a repeated run gives the same result.
"""

from __future__ import annotations

import base64
import heapq
import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import hash_spans, scramble, slices, text_bytes
from tarmac.sources.tables import read_table

SPACE = "▁"  # stands for a space in the pieces of a vocabulary
_SIGN = 0xD800  # stands for that sign itself where a text holds it; no text can hold this one
_FIRST = np.uint64(0x9E3779B97F4A7C15)
_BELOW_ONE = 1 - 2.0**-28  # keeps a sum with a node's number below the next one
_KNOWN_SPANS = 250_000  # beyond it, a worker's lattices start anew; they are only a cache


@dataclass
class Vocabulary:
    """Pieces by id (text, or one byte), and the id of each text and byte."""

    pieces: list[str | bytes | None]
    ids: dict[str, int]
    bytes: list[int]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, single = [], [0] * 256
    for i in range(model.vocab_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(text[3:5], 16)]))
            single[pieces[-1][0]] = i
        else:
            pieces.append(None if model.is_control(i) or model.is_unknown(i) else text)
    return Vocabulary(pieces, {p: i for i, p in enumerate(pieces) if isinstance(p, str)}, single)


def _uniform(key: np.uint64, size: int, block: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the key, the block and their place only."""
    seed = scramble(np.array([key], np.uint64) + np.uint64((block + 1) * int(_FIRST) % 2**64))
    return _spread(seed + np.arange(size, dtype=np.uint64))


def _spread(seeds: np.ndarray) -> np.ndarray:
    return ((scramble(seeds * _FIRST) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Lattices:
    """Lattices of all spans met so far, as one table of edges.

    Each place in a span is a node; node 0 is every span's end.  Node n's edges
    are neighbours in ``mark``, which holds n plus the running sum of their chances.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        texts = [(i, p) for i, p in enumerate(vocabulary.pieces) if isinstance(p, str)]
        # Pieces are ordered by frequency, which by Zipf's law falls as their rank.
        self.log_weight = np.zeros(len(vocabulary.pieces))
        self.log_weight[[i for i, _ in texts]] = -np.log(np.arange(len(texts)) + 2.0)
        self.log_rare = -np.log(len(texts) + 2.0)
        # A trie: (state, character) leads to a state, which may end a piece.
        states, ends = {"": 0}, [-1]
        for i, text in texts:
            for n in range(1, len(text) + 1):
                if text[:n] not in states:
                    states[text[:n]] = len(ends)
                    ends.append(-1)
            ends[states[text]] = i
        moves = sorted((states[t[:-1]] << 21 | ord(t[-1]), n) for t, n in states.items() if t)
        self.moves, self.next = np.array(moves, np.int64).reshape(-1, 2).T.copy()
        self.ends = np.array(ends, np.int32)
        self.byte_ids = np.array(vocabulary.bytes, np.int32)
        self.clear()

    def clear(self) -> None:
        self.names, self.roots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.mark, self.chance = np.zeros(0), np.zeros(0, np.float32)
        self.target, self.piece = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.first = np.zeros(2, np.int64)  # each node's first edge, then the number of edges

    def _edges(self, code: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """From where to where each edge leads, its log weight and its piece; a character spelled in bytes is -1 less its code."""
        found, at, state, size = [], np.arange(len(code)), np.zeros(len(code), np.int64), 0
        single = np.zeros(len(code), bool)
        while len(at):
            key = state << 21 | code[at + size]
            move = np.minimum(np.searchsorted(self.moves, key), len(self.moves) - 1)
            known = self.moves[move] == key
            at, state, size = at[known], self.next[move[known]], size + 1
            piece = self.ends[state]
            whole = piece >= 0
            found.append((at[whole], at[whole] + size, self.log_weight[piece[whole]], piece[whole]))
            if size == 1:
                single[at[whole]] = True
            more = at + size < stop[at]
            at, state = at[more], state[more]
        at = np.flatnonzero(~single)
        sign = np.where(code[at] == _SIGN, ord(SPACE), code[at])
        found.append((at, at + 1, _utf8_size(sign) * self.log_rare, (-1 - sign).astype(np.int32)))
        start, end, weight, piece = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], weight[order], piece[order]

    def learn(self, names: np.ndarray, code: np.ndarray, sizes: np.ndarray) -> None:
        """Add the lattices of spans, given as their characters one after another and the number of each."""
        ends = np.cumsum(sizes)
        stop = np.repeat(ends, sizes)
        start, end, weight, piece = self._edges(code, stop)
        last = end == stop[start]
        # From the ends of all spans to their beginnings: the log of the total weight of all paths ahead.
        ahead, left = np.zeros(len(code) + 1), (stop - np.arange(len(code)))[start]
        order = np.argsort(left.astype(np.uint16) if len(left) and left.max() < 1 << 16 else left, kind="stable")  # short numbers sort fast
        borders = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            part = order[a:b]
            first = np.flatnonzero(np.diff(start[part], prepend=-1))
            ahead[start[part[first]]] = np.logaddexp.reduceat(weight[part] + np.where(last[part], 0, ahead[end[part]]), first)
        chance = np.exp(weight + np.where(last, 0, ahead[end]) - ahead[start])
        total, first = np.cumsum(chance), np.searchsorted(start, np.arange(len(code)))
        within = np.minimum(total - (total - chance)[first][start], 1)
        within[np.append(first[1:], len(start)) - 1] = 1
        base = len(self.first) - 1
        self.first = np.concatenate((self.first[:-1], len(self.mark) + first, [len(self.mark) + len(start)]))
        self.mark = np.concatenate((self.mark, base + start + within))
        self.chance = np.concatenate((self.chance, np.clip(chance, 1e-37, 1).astype(np.float32)))
        self.target = np.concatenate((self.target, np.where(last, 0, base + end).astype(np.int32)))
        self.piece = np.concatenate((self.piece, piece))
        names, roots = np.concatenate((self.names, names)), np.concatenate((self.roots, base + ends - sizes))
        order = np.argsort(names, kind="stable")
        self.names, self.roots = names[order], roots[order]

    def walk(self, roots: np.ndarray, which: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path for each root: all edges, path after path, and where each path begins.

        ``which`` orders the roots, so that neighbours in the table are looked up together.
        """
        at, seeds, steps, sizes = roots[which], seeds[which], [], np.zeros(len(roots), np.int64)
        while len(which):
            edge = np.searchsorted(self.mark, at + _spread(seeds) * _BELOW_ONE, side="right")
            steps.append((which, edge))
            sizes[which] += 1
            at = self.target[edge]
            going = at > 0
            at, which, seeds = at[going], which[going], seeds[going] + np.uint64(0x632BE59BD9B4E019)
        begins = np.concatenate(([0], np.cumsum(sizes)))
        out = np.zeros(begins[-1], np.int64)
        for k, (which, edge) in enumerate(steps):
            out[begins[which] + k] = edge
        return out, begins

    def others(self, edge: int, barred: tuple[int, ...]) -> list[int]:
        """The edges from where ``edge`` begins, but for itself and the barred ones."""
        node = int(np.searchsorted(self.first, edge, side="right")) - 1
        return [e for e in range(self.first[node], self.first[node + 1]) if e != edge and e not in barred]

    def turn(self, edge: int, barred: tuple[int, ...], noise: Iterator[float]) -> list[int]:
        """Another edge than the barred ones from where ``edge`` begins, and a random path from there to the span's end."""
        open_, path = self.others(edge, barred), []
        while open_:
            sums = np.cumsum(self.chance[open_])
            path.append(open_[min(int(np.searchsorted(sums, next(noise) * sums[-1])), len(open_) - 1)])
            node = int(self.target[path[-1]])
            open_ = range(self.first[node], self.first[node + 1])
        return path

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path."""
        ids = self.piece[edges]
        spelled = ids < 0
        if not spelled.any():
            return ids
        code = (-1 - ids[spelled]).astype("<u4")
        sizes = np.ones(len(ids), np.int64)
        sizes[spelled] = _utf8_size(code)
        ids, spelled = np.repeat(ids, sizes), np.repeat(spelled, sizes)
        ids[spelled] = self.byte_ids[np.frombuffer(code.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids


def _utf8_size(code: np.ndarray) -> np.ndarray:
    """How many bytes spell each character."""
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of these spans one after another, and how many each span has; broken ones become U+FFFD."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    taken = data[np.repeat(starts - stops + sizes, sizes) + np.arange(sizes.sum())]
    try:
        text = taken.tobytes().decode()
        lengths = np.add.reduceat(taken & 0xC0 != 0x80, stops - sizes, dtype=np.int64)
    except UnicodeDecodeError:
        raw = taken.tobytes()
        parts = [raw[a:b].decode("utf-8", "replace") for a, b in zip((stops - sizes).tolist(), stops.tolist(), strict=True)]
        text, lengths = "".join(parts), np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64), lengths


def _spans(texts: pa.Array, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """The root of every span of all texts, and where each text's spans begin."""
    data, rows = text_bytes(texts)
    space = data == 0x20
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[rows[:-1][np.diff(rows) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    first = np.isin(starts, rows[:-1])
    hashes = hash_spans(data, starts, ends)
    hashes[first] ^= _FIRST
    names, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    if len(lattices.names) > _KNOWN_SPANS:
        lattices.clear()
    new = np.ones(len(names), bool)
    if len(lattices.names):
        new = lattices.names[np.minimum(np.searchsorted(lattices.names, names), len(lattices.names) - 1)] != names
    if new.any():
        at = example[new]
        code, sizes = _characters(data, starts[at], ends[at])
        # The sign itself, where a text holds it, is not a space: it is spelled in bytes.
        code = np.where(code == ord(SPACE), _SIGN, np.where(code == 0x20, ord(SPACE), code))
        # A text begins with a space of its own.
        code = np.insert(code, (np.cumsum(sizes) - sizes)[first[at]], ord(SPACE))
        lattices.learn(names[new], code, sizes + first[at])
    return lattices.roots[np.searchsorted(lattices.names, names)][which], np.searchsorted(starts, rows)


@dataclass
class _Path:
    """A path through a text: its edges, where each span begins in it, and the log probability up to each edge."""

    edges: np.ndarray
    begins: np.ndarray
    logs: np.ndarray


def _groups(lattices: Lattices, path: _Path, step: int, barred: tuple[int, ...]) -> np.ndarray:
    """Chances, relative to the path up to ``step``, of leaving the path at that step or a later one.

    Later steps are left out once all of them together fall below the precision of a double.
    """
    size = 64
    while True:
        chance = lattices.chance[path.edges[step : step + size]].astype(np.float64)
        ahead = np.cumprod(chance)
        if ahead[-1] < 1e-25 or len(chance) < size:
            break
        size *= 4
    left = 1 - chance
    left[0] = lattices.chance[lattices.others(int(path.edges[step]), barred)].sum(dtype=np.float64)  # no rounding may be left over
    left[1:] *= ahead[:-1]
    return np.where(left > 1e-12 * np.concatenate(([1.0], ahead[:-1])), left, 0)


def _best(lattices: Lattices, key: np.uint64, paths: list[_Path], k: int) -> tuple[list[tuple[np.ndarray, float]], float]:
    """The k segmentations of one text with the largest noisy log probabilities, as edges and log probability; then the next value.

    ``paths`` are k independent random paths.
    """
    drawn = (x for block in count() for x in _uniform(key, 64, block).tolist())
    found, tie = [], 0
    queue = [(math.log(-math.log(next(drawn))), tie, None, 0, ())]
    while queue and len(found) < k:
        value, _, parent, step, barred = heapq.heappop(queue)
        path = paths[len(found)]
        if parent is not None:  # leave the parent's path at this step, by an edge not yet taken there
            span = int(np.searchsorted(parent.begins, step, side="right")) - 1
            middle = lattices.turn(int(parent.edges[step]), barred, drawn)
            rest = int(path.begins[span + 1])
            logs = parent.logs[step] + np.concatenate(([0.0], np.cumsum(np.log(lattices.chance[middle]))))
            path = _Path(np.concatenate((parent.edges[:step], middle, path.edges[rest:])),
                         np.concatenate((parent.begins[: span + 1], path.begins[span + 1 :] + (step + len(middle) - rest))),
                         np.concatenate((parent.logs[:step], logs[:-1], path.logs[rest:] + (logs[-1] - path.logs[rest]))))
        found.append((path.edges, float(path.logs[-1] - path.logs[0])))
        # All other paths of this group, by the step at which they leave this one.  The largest value of several
        # groups follows a Gumbel distribution around their joint mass, cut off at the value of their parent, and
        # falls to each in proportion to its mass.
        mass, limit, before = _groups(lattices, path, step, barred), -value, float(path.logs[step] - path.logs[0])
        for _ in range(k + 1 - len(found)):  # more of them cannot be among the k + 1 largest
            sums = np.cumsum(mass)
            if sums[-1] <= 0:
                break
            joint = before + math.log(sums[-1])
            limit = joint - math.log(math.exp(min(joint - limit, 700.0)) - math.log(next(drawn)))
            i = min(int(np.searchsorted(sums, next(drawn) * sums[-1])), len(sums) - 1)
            tie, mass[i] = tie + 1, 0
            heapq.heappush(queue, (-limit, tie, path, step + i, (*(barred if i == 0 else ()), int(path.edges[step + i]))))
    return found, -queue[0][0] if queue else -math.inf


_LATTICES: dict[int, Lattices] = {}


def sample_segmentations(documents: DataFrame, vocabulary: Vocabulary, k: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Up to ``k`` different segmentations of every whole text, drawn without replacement.

    Returns per segmentation: the document's id, ``sample`` (from 1), ``ids``,
    ``log_prob`` (natural, under the lattice's distribution), and
    ``log_inclusion``: the logarithm of the chance that a draw of this size holds
    it, given the largest value that was left out.  Sums over samples weighted by
    exp(log_prob - log_inclusion) estimate means over all segmentations.

    A null or empty text has one segmentation, without ids.  Repeated ids get
    the same noise.  Characters outside the vocabulary are spelled in bytes.
    """
    token = hash(tuple(vocabulary.ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _LATTICES.setdefault(token, Lattices(vocabulary)) if token not in _LATTICES else _LATTICES[token]
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                roots, rows = _spans(part.column("text"), lattices)
                keys = scramble(np.asarray(part.column("key")).view(np.uint64))
                place = np.arange(len(roots)) - np.repeat(rows[:-1], np.diff(rows))
                seeds = scramble(np.repeat(keys, np.diff(rows)) + place.astype(np.uint64))
                order, walks = np.argsort(roots, kind="stable"), []
                for r in range(k):
                    edges, begins = lattices.walk(roots, order, scramble(seeds + np.uint64(r)))
                    walks.append((edges, begins, np.concatenate(([0.0], np.cumsum(np.log(lattices.chance[edges]), dtype=np.float64)))))
                row, sample, ids, logs, inclusion = [], [], [], [], []
                for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                    paths = [_Path(e[g[a] : g[b]], g[a : b + 1] - g[a], x[g[a] : g[b] + 1]) for e, g, x in walks]
                    found, next_ = _best(lattices, keys[i], paths, k) if b > a else ([(np.zeros(0, np.int64), 0.0)], -math.inf)
                    for s, (edges, log) in enumerate(found):
                        row.append(i)
                        sample.append(s + 1)
                        ids.append(lattices.ids(edges))
                        logs.append(log)
                        above = min(log - next_, 700.0)
                        inclusion.append(above if above < -30 else float(np.log(-np.expm1(-np.exp(above)))))
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(sample, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)),
                     pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64())], ["id", "sample", "ids", "log_prob", "log_inclusion"])

    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double").withColumnRenamed("id", id_column)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a segmentation, without the space that every text begins with.

    Unknown and control pieces have no text, and broken characters become U+FFFD.
    The pieces are a constant of the query, so Spark joins them without Python.
    """
    pieces = [p.replace(SPACE, " ").encode() if isinstance(p, str) else p or b"" for p in vocabulary.pieces]
    listed = json.dumps([base64.b64encode(p).decode() for p in pieces])
    constant = F.from_json(F.lit(listed), "array<binary>").cast("array<string>")
    joined = F.make_valid_utf8(F.array_join(F.transform(ids, lambda i: F.get(constant, i)), ""))
    return F.substr(joined, F.lit(2))


def run_segmentation_sampling(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two segmentations of every text of ``documents``, with a checksum of the text that each decodes to.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default TOKENIZER_DIR names it.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    samples = sample_segmentations(read_table(spark, folder, "documents"), vocabulary)
    return samples.withColumn("text_crc32", F.crc32(decode(F.col("ids"), vocabulary)))
