"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of lengths, one number for each length up to the limit,
reaches the driver.  There, ``plan_sequences`` solves a covering program over
configurations, which are lists of lengths that share one sequence:

* Every length has a price, its share of a sequence times a factor that falls
  exponentially with the part of its documents covered so far (multiplicative
  weights).
* A knapsack over the prices tells the dearest configuration around each length.
  Those next to the dearest of all are used, so far as their lengths lag behind.
* After all steps, each configuration's amount is rounded up or down at random.
  What this leaves is packed best fit, longest first, also into gaps.

The plan's size depends on the number of lengths, not on that of documents.
Spark then numbers the documents of every length and looks up each one's place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER, hash_spans, scramble, slices, split_words
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

END_OF_TEXT = 1
_STEPS = 60  # in which all lengths get covered
_TILT = 0.3  # how much dearer a length gets that lags behind by all its documents, as a logarithm
_NEAR = 0.002  # configurations so much below the dearest are used too
_SLICE_BYTES = 1 << 20  # text tokenised at once; more would only take more memory
_SHARES = 64  # numbering splits the documents of one length into so many windows

Run = tuple[int, int]  # so many documents of one length


def _dearest(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room, the highest price of lengths that fit, and one length of such a list (0: none)."""
    best, pick = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        worth = prices[1 : room + 1] + best[room - 1 :: -1]
        pick[room] = 1 + worth.argmax()
        best[room] = worth[pick[room] - 1]
        if best[room] <= best[room - 1]:  # a smaller room does as well
            best[room], pick[room] = best[room - 1], pick[room - 1]
    return best, pick


def configurations(lengths: np.ndarray, counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fractional packing: how often each configuration is used; its lengths are ``members[cut[i]:cut[i + 1]]``."""
    covered, place = np.zeros(len(lengths)), np.zeros(limit + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    tokens, used = (lengths * counts).sum(), []
    for step in range(1, _STEPS + 1):
        prices = np.full(limit + 1, -np.inf)
        prices[lengths] = lengths / limit * np.exp(_TILT * (step / _STEPS - covered))
        best, pick = _dearest(prices)
        found = first = lengths[prices[lengths] + best[limit - lengths] >= (1 - _NEAR) * best[limit]]
        owner, room, parts = np.arange(len(first)), np.full(len(first), limit), []
        while len(found):
            parts.append((owner, found))
            room = room - found
            more = pick[room] > 0
            owner, room = owner[more], room[more]
            found = pick[room]
        owner, members = (np.concatenate(x) for x in zip(*parts, strict=True))
        amount = counts[place[first]] * np.maximum(step / _STEPS - covered[place[first]], 1e-9)
        amount *= tokens / _STEPS / (amount[owner] * members).sum()
        covered += np.bincount(place[members], amount[owner], len(lengths)) / counts
        name = np.zeros(len(first), np.uint64)  # the same for the same lengths in any order
        np.add.at(name, owner, scramble(members.astype(np.uint64)))
        used.append((name, amount, np.bincount(owner), members[np.argsort(owner, kind="stable")]))
    names, amounts, sizes, members = (np.concatenate(x) for x in zip(*used, strict=True))
    _, one, which = np.unique(names, return_index=True, return_inverse=True)
    ends = np.cumsum(sizes)
    members = np.concatenate([members[ends[i] - sizes[i] : ends[i]] for i in one])
    return np.bincount(which, amounts), members, np.concatenate(([0], np.cumsum(sizes[one])))


def _best_fit(left: dict[int, int], limit: int, plan: list[tuple[int, list[Run]]]) -> list[tuple[int, list[Run]]]:
    """Add what is left to a plan by best fit, longest first, for many equal documents and equal sequences at once."""
    by_room: dict[int, list[tuple[int, list[Run]]]] = {}
    for copies, runs in plan:
        by_room.setdefault(limit - sum(length * n for length, n in runs), []).append((copies, runs))
    for length in sorted(left, reverse=True):
        count = left[length]
        for room in [r for r in sorted(by_room) if r >= length]:
            groups, fit = by_room.pop(room), room // length
            while groups and count:
                copies, runs = groups.pop()
                full = min(copies, count // fit)
                if full:
                    by_room.setdefault(room - fit * length, []).append((full, [*runs, (length, fit)]))
                    count -= full * fit
                if full < copies and count:
                    by_room.setdefault(room - count * length, []).append((1, [*runs, (length, count)]))
                    full, count = full + 1, 0
                if full < copies:
                    groups.append((copies - full, runs))
            if groups:
                by_room.setdefault(room, []).extend(groups)
            if not count:
                break
        fit = limit // length
        if count // fit:
            by_room.setdefault(limit - fit * length, []).append((count // fit, [(length, fit)]))
        if count % fit:
            by_room.setdefault(limit - count % fit * length, []).append((1, [(length, count % fit)]))
    return [group for groups in by_room.values() for group in groups]


def plan_sequences(histogram: dict[int, int], limit: int, seed: int = 3) -> list[tuple[int, list[Run]]]:
    """Groups of equal sequences: how many there are, and the runs of equal lengths in each.

    ``histogram`` maps lengths from 1 to ``limit`` to how often they occur.
    """
    left = {length: count for length, count in sorted(histogram.items()) if count}
    if not left:
        return []
    amounts, members, cut = configurations(np.array(list(left)), np.array(list(left.values()), np.float64), limit)
    copies = np.floor(amounts + np.random.default_rng(seed).random(len(amounts))).astype(np.int64)
    plan = []
    for i in np.argsort(-amounts, kind="stable"):
        runs = list(Counter(members[cut[i] : cut[i + 1]].tolist()).items()) if copies[i] else []
        n = min([int(copies[i]), *(left[length] // times for length, times in runs)])
        if n:
            plan.append((n, runs))
            for length, times in runs:
                left[length] -= n * times
    return _best_fit({length: count for length, count in left.items() if count}, limit, plan)


def _places(plan: list[tuple[int, list[Run]]]) -> np.ndarray:
    """Columns: length, first document number, documents of a run, first sequence, offset; sorted by the first two."""
    rows, numbered, sequence = [], {}, 0
    for copies, runs in plan:
        offset = 0
        for length, n in runs:
            first = numbered.get(length, 0)
            rows.append((length, first, n, sequence, offset))
            numbered[length] = first + n * copies
            offset += length * n
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


@dataclass
class _Vocabulary:
    """Token ids of the words met so far, found by the words' hashes."""

    tokenizer: object
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    limit = 1 << 19  # beyond it, the words start anew; they are only a cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of all texts, and the offsets of the texts.

        The tokenizer never joins tokens over white space, so words can be
        encoded on their own.  It lower-cases, except for special tokens.
        """
        words = split_words(texts, lower=False)
        if b"<|" not in words.data.tobytes():
            words.data = LOWER[words.data]
            words.hashes = hash_spans(words.data, words.starts, words.ends)
        names, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self.hashes, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        place = np.searchsorted(self.hashes, names)
        known = np.zeros(len(names), bool)
        known[place < len(self.hashes)] = self.hashes[place[place < len(self.hashes)]] == names[place < len(self.hashes)]
        if not known.all():
            self._learn(names[~known], words, first[~known])
            place = np.searchsorted(self.hashes, names)
        sizes = np.diff(self.starts)[place][which]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[place][which] - ends[:-1], sizes)]
        return ids, ends[words.offsets]

    def _learn(self, names: np.ndarray, words, first: np.ndarray) -> None:
        data = words.data.tobytes()
        new = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        sizes = np.concatenate((np.diff(self.starts), np.fromiter(map(len, lists), np.int64, len(lists))))
        ids = np.concatenate((self.ids, np.array([i for x in lists for i in x], np.uint32)))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        hashes = np.concatenate((self.hashes, names))
        order = np.argsort(hashes, kind="stable")
        self.hashes, sizes = hashes[order], sizes[order]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        self.ids = ids[np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], sizes)]
        self.starts = ends


_VOCABULARIES: dict[int, _Vocabulary] = {}


def _vocabulary(definition: str) -> _Vocabulary:
    """One for each Python worker and tokenizer, since workers serve many tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _VOCABULARIES:
        from tokenizers import Tokenizer

        _VOCABULARIES[key] = _Vocabulary(Tokenizer.from_str(definition))
    return _VOCABULARIES[key]


def token_pieces(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with id 1, and cut only those longer than ``limit`` tokens.

    Returns per piece: the document's id, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, the ``ids``.  A
    null or empty text is its end token alone.  ``tokenizer_file`` defines a
    tokenizer that never joins tokens over white space; the driver reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                ids, ends = vocabulary.encode(part.column("text"))
                ids, ends = np.insert(ids, ends[1:], END_OF_TEXT), ends + np.arange(len(ends))
                rows, starts, sizes, sums = [], [], [], []
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    for at in range(a, b, limit):
                        rows.append(i)
                        starts.append(at - a)
                        sizes.append(min(limit, b - at))
                        sums.append(zlib.crc32(ids[at : at + sizes[-1]].tobytes()))
                start = np.array(starts, np.int64)
                columns = [part.column("id").take(pa.array(rows, pa.int64())), pa.array((start // limit).astype(np.int32)),
                           pa.array(start), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                if with_ids:  # the pieces lie one after the other
                    columns.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, limit: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of given ``length`` (1 to ``limit``).

    Sequences have no gaps, and ids run from 0.  The columns in ``order`` tell
    pieces of one length apart.  An empty table stays empty.
    """
    shared_folder(pieces.sparkSession)
    pieces = pieces.checkpoint()
    plan = plan_sequences({r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, limit)
    length, first, run, sequence, offset = _places(plan)
    key = length << 44 | first

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = np.asarray(lengths), np.asarray(numbers)
        at = np.searchsorted(key, size << 44 | number, side="right") - 1
        copy, within = np.divmod(number - first[at], run[at])
        return pa.StructArray.from_arrays([pa.array(sequence[at] + copy), pa.array(offset[at] + within * size)], ["sequence_id", "offset"])

    share = F.pmod(F.xxhash64(*order), F.lit(_SHARES))
    counts = pieces.groupBy("length", share.alias("share_")).agg(F.count("*").alias("n_"))
    before = counts.select("length", "share_", (F.sum("n_").over(Window.partitionBy("length").orderBy("share_")) - F.col("n_")).alias("before_"))
    numbered = (pieces.withColumn("share_", share).join(before, ["length", "share_"])
                .withColumn("number_", F.row_number().over(Window.partitionBy("length", "share_").orderBy(*order)) - 1 + F.col("before_")))
    return (numbered.withColumn("place_", place("length", "number_"))
            .select(*pieces.columns, F.col("place_.sequence_id").alias("sequence_id"), F.col("place_.offset").alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def run_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of at most 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, folder, "documents"), tokenizer))
