"""Find passages of benchmarks in training documents, and take them out.

Texts count as sequences of words: runs of letters and digits, with A-Z as a-z
and everything outside ASCII as a letter.  A benchmark item leaves a window for
every run of ten words; a shorter item is one window.  The windows' hashes reach
every task, which looks up each window of its documents there and then compares
the words themselves, so a hit is never a mere collision.

Benchmarks are small beside the documents, yet nothing relies on it: they are
cut in blocks of bounded size, and the documents pass by one block after the
other.  No row is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tarmac.llm.words import Words, scramble, slices, split_words, text_bytes
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

LETTERS_AND_DIGITS = np.zeros(256, np.uint8)
LETTERS_AND_DIGITS[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = 1

WINDOW = 10
BLOCK_BYTES = 4 << 20  # benchmark text that one pass over the documents looks for
SPANS = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"


def _spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with a space after each, and where each begins; the last number is the end."""
    sizes = words.ends - words.starts
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))
    out = np.full(begin[-1], 0x20, np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(begin[:-1], sizes) + within] = words.data[np.repeat(words.starts, sizes) + within]
    return out.tobytes(), begin


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``size`` words that lie in one text, and the windows' hashes."""
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    first = np.flatnonzero(np.arange(len(ends)) + size <= ends)
    h = np.zeros(len(first), np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words.hashes[first + k]
    return first, scramble(h)


@dataclass
class _Passages:
    """Distinct windows in the order of their hashes; window j belongs to ``items[cut[j]:cut[j + 1]]``."""

    sizes: list[int]
    hashes: np.ndarray
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    cut: np.ndarray
    items: np.ndarray
    ids: pa.Array
    likely: np.ndarray  # by a hash's first bits, whether any window begins with them

    def window_of(self, h: int, at: int, words: bytes) -> int | None:
        """The window from ``at`` on that has this hash and these words."""
        while at < len(self.hashes) and self.hashes[at] == h:
            if self.text[self.starts[at] : self.ends[at]] == words:
                return at
            at += 1
        return None


def _passages(ids: pa.Array, texts: pa.Array, window: int) -> _Passages:
    words = split_words(texts, classes=LETTERS_AND_DIGITS)
    text, begin = _spaced(words)
    counts = np.diff(words.offsets)
    sizes = sorted({min(int(n), window) for n in counts if n})
    parts = []
    for size in sizes:
        first, h = _windows(words, size)
        item = np.searchsorted(words.offsets, first, side="right") - 1
        kept = (counts[item] == size) | (size == window)
        parts.append((h[kept], begin[first[kept]], begin[first[kept] + size], item[kept]))
    h, start, end, item = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else [np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 3

    known: dict[tuple[int, bytes], list[int]] = {}
    for i in np.argsort(h, kind="stable").tolist():
        known.setdefault((int(h[i]), text[start[i] : end[i]]), []).append(i)
    one = np.array([w[0] for w in known.values()], np.int64)
    members = [np.unique(item[w]) for w in known.values()]
    bits = max(10, len(known).bit_length() + 4)
    likely = np.zeros(1 << bits, bool)
    likely[h >> np.uint64(64 - bits)] = True
    return _Passages(sizes, h[one], text, start[one], end[one], np.concatenate(([0], np.cumsum([len(m) for m in members]))).astype(np.int64),
                     np.concatenate(members) if members else one, ids, likely)


def _hits(words: Words, passages: _Passages) -> Iterator[tuple[int, int, int]]:
    """Windows that occur: their first word, their size and which they are."""
    text, begin = _spaced(words)
    shift = np.uint64(65 - len(passages.likely).bit_length())
    for size in passages.sizes:
        first, h = _windows(words, size)
        some = np.flatnonzero(passages.likely[h >> shift])
        first, h = first[some], h[some]
        place = np.searchsorted(passages.hashes, h)
        some = np.flatnonzero(passages.hashes[np.minimum(place, len(passages.hashes) - 1)] == h)
        for i, at in zip(some.tolist(), place[some].tolist(), strict=True):
            a = int(first[i])
            found = passages.window_of(h[i], at, text[begin[a] : begin[a + size]])
            if found is not None:
                yield a, size, found


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Values as one list for each of ``n`` rows; ``rows`` rises."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), values)


def _search(passages: _Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, n = split_words(part.column("text"), classes=LETTERS_AND_DIGITS), len(part)
                first, size, which = np.array(list(_hits(words, passages)), np.int64).reshape(-1, 3).T
                row = np.searchsorted(words.offsets, first, side="right") - 1

                # Spans of earlier passes count on.
                spans, of = part.column("spans").flatten(), np.repeat(np.arange(n), np.asarray(part.column("spans").value_lengths()))
                step = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(step, np.concatenate((first, words.offsets[of] + np.asarray(spans.field("first")))), 1)
                np.add.at(step, np.concatenate((first + size, words.offsets[of] + np.asarray(spans.field("last")))), -1)
                hit, begins = np.cumsum(step)[:-1] > 0, np.zeros(len(step), bool)
                begins[words.offsets] = True  # a span ends with its text
                a = np.flatnonzero(hit & (begins[:-1] | ~np.insert(hit, 0, False)[:-1]))
                b = np.flatnonzero(hit & (begins[1:] | ~np.append(hit, False)[1:])) + 1
                of, texts = np.searchsorted(words.offsets, a, side="right") - 1, text_bytes(part.column("text"))[1]
                fields = {"first": a - words.offsets[of], "last": b - words.offsets[of], "start": words.starts[a] - texts[of], "end": words.ends[b - 1] - texts[of]}

                lists = [passages.items[passages.cut[w] : passages.cut[w + 1]] for w in which.tolist()]
                pairs = np.unique(np.repeat(row, [len(x) for x in lists]) * (len(passages.ids) + 1) + np.concatenate([np.zeros(0, np.int64), *lists]))
                rows, item = np.divmod(pairs, len(passages.ids) + 1)
                before = part.column("items")
                rows = np.concatenate((np.repeat(np.arange(n), np.asarray(before.value_lengths())), rows))
                order = np.argsort(rows, kind="stable")
                items = pa.concat_arrays([before.flatten(), passages.ids.take(pa.array(item))]).take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text"), pa.array(np.diff(words.offsets)),
                     _lists(of, n, pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in fields.values()], list(fields))),
                     _lists(rows[order], n, items)],
                    ["id", "text", "n_words", "spans", "items"])
    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where windows of benchmark items occur in documents.

    Returns per document: its id, ``text``, ``n_words``, ``spans`` (of words in
    any occurrence: the first word, the one after the last, and the same in
    UTF-8 bytes) and ``items`` (distinct ids of items with such windows).

    Texts without words, null ones included, hold and leave no windows.  Repeated
    documents each keep their row; repeated items count once.  Other columns are
    left out.  Every block of benchmark text beyond the first costs one more pass
    over the documents, stored in the shared folder in between.
    """
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    schema = StructType([
        StructField("id", documents.schema[id_column].dataType), StructField("text", documents.schema[text_column].dataType),
        StructField("n_words", LongType()), StructField("spans", ArrayType(StructType([StructField(c, LongType()) for c in ("first", "last", "start", "end")]))),
        StructField("items", ArrayType(items.schema["id"].dataType))])
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                             F.array().cast(SPANS).alias("spans"), F.array().cast(schema["items"].dataType).alias("items"))
    for block in range(blocks):
        if block:
            shared_folder(documents.sparkSession)
            found = found.checkpoint()
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        ids, texts = (some.column(c).combine_chunks() for c in ("id", "text"))
        found = found.mapInArrow(_search(_passages(ids, texts, window)), schema)
    return found.withColumn("items", F.array_distinct("items")).withColumnRenamed("id", id_column)


def words_hit(spans: Column) -> Column:
    """How many words the spans of a document hold."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without its spans; what stood between words stays."""
    data, end = text.cast("binary"), F.octet_length(text).cast("bigint")
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(end))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")


def decontaminate(documents: DataFrame, benchmark: DataFrame, most: float = 0.5, **columns: str) -> DataFrame:
    """Documents (id and text) without benchmark passages.

    Those with more than the share ``most`` of their words in such passages go
    altogether; others lose the passages and keep the rest of their text.
    """
    found = find_passages(documents, benchmark, **columns)
    clean = F.when(F.size("spans") > 0, without_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return (found.where(words_hit(F.col("spans")) <= most * F.col("n_words"))
            .select(columns.get("id_column", "doc_id"), clean.alias(columns.get("text_column", "text"))))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` lie in passages of ``benchmark``, and a digest of the items they come from."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", words_hit(F.col("spans")).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
