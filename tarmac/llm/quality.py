"""Text quality from random-indexing word vectors and a small calibrated network.

1. Word vectors: every word owns a fixed random index vector with one +1 and
   one -1.  A word's vector is the sum of the index vectors of its neighbours,
   two to each side, over all documents.  Words are hashed into a fixed number
   of rows, so the table has one size however large the corpus is, and the sums
   are whole numbers, so they do not depend on the order of tasks.
2. A document is the mean of its words' vectors, over the whole text.
3. A network with one hidden layer learns the labels of a bounded sample, and a
   temperature fitted on rows that it has not seen turns its output into
   probabilities.

Signs count as words of their own and letter case is kept, since both tell tidy
prose from debris.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import WORDS_AND_SIGNS, Words, slices, split_words
from tarmac.sources.tables import read_table

ROWS, SIZE, REACH = 1 << 13, 32, 2
HIDDEN = 16


@dataclass
class QualityModel:
    """Word vectors, the network's weights (inputs are standardised first) and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts, lower=False, classes=WORDS_AND_SIGNS)
    return words, (words.hashes % np.uint64(ROWS)).astype(np.int64)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of every word vector, one row per word row that occurs."""
    total = np.zeros(ROWS * SIZE, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            words, row = _words(part.column("text"))
            plus = ((words.hashes >> np.uint64(40)) % np.uint64(SIZE)).astype(np.int64)
            minus = (plus + 1 + ((words.hashes >> np.uint64(50)) % np.uint64(SIZE - 1)).astype(np.int64)) % SIZE
            text = np.repeat(np.arange(len(part)), np.diff(words.offsets))
            for gap in range(1, REACH + 1):
                near = np.flatnonzero(text[gap:] == text[:-gap])
                for ours, theirs in ((near, near + gap), (near + gap, near)):
                    base = row[ours] * SIZE
                    total += np.bincount(base + plus[theirs], minlength=len(total))
                    total -= np.bincount(base + minus[theirs], minlength=len(total))
    table = total.reshape(ROWS, SIZE)
    used = np.flatnonzero(table.any(axis=1))
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, k]) for k in range(SIZE))],
                                         ["row", *(f"v{k}" for k in range(SIZE))])


def word_vectors(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Vectors of unit length for all word rows, summed over every document; zeros where no word fell."""
    names = [f"v{k}" for k in range(SIZE)]
    sums = (documents.select(F.col(text_column).alias("text"))
            .mapInArrow(_neighbour_sums, "row bigint, " + ", ".join(f"{n} bigint" for n in names))
            .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)))
    table = np.zeros((ROWS, SIZE))
    for r in sums.toLocalIterator():  # at most ROWS rows
        table[r.row] = r[1:]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def _pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    pooled = [np.zeros((0, SIZE))]
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        words, row = _words(part.column("text"))
        sums = np.zeros((len(part), SIZE))
        filled = np.flatnonzero(np.diff(words.offsets))
        if len(filled):
            sums[filled] = np.add.reduceat(vectors[row], words.offsets[filled], axis=0)
        pooled.append(sums / np.maximum(np.diff(words.offsets), 1)[:, None])
    return np.concatenate(pooled)


def _logits(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    return np.maximum(x @ weights[0] + weights[1], 0) @ weights[2] + weights[3]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 5) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, SIZE**-0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden = np.maximum(x @ weights[0] + weights[1], 0)
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - y) / len(y)
        back = np.outer(error, weights[2]) * (hidden > 0)
        grads = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return weights


def _temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output under which unseen labels are likeliest."""
    choices = np.exp(np.linspace(np.log(0.25), np.log(8), 71))
    loss = [np.mean(np.logaddexp(0, z / t) - y * z / t) for t in choices]
    return float(choices[int(np.argmin(loss))]) if len(z) else 1.0


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", sample: int = 10_000) -> QualityModel:
    """Learn word vectors from all of ``documents`` and the network from labelled ones.

    ``labels`` holds ids and labels 0 or 1; other labels and unknown ids teach
    nothing.  ``sample`` bounds the labelled rows used: those whose ids have the
    smallest hashes.  A fifth of them only sets the temperature.  With no usable
    label every score is 0.5.
    """
    vectors = word_vectors(documents, text_column)
    key = F.xxhash64(F.col(id_column).cast("bigint"))
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column), F.col(label_column).alias("label_"), key.alias("key_"))
              .orderBy("key_", "label_").limit(sample))
    rows = (documents.select(F.col(id_column), F.col(text_column).alias("text_")).join(F.broadcast(chosen), id_column)
            .select("key_", "label_", _pooled(vectors)(F.col("text_")).alias("x")).orderBy("key_", "label_").collect())
    x, y = np.array([r.x for r in rows]).reshape(-1, SIZE), np.array([r.label_ for r in rows], np.float64)
    centre, spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(SIZE), np.ones(SIZE))
    if not len(x):
        return QualityModel(vectors, centre, spread, [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    x = (x - centre) / spread
    unseen = np.arange(len(x)) % 5 == 4
    weights = _train(x[~unseen], y[~unseen])
    return QualityModel(vectors, centre, spread, weights, _temperature(_logits(x[unseen], weights), y[unseen]))


def _pooled(vectors: np.ndarray):
    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        x = _pool(vectors, texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * SIZE, pa.int32()), pa.array(x.ravel()))
    return pooled


def quality_of(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text has label 1; a null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = (_pool(model.vectors, texts) - model.centre) / model.spread
        return pa.array(_sigmoid(_logits(x, model.weights) / model.temperature), pa.float64())
    return score(text)


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` and ``predicted`` (1 from a score of 0.5 on)."""
    scored = documents.select(F.col(id_column), quality_of(F.col(text_column), model).alias("score"))
    return scored.select(id_column, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text of ``documents``, learned from the labels of two thirds of the ids.

    ``held_out`` marks the other third, whose labels training never sees.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
