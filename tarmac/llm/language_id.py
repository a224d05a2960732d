"""Language identification by a small convolutional network over bytes.

A text is cut into windows of 256 bytes, all of them, the last one padded.  In
each window, filters of two, three and four bytes slide over learned byte
vectors; the strongest answer of every filter feeds a softmax over the
languages.  A text's probabilities are the means over its windows, weighted by
their bytes.

The network is trained in numpy on the driver from a bounded sample (see
``fit``).  For prediction, the first layer is turned into tables of byte pairs,
so that a filter costs two lookups a byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER, text_bytes
from tarmac.sources.tables import read_table

WINDOW, WIDTHS, FILTERS, VECTOR = 256, (2, 3, 4), 12, 8
UNDETERMINED = "und"
_CHUNK = 2048  # windows scored at once


@dataclass
class LanguageModel:
    """Learned weights; ``languages[i]`` is the name of output i."""

    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, each window's row and its number of bytes."""
    sizes = np.diff(rows)
    per_row = -(-sizes // WINDOW)
    first = np.concatenate(([0], np.cumsum(per_row)))
    row = np.repeat(np.arange(len(sizes)), per_row)
    padded = np.zeros(first[-1] * WINDOW, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - rows[:-1], sizes)] = LOWER[data]
    place = np.arange(len(row)) - first[row]
    return padded.reshape(-1, WINDOW), row, np.minimum(WINDOW, sizes[row] - place * WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _train(windows: np.ndarray, target: np.ndarray, languages: list[str], epochs: int, seed: int = 7) -> LanguageModel:
    rng = np.random.default_rng(seed)
    n_out = len(languages)
    weights = [rng.normal(0, 0.5, (256, VECTOR)),
               *(rng.normal(0, (w * VECTOR) ** -0.5, (w, VECTOR, FILTERS)) for w in WIDTHS),
               np.zeros((len(WIDTHS), FILTERS)), rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, n_out)), np.zeros(n_out)]
    weights = [w.astype(np.float32) for w in weights]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, size = 0, 64
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), size):
            batch, truth = windows[order[at : at + size]], target[order[at : at + size]]
            vectors, kernels, bias, out, out_bias = weights[0], weights[1:-3], *weights[-3:]
            grads = [np.zeros_like(w) for w in weights]
            x, each = vectors[batch], np.arange(len(batch))[:, None]
            best, pooled = [], []
            for k, kernel in enumerate(kernels):
                w = WIDTHS[k]
                answer = sum(x[:, j : WINDOW - w + 1 + j] @ kernel[j] for j in range(w))
                best.append(answer.argmax(axis=1))
                pooled.append(np.take_along_axis(answer, best[-1][:, None], axis=1)[:, 0] + bias[k])
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = _softmax(active @ out + out_bias)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            grads[-2], grads[-1] = active.T @ error, error.sum(axis=0)
            back = (error @ out.T * (hidden > 0)).reshape(len(truth), len(WIDTHS), FILTERS)
            grads[-3] = back.sum(axis=0)
            for k, kernel in enumerate(kernels):
                place = best[k][:, :, None] + np.arange(WIDTHS[k])
                grads[k + 1] = np.einsum("bf,bfwv->wvf", back[:, k], x[each[:, :, None], place])
                np.add.at(grads[0], batch[each[:, :, None], place], back[:, k, :, None, None] * kernel.transpose(2, 0, 1))
            step += 1
            for w, g, m, s in zip(weights, grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, weights[0], weights[1:-3], *weights[-3:])


def _disguise(text: str, rng: np.random.Generator) -> str:
    """The text as if in another language: with other letters throughout, or with half of its own letters exchanged."""
    text = text.lower()
    letters = sorted({c for c in text if c.isalpha()})
    if rng.random() < 0.5:
        changed = [c for c in letters if rng.random() < 0.5]
        return text.translate({ord(a): str(b) for a, b in zip(changed, rng.permutation(changed), strict=True)})
    first = int(rng.choice([ord("a")] * 4 + [rng.integers(0x370, 0x770), rng.integers(0x900, 0xCF00)]))
    script = [chr(first + i) for i in rng.permutation(26)]
    if first == ord("a"):
        script += rng.permutation(list("àáâãäåæçèéêëìíîïñòóôõöøùúûüýčšžőłąęıığ")).tolist()
    return text.translate({ord(c): script[i % len(script)] for i, c in enumerate(letters)})


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
        per_language: int = 1000, epochs: int = 6, others: bool = False) -> LanguageModel:
    """Train on one excerpt of up to ``per_language`` texts of every language.

    The sample is the only part of the data that training sees: of each
    language's texts, dealt by a hash of the id into ``per_language`` cells,
    one a cell, and of it one window at a place that the hash picks.  Rows with
    a null text or language teach nothing.  Without any usable row the model
    knows no language and answers ``und``.

    With ``others``, the model also answers ``und`` for texts in languages that it has not learned.
    It learns that from the same excerpts with their letters exchanged.
    """
    text, key = F.col(text_column), F.xxhash64(F.col(id_column))
    start = F.pmod(key, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    sample = (labelled.where(text.isNotNull() & F.col(language_column).isNotNull() & text.rlike(r"\p{L}"))
              .groupBy(F.col(language_column).alias("language"), F.pmod(F.xxhash64(key), F.lit(per_language)).alias("cell"))
              .agg(F.min_by(F.substring(text, start, F.lit(WINDOW)), key).alias("excerpt")).orderBy("language", "cell").collect())
    excerpts = [(r.language, r.excerpt) for r in sample]
    if others:
        rng = np.random.default_rng(5)
        excerpts += [(UNDETERMINED, _disguise(r.excerpt, rng)) for r in sample]
    languages = sorted({language for language, _ in excerpts})
    windows = np.zeros((len(excerpts), WINDOW), np.uint8)
    for i, (_, text) in enumerate(excerpts):
        excerpt = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        windows[i, : len(excerpt)] = LOWER[excerpt]
    target = np.array([languages.index(language) for language, _ in excerpts], np.int64)
    return _train(windows, target, languages, epochs)


def _pair_tables(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """What each pair of bytes adds to every filter, as its first two and as its last two bytes."""
    tables = np.zeros((2, 256, 256, len(WIDTHS), FILTERS), np.float32)
    for k, kernel in enumerate(model.filters):
        for j in range(WIDTHS[k]):
            part = model.vectors @ kernel[j]
            tables[j // 2, :, :, k] += part[:, None] if j % 2 == 0 else part[None, :]
    return tuple(tables.reshape(2, 65536, -1))


def _predict(model: LanguageModel, tables: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> pa.Array:
    windows, row, size = _windows(*text_bytes(texts))
    total = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(windows), _CHUNK):
        part = windows[at : at + _CHUNK].astype(np.uint16)
        pairs = (part[:, :-1] << 8) | part[:, 1:]
        answer = tables[0][pairs[:, : WINDOW - 3]]
        answer += tables[1][pairs[:, 2:]]
        hidden = np.maximum(answer.max(axis=1) + model.filter_bias.reshape(-1), 0)
        chance = _softmax(hidden @ model.output + model.output_bias)
        np.add.at(total, row[at : at + _CHUNK], chance * size[at : at + _CHUNK, None])
    total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-300)
    names = pa.array(model.languages, pa.string()).take(pa.array(total.argmax(axis=1)))
    return pa.StructArray.from_arrays([names, pa.array(np.clip(total.max(axis=1), 0, 1))], ["lang", "score"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (the language's probability) for the whole text.

    A null text and one without any letter get ``und`` and 0.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    tables: list = []

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(_pair_tables(model))
        offsets = text_bytes(texts)[1]
        parts, first = [], 0
        while first < len(texts):  # bounds the memory of a batch of long texts
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (4 << 20), side="right")) - 1)
            parts.append(_predict(model, tables, texts.slice(first, last - first)))
            first = last
        return pa.concat_arrays(parts) if parts else _predict(model, tables, texts)

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(none)


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``; see ``language_of``."""
    found = documents.select(F.col(id_column), language_of(F.col(text_column), model).alias("found"))
    return found.select(id_column, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of them.

    ``held_out`` marks the quarter that training never sees.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
