"""Words of Arrow text columns as numpy arrays.

Operators that look at every word of every text work on whole Arrow batches:
a column's bytes stay one buffer, words are spans of it, and each word is known
by a 64-bit hash of its bytes.  That costs tens of nanoseconds a word where a
Python loop costs microseconds.  A word is a run of bytes outside 0x20 and
0x09-0x0D, so UTF-8 letters of any script stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The class of each byte: 0 separates words, and a change of class begins a new one.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
# As WORDS, but signs are apart from letters, digits and bytes of other scripts.
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 4 << 20
LONG_WORD = 512

_M1, _M2, _M3 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)
_S33 = np.uint64(33)
# Keeps the first n bytes of a little-endian 8-byte word.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> _S33)
    x = x * _M1
    x ^= x >> _S33
    x *= _M2
    x ^= x >> _S33
    return x


@dataclass
class Words:
    """``hashes[offsets[i]:offsets[i + 1]]`` are row i's words in order; word j is ``data[starts[j]:ends[j]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array and the offsets of its rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text, or one longer row."""
    offsets = text_bytes(batch.column(column))[1]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[starts[i]:ends[i]]``."""
    lengths = ends - starts
    out = lengths.astype(np.uint64) * _M3
    if len(starts) == 0:
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded.data, strides=(1,))
    which = np.flatnonzero(lengths <= LONG_WORD)
    at, left, h = starts[which], lengths[which], out[which]
    while len(which):
        h = scramble(h ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        if not more.all():
            out[which[~more]] = h[~more]
            which, at, left, h = which[more], at[more], left[more], h[more]
        at, left = at + 8, left - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def split_words(column: pa.Array, lower: bool = True, classes: np.ndarray = WORDS) -> Words:
    """The words of every text of a column; with ``lower``, A-Z count as a-z."""
    data, rows = text_bytes(column)
    if lower:
        data = LOWER[data]
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[rows] = True  # words end where their text ends
    borders = np.flatnonzero(change)
    solid = kind[borders[:-1]] > 0
    starts, ends = borders[:-1][solid], borders[1:][solid]
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, rows), data, starts, ends)


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as Spark's bigint."""
    return x.view(np.int64)
