"""Find spelling variants of a corpus' words, and the common form behind each.

Two words are near if one character inserted, deleted or replaced turns one into
the other.  That changes few letter counts: one group of letters may gain one
(surplus) and one may lose one (deficit).  So words stand in a trie by their
length and then by how often each group of letters occurs in them.  A search goes
down two branches at once, spends the surplus and the deficit where their counts
differ, and gives up when it would need more.  Only words of leaves that it
reaches are compared letter by letter.

The trie's upper levels divide the words among tasks: each task holds one branch
and visits those that the budget allows.  How many levels do so depends on the
number of words, so branches stay small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import hash_spans, slices, text_bytes
from tarmac.session import shared_folder

# Letters whose counts make up a level each; all others are one more. Frequent letters are spread.
GROUPS = ("e", "t", "a", "i", "n", "o", "s", "r", "h", "l", "u", "dk", "cjv", "mwx", "gyz", "fbpq")
BRANCH = 50_000  # words of one branch, at most, unless even all levels leave more
PAIRS = 1 << 18  # pairs of branches or words looked at together

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, rows = text_bytes(part.column("text"))
            data = _LOWER[data]
            wide = data == 0xC3  # in UTF-8, the first of two bytes of U+00C0 to U+00FF
            letter = np.concatenate(([False], _LETTERS[data] | wide, [False]))
            letter[2:-1] |= wide[:-1]
            change = letter[1:] != letter[:-1]
            inner = rows[(rows > 0) & (rows < len(data))]
            meet = inner[letter[inner] & letter[inner + 1]]  # words of neighbouring texts
            starts = np.sort(np.concatenate((np.flatnonzero(change & letter[1:]), np.unique(meet))))
            ends = np.sort(np.concatenate((np.flatnonzero(change & letter[:-1]), np.unique(meet))))
            _, first, n = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])


def count_words(documents: DataFrame, text_column: str = "text", letters: int = 6, times: int = 5) -> DataFrame:
    """(word, n) of all words with so many letters and occurrences at least.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.  A null text has none.
    """
    found = documents.select(F.col(text_column).alias("text")).mapInArrow(_count, "word string, n bigint")
    return found.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _codes(words: pa.Array) -> np.ndarray:
    """Words of one length as rows of code points, in bytes if these are enough."""
    words = np.array(words.to_pylist(), dtype=str)
    codes = words.view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


class _Trie:
    """Words in the order of their letter-group counts; node i of a level has parent and count ``keys[i]``."""

    def __init__(self, codes: np.ndarray):
        group = np.full(int(codes.max(initial=0)) + 1, len(GROUPS))
        for g, letters in enumerate(GROUPS):
            group[[c for c in map(ord, letters) if c < len(group)]] = g
        counts = np.stack([(group[codes] == g).sum(axis=1) for g in range(len(GROUPS) + 1)], axis=1)
        self.order = np.lexsort(counts.T[::-1])
        self.codes, node, self.levels = codes[self.order], np.zeros(len(codes), np.int64), []
        for count in counts[self.order].T:
            keys, node = np.unique(node << 32 | count, return_inverse=True)
            self.levels.append(keys)
        self.leaves = np.searchsorted(node, np.arange(len(self.levels[-1]) + 1))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _leaf_pairs(a: _Trie, b: _Trie, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of both tries between which b's counts exceed a's by the budget at most, depth first."""
    zero = np.zeros(1, np.int64)
    stack = [(0, zero, zero, zero + surplus, zero + deficit)]
    while stack:
        level, x, y, more, less = stack.pop()
        if level == len(a.levels):
            yield x, y
            continue
        first = np.searchsorted(a.levels[level], x << 32)
        sizes = np.searchsorted(a.levels[level], (x + 1) << 32) - first
        below, y, more, less = _spread(first, sizes), *(np.repeat(v, sizes) for v in (y, more, less))
        count, parts = a.levels[level][below] & 0xFFFFFFFF, []
        for step in (-1, 0, 1):
            want = (y << 32) + count + step
            at = np.searchsorted(b.levels[level], want)
            fits = (b.levels[level][np.minimum(at, len(b.levels[level]) - 1)] == want) & (count + step >= 0)
            fits &= (more > 0) if step > 0 else (less > 0) if step < 0 else True
            parts.append((below[fits], at[fits], more[fits] - (step > 0), less[fits] - (step < 0)))
        found = [np.concatenate(v) for v in zip(*parts, strict=True)]
        stack += [(level + 1, *(v[i : i + PAIRS] for v in found)) for i in range(0, len(found[0]), PAIRS)]


def near_words(a: _Trie, b: _Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words, as places in the tries' orders; words of b are as long as those of a, or one longer."""
    length, longer = a.codes.shape[1], b.codes.shape[1] - a.codes.shape[1]
    most = max(1, PAIRS * 8 // length)
    for x, y in _leaf_pairs(a, b, 1, 1 - longer):
        wide = b.leaves[y + 1] - b.leaves[y]
        sizes = (a.leaves[x + 1] - a.leaves[x]) * wide
        ends = np.cumsum(sizes)
        for at in range(0, int(sizes.sum()), most):  # all pairs of the leaves' words, some at a time
            number = np.arange(at, min(at + most, int(ends[-1])))
            leaf = np.searchsorted(ends, number, side="right")
            i, j = np.divmod(number - ends[leaf] + sizes[leaf], wide[leaf])
            i, j = i + a.leaves[x[leaf]], j + b.leaves[y[leaf]]
            p, q = a.codes[i], b.codes[j]
            if longer:  # equal before the inserted character, and after it
                before = np.logical_and.accumulate(p == q[:, :-1], axis=1).sum(axis=1)
                after = np.logical_and.accumulate((p == q[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                near = before + after >= length
            else:
                near = (p != q).sum(axis=1) == 1
            yield i[near], j[near]


def _branch(rows: pa.Table) -> pa.Table:
    """For each word with near ones among a branch and its visitors: how many, and the most frequent."""
    rows = rows.combine_chunks()
    words, n, home = rows.column("word").chunk(0), rows.column("n").to_numpy(), rows.column("home").to_numpy()
    length = rows.column("letters").to_numpy()
    found = [(np.zeros(0, np.int64),) * 2]
    if home.any():
        own = np.flatnonzero(home)
        branch = _Trie(_codes(words.take(pa.array(own))))
        for more in (0, 1):
            others = np.flatnonzero(length == length[own[0]] + more)
            if len(others):
                visited = _Trie(_codes(words.take(pa.array(others))))
                for i, j in near_words(branch, visited):
                    i, j = own[branch.order[i]], others[visited.order[j]]
                    once = ~home[j] | (i < j)
                    found += [(i[once], j[once]), (j[once], i[once])]
    word, near = (np.concatenate(x) for x in zip(*found, strict=True))
    best = np.empty(len(words), np.int64)  # frequent words first, equal ones in the order of their letters
    best[np.asarray(pc.sort_indices(rows.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]))] = np.arange(len(words))
    order = np.lexsort((best[near], word))
    word, near = word[order], near[order]
    which, first, count = np.unique(word, return_index=True, return_counts=True)
    take = lambda i: words.take(pa.array(i))
    return pa.table({"word": take(which), "n_near": pa.array(count, pa.int64()), "form": take(near[first]), "form_n": pa.array(n[near[first]], pa.int64())})


def _path(levels: int) -> Column:
    """A word's length and its first letter-group counts."""
    return F.array(F.length("word"), *(F.length("word") - F.length(F.translate("word", g, "")) for g in GROUPS[:levels]))


def _visits(levels: int) -> list[list[int]]:
    """How far the branches that a word visits lie below its own: near words may be there that are shorter, or as long but before it."""
    one = [[int(i == k) for i in range(levels)] for k in range(levels)]
    moved = [[a - b for a, b in zip(one[i], one[k], strict=True)] for i, k in combinations(range(levels), 2)]
    return [[0, *s] for s in [*one, *moved]] + [[1, *s] for s in [[0] * levels, *one]]


def near_counts(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct ``word``s with near ones: how many, and the one of largest ``n``."""
    levels, most = 1, None
    while most is None or (most > BRANCH and levels < len(GROUPS)):
        levels += 1
        most = words.groupBy(_path(levels).alias("branch")).count().agg(F.max("count")).first()[0] or 0
    rows = words.select("word", "n", F.length("word").alias("letters"), _path(levels).alias("path"))
    visits = F.transform(F.lit(_visits(levels)), lambda step: F.zip_with("path", step, lambda count, less: count - less))
    dealt = rows.select(F.col("path").alias("branch"), "word", "n", "letters", F.lit(True).alias("home")).union(
        rows.select(F.explode(visits), "word", "n", "letters", F.lit(False)))
    found = dealt.groupBy("branch").applyInArrow(_branch, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form: follow forms to the last, in steps that double."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The common form of each of the distinct ``word``s, given how often each occurs (``n``).

    A word's form is its near word of largest n (of equal ones, the first in code
    point order), if that is at least ``times`` the word's own n.  Returns per
    word: ``form`` (or null), ``root`` (the last of the forms that follow from
    it; the word itself without any), ``n``, ``n_near`` (near words) and
    ``form_n`` (the form's n).  An empty table stays empty.
    """
    shared_folder(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    found = words.join(near_counts(words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                         F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
