"""Benchmark passages, conversation repair and spelling variants against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re

import pytest

from tarmac.llm import conversation_repair, decontamination, spelling


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# Benchmark passages

ITEM = "The Quick-brown fox, 12 times; jumps over a lazy dog's back every ÉTÉ day"


def passages(documents, items, window=10):
    """For each document: its words, those in occurrences of windows, and the items with such windows."""
    word = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
    windows, out = {}, {}
    for name, text in items:
        words = word.findall(lower(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[k : k + size]), set()).add(name)
    for name, text in documents:
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out[name] = len(words), hit, found
    return out


@pytest.fixture(scope="module")
def benchmark_case(spark):
    rng = random.Random(1)
    lexicon = ["ab", "Ab", "été", "x1", "日本", "you", "C"]
    items = [("a", ITEM), ("b", "two words"), ("c", None), ("d", "?!"), ("e", ITEM), ("f", " ".join(rng.choices(lexicon, k=14))), ("f", "x1 x1 x1"), ("a", ITEM)]
    texts = [None, "", "-", ITEM, f"before {ITEM.lower()}\n\nand after, TWO--words", f"{ITEM} {ITEM}", ITEM[:40], "two", "words two", "x1", "word " * 30_000 + ITEM, "two words"]
    texts += [" ".join(rng.choices(lexicon, k=60)) for _ in range(40)] + [f"so {items[5][1]}. x1 x1, x1"]
    documents = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "7", "7") for i, t in documents], "doc_id bigint, text string, id string, spans string").repartition(3)
    return documents, items, frame, spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 40])
def test_passages_are_found_as_by_brute_force(benchmark_case, block_bytes):
    documents, items, frame, benchmark = benchmark_case
    want = passages(documents, items)
    rows = decontamination.find_passages(frame, benchmark, block_bytes=block_bytes).collect()
    got = {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.first, s.last)}, set(r["items"])) for r in rows}
    assert got == want and len(rows) == len(documents)
    assert all(len(r["items"]) == len(set(r["items"])) for r in rows)


def test_passages_are_cut_out(benchmark_case):
    documents, items, frame, benchmark = benchmark_case
    clean = {r.doc_id: r.text for r in decontamination.decontaminate(frame, benchmark, most=0.8).collect()}
    assert 3 not in clean and 11 not in clean  # nothing but a passage
    assert clean[10] == "word " * 30_000 and clean[7] == "two" and clean[0] is None and clean[1] == ""
    for i, (n, hit, _) in passages(documents, items).items():
        assert (i in clean) == (len(hit) <= 0.8 * n)


def test_no_documents_or_no_benchmark(benchmark_case):
    documents, _, frame, benchmark = benchmark_case
    assert decontamination.find_passages(frame.limit(0), benchmark).count() == 0
    rows = decontamination.find_passages(frame, benchmark.limit(0)).collect()
    assert len(rows) == len(documents) and not any(r.spans or r["items"] for r in rows)


# Conversations

def cheapest(turns):
    """(cost, audit, sound turns) by trying all edits in the order of their cost."""
    seen, heap = set(), [(0, "", 0, 0, ())]
    after = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    earlier, faults = set(), []
    for _, role, text in turns:
        solid = re.findall(r"[^ \t\n\v\f\r]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in earlier else "truncated" if solid[-1] not in ".!?" else "")
        earlier.add((role, text))
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return faults, cost, audit, list(out)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role in ("user", "assistant"):
            if role[0] in after[state]:
                heapq.heappush(heap, (cost + 3, audit + "I", i, after[state][role[0]], (*out, (role, ""))))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
        if faults[i] in ("", "truncated"):
            more = cost + 3 * (faults[i] == "truncated")
            if own[:1] in after[state]:
                heapq.heappush(heap, (more, audit + "K", i + 1, after[state][own[:1]], (*out, (own, text))))
            for role in ("user", "assistant"):
                if role[0] in after[state]:
                    heapq.heappush(heap, (more + 3, audit + "R", i + 1, after[state][role[0]], (*out, (role, text))))


@pytest.mark.parametrize("stretch", [1024, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "TURNS", stretch)
    rng = random.Random(2)
    texts = ["Hello.", "Well?", "So it is", "", " \n", None, "No!", "…", "Ends. \t\n"]
    rows = [(conv, rng.choice([*range(10), None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts), "7")
            for conv in range(120) for _ in range(rng.randint(1, 9))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.", "7") for t in range(40)] + [(501, None, "user", "", "7")] * 3
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, id string").repartition(3)
    repaired = conversation_repair.repair(frame)
    edits = {}
    for r in repaired.edits.orderBy("conv_id", "position").collect():
        edits.setdefault(r.conv_id, []).append(r)
    reports = {r.conv_id: r for r in repaired.reports.collect()}
    assert set(reports) == {r[0] for r in rows}
    for conv, report in reports.items():
        turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults, cost, audit, sound = cheapest(turns)
        assert (report.cost, report.audit) == (cost, audit)
        assert (report.blank, report.duplicate, report.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert "".join(e.edit for e in edits[conv]) == audit
        assert [(e.role, e.text) for e in edits[conv] if e.edit != "D"] == sound
        numbers = {t for t, _, _ in turns if t is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_repair.repair_reports(none).count() == 0


# Spelling variants

def variants(counts, times=5):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    out = {}
    for word, n in counts.items():
        found = [w for w in counts if near(word, w)]
        form = min(found, key=lambda w: (-counts[w], w), default=None)
        out[word] = (form if form and counts[form] >= times * n else None, n, len(found))
    return out


@pytest.mark.parametrize("branch", [spelling.BRANCH, 20])
def test_variants_as_by_brute_force(spark, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH", branch)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)} | {"x" * 3000, "x" * 2999, "日本語", "日本", "😀a", "été", "ete"}
    counts = {w: rng.choice([5, 6, 30, 200, 5000]) for w in sorted(words)}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)).collect()}
    want = variants(counts)
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == want
    for word, row in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert row.root == root and row.form_n == counts.get(row.form)


def test_words_are_counted(spark):
    texts = ["Straße STRASSE straße", None, "", "été-ÉTÉ été日été", "naïve", "naïve" * 900, "a×b÷c Āb", "ends", "ends"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    got = {r.word: r.n for r in spelling.count_words(frame, letters=1, times=1).collect()}
    want = {}
    for text in texts:
        for word in re.findall("[a-zÀ-ÿ]+", lower(text)):
            want[word] = want.get(word, 0) + 1
    assert got == want
    assert spelling.count_words(frame, letters=6, times=2).collect() == [("straße", 2)]
    assert spelling.spelling_variants(frame.limit(0).selectExpr("text AS word", "1L AS n")).count() == 0
