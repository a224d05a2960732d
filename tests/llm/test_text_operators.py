"""Text operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import language_id, license_scan, lm_scoring, minhash_dedup, packing, quality, segmentation_sampling
from tarmac.llm.components import components, smallest_reachable

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no vocabularies")
# Names that the operators use themselves, as further columns of the input.
CLASHES = ("id", "score", "key", "role", "length", "component_id", "piece", "label_")


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near-copies, empty and very long texts, and texts without spaces."""
    rng = random.Random(4)
    lexicon = ["".join(rng.choices("aeioubdfglmnrst", k=rng.randint(1, 9))) for _ in range(400)]
    base = [" ".join(rng.choices(lexicon, k=rng.choice([3, 4, 5, 40, 150]))) for _ in range(60)]
    out = [None, "", " \n\t", "one", "one two three", "One  two\nTHREE", "a b c d", "x" * 3000, "Été 日本語 😀 ▁ <|endoftext|>", "a b\u0085c", " ".join(rng.choices(lexicon, k=9000))]
    out += base + base[:10] + [base[0]] * 5
    hub = rng.choices(lexicon, k=150)
    for _ in range(80):  # copies that differ in up to six places, so that some link only through others
        copy = list(hub)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(150)] = rng.choice(lexicon)
        out.append(" ".join(copy))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx", *("7" for _ in CLASHES)) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHES)).repartition(3)


def test_components_by_both_ways(spark, monkeypatch):
    rng = np.random.default_rng(1)
    edges = [tuple(map(int, e)) for e in rng.integers(0, 900, (500, 2))] + [(i, i + 1) for i in range(2000, 2070)] + [(5, 5)]
    nodes, least = smallest_reachable(*np.array(edges).T)
    want = {int(n): int(m) for n, m in zip(nodes, least, strict=True) if n != m}
    frame = spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")
    for size in (10_000, 100):
        monkeypatch.setattr("tarmac.llm.components.EDGES_PER_TASK", size)
        assert {r.node: r.component for r in components(frame, "a", "b").collect()} == want


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_are_those_of_all_pairs(documents, texts, width):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    edges = [(i, j) for i in sets for j in sets if i <= j and (i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))]
    want = dict(zip(*(x.tolist() for x in smallest_reachable(*np.array(edges).T)), strict=True))
    got = minhash_dedup.near_duplicates(documents, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_language_model_counts_and_gains(documents, texts):
    rows = lm_scoring.score_texts(documents, F.col("doc_id") % 4 != 1).collect()
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws), rel_tol=1e-9)
        assert r.score <= 1e-9
    held = [r for r in rows if r.doc_id % 4 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("keys_per_range", [1 << 21, 3])
def test_language_model_scores_equal_plain_counts(documents, texts, keys_per_range, monkeypatch):
    """With fixed weights, whether blocks ask one range of hashes or thousands, most of them empty."""
    weights = (0.5, 0.3, 0.2)
    monkeypatch.setattr(lm_scoring, "KEYS_PER_RANGE", keys_per_range)
    monkeypatch.setattr(lm_scoring, "mixture_weights", lambda *_: np.tile(weights, (64, 1)))
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if i % 4 != 1 for p in zip([None, *ws], ws, strict=False))
    total, kinds = sum(counts.values()), len(counts)
    chance = lambda a, b: weights[0] * pairs[a, b] / max(counts[a], 1) + weights[1] * counts[b] / total + weights[2] / (kinds + 1)
    want = {i: sum(math.log10(chance(a, b)) for a, b in zip([None, *ws], ws, strict=False)) for i, ws in tokens.items()}
    assert {r.doc_id: r.score for r in lm_scoring.score_texts(documents, F.col("doc_id") % 4 != 1).collect()} == pytest.approx(want, rel=1e-9)


@needs_vocabularies
def test_packing_keeps_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    file = f"{VOCABULARIES}/word_bpe_49k.json"
    packed = packing.pack(packing.token_pieces(documents, file, limit=512, with_ids=True), limit=512).checkpoint()
    rows, tokenizer = packed.collect(), Tokenizer.from_file(file)
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == ids and [r.start for r in pieces] == list(range(0, len(ids), 512))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()} == dict(filled)


@pytest.mark.parametrize("histogram", [{}, {4096: 7}, {1: 5000}, {2049: 9, 2047: 4, 3: 100}, {i: 3 for i in range(1, 4097)}])
def test_plans_hold_all_lengths_in_few_sequences(histogram):
    plan, held = packing.plan_sequences(histogram, 4096), Counter()
    for copies, runs in plan:
        assert sum(length * n for length, n in runs) <= 4096
        for length, n in runs:
            held[length] += copies * n
    assert held == Counter(histogram)
    least = max(-(-sum(k * n for k, n in histogram.items()) // 4096), sum(n for k, n in histogram.items() if k > 2048))
    assert sum(copies for copies, _ in plan) <= least * 1.01 + 1


@pytest.mark.parametrize("histogram, possible", [
    ({2056: 6000, 1043: 6000, 1033: 6000, 1003: 12000}, 9000),  # longest first, best fit takes 11,000
    ({1500: 4000, 1300: 4000, 1290: 4000}, 4000),
    ({3000: 500, 2000: 300, 1096: 500, 1048: 600}, 800),
])
def test_plans_find_lengths_that_belong_together(histogram, possible):
    assert sum(copies for copies, _ in packing.plan_sequences(histogram, 4096)) <= possible * 1.01


@needs_vocabularies
def test_sampled_segmentations_are_distinct_and_decode(documents, texts):
    vocabulary = segmentation_sampling.read_vocabulary(f"{VOCABULARIES}/piece_bpe_32k.model")
    sampled = segmentation_sampling.sample_segmentations(documents, vocabulary, k=3)
    rows = sampled.withColumn("text", segmentation_sampling.decode(F.col("ids"), vocabulary)).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert {r.doc_id for r in rows} == set(texts)
    assert len({(r.doc_id, *r.ids) for r in rows}) == len(rows) == len({(r.doc_id, r.sample) for r in rows})
    assert sorted(map(str, rows)) == sorted(map(str, sampled.withColumn("text", segmentation_sampling.decode(F.col("ids"), vocabulary)).collect()))


@needs_vocabularies
def test_segmentations_are_drawn_without_replacement_by_their_chances():
    s = segmentation_sampling
    lattices = s.Lattices(s.read_vocabulary(f"{VOCABULARIES}/piece_bpe_32k.model"))
    roots, _ = s._spans(pa.array(["then"]), lattices)
    pairs, chance, order = Counter(), {}, np.argsort(roots)
    for i in range(6000):
        paths = []
        for r in range(2):
            edges, begins = lattices.walk(roots, order, s.scramble(np.array([2 * i + r + 1], np.uint64)))
            paths.append(s._Path(edges, begins, np.concatenate(([0.0], np.cumsum(np.log(lattices.chance[edges]))))))
        found, _ = s._best(lattices, s.scramble(np.array([i], np.uint64))[0], paths, 2)
        first, second = (tuple(edges) for edges, _ in found)
        pairs[first, second] += 1
        chance |= {tuple(edges): math.exp(log) for edges, log in found}
    for (first, second), n in pairs.most_common(5):
        assert abs(n / 6000 - chance[first] * chance[second] / (1 - chance[first])) < 0.02


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.run_language_id(spark, f"{data_root}/sf0.01").where("held_out").join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == documents.where(held_out).count()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_texts_in_unlearned_languages_are_dropped(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where(F.length("text") > 60).select("doc_id", "text", "lang")
    unlabelled = documents.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, data_root)
    share = {known: kept.where(F.col("lang").isNotNull() == known).count() / unlabelled.where(F.col("lang").isNotNull() == known).count() for known in (True, False)}
    assert share[True] > 0.97 and share[False] < 0.05, share


def test_odd_texts_have_defined_languages_and_scores(documents, spark):
    model = language_id.fit(spark.createDataFrame([(1, "the cat and the dog", "en"), (2, None, "fr"), (3, "le chat et le chien", "fr")], "doc_id int, text string, lang string"))
    odd = {r.doc_id: r for r in language_id.identify(documents, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and all(r.lang_pred in ("und", "en", "fr") and 0 <= r.score <= 1 for r in odd.values())
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 90)] + [(999, 1), (5, None)], "doc_id bigint, quality int")
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in quality.score_quality(documents, quality.fit(documents, labels)).collect())


def test_quality_is_learned_for_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = quality.run_quality(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_licence_passages(spark):
    notice = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted,\nprovided that the above copyright notice and this permission notice appear in all copies."
    rows = [(1, f"some prose\n\n{notice}\n\nmore"), (2, None), (3, ""), (4, "x\nReleased under the MIT Licence!\r\nReleased, under the MIT License."), (5, "license " * 5000)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string").withColumn("line", F.lit("a"))).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} >= {(1, None, "ISC"), (4, 3, "MIT")}
    assert {r.doc_id for r in found} == {1, 4}

    def pairs(text):
        w = re.findall(r"[^\W_]+", text.lower())
        return set(zip(w, w[1:], strict=False))

    for r in found:
        dice = max(2 * len(pairs(r.passage) & pairs(t)) / (len(pairs(r.passage)) + len(pairs(t))) for _, t in license_scan.TEMPLATES)
        assert math.isclose(r.similarity, dice)


@pytest.fixture(scope="module")
def licences_in(spark):
    def found(texts):
        rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
        return [sorted((r.license for r in rows if r.doc_id == i)) for i in range(len(texts))]
    return found


def test_short_notices_of_common_licences(licences_in):
    lines = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC-BY-SA 3.0": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: MIT": "MIT",
        "Released under the BSD 2-Clause license": "BSD-2-Clause", "Licensed under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    assert licences_in(lines) == [[license] for license in lines.values()]


def test_licences_within_longer_passages(licences_in):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 3, or (at your option)
any later version."""
    prose = "We met at noon and walked along the river, and then he said that"
    texts = [
        "/*\n * Copyright (c) 2020 A. Person\n *\n" + "".join(f" * {line}\n" for line in mit.split("\n")) + " */\nint main() {}",
        f"{prose} " + mit.replace("\n", " ") + f" {prose}", "".join(f"# {line}\n" for line in ["tool.py - a tool", *gpl.split("\n"), "Written by hand."]),
        f"{prose} the code was released under the MIT License, {prose} the text is licensed under CC BY-SA 4.0, {prose}",
        "This project is licensed under the terms of the Village Green License.", "SPDX-License-Identifier: LicenseRef-Village", prose,
        "Released under the MIT License.\n" * 30,
    ]
    assert licences_in(texts) == [["MIT"] * 2, ["MIT"] * 2, ["GPL-3.0"], ["CC-BY-SA-4.0", "MIT"], [], [], [], ["MIT"] * 30]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert minhash_dedup.near_duplicates(none).count() == lm_scoring.score_texts(none, F.lit(True)).count() == license_scan.scan_licenses(none).count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert quality.score_quality(none, quality.fit(none, spark.createDataFrame([], "doc_id bigint, quality int"))).count() == 0
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, piece int, length bigint")).count() == 0
