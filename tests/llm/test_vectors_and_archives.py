"""Vector operators against brute force, and archives against exact round trips."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import embedding_dedup, exact_topk, warc
from tarmac.llm.components import smallest_reachable


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with copies, near-copies, ties and unusable ones."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 24))
    x[100:200] = x[0] + rng.normal(size=(100, 24)) * 0.35
    x[200:230] = x[1]
    x[230:240] = 3 * x[2]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return rows + [(300, None), (301, []), (302, [0.0] * 24), (303, [1.0, None]), (304, [float("nan")] * 24), (305, [float("inf")] * 24), (306, [1e200] * 24)]


@pytest.fixture(scope="module")
def frame(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").withColumn("id", F.lit(0)).repartition(3)


@pytest.mark.parametrize("tile", [4096, 40])
def test_all_links_are_found_once(frame, vectors, tile, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    if tile < 100:  # several steps within a tile
        monkeypatch.setattr(embedding_dedup, "STRIP", 8)
        monkeypatch.setattr(embedding_dedup, "SPAN", 16)
    usable = [(i, np.array(v) / max(map(abs, v))) for i, v in vectors if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    ids, x = np.array([i for i, _ in usable]), np.array([v / np.linalg.norm(v) for _, v in usable])
    links = x @ x.T >= 0.9
    reached = dict(zip(*(a.tolist() for a in smallest_reachable(*ids[np.argwhere(links)].T)), strict=True))
    want = {i: (0, i) for i, _ in vectors} | {int(i): (int(n) - 1, reached[int(i)]) for i, n in zip(ids, links.sum(axis=1), strict=True)}
    got = embedding_dedup.near_duplicate_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_top_k_is_exact(frame, vectors, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATES", 64)
    frame = frame.where("vec_id <> 306")  # its products exceed a bigint
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors if i != 306 and v is not None and all(c is not None and np.isfinite(c) for c in v)}
    got = exact_topk.top_k(frame, F.col("vec_id") % 7 == 0, k=4).collect()
    want = set()
    for q in (i for i in x if i % 7 == 0):
        scores = sorted((-int(sum(a * b for a, b in zip(x[q], x[i], strict=False))), i) for i in x if i != q)[:4]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got} == want
    assert exact_topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_archives_survive_conversion(spark, scratch):
    """Made-up ARC files of both versions, with a payload that looks like a header."""
    columns = {1: b"URL IP-address Archive-date Content-type Archive-length\n",
               2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    payloads = [b"", b"same", b"WARC/1.0\r\n\r\n\r\n\r\nx 1 2 3 4\n", b"same", b"\xff\x00\r\n\r\n"]
    files = []
    for version, more in ((1, b""), (2, b" 200 - - 0 f")):
        opening = b"%d 0 Made-up\n" % version + columns[version]
        content = b"filedesc://f 0.0.0.0 20010203040506 text/plain %d\n" % len(opening) + opening + b"\nno header\n"
        for i, p in enumerate(payloads):
            content += b"http://h/a b/%d%d 1.2.3.4 20010203 text/html%s %d\n" % (version, i, more, len(http + p)) + http + p + b"\n"
        content += b"dns:h 1.2.3.4 20010203040506 text/dns%s 3\nabc\n" % more
        files.append((f"f{version}", bytearray(gzip.compress(content) if version == 2 else content)))
    records = warc.read_arc(spark.createDataFrame([*files, ("none", None)], "path string, content binary"))
    warc.write_warc(warc.mark_revisits(records, F.col("target_uri"), least_bytes=1), f"{scratch}/warc")
    rows = {r.target_uri: r for r in warc.read_warc(spark, f"{scratch}/warc").collect() if r.type != "warcinfo"}
    assert len(rows) == 11
    for version in (1, 2):
        for i, p in enumerate(payloads):
            r = rows[f"http://h/a b/{version}{i}"]
            last = "http://h/a b/" + {1: "23", 3: "23"}.get(i, f"2{i}")
            first = not p or r.target_uri == last
            assert (r.type, r.payload_digest, r.http_headers, r.date) == ("response" if first else "revisit", warc.digest(p), http, "2001-02-03T00:00:00Z")
            assert (r.payload, r.refers_to) == ((p, None) if first else (None, rows[last].record_id))
    assert rows["dns:h"].type == "resource" and rows["dns:h"].payload == b"abc"
