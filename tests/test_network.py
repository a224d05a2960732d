"""Graph jobs against brute-force versions on small made-up route sets."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.plans.network import airport_pagerank, hops_from_hub, route_components

SCHEMA = "origin string, destination string"


def _flights(spark, pairs):
    return spark.createDataFrame(pairs, SCHEMA)


def _exact_pagerank(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p if x})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a and b and a != b:
            w[idx[a], idx[b]] += 1
    m = np.zeros((n, n))
    for i in range(n):
        out = w[i].sum()
        m[:, i] = w[i] / out if out else 1.0 / n
    rank = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, rank))


PAIRS = [
    ("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "D"),  # D only loops: dangling
    ("E", "F"), ("F", "E"), ("G", "A"), ("", "A"), ("H", ""), ("a", "A"),
]


def test_pagerank_matches_linear_solve(spark):
    got = {r["airport"]: r["rank"] for r in airport_pagerank(_flights(spark, PAIRS)).collect()}
    want = _exact_pagerank(PAIRS)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_are_undirected_groups(spark):
    got = {r["airport"]: (r["component"], r["size"]) for r in route_components(_flights(spark, PAIRS)).collect()}
    assert got["A"] == ("A", 6) and got["a"] == ("A", 6) and got["D"] == ("A", 6) and got["G"] == ("A", 6)
    assert got["E"] == ("E", 2) and got["F"] == ("E", 2)
    assert got["H"] == ("H", 1)
    assert "" not in got


def test_hops_follow_direction_from_busiest_origin(spark):
    got = {r["airport"]: r["hops"] for r in hops_from_hub(_flights(spark, PAIRS)).collect()}
    # "A" is the busiest origin (two rows); B is 1 leg away, C 2, D 3; E, F, G, H unreachable.
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3}


def test_pagerank_on_sample(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    pairs = [(r[0], r[1]) for r in flights.select("origin", "destination").collect()]
    got = {r["airport"]: r["rank"] for r in airport_pagerank(flights).collect()}
    want = _exact_pagerank(pairs)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-7, abs=1e-10)
