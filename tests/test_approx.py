"""Approximate and sampled reports checked against exact answers on the sample data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.plans import approx
from tarmac.plans.delays import delay_percentiles_by_airline
from tests.compare import duck


def _folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_tails_within_error(spark, data_root):
    folder = _folder(data_root)
    got = {r["origin"]: (r["rows"], r["tails_est"]) for r in approx.run_approx_distinct_tails_by_airport(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT origin, count(*), count(DISTINCT tail_number) FROM flights "
        "WHERE tail_number IS NOT NULL AND tail_number <> '' GROUP BY origin").fetchall()
    assert len(got) == len(exact)
    for origin, rows, tails in exact:
        g_rows, est = got[origin]
        assert g_rows == rows
        assert abs(est - tails) <= (5 if tails < 100 else 0.05 * tails)


def test_quantiles_within_rank_window(spark, data_root):
    folder = _folder(data_root)
    flights = spark.read.parquet(f"{folder}/flights.parquet")
    airlines = spark.read.parquet(f"{folder}/airlines.parquet")
    got = {r["name"]: r for r in approx.approx_delay_quantiles(flights, airlines).collect()}
    from tarmac.plans.reports import airline_delays
    values = {}
    for r in airline_delays(flights, airlines, parsable_only=True).collect():
        values.setdefault(r["name"], []).append(r["delay_ms"])
    assert set(got) == set(values)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[name]["flights"] == n
        for p, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            lo = max(1, min(n, math.ceil((p - 0.01) * n)))
            hi = max(1, min(n, math.ceil((p + 0.01) * n)))
            assert got[name][col] in vs[lo - 1:hi]
    exact = {r["name"]: r for r in delay_percentiles_by_airline(flights, airlines).collect()}
    assert set(exact) == set(values)


def test_top_origins_rule(spark, data_root):
    folder = _folder(data_root)
    got = {r["origin"]: r["departures_est"] for r in approx.run_approx_top_origins(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT origin, count(*) FROM flights WHERE actual_departure IS NOT NULL AND actual_departure <> '' "
        "GROUP BY origin").fetchall())
    total = sum(exact.values())
    for origin, n in exact.items():
        if n >= 0.01 * total:
            assert origin in got
        if n < 0.005 * total:
            assert origin not in got
    for origin, est in got.items():
        assert abs(est - exact[origin]) <= 0.005 * total


def test_sample_is_binomial_per_carrier_and_reproducible(spark, data_root):
    folder = _folder(data_root)
    flights = spark.read.parquet(f"{folder}/flights.parquet")
    f = 0.01
    a = approx.sample_flights_by_airline(flights, f, seed=7)
    b = approx.sample_flights_by_airline(flights.repartition(5), f, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = dict(flights.groupBy("carrier_code").count().collect())
    drawn = dict(a.groupBy("carrier_code").count().collect())
    for code, n in sizes.items():
        k = drawn.get(code, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
        if n >= 1000:
            assert k > 0
    # No row is drawn more often than it occurs.
    over = a.groupBy(*a.columns).count().join(
        flights.groupBy(*flights.columns).count().withColumnRenamed("count", "have"), a.columns
    ).where(F.col("count") > F.col("have"))
    assert over.count() == 0


def test_merged_daily_sketches_equal_the_direct_estimate(spark, data_root):
    flights = spark.read.parquet(f"{_folder(data_root)}/flights.parquet")
    direct = {r["origin"]: (r["rows"], r["tails_est"]) for r in approx.approx_distinct_tails_by_airport(flights).collect()}
    merged = {r["origin"]: (r["rows"], r["tails_est"])
              for r in approx.merge_tail_sketches(approx.daily_tail_sketches(flights)).collect()}
    assert merged == direct
