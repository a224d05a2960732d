"""Results stay right when one key holds a large share of the rows.

The rows are made up for the test: one flight reported many times (copies
and re-reports), and one placeholder tail number flown all day long.
"""

from __future__ import annotations

import datetime as dt

from tarmac.operators.dedup import latest_flights
from tarmac.plans.fleet import tail_turnarounds

SCHEMA = ("flight_id bigint, carrier_code string, flight_number string, flight_date string, origin string, "
          "destination string, tail_number string, scheduled_departure string, scheduled_arrival string, "
          "actual_departure string, actual_arrival string, distance int, loaded_at timestamp")


def _row(fid, tail, sd, ad, aa, loaded, date="2017-03-01"):
    return (fid, "AA", "1", date, "AAA", "BBB", tail, sd, "23:00:00", ad, aa, 100, loaded)


def test_hot_flight_keeps_its_newest_report(spark):
    t0 = dt.datetime(2017, 3, 2)
    rows = [_row(i, "N1", "08:00:00", "08:00:00", "09:00:00", t0) for i in range(2, 300)]
    hot = []
    for k in range(150):  # re-reports, each repeated
        hot += [_row(1, "N1", "08:00:00", f"08:{k % 60:02d}:00", "09:00:00", t0 + dt.timedelta(minutes=k))] * 2
    hot.append(_row(1, "N1", "08:00:00", "09:59:00", "10:00:00", t0 + dt.timedelta(minutes=149)))
    df = spark.createDataFrame(rows + hot, SCHEMA).repartition(6)
    got = {r["flight_id"]: r for r in latest_flights(df).collect()}
    assert len(got) == 299
    # Newest loaded_at wins; among equal loaded_at the greatest actual_departure.
    assert got[1]["actual_departure"] == "09:59:00"


def test_crowded_tail_day_orders_every_flight(spark):
    t0 = dt.datetime(2017, 3, 2)
    rows = []
    for i in range(600):  # one placeholder tail, 600 flights in one day, across hours
        sd = f"{i * 2 // 60:02d}:{i * 2 % 60:02d}:00"
        rows.append(_row(1000 + i, "NONE", sd, sd, sd, t0))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["flight_id"]: r["prev_flight_id"] for r in tail_turnarounds(df).collect()}
    assert got == {1000 + i: 1000 + i - 1 for i in range(1, 600)}
