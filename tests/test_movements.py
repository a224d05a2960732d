"""Movements, peak hours, reporting gaps and restated delays on small made-up tables with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans import mart


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_gaps_lie_between_flights(spark):
    dates = ["2017-02-27", "2017-03-01", "2017-03-01", "2017-3-3", "2017-02-30", "2017-03-05"]
    flights = spark.createDataFrame([("A", d) for d in dates] + [("", "2017-01-01")], "carrier_code string, flight_date string")
    day = dt.date
    assert rows(mart.carrier_reporting_gaps(flights)) == [("A", day(2017, 2, 28), day(2017, 2, 28), 1), ("A", day(2017, 3, 2), day(2017, 3, 4), 3)]


def test_restatements_split_at_the_close(spark):
    flight = lambda loaded, end: ("A", "2017-01-31", "08:00:00", "09:00:00", "08:00:00", end, utc(loaded))
    flights = spark.createDataFrame([flight("2017-02-10T23:59:59", "09:00:01"), flight("2017-02-11T00:00:00", "09:00:04"), flight("2017-02-01", "late")],
                                    "carrier_code string, flight_date string, scheduled_departure string, scheduled_arrival string, "
                                    "actual_departure string, actual_arrival string, loaded_at timestamp")
    airlines = spark.createDataFrame([("A", "Alpha", "United States")], "carrier_code string, name string, country string")
    assert rows(mart.delay_restatements(flights, airlines)) == [("Alpha", "2017-01", 1, 1000, 2, 2500)]
    assert rows(mart.delay_restatements(flights.where("actual_arrival = '09:00:04'"), airlines)) == [("Alpha", "2017-01", 0, None, 1, 4000)]
