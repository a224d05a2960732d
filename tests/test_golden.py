"""A hand-computed case from CSV text to written report lines, and reader edge cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions import clock_ms, year_token
from tarmac.plans import reports

AIRLINES = """carrier_code,name,country
AA,Alpha Air,United States
A2,Alpha Air,United States
BB,Bravo Air,United States
CC,Coast Air,Canada
DD,Dormant Air,United States
"""

AIRCRAFT = """tail_number,c1,manufacturer,c3,model,c5,c6,c7,c8
N1,x,BOEING,x,737,x,x,x,x
N2,x,BOEING,x,737,x,x,x,x
N3,x,AIRBUS,x,A320,x,x,x,x
N4,x,EMBRAER,x,E190,x,x,x,x
"""

FLIGHTS = """c0,carrier_code,c2,flight_date,origin,c5,tail_number,scheduled_departure,scheduled_arrival,actual_departure,actual_arrival,c11
1,AA,x,1996-01-01,ATL,x,N1,08:00:00,10:00:00,08:10:00,10:20:00,x
2,AA,x,1996-01-02,ATL,x,N2,09:00:00,11:00:00,08:55:00,10:50:00,x
3,A2,x,1996-02-01,ORD,x,N3,23:50:00,01:50:00,24:00:00,02:00:00,x
4,AA,x,1996-02-02,ATL,x,N3,12:00:00,14:00:00,,,x
5,BB,x,1996-03-01,ORD,x,N4,23:55:00,02:00:00,00:05:00,02:10:00,x
6,BB,x,1996-03-02,DFW,x,,07:00:00,09:00:00,07:00:00,09:00:00,x
7,BB,x,1996-03-03,LAX,x,N9,07:00:00,09:00:00,07:05:00,,x
8,CC,x,1996-04-01,ATL,x,N1,06:00:00,08:00:00,06:30:00,08:30:00,x
9,AA,x,1997-01-01,LAX,x,N1,08:00:00,10:00:00,09:00:00,11:00:00,x
10,ZZ,x,1996-05-01,SEA,x,N1,08:00:00,10:00:00,08:00:00,10:00:00,x
11,BB,x,1996-06-01,BOS,x,N3,10:00:00,12:00:00,10:00:00,12:00:01,x
12,AA,x,1996-07-01,ATL
"""

# Column masks of the three original reports over the 12-column flight file.
TOP_AIRPORTS_MASK = "0001100001"
AVERAGE_DELAY_MASK = "01010001111"
POPULAR_AIRCRAFT_MASK = "010000100000"


@pytest.fixture
def csv_dir(scratch):
    for name, text in (("airlines.csv", AIRLINES), ("aircraft.csv", AIRCRAFT), ("flights.csv", FLIGHTS)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    return scratch


def test_year_tokens_and_clocks(spark):
    dates = spark.createDataFrame([("1996",), ("1996-xx",), ("01/02/1996",), ("---",), ("",)], "flight_date string")
    assert [r[0] for r in dates.select(year_token()).collect()] == ["1996", "1996", "01/02/1996", "", ""]
    clocks = spark.createDataFrame(
        [("24:00:00",), ("8:5:0",), ("25:61:00",), ("08:05:00.5",), ("08:05",), ("",), (" 08:05:00",), (None,)], "c string")
    assert [r[0] for r in clocks.select(clock_ms("c")).collect()] == [
        86400000, 29100000, 93660000, 29100000, None, None, None, None]


def _flight(i, carrier, date, tail="N1", sd="08:00:00", sa="10:00:00", ad="08:30:00", aa="10:30:00", origin="ATL"):
    return (i, carrier, "1", date, origin, "ORD", tail, sd, sa, ad, aa, 100, None)


FLIGHT_SCHEMA = ("flight_id bigint, carrier_code string, flight_number string, flight_date string, origin string, "
                 "destination string, tail_number string, scheduled_departure string, scheduled_arrival string, "
                 "actual_departure string, actual_arrival string, distance int, loaded_at timestamp")


def test_large_sum_uses_64_bits(spark):
    flights = spark.createDataFrame([_flight(i, "AA", "1996-01-01") for i in range(600)], FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha Air", "United States")], "carrier_code string, name string, country string")
    assert reports.average_delay_us(flights, airlines, "1996").collect()[0]["avg_delay_ms"] == 3600000


def test_unparsable_clock_is_set_aside(spark):
    flights = spark.createDataFrame(
        [_flight(1, "AA", "1996-01-01"), _flight(2, "AA", "1996-01-01", sd="08:05"), _flight(3, "AA", "1996-01-01", sa="")],
        FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha Air", "United States")], "carrier_code string, name string, country string")
    assert reports.average_delay_us(flights, airlines, "1996").collect()[0]["avg_delay_ms"] == 3600000
    assert reports.unparsable_delay_rows(reports.delay_totals(flights, airlines, "1996")).count() == 2
    assert reports.average_delay_us(flights, airlines, "1900").count() == 0
    assert reports.top_airports(flights, "1900").count() == 0


def test_true_top_five_per_airline(spark):
    # Airlines with 7, 6, 2, 3 and 2 types; type t of an airline is flown (10 - t) times.
    plan = {"A": 7, "B": 6, "C": 2, "D": 3, "E": 2}
    rows, i = [], 0
    for airline, types in plan.items():
        for t in range(1, types + 1):
            for _ in range(10 - t):
                i += 1
                rows.append(_flight(i, airline, "1996-01-01", tail=f"N{airline}{t}"))
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([(a, a, "United States") for a in plan], "carrier_code string, name string, country string")
    aircraft = spark.createDataFrame([(f"N{a}{t}", "M", f"{a.lower()}{t}") for a, n in plan.items() for t in range(1, n + 1)],
                                     "tail_number string, manufacturer string, model string")
    got = dict(tuple(r) for r in reports.popular_aircraft_us(flights, airlines, aircraft).collect())
    assert got == {
        "A": "[M a1,M a2,M a3,M a4,M a5]", "B": "[M b1,M b2,M b3,M b4,M b5]", "C": "[M c1,M c2]",
        "D": "[M d1,M d2,M d3]", "E": "[M e1,M e2]",
    }


def test_label_collision_and_duplicate_keys(spark):
    flights = spark.createDataFrame(
        [_flight(1, "AA", "1996-01-01", tail="N1"), _flight(2, "AA", "1996-01-01", tail="N2"),
         _flight(3, "AA", "1996-01-01", tail="N2"), _flight(4, "AA", "1996-01-01", tail="N3")], FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha", "United States")], "carrier_code string, name string, country string")
    # "A B"+"C" and "A"+"B C" print alike but are two types; N3 is listed twice and counts twice.
    aircraft = spark.createDataFrame([("N1", "A B", "C"), ("N2", "A", "B C"), ("N3", "Z", "Q"), ("N3", "Z", "Q")],
                                     "tail_number string, manufacturer string, model string")
    got = reports.popular_aircraft_us(flights, airlines, aircraft).collect()[0]["aircraft_types"]
    assert got == "[A B C,Z Q,A B C]"


def test_country_and_year_filters_are_exact(spark):
    flights = spark.createDataFrame(
        [_flight(1, "AA", "1996-01-01"), _flight(2, "BB", "1996-01-01"), _flight(3, "CC", "1996-xx"),
         _flight(4, "CC", "01/02/1996")], FLIGHT_SCHEMA)
    airlines = spark.createDataFrame(
        [("AA", "Alpha", "United States"), ("BB", "Bravo", "united states"), ("CC", "Coast", "United States")],
        "carrier_code string, name string, country string")
    got = [tuple(r) for r in reports.average_delay_us(flights, airlines, "1996").collect()]
    assert got == [("Alpha", 3600000), ("Coast", 3600000)]
    assert reports.average_delay_us(flights, airlines, "1996").where(F.col("name") == "Coast").count() == 1


def test_reports_from_csv_use_each_reports_mask(spark, csv_dir, scratch):
    # A made-up seven-field flight line counts for the aircraft report only.
    with open(os.path.join(csv_dir, "flights.csv"), "a") as f:
        f.write("13,BB,x,1996-08-01,SEA,x,N4\n")
    written = reports.write_year_reports_from_csv(
        spark, os.path.join(csv_dir, "flights.csv"), os.path.join(csv_dir, "airlines.csv"),
        os.path.join(csv_dir, "aircraft.csv"), "1996", os.path.join(scratch, "out"))
    lines = {(r["report"], r["line"]) for r in written.lines.collect()}
    assert ("top_airports", "ATL\t3") in lines and ("top_airports", "SEA\t1") not in lines
    assert ("average_delay_us", "Bravo Air\t-28399666") in lines
    assert ("popular_aircraft_us", "Bravo Air\t[EMBRAER E190,AIRBUS A320]") in lines


def test_strict_delay_report_fails_on_bad_clock(spark):
    flights = spark.createDataFrame([_flight(1, "AA", "1996-01-01", sd="08:05")], FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha Air", "United States")], "carrier_code string, name string, country string")
    with pytest.raises(Exception):
        reports.average_delay_us(flights, airlines, "1996", strict=True).collect()


def test_report_jobs_write_their_lines_and_count_bad_clocks(spark, data_root, scratch):
    from tarmac.plans import reports

    folder = f"{data_root}/sf0.001"
    for run, columns in ((reports.run_top_airports, 2), (reports.run_average_delay_us, 2), (reports.run_popular_aircraft_us, 2)):
        for _ in range(2):  # the second run replaces the first one's lines
            rows = run(spark, folder, output=f"{scratch}/{run.__name__}").collect()
        written = [r.value for r in spark.read.text(f"{scratch}/{run.__name__}").collect()]
        assert written == ["\t".join(map(str, r)) for r in rows] and len(rows[0]) == columns
    # A made-up airline and two flights, one with an unreadable clock.
    airlines = spark.createDataFrame([("AA", "A", "United States")], "carrier_code string, name string, country string")
    flights = spark.createDataFrame([("AA", "2017-01-01", "8:0:0", "9:0:0", "8:0:1", end) for end in ("9:0:0", "soon")],
                                    "carrier_code string, flight_date string, scheduled_departure string, scheduled_arrival string, "
                                    "actual_departure string, actual_arrival string")
    assert reports.write_delay_report(flights, airlines, "2017", f"{scratch}/delays")[1] == 1
    assert spark.read.parquet(f"{scratch}/delays_unparsable").select("actual_arrival").collect() == [("soon",)]
