"""Aircraft rotation and fleet-mix reports.

Rotation reports follow one aircraft through a day: the current version of
every flight (newest report) with a known tail, an ISO date and four
parsable clocks, ordered within (tail_number, flight_date) by scheduled
departure and flight_id.  The window is keyed by tail and day, so a window
partition holds one aircraft-day - a handful of rows - whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY
from tarmac.functions import clock_ms, clocks_parse, is_iso_date, present, year_token
from tarmac.operators.dedup import latest_flights
from tarmac.plans import sqltext as q
from tarmac.plans.reports import _popular_aircraft_sql, aircraft_type_counts, popular_aircraft
from tarmac.sources.tables import read_table

CLOCKS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def aircraft_days(flights: DataFrame) -> DataFrame:
    """Current flights with tail, ISO date and all clocks, with prev_* columns of the same aircraft-day.

    The predecessor is found in two levels so that no (tail, day) - even a
    placeholder tail shared by a large share of the rows - has to be ordered
    in one task: rows are bucketed by scheduled hour, the last flight of
    every (tail, day, hour) bucket is carried forward through a per-day
    window over at most a few dozen bucket rows, and the row-level ``lag``
    runs per bucket, falling back to the carried flight for a bucket's
    first row.
    """
    current = latest_flights(flights.select("flight_id", "flight_date", "loaded_at", "tail_number", *CLOCKS))
    ms = {c: clock_ms(c) for c in CLOCKS}
    rows = current.where(present("tail_number") & is_iso_date() & clocks_parse(*CLOCKS)).select(
        "flight_id", "tail_number", "flight_date", *[ms[c].alias(f"{c}_ms") for c in CLOCKS]
    ).withColumn("_hour", F.call_function("div", F.col("scheduled_departure_ms"), F.lit(3_600_000)))
    day = ["tail_number", "flight_date"]
    # One exchange by (tail, day, hour) feeds both levels (Spark reuses it), and the
    # row-level window below needs no further shuffle.
    rows = rows.repartition(*day, "_hour")
    carried = ["flight_id", "actual_arrival_ms", "scheduled_arrival_ms"]
    last_in_hour = rows.groupBy(*day, "_hour").agg(
        F.max(F.struct("scheduled_departure_ms", *carried)).alias("_last"))
    by_hour = Window.partitionBy(*day).orderBy("_hour")
    carry = last_in_hour.select(*day, "_hour", F.lag("_last").over(by_hour).alias("_carry"))
    w = Window.partitionBy(*day, "_hour").orderBy("scheduled_departure_ms", "flight_id")
    return rows.join(carry, [*day, "_hour"]).select(
        "flight_id", "tail_number", "flight_date", *[f"{c}_ms" for c in CLOCKS],
        *[F.coalesce(F.lag(c).over(w), F.col(f"_carry.{c}")).alias(f"prev_{c}") for c in carried],
    ).where(F.col("prev_flight_id").isNotNull())


def tail_turnarounds(flights: DataFrame) -> DataFrame:
    """Ground time (ms, may be negative) between an aircraft's consecutive flights of a day."""
    return aircraft_days(flights).select(
        "flight_id", "tail_number", "flight_date", "prev_flight_id",
        (F.col("actual_departure_ms") - F.col("prev_actual_arrival_ms")).alias("turnaround_ms"),
    )


def run_tail_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    return tail_turnarounds(read_table(spark, folder, "flights"))


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Each flight's departure delay beside its aircraft's previous arrival delay that day."""
    return aircraft_days(flights).select(
        "flight_id", "prev_flight_id",
        (F.col("prev_actual_arrival_ms") - F.col("prev_scheduled_arrival_ms")).alias("prev_arr_delay_ms"),
        (F.col("actual_departure_ms") - F.col("scheduled_departure_ms")).alias("dep_delay_ms"),
    )


def run_delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return delay_propagation(read_table(spark, folder, "flights"))


_AIRCRAFT_DAYS_SQL = f"""
WITH {q.latest_flights_cte()},
d AS (
  SELECT flight_id, tail_number, flight_date,
    {q.clock('scheduled_departure')} AS sd, {q.clock('scheduled_arrival')} AS sa,
    {q.clock('actual_departure')} AS ad, {q.clock('actual_arrival')} AS aa
  FROM latest WHERE {q.present('tail_number')} AND {q.iso_date()}
), p AS (
  SELECT *, lag(flight_id) OVER w AS prev_flight_id, lag(aa) OVER w AS prev_aa, lag(sa) OVER w AS prev_sa
  FROM d WHERE sd IS NOT NULL AND sa IS NOT NULL AND ad IS NOT NULL AND aa IS NOT NULL
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY sd, flight_id)
)
"""

TAIL_TURNAROUNDS_SQL = _AIRCRAFT_DAYS_SQL + """
SELECT flight_id, tail_number, flight_date, prev_flight_id, ad - prev_aa AS turnaround_ms
FROM p WHERE prev_flight_id IS NOT NULL
"""

DELAY_PROPAGATION_SQL = _AIRCRAFT_DAYS_SQL + """
SELECT flight_id, prev_flight_id, prev_aa - prev_sa AS prev_arr_delay_ms, ad - sd AS dep_delay_ms
FROM p WHERE prev_flight_id IS NOT NULL
"""


# --------------------------------------------------------------------------- fleet mix

def popular_aircraft_all_airlines(flights: DataFrame, airlines: DataFrame, aircraft: DataFrame,
                                  n: int = 5) -> DataFrame:
    """The ``n`` most-flown aircraft types of every airline name, in every country."""
    return popular_aircraft(aircraft_type_counts(flights, airlines, aircraft, None), n)


def run_popular_aircraft_all_airlines(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return popular_aircraft_all_airlines(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"),
                                         read_table(spark, folder, "aircraft"), n)


POPULAR_AIRCRAFT_ALL_AIRLINES_SQL = _popular_aircraft_sql("true", {"name": "a.name"})


def popular_aircraft_by_year(flights: DataFrame, airlines: DataFrame, aircraft: DataFrame,
                             country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """The ``n`` most-flown aircraft types per (year token, airline name of ``country``)."""
    dated = flights.withColumn("year_token", year_token())
    counts = aircraft_type_counts(dated, airlines, aircraft, country, by=["year_token"])
    return popular_aircraft(counts, n, by=["year_token"])


def run_popular_aircraft_by_year(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY,
                                 n: int = 5) -> DataFrame:
    return popular_aircraft_by_year(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"),
                                    read_table(spark, folder, "aircraft"), country, n)


POPULAR_AIRCRAFT_BY_YEAR_SQL = _popular_aircraft_sql(
    f"a.country = '{DEFAULT_COUNTRY}'", {"year_token": q.year_token("f.flight_date"), "name": "a.name"}
)
