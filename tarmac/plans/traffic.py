"""Traffic counts: departures per airport and year, routes, daily ranks, tails.

Every count here is a grouped aggregate, which Spark runs as a partial
aggregate in each task followed by one shuffle of at most
(#groups x #tasks) rows.  The hub airport (about a tenth of all rows) and the
dominant carrier (about a quarter) are therefore absorbed before the shuffle.
Rankings run on the aggregated rows, never on raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_YEAR
from tarmac.functions import absent, clock_hour, clock_parses, is_iso_date, present, year_matches, year_token
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.ranking import tied_top_n_per_group, top_n_per_group
from tarmac.plans import sqltext as q
from tarmac.sources.tables import read_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


# --------------------------------------------------------------------------- departures per year

def departures_by_airport_year(flights: DataFrame) -> DataFrame:
    """Departed flights per (year token, origin) over the whole history."""
    return (
        flights.where(present("actual_departure"))
        .groupBy(year_token().alias("year_token"), "origin")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def run_departures_by_airport_year(spark: SparkSession, folder: str) -> DataFrame:
    return departures_by_airport_year(_flights(spark, folder))


DEPARTURES_BY_AIRPORT_YEAR_SQL = f"""
SELECT {q.year_token()} AS year_token, origin, count(*) AS departures
FROM flights WHERE {q.present('actual_departure')}
GROUP BY ALL
"""


def top_airports_each_year(flights: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest departure airports of every year token, in one pass."""
    counts = departures_by_airport_year(flights)
    top = top_n_per_group(counts, ["year_token"], [F.desc("departures"), F.asc("origin")], k)
    return top.select("year_token", F.col("rank").cast("int"), "origin", "departures")


def run_top_airports_each_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_airports_each_year(_flights(spark, folder), k)


TOP_AIRPORTS_EACH_YEAR_SQL = f"""
SELECT year_token, CAST(r AS INTEGER) AS rank, origin, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY year_token ORDER BY departures DESC, origin) AS r
  FROM ({DEPARTURES_BY_AIRPORT_YEAR_SQL}) c
) WHERE r <= 3
"""


# --------------------------------------------------------------------------- routes

def route_counts(flights: DataFrame) -> DataFrame:
    """Flights, departed flights and distinct carriers per (origin, destination)."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(present("actual_departure")).alias("departed"),
            F.countDistinct("carrier_code").alias("carriers"),
        )
    )


def run_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return route_counts(_flights(spark, folder))


ROUTE_COUNTS_SQL = f"""
SELECT origin, destination, count(*) AS flights,
       count(*) FILTER (WHERE {q.present('actual_departure')}) AS departed,
       count(DISTINCT carrier_code) AS carriers
FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
"""


def top_routes_per_airline(flights: DataFrame, n: int = 5) -> DataFrame:
    """Each carrier's ``n`` busiest (origin, destination) pairs over all years."""
    counts = flights.groupBy("carrier_code", "origin", "destination").agg(F.count(F.lit(1)).alias("flights"))
    order = [F.desc("flights"), F.asc("origin"), F.asc("destination")]
    top = top_n_per_group(counts, ["carrier_code"], order, n)
    return top.select("carrier_code", F.col("rank").cast("int"), "origin", "destination", "flights")


def run_top_routes_per_airline(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_routes_per_airline(_flights(spark, folder), n)


TOP_ROUTES_PER_AIRLINE_SQL = """
SELECT carrier_code, CAST(r AS INTEGER) AS rank, origin, destination, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier_code ORDER BY flights DESC, origin, destination) AS r
  FROM (SELECT carrier_code, origin, destination, count(*) AS flights FROM flights GROUP BY ALL) c
) WHERE r <= 5
"""


def shared_routes(flights: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Routes flown by at least two carriers in ``year``, with the leading carrier and its share.

    Per (route, carrier) counts are built first; the leader is the minimum of
    (-flights, carrier_code), i.e. most flights and then the smallest code,
    taken in the same aggregation as the route totals.
    """
    per_carrier = (
        flights.where(year_matches(year))
        .groupBy("origin", "destination", "carrier_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    routes = per_carrier.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.sum("n").alias("flights"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("carrier_code").alias("code"))).alias("_lead"),
    )
    return routes.where(F.col("carriers") >= 2).select(
        "origin", "destination", "carriers", "flights",
        F.col("_lead.code").alias("top_carrier"),
        (-F.col("_lead.neg") / F.col("flights")).alias("top_share"),
    )


def run_shared_routes(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return shared_routes(_flights(spark, folder), year)


SHARED_ROUTES_SQL = f"""
WITH per AS (
  SELECT origin, destination, carrier_code, count(*) AS n FROM flights
  WHERE {q.year_token()} = '{DEFAULT_YEAR}' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY n DESC, carrier_code) AS r,
         count(*) OVER (PARTITION BY origin, destination) AS carriers,
         sum(n) OVER (PARTITION BY origin, destination) AS flights
  FROM per
)
SELECT origin, destination, carriers, CAST(flights AS BIGINT) AS flights, carrier_code AS top_carrier,
       n / flights AS top_share
FROM ranked WHERE r = 1 AND carriers >= 2
"""


# --------------------------------------------------------------------------- airports

def airport_in_out_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Scheduled and actual departures and arrivals for every known airport (zeros included).

    One scan of flights emits an 'out' row for the origin and an 'in' row for
    the destination; a single partial aggregation then counts both sides.
    """
    legs = flights.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(True).alias("out"),
                         present("actual_departure").alias("done")),
                F.struct(F.col("destination").alias("code"), F.lit(False).alias("out"),
                         present("actual_arrival").alias("done")),
            )
        ).alias("leg")
    ).select("leg.*")
    counts = legs.groupBy("code").agg(
        _count_if(F.col("out")).alias("scheduled_out"),
        _count_if(F.col("out") & F.col("done")).alias("departed"),
        _count_if(~F.col("out")).alias("scheduled_in"),
        _count_if(~F.col("out") & F.col("done")).alias("arrived"),
    )
    known = airports.select(F.col("airport_code"))
    joined = known.join(counts, known["airport_code"] == counts["code"], "left")
    return joined.select(
        "airport_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("scheduled_out", "departed", "scheduled_in", "arrived")],
    )


def run_airport_in_out_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return airport_in_out_traffic(_flights(spark, folder), read_table(spark, folder, "airports"))


AIRPORT_IN_OUT_TRAFFIC_SQL = f"""
SELECT a.airport_code,
  (SELECT count(*) FROM flights f WHERE f.origin = a.airport_code) AS scheduled_out,
  (SELECT count(*) FROM flights f WHERE f.origin = a.airport_code AND {q.present('f.actual_departure')}) AS departed,
  (SELECT count(*) FROM flights f WHERE f.destination = a.airport_code) AS scheduled_in,
  (SELECT count(*) FROM flights f WHERE f.destination = a.airport_code AND {q.present('f.actual_arrival')}) AS arrived
FROM airports a
"""


def hourly_departure_profile(flights: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Scheduled and departed flights per origin and scheduled hour of day in ``year``."""
    hour = clock_hour("scheduled_departure")
    return (
        flights.where(year_matches(year) & clock_parses("scheduled_departure"))
        .select("origin", hour.alias("hour"), present("actual_departure").alias("departed"))
        .groupBy("origin", "hour")
        .agg(F.count(F.lit(1)).alias("scheduled"), _count_if(F.col("departed")).alias("departed"))
    )


def run_hourly_departure_profile(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return hourly_departure_profile(_flights(spark, folder), year)


HOURLY_DEPARTURE_PROFILE_SQL = f"""
SELECT origin, CAST((TRY_CAST(split_part(regexp_extract(scheduled_departure, '^[0-9]{{1,9}}:[0-9]{{1,9}}:[0-9]{{1,9}}', 0), ':', 1) AS BIGINT)) % 24 AS INTEGER) AS hour,
       count(*) AS scheduled, count(*) FILTER (WHERE {q.present('actual_departure')}) AS departed
FROM flights
WHERE {q.year_token()} = '{DEFAULT_YEAR}' AND {q.clock('scheduled_departure')} IS NOT NULL
GROUP BY ALL
"""


def busiest_day_per_airport(flights: DataFrame) -> DataFrame:
    """Per origin: the date with most departures (earliest on ties), its count, and active days."""
    daily = (
        flights.where(present("actual_departure") & is_iso_date())
        .groupBy("origin", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = daily.groupBy("origin").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("flight_date").alias("d"))).alias("_best"),
        F.count(F.lit(1)).alias("days"),
    )
    return best.select("origin", F.col("_best.d").alias("flight_date"),
                       (-F.col("_best.neg")).alias("departures"), "days")


def run_busiest_day_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_day_per_airport(_flights(spark, folder))


BUSIEST_DAY_PER_AIRPORT_SQL = f"""
WITH daily AS (
  SELECT origin, flight_date, count(*) AS n FROM flights
  WHERE {q.present('actual_departure')} AND {q.iso_date()} GROUP BY ALL
)
SELECT origin, flight_date, n AS departures, days FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY n DESC, flight_date) AS r,
         count(*) OVER (PARTITION BY origin) AS days FROM daily
) WHERE r = 1
"""


def daily_airport_rank(flights: DataFrame, k: int = 3) -> DataFrame:
    """The top departure airports of every day; tied airports share a rank (may exceed k rows)."""
    daily = (
        flights.where(present("actual_departure") & is_iso_date())
        .groupBy("flight_date", "origin")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    ranked = tied_top_n_per_group(daily, ["flight_date"], [F.desc("departures")], k)
    return ranked.select("flight_date", "origin", F.col("rank").cast("int"), "departures")


def run_daily_airport_rank(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return daily_airport_rank(_flights(spark, folder), k)


DAILY_AIRPORT_RANK_SQL = f"""
SELECT flight_date, origin, CAST(r AS INTEGER) AS rank, departures FROM (
  SELECT *, rank() OVER (PARTITION BY flight_date ORDER BY departures DESC) AS r FROM (
    SELECT flight_date, origin, count(*) AS departures FROM flights
    WHERE {q.present('actual_departure')} AND {q.iso_date()} GROUP BY ALL) d
) WHERE r <= 3
"""


# --------------------------------------------------------------------------- carriers

def airline_distance_flown(flights: DataFrame) -> DataFrame:
    """Departed flights, flights with a distance, and miles per (carrier, year token)."""
    return (
        flights.where(present("actual_departure"))
        .groupBy("carrier_code", year_token().alias("year_token"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("distance").alias("with_distance"),
            F.sum(F.col("distance").cast("bigint")).alias("miles"),
        )
    )


def run_airline_distance_flown(spark: SparkSession, folder: str) -> DataFrame:
    return airline_distance_flown(_flights(spark, folder))


AIRLINE_DISTANCE_FLOWN_SQL = f"""
SELECT carrier_code, {q.year_token()} AS year_token, count(*) AS flights, count(distance) AS with_distance,
       CAST(sum(CAST(distance AS BIGINT)) AS BIGINT) AS miles
FROM flights WHERE {q.present('actual_departure')} GROUP BY ALL
"""


def not_departed_rate_by_airline(flights: DataFrame) -> DataFrame:
    """Per (carrier, year token): flights, never departed, departed but never arrived, share."""
    return (
        flights.groupBy("carrier_code", year_token().alias("year_token"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(absent("actual_departure")).alias("not_departed"),
            _count_if(present("actual_departure") & absent("actual_arrival")).alias("not_arrived"),
        )
        .withColumn("not_departed_share", F.col("not_departed") / F.col("flights"))
    )


def run_not_departed_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    return not_departed_rate_by_airline(_flights(spark, folder))


NOT_DEPARTED_RATE_BY_AIRLINE_SQL = f"""
SELECT carrier_code, {q.year_token()} AS year_token, count(*) AS flights,
  count(*) FILTER (WHERE NOT {q.present('actual_departure')}) AS not_departed,
  count(*) FILTER (WHERE {q.present('actual_departure')} AND NOT {q.present('actual_arrival')}) AS not_arrived,
  count(*) FILTER (WHERE NOT {q.present('actual_departure')}) / count(*) AS not_departed_share
FROM flights GROUP BY ALL
"""


def cumulative_airline_flights(flights: DataFrame) -> DataFrame:
    """Daily and running total of flights per carrier (ISO-dated rows only).

    The running sum is a window over the daily counts (one row per carrier
    and day), so a dominant carrier contributes a few thousand rows to its
    window partition, not its flights.
    """
    daily = (
        flights.where(is_iso_date())
        .groupBy("carrier_code", "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("carrier_code").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_flights", F.sum("flights").over(w))


def run_cumulative_airline_flights(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_airline_flights(_flights(spark, folder))


CUMULATIVE_AIRLINE_FLIGHTS_SQL = f"""
SELECT carrier_code, flight_date, flights,
       CAST(sum(flights) OVER (PARTITION BY carrier_code ORDER BY flight_date) AS BIGINT) AS running_flights
FROM (SELECT carrier_code, flight_date, count(*) AS flights FROM flights WHERE {q.iso_date()} GROUP BY ALL) d
"""


# --------------------------------------------------------------------------- tails and aircraft

def tail_utilization(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per flown tail number: flights, departed flights, active days, and whether it is registered."""
    per_tail = (
        flights.where(present("tail_number"))
        .groupBy("tail_number")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(present("actual_departure")).alias("departed"),
            F.countDistinct("flight_date").alias("days"),
        )
    )
    registry = broadcast_if_small(aircraft.select("tail_number").distinct().withColumn("_known", F.lit(True)))
    return per_tail.join(registry, "tail_number", "left").select(
        "tail_number", "flights", "departed", "days",
        F.coalesce(F.col("_known"), F.lit(False)).alias("registered"),
    )


def run_tail_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return tail_utilization(_flights(spark, folder), read_table(spark, folder, "aircraft"))


TAIL_UTILIZATION_SQL = f"""
SELECT tail_number, count(*) AS flights,
  count(*) FILTER (WHERE {q.present('actual_departure')}) AS departed,
  count(DISTINCT flight_date) AS days,
  tail_number IN (SELECT tail_number FROM aircraft WHERE tail_number IS NOT NULL) AS registered
FROM flights WHERE {q.present('tail_number')} GROUP BY tail_number
"""


def aircraft_type_flights(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights and distinct tails per (manufacturer, model) over registry-matched flights."""
    from tarmac.operators.joins import join_dimension

    rows = join_dimension(
        flights.where(present("tail_number")).select("tail_number"),
        aircraft.select("tail_number", "manufacturer", "model"),
        "tail_number",
    )
    return rows.groupBy("manufacturer", "model").agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("tail_number").alias("tails")
    )


def run_aircraft_type_flights(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_type_flights(_flights(spark, folder), read_table(spark, folder, "aircraft"))


AIRCRAFT_TYPE_FLIGHTS_SQL = f"""
SELECT c.manufacturer, c.model, count(*) AS flights, count(DISTINCT f.tail_number) AS tails
FROM flights f JOIN aircraft c ON f.tail_number = c.tail_number
WHERE {q.present('f.tail_number')} GROUP BY ALL
"""


def first_last_flight_per_tail(flights: DataFrame) -> DataFrame:
    """Each tail's first and last ISO-dated flight with where it started and ended.

    Rows are ordered by flight_date, scheduled_departure text, flight_id and
    loaded_at; min/max of a struct led by those keys pick the two ends in one
    partial aggregation.
    """
    keys = ["flight_date", "scheduled_departure", "flight_id", "loaded_at"]
    rows = flights.where(present("tail_number") & is_iso_date())
    return rows.groupBy("tail_number").agg(
        F.min(F.struct(*keys, "origin")).alias("_first"),
        F.max(F.struct(*keys, "destination")).alias("_last"),
        F.count(F.lit(1)).alias("flights"),
    ).select(
        "tail_number",
        F.col("_first.flight_date").alias("first_date"),
        F.col("_first.origin").alias("first_origin"),
        F.col("_last.flight_date").alias("last_date"),
        F.col("_last.destination").alias("last_destination"),
        "flights",
    )


def run_first_last_flight_per_tail(spark: SparkSession, folder: str) -> DataFrame:
    return first_last_flight_per_tail(_flights(spark, folder))


FIRST_LAST_FLIGHT_PER_TAIL_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY flight_date, scheduled_departure, flight_id, loaded_at, origin) AS r1,
            row_number() OVER (PARTITION BY tail_number ORDER BY flight_date DESC, scheduled_departure DESC, flight_id DESC, loaded_at DESC, destination DESC) AS r2,
            count(*) OVER (PARTITION BY tail_number) AS n
  FROM flights WHERE {q.present('tail_number')} AND {q.iso_date()}
)
SELECT a.tail_number, a.flight_date AS first_date, a.origin AS first_origin,
       b.flight_date AS last_date, b.destination AS last_destination, a.n AS flights
FROM t a JOIN t b ON a.tail_number = b.tail_number AND a.r1 = 1 AND b.r2 = 1
"""
