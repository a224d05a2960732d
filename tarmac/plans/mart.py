"""Tables about reported flights that other jobs and analysts build on: the wide flights table, reporting gaps and restated delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY
from tarmac.functions import completed, flight_day, is_iso_date, total_delay_ms, truncated_mean
from tarmac.operators.dedup import VERSION_ORDER, latest_flights
from tarmac.operators.joins import join_dimension
from tarmac.plans import sqltext as q
from tarmac.plans.reports import country_airlines
from tarmac.session import shared_folder
from tarmac.sources.sinks import write_table
from tarmac.sources.tables import read_table


# --------------------------------------------------------------------------- wide flights table

def flight_mart(flights: DataFrame, airlines: DataFrame, airports: DataFrame, aircraft: DataFrame, flight_times: DataFrame) -> DataFrame:
    """Each flight once, typed, with its airline, airports, aircraft and true delay; what finds no match is NULL.

    Every lookup table is cut to one row per key before its join, so no flight
    is doubled: a repeated carrier code takes its smallest name, then country; a
    repeated tail a valid registration first, then the smallest manufacturer and
    model.  ``delay_ms`` comes from measured instants, so midnight doesn't matter.
    """
    columns = ["flight_id", *VERSION_ORDER, "carrier_code", "flight_date", "origin", "destination", "distance"]
    rows = latest_flights(flights.select(*columns))
    airline = airlines.groupBy("carrier_code").agg(F.min(F.struct("name", "country")).alias("airline"))
    registered = aircraft.groupBy("tail_number").agg(F.min(F.struct(F.col("status") != "Valid", "manufacturer", "model")).alias("aircraft"))
    states = airports.groupBy("airport_code").agg(F.min("state").alias("state"))
    late = lambda actual, planned: F.unix_micros(actual) - F.unix_micros(planned)
    delays = flight_times.select("flight_id", F.call_function("div", late("actual_off", "scheduled_off") + late("actual_on", "scheduled_on"), F.lit(1000)).alias("delay_ms"))

    rows = join_dimension(rows, airline, "carrier_code", "left")
    rows = join_dimension(rows, registered, "tail_number", "left")
    for end in ("origin", "destination"):
        rows = join_dimension(rows, states.select(F.col("airport_code").alias(end), F.col("state").alias(f"{end}_state")), end, "left")
    return rows.join(delays, "flight_id", "left").select(
        "flight_id", flight_day().alias("flight_day"), "carrier_code", F.col("airline.name").alias("airline"), F.col("airline.country").alias("airline_country"),
        "origin", "origin_state", "destination", "destination_state", "tail_number", "aircraft.manufacturer", "aircraft.model", "distance", "delay_ms")


def run_flight_mart(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the wide flights table, replacing the previous one, and return it."""
    output = output or f"{shared_folder(spark)}/tables/flight_mart"
    write_table(flight_mart(*(read_table(spark, folder, t) for t in ("flights", "airlines", "airports", "aircraft", "flight_times"))), output)
    return spark.read.parquet(output)


FLIGHT_MART_SQL = f"""
WITH latest AS (
  SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC, actual_departure DESC NULLS LAST,
    actual_arrival DESC NULLS LAST, tail_number DESC NULLS LAST, carrier_code DESC, flight_date DESC, origin DESC, destination DESC, distance DESC NULLS LAST) = 1
), codes AS (
  SELECT * FROM airlines QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY name, country) = 1
), tails AS (
  SELECT * FROM aircraft QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY status <> 'Valid', manufacturer, model) = 1
)
SELECT f.flight_id, CASE WHEN {q.iso_date('f.flight_date')} THEN CAST(f.flight_date AS DATE) END AS flight_day, f.carrier_code, l.name AS airline,
  l.country AS airline_country, f.origin, o.state AS origin_state, f.destination, d.state AS destination_state, f.tail_number, t.manufacturer, t.model, f.distance,
  (epoch_us(actual_off) - epoch_us(scheduled_off) + epoch_us(actual_on) - epoch_us(scheduled_on)) // 1000 AS delay_ms
FROM latest f LEFT JOIN codes l USING (carrier_code) LEFT JOIN tails t USING (tail_number) LEFT JOIN flight_times USING (flight_id)
LEFT JOIN airports o ON f.origin = o.airport_code LEFT JOIN airports d ON f.destination = d.airport_code
"""


# --------------------------------------------------------------------------- reporting gaps

def carrier_reporting_gaps(flights: DataFrame) -> DataFrame:
    """Runs of days without any flight of a carrier, between days that have some."""
    days = flights.select("carrier_code", flight_day().alias("day")).where("day IS NOT NULL").distinct()
    before = F.lag("day").over(Window.partitionBy("carrier_code").orderBy("day"))
    return days.withColumn("before", before).where(F.date_diff("day", "before") > 1).select(
        "carrier_code", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"), (F.date_diff("day", "before") - 1).alias("days"))


def run_carrier_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_reporting_gaps(read_table(spark, folder, "flights"))


CARRIER_REPORTING_GAPS_SQL = f"""
SELECT carrier_code, before + 1 AS gap_start, day - 1 AS gap_end, CAST(day - before - 1 AS INTEGER) AS days FROM (
  SELECT *, lag(day) OVER (PARTITION BY carrier_code ORDER BY day) AS before FROM (
    SELECT DISTINCT carrier_code, TRY_CAST(flight_date AS DATE) AS day FROM flights WHERE {q.iso_date('flight_date')}))
WHERE day - before > 1
"""


# --------------------------------------------------------------------------- restated delays

def delay_restatements(flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY, close_days: int = 10) -> DataFrame:
    """Monthly mean delay of each airline as known when the month was closed, and as known now.

    A month closes ``close_days`` days after the next one has begun (UTC).
    """
    month = F.trunc(flight_day(), "month")
    close = F.unix_date(F.date_add(F.add_months(month, 1), close_days)).cast("bigint") * 86_400_000_000
    rows = flights.where(completed() & is_iso_date()).select(
        "carrier_code", F.substring("flight_date", 1, 7).alias("month"), (F.unix_micros("loaded_at") < close).alias("in_time"), total_delay_ms().alias("delay_ms"))
    rows = join_dimension(rows, country_airlines(airlines, country), "carrier_code")
    known = F.when(F.col("in_time"), F.col("delay_ms"))
    totals = rows.groupBy("name", "month").agg(F.count(known).alias("flights_at_close"), F.sum(known).alias("then"), F.count("delay_ms").alias("flights_now"), F.sum("delay_ms").alias("now"))
    return totals.where("flights_now > 0").select(
        "name", "month", "flights_at_close", F.when(F.col("flights_at_close") > 0, truncated_mean("then", F.nullif("flights_at_close", F.lit(0)))).alias("avg_at_close_ms"),
        "flights_now", truncated_mean("now", "flights_now").alias("avg_now_ms"))


def run_delay_restatements(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return delay_restatements(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"), country)


DELAY_RESTATEMENTS_SQL = f"""
SELECT name, month, count(*) FILTER (WHERE in_time) AS flights_at_close,
  {q.truncated_mean('sum(delay_ms) FILTER (WHERE in_time)', 'nullif(count(*) FILTER (WHERE in_time), 0)')} AS avg_at_close_ms,
  count(*) AS flights_now, {q.truncated_mean('sum(delay_ms)', 'count(*)')} AS avg_now_ms
FROM (
  SELECT a.name, substr(f.flight_date, 1, 7) AS month, {q.total_delay()} AS delay_ms,
    f.loaded_at::TIMESTAMP < date_trunc('month', TRY_CAST(f.flight_date AS DATE)) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS in_time
  FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
  WHERE a.country = '{DEFAULT_COUNTRY}' AND {q.completed()} AND {q.iso_date('f.flight_date')}
) d WHERE delay_ms IS NOT NULL GROUP BY name, month
"""
