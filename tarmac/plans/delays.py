"""Delay reports.

A flight's delay is (actual_departure - scheduled_departure) +
(actual_arrival - scheduled_arrival) in milliseconds from the clock texts,
signed and without midnight correction; it is NULL when a clock does not
parse, and such rows are left out of every mean.  Means are 64-bit sums
divided by counts, truncated toward zero, unless a report says otherwise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY, DEFAULT_YEAR
from tarmac.functions import (
    arrival_delay_ms,
    clock_ms,
    completed,
    departure_delay_ms,
    flight_day,
    is_iso_date,
    total_delay_ms,
    year_matches,
    year_token,
)
from tarmac.operators.joins import join_dimension
from tarmac.operators.percentiles import exact_percentiles
from tarmac.plans import sqltext as q
from tarmac.plans.reports import airline_delays, average_delay
from tarmac.sources.tables import read_table

CLOCKS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def _airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def _delay_sql(filters: str, group: dict[str, str], joins: str = "") -> str:
    keys = ", ".join(f"{e} AS {n}" for n, e in group.items())
    names = ", ".join(group)
    return f"""
SELECT {names}, count(*) AS flights, {q.truncated_mean('sum(d)', 'count(*)')} AS avg_delay_ms
FROM (SELECT {keys}, {q.total_delay()} AS d FROM flights f {joins} WHERE {filters}) x
WHERE d IS NOT NULL
GROUP BY {names}
"""


# --------------------------------------------------------------------------- per flight

def flight_delays(flights: DataFrame) -> DataFrame:
    """Per flights row: departure, arrival and total delay in ms (NULL where a clock is unparsable)."""
    return flights.select(
        "flight_id", "carrier_code", "flight_date",
        departure_delay_ms().alias("dep_delay_ms"),
        arrival_delay_ms().alias("arr_delay_ms"),
    ).withColumn("delay_ms", F.col("dep_delay_ms") + F.col("arr_delay_ms"))


def run_flight_delays(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delays(_flights(spark, folder))


FLIGHT_DELAYS_SQL = f"""
SELECT flight_id, carrier_code, flight_date,
  {q.clock('actual_departure')} - {q.clock('scheduled_departure')} AS dep_delay_ms,
  {q.clock('actual_arrival')} - {q.clock('scheduled_arrival')} AS arr_delay_ms,
  {q.total_delay()} AS delay_ms
FROM flights
"""


# --------------------------------------------------------------------------- means by airline

def average_delay_by_country(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Mean total delay per (country, airline name) for every country in ``year``."""
    return average_delay(airline_delays(flights, airlines, year, None), ["country", "name"])


def run_average_delay_by_country(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return average_delay_by_country(_flights(spark, folder), _airlines(spark, folder), year)


AVERAGE_DELAY_BY_COUNTRY_SQL = _delay_sql(
    f"{q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}",
    {"country": "a.country", "name": "a.name"},
    "JOIN airlines a ON f.carrier_code = a.carrier_code",
)


def average_delay_by_airline_year(flights: DataFrame, airlines: DataFrame,
                                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Yearly mean total delay of each airline of ``country``, for every year token at once."""
    delays = airline_delays(flights, airlines, None, country).withColumn("year_token", year_token())
    return average_delay(delays, ["year_token", "name"])


def run_average_delay_by_airline_year(spark: SparkSession, folder: str,
                                      country: str = DEFAULT_COUNTRY) -> DataFrame:
    return average_delay_by_airline_year(_flights(spark, folder), _airlines(spark, folder), country)


AVERAGE_DELAY_BY_AIRLINE_YEAR_SQL = _delay_sql(
    f"a.country = '{DEFAULT_COUNTRY}' AND {q.completed()}",
    {"year_token": q.year_token("f.flight_date"), "name": "a.name"},
    "JOIN airlines a ON f.carrier_code = a.carrier_code",
)


def airline_delay_trend(flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Yearly mean delay of each airline of ``country`` beside the year before; a negative change is an improvement.

    Only four-digit years count.  Without flights in the year directly before, there is no change.
    """
    means = average_delay_by_airline_year(flights, airlines, country).where(F.col("year_token").rlike(r"^[0-9]{4}\z"))
    means = means.select("name", F.col("year_token").cast("int").alias("year"), "flights", "avg_delay_ms")
    last_year = Window.partitionBy("name").orderBy("year").rangeBetween(-1, -1)
    return (means.withColumn("prev_avg_delay_ms", F.max("avg_delay_ms").over(last_year))
            .withColumn("change_ms", F.col("avg_delay_ms") - F.col("prev_avg_delay_ms")))


def run_airline_delay_trend(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return airline_delay_trend(_flights(spark, folder), _airlines(spark, folder), country)


AIRLINE_DELAY_TREND_SQL = f"""
WITH means AS (
  SELECT name, CAST(year_token AS INTEGER) AS year, flights, avg_delay_ms FROM ({AVERAGE_DELAY_BY_AIRLINE_YEAR_SQL}) y
  WHERE regexp_full_match(year_token, '[0-9]{{4}}')
)
SELECT m.*, p.avg_delay_ms AS prev_avg_delay_ms, m.avg_delay_ms - p.avg_delay_ms AS change_ms
FROM means m LEFT JOIN means p ON m.name = p.name AND m.year = p.year + 1
"""


def monthly_airline_delay(flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean total delay per (airline name of ``country``, calendar month) over ISO-dated flights."""
    delays = airline_delays(flights.where(is_iso_date()), airlines, None, country)
    delays = delays.withColumn("month", F.substring("flight_date", 1, 7))
    return average_delay(delays, ["name", "month"])


def run_monthly_airline_delay(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return monthly_airline_delay(_flights(spark, folder), _airlines(spark, folder), country)


MONTHLY_AIRLINE_DELAY_SQL = _delay_sql(
    f"a.country = '{DEFAULT_COUNTRY}' AND {q.completed()} AND {q.iso_date('f.flight_date')}",
    {"name": "a.name", "month": "substr(f.flight_date, 1, 7)"},
    "JOIN airlines a ON f.carrier_code = a.carrier_code",
)


def on_time_rate_by_airline(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR,
                            country: str = DEFAULT_COUNTRY, threshold_ms: int = 900_000) -> DataFrame:
    """Share of completed flights per airline name arriving at most ``threshold_ms`` late."""
    rows = flights.where(year_matches(year) & completed()).select(
        "carrier_code", arrival_delay_ms().alias("arr")
    )
    dims = airlines.where(F.col("country") == country).select("carrier_code", "name")
    joined = join_dimension(rows, dims, "carrier_code")
    # Unparsable arrival clocks give a NULL difference, which count() skips.
    return joined.groupBy("name").agg(
        F.count("arr").alias("flights"),
        F.count(F.when(F.col("arr") <= threshold_ms, F.lit(1))).alias("on_time"),
    ).where(F.col("flights") > 0).withColumn("on_time_share", F.col("on_time") / F.col("flights"))


def run_on_time_rate_by_airline(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR,
                                country: str = DEFAULT_COUNTRY, threshold_ms: int = 900_000) -> DataFrame:
    return on_time_rate_by_airline(_flights(spark, folder), _airlines(spark, folder), year, country, threshold_ms)


ON_TIME_RATE_BY_AIRLINE_SQL = f"""
SELECT name, count(*) AS flights, count(*) FILTER (WHERE arr <= 900000) AS on_time,
       count(*) FILTER (WHERE arr <= 900000) / count(*) AS on_time_share
FROM (SELECT a.name, {q.clock('f.actual_arrival')} - {q.clock('f.scheduled_arrival')} AS arr
      FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
      WHERE a.country = '{DEFAULT_COUNTRY}' AND {q.year_token('f.flight_date')} = '{DEFAULT_YEAR}'
        AND {q.completed()}) x
WHERE arr IS NOT NULL GROUP BY name
"""


def delay_percentiles_by_airline(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR,
                                 country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Exact median, 90th percentile (value at position ceil(p*n)) and maximum delay per airline name."""
    delays = airline_delays(flights, airlines, year, country)
    out = exact_percentiles(delays, ["name"], "delay_ms", {"p50_ms": Fraction(1, 2), "p90_ms": Fraction(9, 10)})
    return out.select("name", "flights", "p50_ms", "p90_ms", F.col("max_delay_ms").alias("max_ms"))


def run_delay_percentiles_by_airline(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR,
                                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    return delay_percentiles_by_airline(_flights(spark, folder), _airlines(spark, folder), year, country)


DELAY_PERCENTILES_BY_AIRLINE_SQL = f"""
WITH d AS (
  SELECT a.name, {q.total_delay()} AS v
  FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
  WHERE a.country = '{DEFAULT_COUNTRY}' AND {q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}
), r AS (
  SELECT name, v, row_number() OVER (PARTITION BY name ORDER BY v) AS pos, count(*) OVER (PARTITION BY name) AS n
  FROM d WHERE v IS NOT NULL
)
SELECT name, max(n) AS flights,
  max(v) FILTER (WHERE pos = (n * 1 + 1) // 2) AS p50_ms,
  max(v) FILTER (WHERE pos = (n * 9 + 9) // 10) AS p90_ms,
  max(v) AS max_ms
FROM r GROUP BY name
"""


# --------------------------------------------------------------------------- means by place or aircraft

def average_delay_by_origin(flights: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Mean total delay of completed flights per departure airport in ``year``, all carriers."""
    rows = flights.where(year_matches(year) & completed()).select("origin", total_delay_ms().alias("delay_ms"))
    return average_delay(rows, ["origin"])


def run_average_delay_by_origin(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return average_delay_by_origin(_flights(spark, folder), year)


AVERAGE_DELAY_BY_ORIGIN_SQL = _delay_sql(
    f"{q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}", {"origin": "f.origin"}
)


def delay_by_state(flights: DataFrame, airports: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Mean total delay per (country, state) of the departure airport in ``year``."""
    rows = flights.where(year_matches(year) & completed()).select(
        F.col("origin").alias("airport_code"), total_delay_ms().alias("delay_ms")
    )
    joined = join_dimension(rows, airports.select("airport_code", "country", "state"), "airport_code")
    return average_delay(joined, ["country", "state"])


def run_delay_by_state(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return delay_by_state(_flights(spark, folder), read_table(spark, folder, "airports"), year)


DELAY_BY_STATE_SQL = _delay_sql(
    f"{q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}",
    {"country": "p.country", "state": "p.state"},
    "JOIN airports p ON f.origin = p.airport_code",
)


def delay_by_engine_type(flights: DataFrame, aircraft: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Mean total delay per (engine type, manufacturer) of the aircraft flown in ``year``."""
    rows = flights.where(year_matches(year) & completed()).select(
        "tail_number", total_delay_ms().alias("delay_ms")
    )
    joined = join_dimension(rows, aircraft.select("tail_number", "engine_type", "manufacturer"), "tail_number")
    return average_delay(joined, ["engine_type", "manufacturer"])


def run_delay_by_engine_type(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return delay_by_engine_type(_flights(spark, folder), read_table(spark, folder, "aircraft"), year)


DELAY_BY_ENGINE_TYPE_SQL = _delay_sql(
    f"{q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}",
    {"engine_type": "c.engine_type", "manufacturer": "c.manufacturer"},
    "JOIN aircraft c ON f.tail_number = c.tail_number",
)


def delay_by_aircraft_age(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Mean total delay per five-year band of aircraft age (flight year minus registry year)."""
    rows = flights.where(completed() & year_token().rlike(r"^\d{4}$")).select(
        "tail_number", year_token().alias("fy"), total_delay_ms().alias("delay_ms")
    )
    registry = aircraft.where(F.col("year").rlike(r"^\d{4}$")).select("tail_number", F.col("year").alias("ay"))
    joined = join_dimension(rows, registry, "tail_number")
    age = F.col("fy").cast("int") - F.col("ay").cast("int")
    banded = joined.withColumn("age_band", (F.floor(age / 5) * 5).cast("int"))
    return average_delay(banded, ["age_band"])


def run_delay_by_aircraft_age(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_aircraft_age(_flights(spark, folder), read_table(spark, folder, "aircraft"))


DELAY_BY_AIRCRAFT_AGE_SQL = _delay_sql(
    f"{q.completed()} AND regexp_full_match({q.year_token('f.flight_date')}, '[0-9]{{4}}')"
    " AND regexp_full_match(c.year, '[0-9]{4}')",
    {"age_band": f"CAST(floor((CAST({q.year_token('f.flight_date')} AS INTEGER) - CAST(c.year AS INTEGER)) / 5) * 5 AS INTEGER)"},
    "JOIN aircraft c ON f.tail_number = c.tail_number",
)


def midnight_crossings(flights: DataFrame) -> DataFrame:
    """Per carrier: flights whose schedule, or actual times, cross midnight (arrival clock < departure clock)."""
    sd, sa, ad, aa = (clock_ms(c) for c in CLOCKS)
    # Each clock is parsed once; a row counts only when all four parse.
    rows = flights.select(
        "carrier_code",
        (sd.isNotNull() & sa.isNotNull() & ad.isNotNull() & aa.isNotNull()).alias("ok"),
        (sa < sd).alias("sched"),
        (aa < ad).alias("act"),
    )
    ok = F.col("ok")
    return rows.groupBy("carrier_code").agg(
        F.count(F.when(ok, 1)).alias("flights"),
        F.count(F.when(ok & F.col("sched"), 1)).alias("scheduled_crossings"),
        F.count(F.when(ok & F.col("act"), 1)).alias("actual_crossings"),
        F.count(F.when(ok & (F.col("sched") | F.col("act")), 1)).alias("either"),
    ).where(F.col("flights") > 0)


def run_midnight_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return midnight_crossings(_flights(spark, folder))


MIDNIGHT_CROSSINGS_SQL = f"""
SELECT carrier_code, count(*) AS flights,
  count(*) FILTER (WHERE sa < sd) AS scheduled_crossings,
  count(*) FILTER (WHERE aa < ad) AS actual_crossings,
  count(*) FILTER (WHERE sa < sd OR aa < ad) AS either
FROM (SELECT carrier_code, {q.clock('scheduled_departure')} AS sd, {q.clock('scheduled_arrival')} AS sa,
             {q.clock('actual_departure')} AS ad, {q.clock('actual_arrival')} AS aa FROM flights) x
WHERE sd IS NOT NULL AND sa IS NOT NULL AND ad IS NOT NULL AND aa IS NOT NULL
GROUP BY carrier_code
"""


# --------------------------------------------------------------------------- time series

def _dated_delays(flights: DataFrame, key: str) -> DataFrame:
    """Rows of the daily series: ISO date and completed; delay_ms is NULL where a clock does not
    parse, and the daily aggregates skip those rows."""
    return flights.where(is_iso_date() & completed()).select(
        key, "flight_date", total_delay_ms().alias("delay_ms")
    )


def rolling_airport_delay(flights: DataFrame) -> DataFrame:
    """Seven-day trailing flights and mean delay (double) per (origin, day with counted flights).

    Daily sums and counts come first, so the range window runs over one row
    per airport and day; the frame covers the six previous calendar days.
    """
    daily = (
        _dated_delays(flights, "origin")
        .groupBy("origin", "flight_date")
        .agg(F.count("delay_ms").alias("n"), F.sum("delay_ms").alias("s"))
        .where(F.col("n") > 0)
        .withColumn("_day", F.unix_date(flight_day()))
    )
    w = Window.partitionBy("origin").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "origin", "flight_date",
        F.sum("n").over(w).alias("flights_7d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_delay_ms_7d"),
    )


def run_rolling_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_airport_delay(_flights(spark, folder))


ROLLING_AIRPORT_DELAY_SQL = f"""
WITH daily AS (
  SELECT origin, flight_date, CAST(flight_date AS DATE) AS day, count(*) AS n, sum(d) AS s
  FROM (SELECT origin, flight_date, {q.total_delay()} AS d FROM flights
        WHERE {q.iso_date()} AND {q.completed()}) x
  WHERE d IS NOT NULL GROUP BY ALL
)
SELECT a.origin, a.flight_date, CAST(sum(b.n) AS BIGINT) AS flights_7d, sum(b.s) / sum(b.n) AS avg_delay_ms_7d
FROM daily a JOIN daily b ON a.origin = b.origin AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.origin, a.flight_date
"""


def daily_delay_anomalies(flights: DataFrame) -> DataFrame:
    """Carrier days whose mean delay is more than three population standard deviations from the carrier's mean.

    Day means are computed per (carrier, date); the per-carrier mean and
    standard deviation run over those day rows (about a thousand per
    carrier), never over flights.
    """
    daily = (
        _dated_delays(flights, "carrier_code")
        .groupBy("carrier_code", "flight_date")
        .agg(F.count("delay_ms").alias("flights"), F.avg(F.col("delay_ms").cast("double")).alias("day_mean_ms"))
        .where(F.col("flights") > 0)
    )
    w = Window.partitionBy("carrier_code")
    scored = daily.withColumn("_mu", F.avg("day_mean_ms").over(w)).withColumn(
        "_sigma", F.stddev_pop("day_mean_ms").over(w)
    )
    dev = F.col("day_mean_ms") - F.col("_mu")
    return scored.where((F.col("_sigma") > 0) & (F.abs(dev) > 3 * F.col("_sigma"))).select(
        "carrier_code", "flight_date", "flights", "day_mean_ms", (dev / F.col("_sigma")).alias("z")
    )


def run_daily_delay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return daily_delay_anomalies(_flights(spark, folder))


DAILY_DELAY_ANOMALIES_SQL = f"""
WITH daily AS (
  SELECT carrier_code, flight_date, count(*) AS flights, avg(CAST(d AS DOUBLE)) AS day_mean_ms
  FROM (SELECT carrier_code, flight_date, {q.total_delay()} AS d FROM flights
        WHERE {q.iso_date()} AND {q.completed()}) x
  WHERE d IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, avg(day_mean_ms) OVER (PARTITION BY carrier_code) AS mu,
            stddev_pop(day_mean_ms) OVER (PARTITION BY carrier_code) AS sigma
  FROM daily
)
SELECT carrier_code, flight_date, flights, day_mean_ms, (day_mean_ms - mu) / sigma AS z
FROM s WHERE sigma > 0 AND abs(day_mean_ms - mu) > 3 * sigma
"""


# --------------------------------------------------------------------------- distribution

def airline_delay_histogram(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR,
                            country: str = DEFAULT_COUNTRY, bin_ms: int = 900_000) -> DataFrame:
    """Distribution of total delay per airline name of ``country`` in ``year``, in fixed-width bins.

    ``bin_start_ms`` is the lower edge of a ``bin_ms``-wide bin (15 minutes by
    default; early flights fall in negative bins); ``share`` is the bin's
    fraction of the airline's counted flights.  The flights are those the
    mean-delay report averages, so the histogram explains that mean.
    """
    delays = airline_delays(flights, airlines, year, country, parsable_only=True)
    bins = delays.groupBy("name", (F.floor(F.col("delay_ms") / bin_ms) * bin_ms).cast("bigint").alias("bin_start_ms")) \
        .agg(F.count(F.lit(1)).alias("flights"))
    per_airline = bins.groupBy("name").agg(F.sum("flights").alias("_total"))
    return bins.join(per_airline, "name").select(
        "name", "bin_start_ms", "flights", (F.col("flights") / F.col("_total")).alias("share"))


def run_airline_delay_histogram(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return airline_delay_histogram(_flights(spark, folder), _airlines(spark, folder), year)


AIRLINE_DELAY_HISTOGRAM_SQL = f"""
WITH d AS (
  SELECT a.name, {q.total_delay()} AS v
  FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
  WHERE a.country = '{DEFAULT_COUNTRY}' AND {q.year_token('f.flight_date')} = '{DEFAULT_YEAR}' AND {q.completed()}
), b AS (
  SELECT name, CAST(floor(v / 900000) * 900000 AS BIGINT) AS bin_start_ms, count(*) AS flights
  FROM d WHERE v IS NOT NULL GROUP BY ALL
)
SELECT name, bin_start_ms, flights, flights / sum(flights) OVER (PARTITION BY name) AS share FROM b
"""
