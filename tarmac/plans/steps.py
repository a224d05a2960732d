"""The reports' building blocks, each run on its own over the whole tables.

Every step of the three yearly reports - the lenient reader, column masks,
the short-line rule, the text sink, the filters, joins, aggregates, ranking,
sorts and scalar expressions - is exposed here as a job of its own, so it
can be run, timed and checked in isolation on full-size data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY, DEFAULT_YEAR
from tarmac.functions import (
    aircraft_label,
    bracket_list,
    clock_ms,
    completed,
    present,
    total_delay_ms,
    truncated_mean,
    year_matches,
    year_token,
)
from tarmac.operators.joins import broadcast_if_small, join_dimension
from tarmac.operators.ranking import ordered_list, top_n_per_group
from tarmac.plans import sqltext as q
from tarmac.plans.reports import (
    AVERAGE_DELAY_US_SQL,
    TOP_AIRPORTS_SQL,
    aircraft_type_counts,
    average_delay_us,
    country_airlines,
    top_airports,
)
from tarmac.plans.traffic import departures_by_airport_year
from tarmac.session import shared_folder
from tarmac.sources.delimited import (
    FLIGHT_MASK,
    data_lines,
    masked_columns,
    split_lines,
)
from tarmac.sources.sinks import write_text_report
from tarmac.sources.tables import FLIGHT_COLUMNS, read_table

# Column masks of the three original reports over the 12-column flight file.
REPORT_MASKS = {
    "top_airports": "0001100001",
    "average_delay_us": "01010001111",
    "popular_aircraft_us": "010000100000",
}
CLOCKS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/steps/{name}/{uuid.uuid4().hex}"


def _positioned(df: DataFrame, order) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (for small, already aggregated results)."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- sources and sinks

def run_csv_column_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Flight lines cut to the delay report's columns (mask 01010001111)."""
    lines = data_lines(_t(spark, folder, "feed_lines"), F.col("file_name").startswith("flights_"))
    rows, _ = split_lines(lines, masked_columns(REPORT_MASKS["average_delay_us"], FLIGHT_COLUMNS))
    return rows


def run_csv_skip_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight file and report mask: lines kept and lines dropped as too short."""
    lines = data_lines(_t(spark, folder, "feed_lines"), F.col("file_name").startswith("flights_"))
    n = F.size(F.split("line", ",", -1))
    counts = []
    for report, mask in {**REPORT_MASKS, "ingest": FLIGHT_MASK}.items():
        need = mask.rindex("1") + 1
        counts.append(F.struct(F.lit(report).alias("mask"), F.count(F.when(n >= need, 1)).alias("kept"),
                               F.count(F.when(n < need, 1)).alias("dropped")))
    return lines.groupBy("file_name").agg(F.array(*counts).alias("counts")).select("file_name", F.inline("counts"))


def run_tsv_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write departures per year and airport as ordered tab-separated lines; return the lines read back."""
    path = _scratch(spark, "tsv_report_sink")
    report = departures_by_airport_year(_t(spark, folder, "flights"))
    write_text_report(report, path, ["year_token", "origin", "departures"],
                      [F.asc("year_token"), F.desc("departures"), F.asc("origin")])
    return spark.read.text(path).select(F.col("value").alias("line"))


# --------------------------------------------------------------------------- filters and projections

def run_filter_country(spark: SparkSession, folder: str) -> DataFrame:
    return country_airlines(_t(spark, folder, "airlines"), DEFAULT_COUNTRY)


def run_filter_year(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "flights").where(year_matches(DEFAULT_YEAR)).select("flight_id", "flight_date")


def run_filter_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "flights").where(completed()).select("flight_id", "actual_departure", "actual_arrival")


def run_filter_project(spark: SparkSession, folder: str) -> DataFrame:
    flights = _t(spark, folder, "flights")
    return flights.where(year_matches(DEFAULT_YEAR) & present("actual_departure")).select("origin")


# --------------------------------------------------------------------------- joins

def run_join_broadcast_right(spark: SparkSession, folder: str) -> DataFrame:
    """Flights joined to the (broadcast, size-checked) US airlines on carrier code."""
    flights = _t(spark, folder, "flights").select("flight_id", "carrier_code")
    return join_dimension(flights, country_airlines(_t(spark, folder, "airlines")), "carrier_code")


def run_join_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """US airlines joined to their flights that carry a tail number."""
    airlines = country_airlines(_t(spark, folder, "airlines"))
    flights = _t(spark, folder, "flights").where(present("tail_number")).select("carrier_code", "tail_number")
    return flights.join(broadcast_if_small(airlines), "carrier_code").select("name", "tail_number")


def run_join_broadcast_left(spark: SparkSession, folder: str) -> DataFrame:
    """Airline-tail pairs joined to the registry on tail number, the registry broadcast when small."""
    pairs = run_join_filtered(spark, folder)
    aircraft = _t(spark, folder, "aircraft").select("tail_number", "manufacturer", "model")
    return join_dimension(pairs, aircraft, "tail_number")


def run_join_project(spark: SparkSession, folder: str) -> DataFrame:
    return run_join_broadcast_left(spark, folder).select("name", "manufacturer", "model")


# --------------------------------------------------------------------------- aggregates

def run_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    flights = _t(spark, folder, "flights").where(present("actual_departure"))
    return flights.groupBy("origin").agg(F.count(F.lit(1)).alias("departures"))


def run_count_by_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_type_counts(_t(spark, folder, "flights"), _t(spark, folder, "airlines"),
                                _t(spark, folder, "aircraft"))


def run_truncated_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total delay per carrier code over all completed flights, truncated toward zero."""
    rows = _t(spark, folder, "flights").where(completed()).select("carrier_code", total_delay_ms().alias("d"))
    agg = rows.groupBy("carrier_code").agg(F.count("d").alias("flights"), F.sum("d").alias("total"))
    return agg.where("flights > 0").select("carrier_code", "flights",
                                           truncated_mean("total", "flights").alias("avg_delay_ms"))


def _top_types(spark: SparkSession, folder: str) -> DataFrame:
    counts = run_count_by_composite_key(spark, folder)
    return top_n_per_group(counts, ["name"], [F.desc("flights"), F.asc("manufacturer"), F.asc("model")], 5)


def run_top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return _top_types(spark, folder).select("name", F.col("rank").cast("int"), "manufacturer", "model", "flights")


def run_ordered_list_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return _top_types(spark, folder).groupBy("name").agg(ordered_list("rank", aircraft_label()).alias("types"))


# --------------------------------------------------------------------------- sorts and limits

def run_sort_single_key(spark: SparkSession, folder: str) -> DataFrame:
    report = average_delay_us(_t(spark, folder, "flights"), _t(spark, folder, "airlines"))
    return _positioned(report, [F.asc("name")])


def run_sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    counts = run_count_by_composite_key(spark, folder)
    return _positioned(counts, [F.asc("name"), F.desc("flights"), F.asc("manufacturer"), F.asc("model")])


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return top_airports(_t(spark, folder, "flights"), DEFAULT_YEAR, 3)


# --------------------------------------------------------------------------- scalar expressions

def run_year_token(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "flights").select("flight_id", "flight_date", year_token().alias("year_token"))


def run_clock_to_millis(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "flights").select("flight_id", *[clock_ms(c).alias(f"{c}_ms") for c in CLOCKS])


def run_flight_delay(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "flights").select("flight_id", total_delay_ms().alias("delay_ms"))


def run_aircraft_label(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "aircraft").select("tail_number", aircraft_label().alias("label"))


def run_bracket_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline name: its carrier codes, sorted, rendered as '[a,b]'."""
    airlines = _t(spark, folder, "airlines")
    return airlines.groupBy("name").agg(bracket_list(F.array_sort(F.collect_set("carrier_code"))).alias("codes"))


# --------------------------------------------------------------------------- cross-check SQL

_FLIGHT_FILES = "starts_with(file_name, 'flights_')"

CSV_COLUMN_MASK_SQL = f"""
SELECT file_name, line_no, split_part(line, ',', 2) AS carrier_code, split_part(line, ',', 4) AS flight_date,
  split_part(line, ',', 8) AS scheduled_departure, split_part(line, ',', 9) AS scheduled_arrival,
  split_part(line, ',', 10) AS actual_departure, split_part(line, ',', 11) AS actual_arrival
FROM feed_lines WHERE {_FLIGHT_FILES} AND line_no > 1 AND len(string_split(line, ',')) >= 11
"""

CSV_SKIP_INVALID_SQL = " UNION ALL ".join(
    f"""SELECT file_name, '{name}' AS mask, count(*) FILTER (WHERE len(string_split(line, ',')) >= {need}) AS kept,
  count(*) FILTER (WHERE len(string_split(line, ',')) < {need}) AS dropped
FROM feed_lines WHERE {_FLIGHT_FILES} AND line_no > 1 GROUP BY file_name"""
    for name, need in (("top_airports", 10), ("average_delay_us", 11), ("popular_aircraft_us", 7), ("ingest", 12))
)

TSV_REPORT_SINK_SQL = f"""
SELECT concat_ws(chr(9), year_token, origin, CAST(departures AS VARCHAR)) AS line FROM (
  SELECT {q.year_token()} AS year_token, origin, count(*) AS departures
  FROM flights WHERE {q.present('actual_departure')} GROUP BY ALL) d
"""

FILTER_COUNTRY_SQL = f"SELECT carrier_code, name FROM airlines WHERE country = '{DEFAULT_COUNTRY}'"
FILTER_YEAR_SQL = f"SELECT flight_id, flight_date FROM flights WHERE {q.year_token()} = '{DEFAULT_YEAR}'"
FILTER_NON_EMPTY_SQL = f"SELECT flight_id, actual_departure, actual_arrival FROM flights WHERE {q.completed()}"
FILTER_PROJECT_SQL = (f"SELECT origin FROM flights WHERE {q.year_token()} = '{DEFAULT_YEAR}'"
                      f" AND {q.present('actual_departure')}")
JOIN_BROADCAST_RIGHT_SQL = f"""
SELECT f.carrier_code, f.flight_id, a.name FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
WHERE a.country = '{DEFAULT_COUNTRY}'
"""
JOIN_FILTERED_SQL = f"""
SELECT a.name, f.tail_number FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
WHERE a.country = '{DEFAULT_COUNTRY}' AND {q.present('f.tail_number')}
"""
JOIN_BROADCAST_LEFT_SQL = f"""
SELECT j.tail_number, j.name, c.manufacturer, c.model FROM ({JOIN_FILTERED_SQL}) j
JOIN aircraft c ON j.tail_number = c.tail_number
"""
JOIN_PROJECT_SQL = f"SELECT name, manufacturer, model FROM ({JOIN_BROADCAST_LEFT_SQL}) x"
COUNT_BY_KEY_SQL = f"SELECT origin, count(*) AS departures FROM flights WHERE {q.present('actual_departure')} GROUP BY origin"
COUNT_BY_COMPOSITE_KEY_SQL = f"SELECT name, manufacturer, model, count(*) AS flights FROM ({JOIN_BROADCAST_LEFT_SQL}) x GROUP BY ALL"
TRUNCATED_MEAN_SQL = f"""
SELECT carrier_code, count(d) AS flights, {q.truncated_mean('sum(d)', 'count(d)')} AS avg_delay_ms
FROM (SELECT carrier_code, {q.total_delay()} AS d FROM flights WHERE {q.completed()}) x
GROUP BY carrier_code HAVING count(d) > 0
"""
_TOP_TYPES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY name ORDER BY flights DESC, manufacturer, model) AS rank
FROM ({COUNT_BY_COMPOSITE_KEY_SQL}) c
"""
TOP_N_PER_GROUP_SQL = f"SELECT name, CAST(rank AS INTEGER) AS rank, manufacturer, model, flights FROM ({_TOP_TYPES_SQL}) t WHERE rank <= 5"
ORDERED_LIST_PER_GROUP_SQL = f"""
SELECT name, list(manufacturer || ' ' || model ORDER BY rank) AS types FROM ({_TOP_TYPES_SQL}) t
WHERE rank <= 5 GROUP BY name
"""
SORT_SINGLE_KEY_SQL = "SELECT name, avg_delay_ms, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position FROM (" \
    + AVERAGE_DELAY_US_SQL + ") r"
TOP_K_SQL = TOP_AIRPORTS_SQL
SORT_MULTI_KEY_SQL = f"""
SELECT name, manufacturer, model, flights,
  CAST(row_number() OVER (ORDER BY name, flights DESC, manufacturer, model) AS INTEGER) AS position
FROM ({COUNT_BY_COMPOSITE_KEY_SQL}) c
"""
YEAR_TOKEN_SQL = f"SELECT flight_id, flight_date, {q.year_token()} AS year_token FROM flights"
CLOCK_TO_MILLIS_SQL = "SELECT flight_id, " + ", ".join(f"{q.clock(c)} AS {c}_ms" for c in CLOCKS) + " FROM flights"
FLIGHT_DELAY_SQL = f"SELECT flight_id, {q.total_delay()} AS delay_ms FROM flights"
AIRCRAFT_LABEL_SQL = "SELECT tail_number, manufacturer || ' ' || model AS label FROM aircraft"
BRACKET_LIST_SQL = """
SELECT name, '[' || array_to_string(list_sort(list(DISTINCT carrier_code)), ',') || ']' AS codes
FROM airlines GROUP BY name
"""
