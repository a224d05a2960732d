"""The three yearly reports over airline on-time data, and the job that writes them.

* top airports      - the k airports with the most departed flights in a year
* average delay     - mean total delay (ms) per airline of one country in a year
* popular aircraft  - each airline's n most-flown aircraft types, all years

Row rules: a flight's year is the year token of ``flight_date`` compared as
text; "departed" means ``actual_departure`` is neither '' nor NULL;
"completed" means both actual clocks are filled in.  Codes and names are
compared exactly, so a carrier code listed twice multiplies flights, and
carrier codes sharing one airline name are merged by name.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY, DEFAULT_YEAR
from tarmac.functions import (
    aircraft_label,
    bracket_list,
    completed,
    clocks_parse,
    present,
    total_delay_ms,
    truncated_mean,
    year_matches,
)
from tarmac.operators.joins import join_dimension
from tarmac.operators.ranking import ordered_list, small_total_order, top_n_per_group
from tarmac.plans import sqltext as q
from tarmac.sources.delimited import AIRCRAFT_MASK, AIRLINE_MASK, read_delivery, read_lines
from tarmac.sources.sinks import write_text_report
from tarmac.sources.tables import AIRCRAFT_COLUMNS, AIRLINE_COLUMNS, FLIGHT_COLUMNS, read_table
from tarmac.session import shared_folder

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- top airports

def top_airports(flights: DataFrame, year: str = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    """The ``k`` origins with most departed flights in ``year``; ties by origin.

    Plan: scan with a pushed prefix filter, partial count per origin in every
    task, one shuffle of at most (#origins x #tasks) rows, and a
    TakeOrderedAndProject for the top k.  A hub airport holding a large
    share of the rows costs nothing extra thanks to the partial count.
    """
    departed = flights.where(year_matches(year) & present("actual_departure"))
    counts = departed.groupBy("origin").agg(F.count(F.lit(1)).alias("departures"))
    return counts.orderBy(F.desc("departures"), F.asc("origin")).limit(k)


def store_report(report: DataFrame, output: str | None, name: str, columns: list[str], order: list) -> DataFrame:
    """Write a report's lines to ``output``, replacing its earlier ones, and return its rows, computed once.

    By default the output is the report's own folder under the session's shared folder.
    """
    folder = shared_folder(report.sparkSession)
    report = report.checkpoint()
    write_text_report(report, output or f"{folder}/reports/{name}", columns, order)
    return report.orderBy(*order)


def run_top_airports(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR, k: int = 3, output: str | None = None) -> DataFrame:
    """Write the report of the busiest airports and return its rows."""
    return store_report(top_airports(read_table(spark, folder, "flights"), year, k), output, "top_airports",
                        ["origin", "departures"], [F.desc("departures"), F.asc("origin")])


TOP_AIRPORTS_SQL = f"""
SELECT origin, count(*) AS departures
FROM flights
WHERE {q.year_token()} = '{DEFAULT_YEAR}' AND {q.present('actual_departure')}
GROUP BY origin
ORDER BY departures DESC, origin
LIMIT 3
"""


# --------------------------------------------------------------------------- average delay

def country_airlines(airlines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Airlines whose country equals ``country`` exactly (case and spaces matter)."""
    return airlines.where(F.col("country") == country).select("carrier_code", "name")


CLOCKS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def airline_delays(flights: DataFrame, airlines: DataFrame, year: str | None = DEFAULT_YEAR,
                   country: str | None = DEFAULT_COUNTRY, parsable_only: bool = False) -> DataFrame:
    """Completed flights of ``year`` joined to the airlines of ``country``, with their delay.

    Columns: name, country, flight_date and delay_ms (NULL when a clock does
    not parse, unless ``parsable_only`` drops those rows up front).
    ``year=None`` keeps every year, ``country=None`` every airline.
    """
    cond = completed()
    if year is not None:
        cond = cond & year_matches(year)
    if parsable_only:
        cond = cond & clocks_parse(*CLOCKS)
    rows = flights.where(cond).select(
        "carrier_code", "flight_date", total_delay_ms().alias("delay_ms")
    )
    dims = airlines.select("carrier_code", "name", "country")
    if country is not None:
        dims = dims.where(F.col("country") == country)
    return join_dimension(rows, dims, "carrier_code")


def average_delay(delays: DataFrame, group: list[str]) -> DataFrame:
    """Per group: flights with a computable delay and their mean delay, truncated toward zero.

    Rows with a NULL delay are skipped by ``count(delay_ms)`` and
    ``sum(delay_ms)`` rather than by a filter, which Catalyst would push
    below the projection and so parse every clock twice.  Groups with no
    computable delay are dropped afterwards.
    """
    return (
        delays.groupBy(*group)
        .agg(F.count("delay_ms").alias("flights"), F.sum("delay_ms").alias("_total"))
        .where(F.col("flights") > 0)
        .withColumn("avg_delay_ms", truncated_mean("_total", "flights"))
        .drop("_total")
    )


def average_delay_us(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR,
                     country: str = DEFAULT_COUNTRY, strict: bool = False) -> DataFrame:
    """Mean total delay in ms per airline name of ``country`` in ``year``, by name.

    The airline filter runs before the join and the small filtered side is
    broadcast, so flights are never shuffled for the join; the aggregation is
    partial in every task.  Joined rows whose clocks do not parse are left
    out (see ``write_delay_report``), or, with ``strict=True``, fail the
    job when it runs.
    """
    delays = airline_delays(flights, airlines, year, country)
    if strict:
        delays = delays.withColumn("delay_ms", F.coalesce(
            F.col("delay_ms"), F.raise_error(F.lit("unparsable clock in a joined flight row")).cast("bigint")))
    # One row per airline name: small enough for a single sorted partition.
    return small_total_order(average_delay(delays, ["name"]).select("name", "avg_delay_ms"), "name")


def delay_totals(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Flights and total delay per airline name, and each distinct row with an unparsable clock, from one scan.

    Rows whose clocks parse have a NULL ``unparsable`` and collapse in every
    task; the few others travel as they are.
    """
    shown = [c for c in ("flight_id", "carrier_code", "flight_date", *CLOCKS) if c in flights.columns]
    rows = flights.where(completed() & year_matches(year)).select("carrier_code", total_delay_ms().alias("delay_ms"), F.struct(*shown).alias("row"))
    rows = join_dimension(rows, country_airlines(airlines, country), "carrier_code")
    return (rows.groupBy("name", F.when(F.col("delay_ms").isNull(), F.col("row")).alias("unparsable"))
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("delay_ms").alias("total")))


def unparsable_delay_rows(totals: DataFrame) -> DataFrame:
    """Joined rows of the delay report whose clocks do not parse, from its ``delay_totals``."""
    return totals.where("unparsable IS NOT NULL").select("unparsable.*", F.explode(F.sequence(F.lit(1), F.col("flights"))).alias("copy")).drop("copy")


def write_delay_report(flights: DataFrame, airlines: DataFrame, year: str, output: str, country: str = DEFAULT_COUNTRY) -> tuple[DataFrame, int]:
    """Write the delay report to ``output`` and its unparsable rows to ``<output>_unparsable``, replacing earlier ones.

    Returns the report and the number of rows set aside, which is logged too.
    """
    shared_folder(flights.sparkSession)
    totals = delay_totals(flights, airlines, year, country).checkpoint()
    unparsable_delay_rows(totals).write.mode("overwrite").parquet(f"{output}_unparsable")
    rejected = totals.where("unparsable IS NOT NULL").agg(F.sum("flights")).first()[0] or 0
    if rejected:
        log.warning("average_delay_us: %d joined rows with unparsable clocks set aside in %s_unparsable", rejected, output)
    report = totals.where("unparsable IS NULL").select("name", truncated_mean("total", "flights").alias("avg_delay_ms"))
    write_text_report(report, output, ["name", "avg_delay_ms"], [F.asc("name")])
    return report.orderBy("name"), rejected


def run_average_delay_us(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR,
                         country: str = DEFAULT_COUNTRY, output: str | None = None) -> DataFrame:
    """Write the delay report, set aside rows with unparsable clocks beside it, and return the report's rows."""
    output = output or f"{shared_folder(spark)}/reports/average_delay_us"
    return write_delay_report(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"), year, output, country)[0]


def _us_delay_rows_sql(year_filter: str = f"{q.year_token()} = '{DEFAULT_YEAR}'",
                       country_filter: str = f"a.country = '{DEFAULT_COUNTRY}'") -> str:
    return f"""
SELECT a.name, a.country, f.flight_date, {q.total_delay()} AS delay_ms
FROM flights f JOIN airlines a ON f.carrier_code = a.carrier_code
WHERE {year_filter} AND {q.completed()} AND {country_filter}
"""


AVERAGE_DELAY_US_SQL = f"""
SELECT name, {q.truncated_mean('sum(delay_ms)', 'count(*)')} AS avg_delay_ms
FROM ({_us_delay_rows_sql()}) d
WHERE delay_ms IS NOT NULL
GROUP BY name
ORDER BY name
"""


# --------------------------------------------------------------------------- popular aircraft

def aircraft_type_counts(flights: DataFrame, airlines: DataFrame, aircraft: DataFrame,
                         country: str | None = DEFAULT_COUNTRY, by: list[str] | None = None) -> DataFrame:
    """Flights per (airline name, manufacturer, model) over tails known to the registry.

    Every flight with a tail number counts, any year, departed or not.  Flights
    are counted per carrier and tail first, so the joins see one row for each
    aircraft; a key listed twice in a dimension still counts twice.
    """
    by = by or []
    rows = flights.where(present("tail_number")).groupBy("carrier_code", "tail_number", *by).agg(F.count(F.lit(1)).alias("flights"))
    dims = airlines if country is None else airlines.where(F.col("country") == country)
    rows = join_dimension(rows, dims.select("carrier_code", "name"), "carrier_code")
    rows = join_dimension(rows, aircraft.select("tail_number", "manufacturer", "model"), "tail_number")
    return rows.groupBy(*by, "name", "manufacturer", "model").agg(F.sum("flights").alias("flights"))


def popular_aircraft(counts: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """Each group's ``n`` most-flown types as '[label,label,...]' in rank order."""
    group = [*(by or []), "name"]
    order = [F.desc("flights"), F.asc("manufacturer"), F.asc("model")]
    top = top_n_per_group(counts, group, order, n)
    return (
        top.groupBy(*group)
        .agg(ordered_list("rank", aircraft_label()).alias("_labels"))
        .select(*group, bracket_list("_labels").alias("aircraft_types"))
    )


def popular_aircraft_us(flights: DataFrame, airlines: DataFrame, aircraft: DataFrame,
                        country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """For each airline of ``country``, its ``n`` most-flown aircraft types over all years."""
    counts = aircraft_type_counts(flights, airlines, aircraft, country)
    return small_total_order(popular_aircraft(counts, n), "name")


def run_popular_aircraft_us(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY,
                            n: int = 5, output: str | None = None) -> DataFrame:
    """Write the report of the most-flown aircraft types and return its rows."""
    report = popular_aircraft_us(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"),
                                 read_table(spark, folder, "aircraft"), country, n)
    return store_report(report, output, "popular_aircraft_us", ["name", "aircraft_types"], [F.asc("name")])


def _popular_aircraft_sql(country_filter: str, keys: dict[str, str], n: int = 5) -> str:
    """Top-n aircraft types per group; ``keys`` maps output column -> SQL expression."""
    select_keys = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    names = ", ".join(keys)
    return f"""
WITH counted AS (
  SELECT {select_keys}, c.manufacturer, c.model, count(*) AS n
  FROM flights f
  JOIN airlines a ON f.carrier_code = a.carrier_code
  JOIN aircraft c ON f.tail_number = c.tail_number
  WHERE {q.present('f.tail_number')} AND {country_filter}
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {names} ORDER BY n DESC, manufacturer, model) AS r
  FROM counted
)
SELECT {names}, '[' || string_agg(manufacturer || ' ' || model, ',' ORDER BY r) || ']' AS aircraft_types
FROM ranked WHERE r <= {n}
GROUP BY {names}
"""


POPULAR_AIRCRAFT_US_SQL = _popular_aircraft_sql(f"a.country = '{DEFAULT_COUNTRY}'", {"name": "a.name"})


# --------------------------------------------------------------------------- all three, written

REPORT_NAMES = ("top_airports", "average_delay_us", "popular_aircraft_us")


@dataclass(frozen=True)
class WrittenReports:
    """Where each report went, and how many joined delay rows were set aside."""

    paths: dict[str, str]
    unparsable_delay_rows: int
    lines: DataFrame


def write_year_reports(spark: SparkSession, flights: DataFrame, airlines: DataFrame, aircraft: DataFrame,
                       year: str, output: str) -> WrittenReports:
    """Run the three reports for ``year`` and write each to its own text output under ``output``.

    Each report replaces its own earlier output; lines are
    '<key><TAB><value>' in report order with no header.  Delay rows whose
    clocks do not parse are written beside the delay report
    (``average_delay_us_unparsable``) and their number is logged.
    """
    return _write_reports(spark, (flights, flights, flights), airlines, aircraft, year, output)


def _write_reports(spark: SparkSession, flights: tuple[DataFrame, DataFrame, DataFrame], airlines: DataFrame, aircraft: DataFrame,
                   year: str, output: str) -> WrittenReports:
    """Write the reports, each from its own flights."""
    if not year:
        raise ValueError("a year is required")
    if not output:
        raise ValueError("an output folder is required")
    paths = {name: f"{output.rstrip('/')}/{name}" for name in REPORT_NAMES}
    write_text_report(top_airports(flights[0], year), paths["top_airports"], ["origin", "departures"], [F.desc("departures"), F.asc("origin")])
    _, rejected = write_delay_report(flights[1], airlines, year, paths["average_delay_us"])
    write_text_report(popular_aircraft_us(flights[2], airlines, aircraft), paths["popular_aircraft_us"], ["name", "aircraft_types"], [F.asc("name")])
    return WrittenReports(paths, rejected, written_lines(spark, paths))


def written_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(report, position, line) for every line written to the report outputs in ``paths``.

    Each report is one small text file; read back in file order, its lines
    are numbered from 1 within the report.
    """
    lines = None
    for name, path in paths.items():
        part = spark.read.text(path).select(
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("_seq"),
            F.input_file_name().alias("_file"),
            F.col("value").alias("line"),
        )
        lines = part if lines is None else lines.unionByName(part)
    w = Window.partitionBy("report").orderBy("_file", "_seq")
    return lines.withColumn("position", F.row_number().over(w).cast("int")).select("report", "position", "line")


# Column masks of the three reports over the 12-column flight delivery: each
# report reads only its own columns, and a line is valid for a report when it
# reaches that report's last column.
TOP_AIRPORTS_MASK = "0001100001"
AVERAGE_DELAY_MASK = "01010001111"
POPULAR_AIRCRAFT_MASK = "010000100000"


def write_year_reports_from_csv(spark: SparkSession, flights_csv: str | list[str], airlines_csv: str, aircraft_csv: str,
                                year: str, output: str) -> WrittenReports:
    """Run the three reports for ``year`` straight from delivered CSV files and write them under ``output``.

    Each report reads the flight file with its own column mask, so a line
    that is too short for one report can still count in another.
    """
    if not (flights_csv and airlines_csv and aircraft_csv):
        raise ValueError("input paths are required")
    lines = read_lines(spark, flights_csv)
    flights = tuple(read_delivery(lines, mask, FLIGHT_COLUMNS) for mask in (TOP_AIRPORTS_MASK, AVERAGE_DELAY_MASK, POPULAR_AIRCRAFT_MASK))
    return _write_reports(spark, flights, read_delivery(read_lines(spark, airlines_csv), AIRLINE_MASK, AIRLINE_COLUMNS),
                          read_delivery(read_lines(spark, aircraft_csv), AIRCRAFT_MASK, AIRCRAFT_COLUMNS), year, output)


def reports_for_year(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR,
                     output: str | None = None) -> DataFrame:
    """Write the three reports for ``year`` and return (report, position, line) for every written line.

    ``output`` defaults to a new folder under the session's shared checkpoint
    folder (``spark.checkpoint.dir``).
    """
    if output is None:
        output = f"{shared_folder(spark)}/reports/{uuid.uuid4().hex}"
    written = write_year_reports(
        spark,
        read_table(spark, folder, "flights"),
        read_table(spark, folder, "airlines"),
        read_table(spark, folder, "aircraft"),
        year,
        output,
    )
    return written.lines


REPORTS_FOR_YEAR_SQL = f"""
SELECT 'top_airports' AS report, CAST(row_number() OVER (ORDER BY departures DESC, origin) AS INTEGER) AS position,
       origin || chr(9) || CAST(departures AS VARCHAR) AS line
FROM ({TOP_AIRPORTS_SQL}) a
UNION ALL
SELECT 'average_delay_us', CAST(row_number() OVER (ORDER BY name) AS INTEGER), name || chr(9) || CAST(avg_delay_ms AS VARCHAR)
FROM ({AVERAGE_DELAY_US_SQL}) d
UNION ALL
SELECT 'popular_aircraft_us', CAST(row_number() OVER (ORDER BY name) AS INTEGER), name || chr(9) || aircraft_types
FROM ({POPULAR_AIRCRAFT_US_SQL}) p
"""
