"""Readers for the airline tables stored as Parquet, one table per path.

Parquet keeps the scan columnar: Catalyst prunes the columns a report does not
use and pushes its filters into the reader, so no reader here selects columns
or filters rows by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of each table as delivered.
FLIGHT_COLUMNS = [
    "flight_id", "carrier_code", "flight_number", "flight_date", "origin", "destination",
    "tail_number", "scheduled_departure", "scheduled_arrival", "actual_departure",
    "actual_arrival", "distance", "loaded_at",
]
AIRLINE_COLUMNS = ["carrier_code", "name", "country"]
AIRCRAFT_COLUMNS = [
    "tail_number", "type", "manufacturer", "issue_date", "model", "status",
    "aircraft_type", "engine_type", "year",
]
AIRPORT_COLUMNS = ["airport_code", "airport_name", "city", "state", "country", "latitude", "longitude"]

TABLES = ("flights", "airlines", "airports", "aircraft", "flight_updates", "feed_lines")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a local path or a URI)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the airline data set from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


# Explicit schemas, used where Spark cannot infer one (streaming file sources).
FLIGHTS_SCHEMA = (
    "flight_id bigint, carrier_code string, flight_number string, flight_date string, origin string, "
    "destination string, tail_number string, scheduled_departure string, scheduled_arrival string, "
    "actual_departure string, actual_arrival string, distance int, loaded_at timestamp"
)
FLIGHT_UPDATES_SCHEMA = (
    "update_id bigint, flight_id bigint, updated_at timestamp, received_at timestamp, source string, "
    "kind string, status string, actual_departure string, actual_arrival string, tail_number string, "
    "delay_codes array<string>, gate struct<terminal: string, gate: string>, remarks string"
)
FEED_LINES_SCHEMA = "file_name string, line_no bigint, line string"
