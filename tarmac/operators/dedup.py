"""Latest report of every flight.

Flights may be reported more than once: exact repeats, and re-reports with a
later ``loaded_at`` and other actual times.  The current version of a flight
is the row with the greatest ``loaded_at``; among differing rows with that
``loaded_at`` the greatest actual_departure, then actual_arrival, then
tail_number wins (text order, NULL lowest).  The remaining columns finish the
order so that the choice never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ["loaded_at", "actual_departure", "actual_arrival", "tail_number"]


def latest_flights(flights: DataFrame) -> DataFrame:
    """One row per flight_id: its newest report, all columns unchanged.

    ``row_number() = 1`` lets Spark drop all but one row per flight in each
    task before the shuffle (partial WindowGroupLimit), so a flight reported
    many times costs one shuffled row per task.
    """
    rest = [c for c in flights.columns if c not in VERSION_ORDER and c != "flight_id"]
    order = [F.desc_nulls_last(c) for c in VERSION_ORDER + rest]
    w = Window.partitionBy("flight_id").orderBy(*order)
    return flights.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")
