"""Streaming jobs: restarts and re-deliveries give exactly the batch answer.

Each test splits a sample table into several Parquet files, lets the job
drain the first files, stops it, adds the rest (plus a re-sent copy where
that matters) and restarts it on the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same_rows


def _split(src: str, out_dir: str, parts: int, sort_by: str, descending: bool = False) -> list[str]:
    table = pq.read_table(src).sort_by([(sort_by, "descending" if descending else "ascending")])
    n = table.num_rows
    os.makedirs(out_dir, exist_ok=True)
    staged = os.path.join(out_dir, "_staged")
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _forget_last_commit(checkpoint: str) -> None:
    """Make the checkpoint look as if the job died after writing its last batch but before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _deliver(paths: list[str], source: str, names: list[str] | None = None) -> None:
    for i, p in enumerate(paths):
        name = names[i] if names else os.path.basename(p)
        os.link(p, os.path.join(source, name))


def _write_as_folder(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    """Write a table as Spark does: a folder that holds several part files."""
    path = f"{folder}/{name}.parquet"
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == len(rows)


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.01"


def test_stored_history_takes_late_updates_without_rewriting_rows(spark, sample, scratch):
    from pyspark.sql import functions as F

    from tarmac.plans.updates import append_history, flight_version_history, read_history

    flights = spark.read.parquet(f"{sample}/flights.parquet")
    feed = spark.read.parquet(f"{sample}/flight_updates.parquet")
    path = os.path.join(scratch, "history")
    # Every third update comes in a second load, so many fall between two stored ones; the third load repeats all.
    loads = [feed.where(F.col("update_id") % 3 != 0), feed.where(F.col("update_id") % 3 == 0), feed]
    before: set[tuple] = set()
    seen = feed.limit(0)
    for load in loads:
        append_history(spark, flights, load, path)
        seen = seen.unionByName(load)
        want = flight_version_history(flights, seen)
        assert_same_rows(read_history(spark, path).select(*want.columns).collect(), want.collect())
        stored = [tuple(r) for r in spark.read.parquet(f"{path}/changes").collect()]
        assert len(stored) == len(set(stored)) and before <= set(stored)
        before = set(stored)


def test_stored_history_needs_only_new_reports_and_updates(spark, sample, scratch):
    from tarmac.plans.updates import append_history, flight_version_history, read_history

    flights = spark.read.parquet(f"{sample}/flights.parquet")
    feed = spark.read.parquet(f"{sample}/flight_updates.parquet")
    path = os.path.join(scratch, "history")
    for part in range(2):  # half of each load's updates belong to flights of the other load
        append_history(spark, flights.where(f"flight_id % 2 = {part}"), feed.where(f"update_id % 2 = {part}"), path)
    want = flight_version_history(flights, feed)
    assert_same_rows(read_history(spark, path).select(*want.columns).collect(), want.collect())


# Flights made up for the tests: the first leaves and lands ten minutes late, the second is on time.
TWO_FLIGHTS = [
    (1, "AA", "10", "2017-01-02", "JFK", "BOS", "N1", "08:00:00", "09:00:00", "08:10:00", "09:10:00", 187, dt.datetime(2017, 1, 3)),
    (2, "AA", "11", "2017-01-03", "JFK", "BOS", "N1", "08:00:00", "09:00:00", "08:00:00", "09:00:00", 187, dt.datetime(2017, 1, 4)),
]


def _update(update_id: int, at: dt.datetime) -> tuple:
    """A status update made up for the tests."""
    return update_id, update_id, at, at, "ops", "status", "departed", None, None, None, [], ("1", "A"), ""
