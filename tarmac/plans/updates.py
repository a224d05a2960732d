"""Jobs over the flight status-update feed.

``flight_updates`` is a change feed: each update (identified by update_id;
re-sent copies are identical) may set a flight's actual times, tail number
and status.  The current flights table is the newest report of every flight
(``tarmac.operators.dedup``); updates for flights not in it are set aside.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import VERSION_ORDER, latest_flights
from tarmac.operators.updates import FIELDS, apply_winners, update_winners
from tarmac.plans import sqltext as q
from tarmac.session import shared_folder
from tarmac.sources.sinks import write_table
from tarmac.sources.tables import read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "flights"), read_table(spark, folder, "flight_updates")


def known_updates(updates: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into those for flights present in ``flights`` and the orphans.

    Flight ids are made distinct first (a partial aggregate, so copies of a
    flight collapse before any shuffle); the semi and anti joins then see one
    row per flight, and adaptive execution splits a flight_id that is hot
    among the updates across tasks.
    """
    ids = flights.select("flight_id").distinct()
    return updates.join(ids, "flight_id", "left_semi"), updates.join(ids, "flight_id", "left_anti")


# --------------------------------------------------------------------------- merge

def apply_flight_updates(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Current flights after merging the update feed, with status and last_update_id.

    Winners are computed over the whole feed in one partial aggregation and
    left-joined to the current flights; winners of unknown flights find no
    partner, so no separate filter pass over the feed is needed.
    """
    return apply_winners(latest_flights(flights), update_winners(updates))


def run_apply_flight_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the feed into the current flights table, store it, and set aside orphan updates.

    ``output`` defaults to ``<spark.checkpoint.dir>/tables``; the merged table
    goes to ``flights_current`` and the orphans to ``orphan_updates`` below it.
    """
    flights, updates = _tables(spark, folder)
    base = output or f"{shared_folder(spark)}/tables"
    _, orphans = known_updates(updates, flights)
    write_table(orphans, f"{base}/orphan_updates")
    write_table(apply_flight_updates(flights, updates), f"{base}/flights_current")
    return spark.read.parquet(f"{base}/flights_current")


APPLY_FLIGHT_UPDATES_SQL = f"""
WITH {q.latest_flights_cte()},
u AS (SELECT DISTINCT * EXCLUDE (delay_codes, gate) FROM flight_updates WHERE flight_id IN (SELECT flight_id FROM latest)),
dep AS (SELECT flight_id, arg_max(actual_departure, (updated_at, update_id)) AS v FROM u WHERE actual_departure IS NOT NULL GROUP BY 1),
arr AS (SELECT flight_id, arg_max(actual_arrival, (updated_at, update_id)) AS v FROM u WHERE actual_arrival IS NOT NULL GROUP BY 1),
tail AS (SELECT flight_id, arg_max(tail_number, (updated_at, update_id)) AS v FROM u WHERE tail_number IS NOT NULL GROUP BY 1),
st AS (SELECT flight_id, arg_max(status, (updated_at, update_id)) AS status,
              arg_max(update_id, (updated_at, update_id)) AS last_update_id FROM u GROUP BY 1)
SELECT l.flight_id, l.carrier_code, l.flight_number, l.flight_date, l.origin, l.destination,
       coalesce(tail.v, l.tail_number) AS tail_number, l.scheduled_departure, l.scheduled_arrival,
       coalesce(dep.v, l.actual_departure) AS actual_departure, coalesce(arr.v, l.actual_arrival) AS actual_arrival,
       l.distance, l.loaded_at, st.status, st.last_update_id
FROM latest l LEFT JOIN dep USING (flight_id) LEFT JOIN arr USING (flight_id)
  LEFT JOIN tail USING (flight_id) LEFT JOIN st USING (flight_id)
"""


def _originals(flights: DataFrame) -> DataFrame:
    """The newest report of each flight, with no more columns than its history needs."""
    return latest_flights(flights.select("flight_id", *VERSION_ORDER))


def _changes(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Each update of a known flight once."""
    known, _ = known_updates(updates.select("flight_id", "update_id", "updated_at", *FIELDS), flights)
    return known.dropDuplicates(["update_id"])


def flight_version_history(flights: DataFrame, updates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every version of each flight's actual times and tail after a whole feed (see ``number_versions``)."""
    return number_versions(_originals(flights), _changes(flights, updates), bucket_seconds)


def number_versions(current: DataFrame, changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every version of each flight's actual times and tail, with validity intervals.

    Version 0 is the current flights row (valid_from NULL); version i applies
    the i-th update in event order (updated_at, update_id), each field
    keeping its previous value when the update leaves it NULL.  valid_to is
    the next version's valid_from.

    The scan runs in two levels so that a flight with a huge number of
    updates is spread over many tasks: updates are grouped into event-time
    buckets of ``bucket_seconds``; each (flight, bucket) is summarised (its
    size and newest non-NULL value per field); a per-flight window over
    these few summary rows gives every bucket its first version number and
    the values carried into it; the row-level window then runs per
    (flight, bucket).
    """
    steps = changes.select(
        "flight_id", "update_id", F.col("updated_at").alias("valid_from"), *FIELDS,
        F.call_function("div", F.unix_seconds("updated_at"), F.lit(bucket_seconds)).alias("bucket"),
    ).repartition("flight_id", "bucket")  # one exchange shared by both levels and the row window

    def newest(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("valid_from").alias("t"),
                                                         F.col("update_id").alias("i"), F.col(c).alias("v"))))

    buckets = steps.groupBy("flight_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("valid_from").alias("first_from"),
        *[newest(c).alias(f"last_{c}") for c in FIELDS],
    )
    by_bucket = Window.partitionBy("flight_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    base = current.select("flight_id", *[F.col(c).alias(f"base_{c}") for c in FIELDS])
    buckets = buckets.select(
        "flight_id", "bucket", "first_from",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.lead("first_from").over(by_bucket).alias("next_from"),
        *[F.max(f"last_{c}").over(earlier)["v"].alias(f"carry_{c}") for c in FIELDS],
    ).join(base, "flight_id")

    within = Window.partitionBy("flight_id", "bucket").orderBy("valid_from", "update_id")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    versions = steps.join(buckets, ["flight_id", "bucket"]).select(
        "flight_id",
        (F.col("offset") + F.row_number().over(within)).cast("int").alias("version"),
        "update_id",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within), F.col("next_from")).alias("valid_to"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"carry_{c}"), F.col(f"base_{c}")).alias(c)
          for c in FIELDS],
    )
    first_update = buckets.where(F.col("offset") == 0).select("flight_id", F.col("first_from").alias("valid_to"))
    originals = current.join(first_update, "flight_id", "left").select(
        "flight_id", F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *FIELDS,
    )
    return originals.unionByName(versions)


def run_flight_version_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Add the tables' reports and updates to a stored history (see ``append_history``) and return all versions.

    ``output`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    path = output or f"{shared_folder(spark)}/history/{uuid.uuid4().hex}"
    append_history(spark, *_tables(spark, folder), path)
    return read_history(spark, path)


FLIGHT_VERSION_HISTORY_SQL = f"""
WITH {q.latest_flights_cte()},
u AS (SELECT DISTINCT flight_id, update_id, updated_at, actual_departure, actual_arrival, tail_number
      FROM flight_updates WHERE flight_id IN (SELECT flight_id FROM latest)),
rows AS (
  SELECT flight_id, NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS valid_from, actual_departure, actual_arrival, tail_number, 0 AS src FROM latest
  UNION ALL
  SELECT flight_id, update_id, updated_at, actual_departure, actual_arrival, tail_number, 1 FROM u
)
SELECT flight_id,
  CAST(row_number() OVER w - 1 AS INTEGER) AS version, update_id, valid_from,
  lead(valid_from) OVER w AS valid_to,
  last(actual_departure IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS actual_departure,
  last(actual_arrival IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS actual_arrival,
  last(tail_number IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tail_number
FROM rows
WINDOW w AS (PARTITION BY flight_id ORDER BY src, valid_from, update_id)
"""


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_history(spark: SparkSession, flights: DataFrame, updates: DataFrame, path: str) -> None:
    """Add new flight reports and updates to the history stored at ``path``; no stored row is ever rewritten.

    An update's place among the versions can change when an older one arrives
    late, so version numbers and ends of validity are not stored: ``reports``
    holds what was reported of each flight, ``changes`` one row per update, and
    ``read_history`` numbers them.  Updates are stored whether or not their
    flight is known yet, so a load needs only what is new.  Rows already stored are
    skipped, so a load that failed halfway or is sent again adds nothing twice.
    """
    reports = _originals(flights)
    changes = updates.select("flight_id", "update_id", "updated_at", *FIELDS).dropDuplicates(["update_id"])
    stored = _stored(spark, f"{path}/reports")
    if stored is not None:
        reports = reports.subtract(stored)
    reports.write.mode("append").parquet(f"{path}/reports")
    stored = _stored(spark, f"{path}/changes")
    if stored is not None:
        changes = changes.join(stored.select("update_id"), "update_id", "left_anti").select(*stored.columns)
    changes.write.mode("append").parquet(f"{path}/changes")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all flights in a stored history; updates of flights never reported are left out."""
    return number_versions(latest_flights(spark.read.parquet(f"{path}/reports")), spark.read.parquet(f"{path}/changes"))


# --------------------------------------------------------------------------- feed reports

def orphan_updates(updates: DataFrame, flights: DataFrame) -> DataFrame:
    """Updates whose flight_id matches no flights row, once per update_id."""
    _, orphans = known_updates(updates, flights)
    return orphans.select("update_id", "flight_id", "updated_at", "kind").dropDuplicates(["update_id"])


def run_orphan_updates(spark: SparkSession, folder: str) -> DataFrame:
    flights, updates = _tables(spark, folder)
    return orphan_updates(updates, flights)


ORPHAN_UPDATES_SQL = """
SELECT DISTINCT update_id, flight_id, updated_at, kind FROM flight_updates
WHERE flight_id NOT IN (SELECT flight_id FROM flights)
"""


def cancelled_flights(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Flights whose newest update (by updated_at, update_id) says 'cancelled'."""
    last = updates.groupBy("flight_id").agg(
        F.max(F.struct(F.col("updated_at").alias("t"), F.col("update_id").alias("i"),
                       F.col("status").alias("s"))).alias("_last")
    ).where(F.col("_last.s") == "cancelled")
    current = latest_flights(flights).select("flight_id", "carrier_code", "flight_date")
    return last.join(current, "flight_id").select(
        "flight_id", F.col("_last.t").alias("cancelled_at"), "carrier_code", "flight_date"
    )


def run_cancelled_flights(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_flights(*_tables(spark, folder))


CANCELLED_FLIGHTS_SQL = f"""
WITH {q.latest_flights_cte()},
last AS (SELECT flight_id, arg_max(status, (updated_at, update_id)) AS s, max(updated_at) AS t
         FROM flight_updates GROUP BY flight_id)
SELECT l.flight_id, last.t AS cancelled_at, l.carrier_code, l.flight_date
FROM last JOIN latest l USING (flight_id) WHERE last.s = 'cancelled'
"""


def late_update_report(updates: DataFrame, lag_limit_s: int = 24 * 3600) -> DataFrame:
    """Per source: distinct updates, those arriving more than ``lag_limit_s`` late, and the worst lag."""
    once = updates.dropDuplicates(["update_id"])
    lag = F.call_function("div", F.unix_micros("received_at") - F.unix_micros("updated_at"), F.lit(1_000_000))
    return once.withColumn("lag_s", lag).groupBy("source").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("lag_s") > lag_limit_s, 1)).alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def run_late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_update_report(read_table(spark, folder, "flight_updates"))


LATE_UPDATE_REPORT_SQL = """
SELECT source, count(*) AS updates, count(*) FILTER (WHERE lag_s > 86400) AS late, max(lag_s) AS max_lag_s
FROM (SELECT DISTINCT update_id, source,
        (epoch_us(received_at) - epoch_us(updated_at)) // 1000000 AS lag_s FROM flight_updates) u
GROUP BY source
"""


def delay_code_counts(updates: DataFrame) -> DataFrame:
    """Per delay code: list occurrences, updates naming it, and distinct flights, each update once."""
    once = updates.dropDuplicates(["update_id"]).select("update_id", "flight_id", F.explode("delay_codes").alias("code"))
    per_update = once.groupBy("code", "update_id", "flight_id").agg(F.count(F.lit(1)).alias("n"))
    return per_update.groupBy("code").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("flight_id").alias("flights"),
    )


def run_delay_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return delay_code_counts(read_table(spark, folder, "flight_updates"))


DELAY_CODE_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT ON (update_id) update_id, flight_id, delay_codes FROM flight_updates),
codes AS (SELECT update_id, flight_id, unnest(delay_codes) AS code FROM once)
SELECT code, count(*) AS occurrences, count(DISTINCT update_id) AS updates, count(DISTINCT flight_id) AS flights
FROM codes GROUP BY code
"""
