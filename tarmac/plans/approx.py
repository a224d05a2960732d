"""Approximate and sampled reports for dashboards at scale.

Each keeps memory per group bounded by a sketch or a partial aggregate and
states its error: HLL sketches for distinct counts (mergeable, so daily
sketches can be stored and combined later), Greenwald-Khanna summaries for
quantiles, and hash-based Bernoulli sampling for reproducible samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY, DEFAULT_YEAR
from tarmac.functions import present
from tarmac.plans.reports import airline_delays
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error of
# about 0.8%; below a few thousand distinct values the sketch is exact.
HLL_LG_K = 14


def approx_distinct_tails_by_airport(flights: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per origin: rows with a tail number and an HLL estimate of its distinct tails."""
    return (
        flights.where(present("tail_number"))
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("tail_number", lg_k).alias("_sketch"))
        .select("origin", "rows", F.hll_sketch_estimate("_sketch").cast("double").alias("tails_est"))
    )


def daily_tail_sketches(flights: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (origin, flight_date): rows with a tail number and an HLL sketch of the tails.

    Dashboards can store these small sketches once per day and merge any
    range of days later (``merge_tail_sketches``) without rescanning flights.
    """
    return (
        flights.where(present("tail_number"))
        .groupBy("origin", "flight_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("tail_number", lg_k).alias("sketch"))
    )


def merge_tail_sketches(sketches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Merge stored sketches per ``by`` (default origin): rows and the distinct-tail estimate."""
    by = by or ["origin"]
    return sketches.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("tails_est")
    )


def run_approx_distinct_tails_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_tails_by_airport(read_table(spark, folder, "flights"))


def approx_delay_quantiles(flights: DataFrame, airlines: DataFrame, year: str = DEFAULT_YEAR,
                           country: str = DEFAULT_COUNTRY, eps: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile of total delay per airline name, rank error below ``eps``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most 1/accuracy of the group size; accuracy is chosen ten
    times finer than ``eps``.  Returned values are actual delays of the group.
    """
    accuracy = int(math.ceil(10 / eps))
    delays = airline_delays(flights, airlines, year, country)
    # NULL delays (unparsable clocks) are skipped by count() and percentile_approx().
    return delays.groupBy("name").agg(
        F.count("delay_ms").alias("flights"),
        F.percentile_approx("delay_ms", [0.5, 0.9], accuracy).alias("_q"),
    ).where(F.col("flights") > 0).select(
        "name", "flights", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def run_approx_delay_quantiles(spark: SparkSession, folder: str, year: str = DEFAULT_YEAR,
                               country: str = DEFAULT_COUNTRY, eps: float = 0.01) -> DataFrame:
    return approx_delay_quantiles(read_table(spark, folder, "flights"), read_table(spark, folder, "airlines"),
                                  year, country, eps)


def approx_top_origins(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins holding at least ``min_share`` of all departed flights, with their departures.

    Counts are exact: a partial hash aggregate per task (memory bounded by
    the distinct origins a task sees, spilling if needed) and one small
    shuffle.  The total is summed over the per-origin counts, not the rows.
    """
    counts = (
        flights.where(present("actual_departure"))
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("departures_est"))
    )
    shared_folder(flights.sparkSession)
    counts = counts.checkpoint()  # one row per origin, read twice
    total = counts.agg(F.sum("departures_est")).first()[0] or 0
    return counts.where(F.col("departures_est") >= F.lit(total * min_share))


def run_approx_top_origins(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_origins(read_table(spark, folder, "flights"))


def sample_flights_by_airline(flights: DataFrame, fraction: float = 0.01, seed: int = 17,
                              place: Sequence[str] = ()) -> DataFrame:
    """Reproducible Bernoulli sample: every row kept with probability ``fraction`` within its carrier.

    The draw for a row is a 64-bit hash of the seed and all of the row's
    columns mapped to [0, 1), so it depends neither on partitioning nor on
    row order: the same seed on the same input gives the same rows, and each
    carrier's sample is binomial with its own row count.  ``place`` names
    columns that tell exact copies apart, which are else drawn together.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in [*flights.columns, *place]])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return flights.where(u < fraction)


def run_sample_flights_by_airline(spark: SparkSession, folder: str, fraction: float = 0.01,
                                  seed: int = 17) -> DataFrame:
    return sample_flights_by_airline(read_table(spark, folder, "flights"), fraction, seed,
                                     place=["_metadata.file_name", "_metadata.row_index"])


APPROX_TOP_ORIGINS_SQL = """
WITH c AS (SELECT origin, count(*) AS departures_est FROM flights
           WHERE actual_departure IS NOT NULL AND actual_departure <> '' GROUP BY origin)
SELECT origin, departures_est FROM c WHERE departures_est >= 0.01 * (SELECT sum(departures_est) FROM c)
"""
