"""Learning jobs: late-arrival classifier, delay regression, airport clusters, forecasts.

Features use only what is known at schedule time: carrier, origin,
destination, flight date, scheduled clocks, tail number and distance.
Models train on earlier years and score the last one; each trained model is
saved so that new flights can be scored later without retraining.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import DEFAULT_COUNTRY, DEFAULT_YEAR
from tarmac.functions import (
    arrival_delay_ms,
    clock_hour,
    clock_parses,
    clocks_parse,
    completed,
    flight_day,
    is_iso_date,
    present,
    total_delay_ms,
    truncated_mean,
)
from tarmac.operators.joins import broadcast_if_small
from tarmac.plans.instants import reported_and_true_delays
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table

TRAIN_YEARS = ("2016", "2017")
TEST_YEAR = "2018"
LATE_MS = 900_000
CATEGORICAL = ["carrier_code", "origin", "destination", "dep_hour", "arr_hour", "month", "weekday"]
CLOCKS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def _category(c: str):
    """A text key usable as a category label ('' and NULL become '(blank)')."""
    return F.when(present(c), F.col(c)).otherwise(F.lit("(blank)"))


def schedule_features(flights: DataFrame) -> DataFrame:
    """Schedule-time features of ISO-dated flights: categorical keys as text, distance as double."""
    day = flight_day()
    return flights.select(
        "*",
        F.year(day).cast("string").alias("year"),
        _category("carrier_code").alias("f_carrier_code"),
        _category("origin").alias("f_origin"),
        _category("destination").alias("f_destination"),
        F.coalesce(clock_hour("scheduled_departure").cast("string"), F.lit("?")).alias("f_dep_hour"),
        F.coalesce(clock_hour("scheduled_arrival").cast("string"), F.lit("?")).alias("f_arr_hour"),
        F.month(day).cast("string").alias("f_month"),
        F.dayofweek(day).cast("string").alias("f_weekday"),
        F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("f_distance"),
        F.col("distance").isNull().cast("double").alias("f_no_distance"),
    )


def _model_path(spark: SparkSession, name: str, path: str | None) -> str:
    return path or f"{shared_folder(spark)}/models/{name}/{uuid.uuid4().hex}"


# --------------------------------------------------------------------------- classifier

def late_arrival_rows(flights: DataFrame) -> DataFrame:
    """ISO-dated flights whose two arrival clocks parse, with label = arrival more than 15 minutes late."""
    rows = flights.where(is_iso_date() & clocks_parse("actual_arrival", "scheduled_arrival"))
    return schedule_features(rows).withColumn("label", (arrival_delay_ms() > LATE_MS).cast("double"))


def late_arrival_pipeline() -> Pipeline:
    """One-hot schedule features plus distance into a regularised logistic regression."""
    indexer = StringIndexer(inputCols=[f"f_{c}" for c in CATEGORICAL], outputCols=[f"i_{c}" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in CATEGORICAL], outputCols=[f"v_{c}" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"v_{c}" for c in CATEGORICAL] + ["f_distance", "f_no_distance"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001,
                            standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def delay_classifier(flights: DataFrame, model_path: str) -> DataFrame:
    """Train on 2016-2017, save the model to ``model_path``, and score every 2018 row: (flight_id, p_late)."""
    rows = late_arrival_rows(flights)
    train = rows.where(F.col("year").isin(*TRAIN_YEARS))
    model = late_arrival_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return score_late_arrivals(PipelineModel.load(model_path), rows.where(F.col("year") == TEST_YEAR))


def score_late_arrivals(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """p_late for rows prepared by ``late_arrival_rows`` (or ``schedule_features``)."""
    scored = model.transform(rows)
    return scored.select("flight_id", vector_to_array(F.col("probability"))[1].alias("p_late"))


def run_delay_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    return delay_classifier(read_table(spark, folder, "flights"), _model_path(spark, "delay_classifier", model_path))


# --------------------------------------------------------------------------- regression

# Additive L1 model: prediction = overall median + one effect per factor level.
# Each factor is a schedule-time key (or a pair of keys).
REGRESSION_FACTORS = {
    "dep_hour": ["f_dep_hour"],
    "arr_hour": ["f_arr_hour"],
    "month": ["f_month"],
    "weekday": ["f_weekday"],
    "carrier": ["f_carrier_code"],
    "origin": ["f_origin"],
    "destination": ["f_destination"],
    "carrier_hour": ["f_carrier_code", "f_dep_hour"],
    "origin_hour": ["f_origin", "f_dep_hour"],
}
SHRINK_ROWS = 50
BACKFIT_ROUNDS = 1


def total_delay_rows(flights: DataFrame) -> DataFrame:
    """ISO-dated completed flights with all four clocks, with target = total delay (ms, double)."""
    rows = flights.where(is_iso_date() & completed() & clocks_parse(*CLOCKS))
    rows = schedule_features(rows).withColumn("target", total_delay_ms().cast("double"))
    return rows.select("*", *[F.concat_ws("|", *cols).alias(f"k_{name}") for name, cols in REGRESSION_FACTORS.items()])


def _effect_sum(rows: DataFrame, effects: dict[str, DataFrame], skip: str | None = None):
    """``rows`` joined to every factor's effect table but ``skip``, and the column summing the effects."""
    total = F.lit(0.0)
    for name, table in effects.items():
        if name == skip:
            continue
        rows = rows.join(table, f"k_{name}", "left")
        total = total + F.coalesce(F.col(f"e_{name}"), F.lit(0.0))
    return rows, total


def fit_additive_medians(train: DataFrame, accuracy: int = 1_000) -> tuple[float, dict[str, DataFrame]]:
    """Fit the additive median model by backfitting; returns (overall median, effect table per factor).

    Each step replaces one factor's effects by the per-level median of the
    residual left by the other factors (the L1-optimal update), shrunk
    toward zero for levels with few rows.  A step is one grouped
    ``percentile_approx`` over the training rows; its result has one row
    per level (at most carriers x hours or airports x hours), a model
    parameter table small enough to broadcast to the next steps.
    """
    spark = train.sparkSession
    # Every step rescans the training rows, so keep just the keys and target in memory
    # (a lost block is recomputed from the scan).
    train = train.select("target", *[f"k_{name}" for name in REGRESSION_FACTORS]).cache()
    base = float(train.agg(F.percentile_approx("target", 0.5, accuracy)).first()[0])
    effects: dict[str, DataFrame] = {}
    for _ in range(BACKFIT_ROUNDS):
        for name in REGRESSION_FACTORS:
            joined, others = _effect_sum(train, effects, skip=name)
            stats = (
                joined.groupBy(f"k_{name}")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx(F.col("target") - F.lit(base) - others, 0.5, accuracy).alias("m"))
                .collect()
            )
            params = [(r[0], float(r["m"]) * r["n"] / (r["n"] + SHRINK_ROWS)) for r in stats]
            effects[name] = broadcast_if_small(spark.createDataFrame(params, f"k_{name} string, e_{name} double"))
    train.unpersist()
    return base, effects


def save_additive_medians(spark: SparkSession, model: tuple[float, dict[str, DataFrame]], path: str) -> None:
    base, effects = model
    spark.createDataFrame([(base,)], "base double").write.mode("overwrite").parquet(f"{path}/base")
    for name, table in effects.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")


def load_additive_medians(spark: SparkSession, path: str) -> tuple[float, dict[str, DataFrame]]:
    base = spark.read.parquet(f"{path}/base").first()[0]
    return base, {name: spark.read.parquet(f"{path}/{name}") for name in REGRESSION_FACTORS}


def predict_additive_medians(model: tuple[float, dict[str, DataFrame]], rows: DataFrame) -> DataFrame:
    """(flight_id, predicted_delay_ms) for rows prepared by ``total_delay_rows``."""
    base, effects = model
    joined, total = _effect_sum(rows, effects)
    return joined.select("flight_id", (F.lit(base) + total).alias("predicted_delay_ms"))


def delay_regression(flights: DataFrame, model_path: str) -> DataFrame:
    """Train on 2016-2017, save the model to ``model_path``, predict every 2018 row."""
    spark = flights.sparkSession
    rows = total_delay_rows(flights)
    save_additive_medians(spark, fit_additive_medians(rows.where(F.col("year").isin(*TRAIN_YEARS))), model_path)
    return predict_additive_medians(load_additive_medians(spark, model_path), rows.where(F.col("year") == TEST_YEAR))


def run_delay_regression(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    return delay_regression(read_table(spark, folder, "flights"), _model_path(spark, "delay_regression", model_path))


# --------------------------------------------------------------------------- clusters

def hourly_profiles(flights: DataFrame) -> DataFrame:
    """Per origin: departures and the share of its departures in each scheduled hour (24 columns)."""
    hours = list(range(24))
    counts = (
        flights.where(present("actual_departure") & clock_parses("scheduled_departure"))
        .select("origin", clock_hour("scheduled_departure").alias("hour"))
        .groupBy("origin")
        .pivot("hour", hours)
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    total = sum(F.col(str(h)) for h in hours)
    return counts.select(
        "origin", total.alias("departures"), *[(F.col(str(h)) / total).alias(f"h{h:02d}") for h in hours]
    )


def airport_traffic_clusters(flights: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group airports into ``k`` clusters (k-means) by the shape of their hourly departure profile.

    Columns: origin, cluster, departures, peak_hour.
    """
    profiles = hourly_profiles(flights)
    shares = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=shares, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    peak = F.array_position(F.array(*[F.col(c) for c in shares]), F.array_max(F.array(*[F.col(c) for c in shares])))
    return model.transform(vectors).select(
        "origin", F.col("cluster").cast("int"), "departures", (peak - 1).cast("int").alias("peak_hour")
    )


def run_airport_traffic_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return airport_traffic_clusters(read_table(spark, folder, "flights"), k)


# --------------------------------------------------------------------------- forecast

def departure_forecast(flights: DataFrame, hubs: int = 5, horizon_days: int = 28) -> DataFrame:
    """Daily departures forecast for the ``hubs`` busiest origins over the next ``horizon_days``.

    The forecast is the hub's mean for that time of year, two weeks to each side
    in all years, scaled by how its mean for that weekday compares with its
    overall mean.  All means run over every day from the hub's first departure to
    its last; days without one count as zero.  A weekday or time of year that the
    history lacks counts as average.
    Columns: origin, forecast_date, weekday, departures_forecast.
    """
    daily = (
        flights.where(present("actual_departure") & is_iso_date())
        .groupBy("origin", flight_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    top = (
        daily.groupBy("origin").agg(F.sum("departures").alias("total"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .orderBy(F.desc("total"), F.asc("origin")).limit(hubs)
    )
    calendar = top.select("origin", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    history = calendar.join(daily, ["origin", "day"], "left").select(
        "origin", F.dayofweek("day").alias("weekday"), F.date_format("day", "MM-dd").alias("date"), F.coalesce("departures", F.lit(0)).alias("departures"))
    level = history.groupBy("origin").agg(F.avg("departures").alias("level"))
    by_weekday = history.groupBy("origin", "weekday").agg(F.avg("departures").alias("on_weekday"))
    future = top.select(
        "origin", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day")
    ).withColumn("weekday", F.dayofweek("day"))
    near = future.select("origin", "day", F.explode(F.sequence(F.date_sub("day", 14), F.date_add("day", 14))).alias("near"))
    by_season = (near.select("origin", "day", F.date_format("near", "MM-dd").alias("date")).join(history, ["origin", "date"])
                 .groupBy("origin", "day").agg(F.avg("departures").alias("in_season")))
    return future.join(level, "origin").join(by_weekday, ["origin", "weekday"], "left").join(by_season, ["origin", "day"], "left").select(
        "origin",
        F.date_format("day", "yyyy-MM-dd").alias("forecast_date"),
        "weekday",
        (F.coalesce("on_weekday", "level") * F.coalesce("in_season", "level") / F.col("level")).alias("departures_forecast"),
    )


def run_departure_forecast(spark: SparkSession, folder: str, hubs: int = 5, horizon_days: int = 28) -> DataFrame:
    return departure_forecast(read_table(spark, folder, "flights"), hubs, horizon_days)


DEPARTURE_FORECAST_SQL = """
WITH daily AS (
  SELECT origin, CAST(flight_date AS DATE) AS day, count(*) AS departures FROM flights
  WHERE actual_departure IS NOT NULL AND actual_departure <> ''
    AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(flight_date AS DATE) IS NOT NULL
  GROUP BY ALL
), top AS (
  SELECT origin, min(day) AS first_day, max(day) AS last_day FROM daily
  GROUP BY origin ORDER BY sum(departures) DESC, origin LIMIT 5
), calendar AS (
  SELECT origin, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM top
), history AS (
  SELECT c.origin, c.day, coalesce(d.departures, 0) AS departures
  FROM calendar c LEFT JOIN daily d ON c.origin = d.origin AND c.day = d.day
), future AS (
  SELECT origin, CAST(unnest(generate_series(last_day + INTERVAL 1 DAY, last_day + INTERVAL 28 DAY,
                                             INTERVAL 1 DAY)) AS DATE) AS day
  FROM top
), near AS (
  SELECT origin, day, CAST(unnest(generate_series(day - INTERVAL 14 DAY, day + INTERVAL 14 DAY, INTERVAL 1 DAY)) AS DATE) AS near_day
  FROM future
), season AS (
  SELECT n.origin, n.day, avg(h.departures) AS f FROM near n
  JOIN history h ON n.origin = h.origin AND strftime(n.near_day, '%m-%d') = strftime(h.day, '%m-%d') GROUP BY ALL
), by_weekday AS (
  SELECT origin, dayofweek(day) AS wd, avg(departures) AS f FROM history GROUP BY ALL
), level AS (
  SELECT origin, avg(departures) AS f FROM history GROUP BY origin
)
SELECT u.origin, strftime(u.day, '%Y-%m-%d') AS forecast_date, CAST(dayofweek(u.day) + 1 AS INTEGER) AS weekday,
       coalesce(w.f, l.f) * coalesce(s.f, l.f) / l.f AS departures_forecast
FROM future u JOIN level l ON u.origin = l.origin
LEFT JOIN by_weekday w ON u.origin = w.origin AND dayofweek(u.day) = w.wd
LEFT JOIN season s ON u.origin = s.origin AND u.day = s.day
"""


# --------------------------------------------------------------------------- adjusted airline delay

ADJUSTED_FOR = ("origin", "destination", "hour", "month")


def fit_level_effects(cells: DataFrame, factors: tuple[str, ...]) -> tuple[float, dict[str, dict], dict[str, float]]:
    """Least squares with one effect for every level of each factor, plus the squares of all effects.

    ``cells`` has one row for each combination of levels, with its ``flights`` and
    their ``total``.  Returns the base, the effects by factor and level, and each
    factor's mean effect over all flights.  The normal equations need only how often
    two levels meet and each level's total.
    The local machine gets one number for each pair of levels that meet (at most
    airports squared), however many rows there are.
    """
    level = lambda f: F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
    pairs = F.array(*(F.struct(level(a).alias("a"), level(b).alias("b")) for i, a in enumerate(factors) for b in factors[i:]))
    sums = (cells.select("flights", "total", F.inline(pairs)).groupBy("a", "b").agg(F.sum("flights").alias("n"), F.sum("total").alias("total"))
            .select("a.*", F.struct("b.*").alias("b"), "n", "total").collect())
    own = {(r.factor, r.level): r for r in sums if (r.factor, r.level) == tuple(r.b)}
    if not own:
        return 0.0, {f: {} for f in factors}, dict.fromkeys(factors, 0.0)
    at = {key: i for i, key in enumerate(own)}
    count = np.array([r.n for r in own.values()], float)
    everything = sum(r.n for r in own.values() if r.factor == factors[0])
    mean = sum(r.total for r in own.values() if r.factor == factors[0]) / everything
    # The last unknown is the base, as a distance from the mean; it alone adds no square.
    system = np.zeros((len(at) + 1, len(at) + 1))
    for r in sums:
        i, j = at[r.factor, r.level], at[tuple(r.b)]
        system[i, j] = system[j, i] = r.n
    system[np.arange(len(at)), np.arange(len(at))] += 1
    system[-1, :-1] = system[:-1, -1] = count
    system[-1, -1] = everything
    solution = np.linalg.solve(system, np.array([*(r.total - r.n * mean for r in own.values()), 0.0]))
    effects = {f: {level: float(solution[i]) for (factor, level), i in at.items() if factor == f} for f in factors}
    means = {f: sum(solution[i] * count[i] for (factor, _), i in at.items() if factor == f) / everything for f in factors}
    return float(mean + solution[-1]), effects, {f: float(m) for f, m in means.items()}


def adjusted_airline_delay(flights: DataFrame, airlines: DataFrame, flight_times: DataFrame, year: str = DEFAULT_YEAR,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each airline's mean true delay, and what it would be if all airlines served the same airports, hours and months."""
    rows = reported_and_true_delays(flights, airlines, flight_times, year, country, ("origin", "destination", "scheduled_departure"))
    day = F.date_from_unix_date(F.floor(F.col("scheduled_off") / 86_400_000_000).cast("int"))
    rows = rows.where("reported_ms IS NOT NULL").select(
        "name", "origin", "destination", F.substring_index("scheduled_departure", ":", 1).cast("bigint").alias("hour"), F.month(day).alias("month"), "true_ms")
    shared_folder(rows.sparkSession)
    rows = rows.groupBy("name", *ADJUSTED_FOR).agg(F.count("*").alias("flights"), F.sum("true_ms").alias("total")).checkpoint()
    base, effects, means = fit_level_effects(rows, ("name", *ADJUSTED_FOR))
    same = base + sum(means[f] for f in ADJUSTED_FOR)
    adjusted = rows.sparkSession.createDataFrame([(name, same + effect) for name, effect in effects["name"].items()], "name string, adjusted_delay_ms double")
    means = rows.groupBy("name").agg(F.sum("flights").alias("flights"), F.sum("total").alias("total"))
    return means.join(adjusted, "name").select("name", "flights", truncated_mean("total", "flights").alias("avg_delay_ms"), "adjusted_delay_ms")


def run_adjusted_airline_delay(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted_airline_delay(*(read_table(spark, folder, t) for t in ("flights", "airlines", "flight_times")))
