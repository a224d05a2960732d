"""Learning jobs meet their accuracy laws on the sample data (held-out year 2018)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.plans import learning


def test_classifier_beats_base_rate(spark, data_root, scratch):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    scored = learning.delay_classifier(flights, f"{scratch}/clf")
    rows = learning.late_arrival_rows(flights)
    train = rows.where(F.col("year").isin("2016", "2017"))
    base = train.agg(F.avg("label")).first()[0]
    test = rows.where(F.col("year") == "2018").select("flight_id", "label")
    n_test = test.count()
    assert scored.count() == n_test
    eps = 1e-15
    joined = scored.join(test.dropDuplicates(["flight_id", "label"]), "flight_id")
    p = F.least(F.greatest(F.col("p_late"), F.lit(eps)), F.lit(1 - eps))
    loss = joined.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    base_loss = test.agg(F.avg(-(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base)))).first()[0]
    assert loss <= base_loss - 0.005
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0


def test_regression_beats_median(spark, data_root, scratch):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    pred = learning.delay_regression(flights, f"{scratch}/reg")
    rows = learning.total_delay_rows(flights)
    train = rows.where(F.col("year").isin("2016", "2017"))
    median = train.agg(F.percentile("target", 0.5)).first()[0]
    test = rows.where(F.col("year") == "2018").select("flight_id", "target")
    assert pred.count() == test.count()
    # Flight ids can repeat; compare row multisets through a row number per id.
    from pyspark.sql import Window

    w = Window.partitionBy("flight_id").orderBy("target")
    t = test.withColumn("_i", F.row_number().over(w))
    pw = Window.partitionBy("flight_id").orderBy("predicted_delay_ms")
    p = pred.withColumn("_i", F.row_number().over(pw))
    # Duplicated ids carry identical features, hence identical predictions.
    joined = t.join(p, ["flight_id", "_i"])
    mae = joined.agg(F.avg(F.abs(F.col("target") - F.col("predicted_delay_ms")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("target") - F.lit(median)))).first()[0]
    assert mae <= 0.99 * base


def test_clusters_and_forecast_shapes(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    clusters = learning.airport_traffic_clusters(flights, k=3).collect()
    assert {r["cluster"] for r in clusters} <= {0, 1, 2}
    assert all(0 <= r["peak_hour"] <= 23 for r in clusters)
    forecast = learning.departure_forecast(flights, hubs=2, horizon_days=14).collect()
    assert len(forecast) == 28
    assert all(r["departures_forecast"] >= 0 for r in forecast)


def _departures(spark, days):
    """Made-up flights of one airport: a date and how many departed on it."""
    return spark.createDataFrame([(d.isoformat(), n) for d, n in days], "flight_date string, n int").select(
        F.lit("AAA").alias("origin"), "flight_date", F.lit("08:00:00").alias("actual_departure"), F.explode(F.sequence(F.lit(1), "n")))


def test_forecast_of_a_short_flat_history_is_its_level(spark):
    import datetime as dt

    days = [(dt.date(2018, 3, 1) + dt.timedelta(days=i), 10) for i in range(14)]
    got = learning.departure_forecast(_departures(spark, days), hubs=1, horizon_days=28).collect()
    assert len(got) == 28 and all(abs(r["departures_forecast"] - 10) < 1e-9 for r in got)


def test_forecast_beats_the_weekday_mean_on_held_out_weeks(spark):
    import datetime as dt
    import math

    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(365 * 2 + 190)]
    size = {d: round(20 + 8 * math.sin(2 * math.pi * d.timetuple().tm_yday / 365) + (5 if d.weekday() < 5 else -5)) for d in days}
    past, coming = days[:-28], days[-28:]
    got = {r["forecast_date"]: r["departures_forecast"] for r in
           learning.departure_forecast(_departures(spark, [(d, size[d]) for d in past]), hubs=1, horizon_days=28).collect()}
    mean = {w: sum(size[d] for d in past if d.weekday() == w) / sum(d.weekday() == w for d in past) for w in range(7)}
    assert sum(abs(got[d.isoformat()] - size[d]) for d in coming) < 0.7 * sum(abs(mean[d.weekday()] - size[d]) for d in coming)
