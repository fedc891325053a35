"""Approximate reports within their error bounds, and models against held-out data."""

import pytest
from pyspark.sql import functions as F

from stratum import datasets
from stratum.plans import models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark, folder):
    approx = datasets.approx_distinct_customers_by_date(spark, folder)
    exact = (datasets.orders_gold_input(spark, folder).groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = approx.join(exact, approx["order_date"].eqNullSafe(exact["order_date"]), "full").collect()
    assert rows
    for r in rows:
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["approx_customers"] <= r["orders"]


def test_heavy_hitters_thresholds(spark, folder):
    feed = spark.read.parquet(f"{folder}/status_feed.parquet")
    n = feed.count()
    exact = {r["order_id"]: r["c"] for r in feed.filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 0.004 * n).collect()}
    got = {r["order_id"]: r["approx_events"] for r in datasets.status_heavy_hitters(spark, folder).collect()}
    assert all(k in got for k, c in exact.items() if c > 0.01 * n)
    assert all(exact.get(k, 0) > 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    assert got


def test_delay_quantiles_rank_error(spark, folder):
    got = {r["country_code"]: r for r in datasets.delivery_delay_quantiles(spark, folder).collect()}
    latest = datasets.orders_latest_version(spark, folder)
    life = datasets.order_lifecycle(spark, folder)
    delays = (latest.join(life, "order_id").filter(F.col("order_timestamp").isNotNull() & F.col("delivered_at").isNotNull())
              .select("country_code", ((F.unix_micros("delivered_at") - F.unix_micros("order_timestamp")) / 3.6e9).alias("h")))
    groups = {}
    for r in delays.collect():
        groups.setdefault(r["country_code"], []).append(r["h"])
    assert set(groups) == set(got)
    for code, hs in groups.items():
        hs.sort()
        n = len(hs)
        assert got[code]["deliveries"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = got[code][col]
            lo = sum(1 for h in hs if h < v - 1e-9)
            hi = sum(1 for h in hs if h <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_delivery_forecast_does_not_overfit_held_out(spark, folder):
    """Delivery delays in these tables carry no signal in the features, so the
    validated model must shrink to the mean rather than fit noise."""
    features = models.order_features(datasets.orders_latest_version(spark, folder),
                                     spark.read.parquet(f"{folder}/countries.parquet"))
    targets = models.delivery_targets(features, datasets.order_lifecycle(spark, folder)).filter(F.col("label").isNotNull())
    train, test = targets.randomSplit([0.8, 0.2], seed=11)
    preds, model = models.delivery_forecast(train)
    scored = model.transform(test).select(F.col("prediction").alias("predicted_hours"), F.col("label").alias("actual_hours"))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = scored.withColumn("predicted_hours", F.lit(mean))
    assert models.rmse(scored) <= models.rmse(baseline) * 1.001


def test_delivery_forecast_learns_planted_signal(spark):
    import datetime as dt
    import random
    rng = random.Random(2)
    # Made-up orders: delay grows with amount and differs by country, plus noise.
    rows = []
    for i in range(3000):
        country = rng.choice(["AA", "BB", "CC"])
        amount = rng.uniform(1, 200)
        ts = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randint(0, 200_000))
        hours = 10 + 0.5 * amount + {"AA": 0, "BB": 40, "CC": 80}[country] + rng.gauss(0, 5)
        rows.append((i, ts, country, amount, "Y", i % 50, ts + dt.timedelta(hours=hours)))
    df = spark.createDataFrame(rows, "order_id bigint, order_timestamp timestamp, country_code string, "
                                     "amount double, notifications string, customer_id bigint, delivered_at timestamp")
    countries = spark.createDataFrame([("AA", "A", "a"), ("BB", "B", "b")],
                                      "country_code string, country_name string, capital string")
    features = models.order_features(df.drop("delivered_at"), countries)
    targets = models.delivery_targets(features, df.select("order_id", "delivered_at"))
    train, test = targets.randomSplit([0.8, 0.2], seed=3)
    _, model = models.delivery_forecast(train)
    scored = model.transform(test).select(F.col("prediction").alias("predicted_hours"), F.col("label").alias("actual_hours"))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = scored.withColumn("predicted_hours", F.lit(mean))
    assert models.rmse(scored) < 0.2 * models.rmse(baseline)


def test_cancellation_scores_are_probabilities(spark, folder):
    scored = datasets.cancellation_risk_model(spark, folder)
    stats = scored.agg(F.min("cancel_probability"), F.max("cancel_probability"), F.count(F.lit(1))).first()
    assert stats[2] > 0 and 0.0 <= stats[0] <= stats[1] <= 1.0
    statuses = {r["status"] for r in scored.select("status").distinct().collect()}
    assert statuses <= {None, "CREATED", "SHIPPED"}


def test_cancellation_model_ranks_held_out_orders(spark):
    import datetime as dt
    import random
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rng = random.Random(4)
    # Made-up orders: large amounts and country CC are far more likely to end cancelled.
    orders, statuses = [], []
    for i in range(4000):
        country = rng.choice(["AA", "BB", "CC"])
        amount = rng.uniform(1, 200)
        p_cancel = 0.05 + (0.6 if amount > 150 else 0.0) + (0.25 if country == "CC" else 0.0)
        orders.append((i, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randint(0, 200_000)), country,
                       amount, rng.choice(["Y", "N"]), i % 300))
        statuses.append((i, "CANCELLED" if rng.random() < p_cancel else "DELIVERED"))
    df = spark.createDataFrame(orders, "order_id bigint, order_timestamp timestamp, country_code string, "
                                       "amount double, notifications string, customer_id bigint")
    latest = spark.createDataFrame(statuses, "order_id bigint, status string")
    countries = spark.createDataFrame([("AA", "A", "a"), ("BB", "B", "b"), ("CC", "C", "c")],
                                      "country_code string, country_name string, capital string")
    labelled = models.finished_orders(models.order_features(df, countries), latest)
    train, test = labelled.randomSplit([0.8, 0.2], seed=5)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        models.fit_cancellation_model(train).transform(test))
    assert auc > 0.8


def test_recent_quality_events_are_the_newest(spark, folder):
    recent = datasets.recent_quality_events(spark, folder).collect()
    everything = datasets.quality_report_by_run(spark, folder).collect()
    assert len(recent) == min(100, len(everything))
    cutoff = min(r["timestamp"] for r in recent)
    assert all(r["timestamp"] <= cutoff for r in everything if r not in recent)
    assert [r["timestamp"] for r in recent] == sorted((r["timestamp"] for r in recent), reverse=True)


def test_models_build_their_training_rows_once(spark):
    """The features take several joins, so a model must not compute them for every step of its fit."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(200).selectExpr(
        "id AS order_id", "timestamp'2026-05-01' AS order_timestamp", "if(id % 3 = 0, 'PL', 'NO') AS country", "double(id % 17) AS amount",
        "double(id % 24) AS order_hour", "double(id % 7) AS order_dow", "0D AS opted_in", "1D AS customer_orders", "1D AS known_country",
        "0D AS customer_changes", "double(id % 17 + 5) AS label")
    models.delivery_forecast(rows.mapInPandas(count, rows.schema))
    assert computed.value == 200
