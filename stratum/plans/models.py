"""Learned models over the order history, trained and applied with Spark ML.

* Cancellation risk: logistic regression on orders whose latest status is final
  (DELIVERED or CANCELLED), scoring orders that are still open.
* Delivery time: a regularized linear regression predicting hours from order to
  first delivery from country, amount, order time and the customer's order
  history.  The regularization strength is chosen on a validation split, so
  features without signal shrink towards the mean instead of fitting noise.

Features are built with DataFrame expressions; training and scoring are
distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import seconds_between

NUMERIC_FEATURES = ["amount", "order_hour", "order_dow", "opted_in", "customer_orders", "known_country",
                    "customer_changes"]


def order_features(latest_orders: DataFrame, countries: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Per order: amount, hour and weekday, opt-in flag, customer order count, known country, and how many
    ``changes`` the customer has in the change log."""
    if changes is None:
        latest_orders = latest_orders.withColumn("customer_changes", F.lit(0))
    else:
        latest_orders = latest_orders.join(
            changes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_changes")), "customer_id", "left")
    per_customer = latest_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_orders"))
    known = F.broadcast(countries.select("country_code", F.lit(1.0).alias("known_country")))
    return (latest_orders.join(per_customer, "customer_id", "left").join(known, "country_code", "left")
            .select("order_id", "order_timestamp", F.coalesce("country_code", F.lit("?")).alias("country"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount"),
                    F.coalesce(F.hour("order_timestamp"), F.lit(-1)).cast("double").alias("order_hour"),
                    F.coalesce(F.dayofweek("order_timestamp"), F.lit(0)).cast("double").alias("order_dow"),
                    (F.col("notifications") == "Y").cast("double").alias("opted_in"),
                    F.coalesce("customer_orders", F.lit(0)).cast("double").alias("customer_orders"),
                    F.coalesce("known_country", F.lit(0.0)).alias("known_country"),
                    F.coalesce("customer_changes", F.lit(0)).cast("double").alias("customer_changes"))
            .fillna(0.0, subset=["opted_in"]))


def _pipeline(estimator) -> Pipeline:
    index = StringIndexer(inputCol="country", outputCol="country_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["country_idx"], outputCols=["country_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["country_vec"], outputCol="features")
    return Pipeline(stages=[index, onehot, assemble, estimator])


def with_status(features: DataFrame, latest_status: DataFrame) -> DataFrame:
    """Every order with its latest status, NULL if it has none."""
    return features.join(latest_status.select("order_id", "status"), "order_id", "left")


def finished_orders(features: DataFrame, latest_status: DataFrame) -> DataFrame:
    """Orders whose latest status is final, labelled 1.0 when CANCELLED and 0.0 when DELIVERED."""
    return _finished(with_status(features, latest_status))


def _finished(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("status").isin("DELIVERED", "CANCELLED"))
            .withColumn("label", (F.col("status") == "CANCELLED").cast("double")))


def fit_cancellation_model(train: DataFrame):
    """Logistic regression on labelled finished orders."""
    return _pipeline(LogisticRegression(maxIter=50, regParam=0.01)).fit(train)


def cancellation_risk(orders: DataFrame) -> DataFrame:
    """Train on orders with a final latest status; score open orders.

    ``orders`` come from :func:`with_status` and are read several times, so they should be stored.
    Output per open order: order_id, latest status (NULL if none),
    cancel_probability and predicted_cancelled.
    """
    model = fit_cancellation_model(_finished(orders))
    open_orders = orders.filter(F.col("status").isNull() | F.col("status").isin("CREATED", "SHIPPED"))
    scored = model.transform(open_orders)
    return scored.select("order_id", "status",
                         F.element_at(_to_array("probability"), 2).alias("cancel_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_cancelled"))


def _to_array(col: str):
    return vector_to_array(F.col(col))


def delivery_targets(features: DataFrame, lifecycle: DataFrame) -> DataFrame:
    joined = features.join(lifecycle.select("order_id", "delivered_at"), "order_id", "left")
    return joined.withColumn(
        "label", F.when(F.col("delivered_at") >= F.col("order_timestamp"),      # else one of the times is wrong
                        seconds_between("delivered_at", "order_timestamp") / F.lit(3600.0)))


def delivery_forecast(targets: DataFrame, seed: int = 7, max_iter: int = 50):
    """Fit on delivered orders; predict hours to delivery for every timed order.

    Returns (predictions, fitted model).  Predictions: order_id,
    predicted_hours and actual_hours (NULL when not delivered).
    """
    train = targets.filter(F.col("label").isNotNull()).persist()      # read in every step of the search
    regression = LinearRegression(maxIter=max_iter, elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.01, 1.0, 100.0, 10_000.0]).build()
    search = TrainValidationSplit(estimator=_pipeline(regression), estimatorParamMaps=grid,
                                  evaluator=RegressionEvaluator(metricName="rmse"), trainRatio=0.8, seed=seed)
    try:
        model = search.fit(train).bestModel
    finally:
        train.unpersist()
    timed = targets.filter(F.col("order_timestamp").isNotNull())
    preds = model.transform(timed).select("order_id", F.col("prediction").alias("predicted_hours"),
                                          F.col("label").alias("actual_hours"))
    return preds, model


def rmse(predictions: DataFrame, pred: str = "predicted_hours", actual: str = "actual_hours") -> float:
    return predictions.filter(F.col(actual).isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col(pred) - F.col(actual), 2)))).first()[0]


__all__ = ["order_features", "with_status", "cancellation_risk", "delivery_targets", "delivery_forecast", "rmse"]
