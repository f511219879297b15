"""Predict which customers order again soon.

A logistic regression on how often, how long and how recently a customer has bought.
It learns from the customers as they stood one horizon ago, when it is known who came
back since. The same is done one horizon earlier to measure it on orders held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import cut_lineage, run_path
from shoplake.sources.tables import load, write_table

HORIZON = dt.timedelta(days=90)
#: Orders are also counted over so many last days.
RECENT_DAYS = (90, 365)
FEATURES = ["log_orders", "log_days_since_last", "log_days_since_first",
            *[f"log_orders_{days}" for days in RECENT_DAYS]]


def _instant(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def activity(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """Customers with an order up to ``at``: their features, and if they ordered in the horizon after it."""
    date, now = F.col("order_date"), _instant(at)
    known = date <= now
    recent = [F.count_if(known & (date > _instant(at - dt.timedelta(days=days)))) for days in RECENT_DAYS]
    return (orders.where(date <= _instant(at + HORIZON)).groupBy("customer_id").agg(
        F.count_if(known).cast("double").alias("n_orders"),
        F.log1p(F.count_if(known)).alias("log_orders"),
        F.log1p(F.datediff(now, F.max(F.when(known, date)))).alias("log_days_since_last"),
        F.log1p(F.datediff(now, F.min(date))).alias("log_days_since_first"),
        *[F.log1p(n).alias(f"log_orders_{days}") for n, days in zip(recent, RECENT_DAYS, strict=True)],
        F.bool_or(~known).cast("double").alias("returned"))
        .where("n_orders > 0"))


def predict(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """customer_id, n_orders, returned and probability, learned from orders up to ``at`` alone.

    Without any customer a horizon earlier there is nothing to learn from, and every
    probability is one half.
    """
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = cut_lineage(activity(orders, at - HORIZON))
    customers = activity(orders, at)
    if examples.isEmpty():
        return customers.select("customer_id", "n_orders", "returned", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50).fit(features.transform(examples))
    return model.transform(features.transform(customers)).select(
        "customer_id", "n_orders", "returned", vector_to_array("probability")[1].alias("probability"))


def quality(predicted: DataFrame) -> DataFrame:
    """One row of held-out figures.

    ``ranked_right`` is the share of pairs of a returned and another customer in which the
    returned one has the higher probability, ``ranked_right_by_orders`` the same for the
    number of orders. Both are null when all or none returned.
    """
    sums = predicted.agg(F.count("*").alias("customers"), F.sum("returned").alias("returned"),
                         F.sum("probability").alias("expected")).first()
    shares = [None, None]
    if 0 < (sums.returned or 0) < sums.customers:
        shares = [BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="returned").evaluate(predicted)
                  for column in ("probability", "n_orders")]
    return predicted.sparkSession.createDataFrame(
        [(*sums, *shares)], "customers long, returned double, expected double, ranked_right double, "
                            "ranked_right_by_orders double")


def predict_returning_customers_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Each customer's chance of an order in the 90 days after the last stored one.

    Predictions and ``prediction_quality``, measured on the last 90 days held out, are
    written side by side.
    """
    output = output or run_path(spark, "predict_returning_customers")
    orders = load(spark, path).shop_orders.select("customer_id", "order_date")
    last = orders.agg(F.max("order_date")).first()[0]
    if last is None:
        return orders.select("customer_id", F.lit(0.5).alias("probability"))
    write_table(quality(cut_lineage(predict(orders, last - HORIZON))), output, "prediction_quality")
    return write_table(predict(orders, last).select("customer_id", "probability"), output, "predictions")
