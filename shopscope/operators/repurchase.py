"""Repeat purchases: how likely each customer is to buy again within 90 days.

The history is cut at several earlier times. At each, a customer's features come from the orders
before it and the label from the 90 days after it, so training sees nothing from after the
cut-off. Refunds and order values of later days are no features.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.periods import ts_literal

HORIZON = timedelta(days=90)
TRAINING_CUTS = 3
FEATURES = ["log_orders", "log_recent_orders", "log_days_since", "log_tenure", "log_spend", "registered"]


def purchase_histories(facts: DataFrame, times: list[datetime]) -> DataFrame:
    """Features and label of every customer at each of ``times`` before which they had ordered."""
    at, created = F.col("at"), F.col("created_at")
    before = created < at
    days = lambda moment: F.greatest(F.lit(0), F.unix_timestamp("at") - F.unix_timestamp(moment)) / 86400.0
    spend = F.coalesce(F.sum(F.when(before, F.col("total"))).cast("double"), F.lit(0.0))
    window = F.make_dt_interval(F.lit(HORIZON.days))
    return (
        facts.filter((F.col("customer_key") != "") & created.isNotNull())
        .select("customer_key", "created_at", "total", "customer_id", F.explode(F.array(*map(ts_literal, times))).alias("at"))
        .filter(created < at + window)
        .groupBy("customer_key", "at")
        .agg(
            F.count_if(before).alias("orders"),
            F.count_if(before & (created >= at - window)).alias("recent"),
            F.min(F.when(before, created)).alias("first"),
            F.max(F.when(before, created)).alias("last"),
            spend.alias("spend"),
            F.max((F.col("customer_id") > 0).cast("double")).alias("registered"),
            F.max((~before).cast("double")).alias("label"),
        )
        .filter(F.col("orders") > 0)
        .select(
            "customer_key", "at", "label", F.coalesce("registered", F.lit(0.0)).alias("registered"),
            F.log1p("orders").alias("log_orders"), F.log1p("recent").alias("log_recent_orders"),
            F.log1p(days("last")).alias("log_days_since"), F.log1p(days("first")).alias("log_tenure"),
            F.log1p(F.greatest("spend", F.lit(0.0))).alias("log_spend"),
        )
    )


def repurchase_probabilities(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """``customer_key, repurchase_probability`` of every customer with an order before ``cutoff``.

    A store whose orders all lie within the last 90 days has nothing to learn from; its customers
    score a half.
    """
    histories = purchase_histories(facts, [cutoff - HORIZON * k for k in range(1, TRAINING_CUTS + 1)]).persist(StorageLevel.MEMORY_AND_DISK)
    current = purchase_histories(facts, [cutoff])
    try:
        if histories.isEmpty():
            return current.select("customer_key", F.lit(0.5).alias("repurchase_probability"))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]).fit(histories)
    finally:
        histories.unpersist()
    return model.transform(current).select("customer_key", vector_to_array("probability")[1].alias("repurchase_probability"))
