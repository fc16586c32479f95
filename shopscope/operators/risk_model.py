"""Refund risk: learn from earlier orders how likely a new valid order is to be refunded.

Features are only what is known when an order is placed: the payment method (and
whether it is cash on delivery), the order total and the number of units in the
basket. The label (refunded status or any refund row) is never a feature. Country,
guest checkout, time of day and the customer's earlier orders were tried and carried
no signal on store data, so the model stays small and robust on short histories.
Training and scoring run as Spark ML stages (indexing, one-hot encoding, assembly,
logistic regression), so both are distributed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.periods import ts_literal
from shopscope.functions.text import payment_code
from shopscope.operators.facts import was_refunded
from shopscope.operators.payments import is_cod

CATEGORICAL = ["pay"]
NUMERIC = ["is_cod", "log_total", "log_units"]


def order_features(facts: DataFrame, items: DataFrame) -> DataFrame:
    """One feature row per fact, with ``label`` (1 if refunded) kept apart from features.

    Basket features come from the order's own lines only (aggregated per order first).
    """
    baskets = items.groupBy("order_id").agg(
        F.sum(F.abs(F.coalesce("quantity", F.lit(0)))).alias("units")
    )
    return (
        facts.join(baskets, "order_id", "left")
        .select(
            "order_id",
            "created_at",
            was_refunded().cast("double").alias("label"),
            payment_code(F.col("payment_method")).alias("pay"),
            is_cod(F.col("payment_method"), F.col("payment_title")).cast("double").alias("is_cod"),
            F.log1p(F.greatest(F.coalesce(F.col("total").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_total"),
            F.log1p(F.coalesce("units", F.lit(0)).cast("double")).alias("log_units"),
        )
    )


def refund_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_refund_model(features: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit on orders created strictly before ``cutoff``."""
    return refund_pipeline().fit(features.filter(F.col("created_at") < ts_literal(cutoff)))


def score_orders(model: PipelineModel, features: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``order_id, refund_probability`` for orders created in [start, end]."""
    scored = model.transform(features.filter(F.col("created_at").between(ts_literal(start), ts_literal(end))))
    return scored.select("order_id", vector_to_array("probability")[1].alias("refund_probability"))


def refund_auc(scored: DataFrame, features: DataFrame) -> float:
    """Area under the ROC curve of the scores against the labels (an evaluation aid)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(features.select("order_id", "label"), "order_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="refund_probability", labelCol="label")
    return evaluator.evaluate(joined)
