"""Payment methods: volume, refunds and cash-on-delivery risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, pct_of_counts_1dp, zero_if_null
from shopscope.functions.periods import Period
from shopscope.functions.text import country_code, payment_code, payment_title

# Arabic for "on delivery": a title containing it names cash on delivery.
COD_PHRASE = "عند الاستلام"
HIGH_RISK_ABOVE = 15
MEDIUM_RISK_ABOVE = 5


def _refund_aggs() -> list[Column]:
    refunded = (F.col("status") == "wc-refunded") | F.col("has_refund")
    return [
        F.count(F.lit(1)).alias("orders"),
        zero_if_null(F.sum("net")).cast(MONEY_SUM).alias("revenue"),
        F.count_if(refunded).alias("refunds"),
    ]


def payment_methods(facts: DataFrame, period: Period) -> DataFrame:
    """Orders, net revenue, refunded orders and refund rate per (code, title)."""
    per_method = (
        facts.filter(period.contains(F.col("created_at")))
        .groupBy(payment_code(F.col("payment_method")).alias("code"), payment_title(F.col("payment_title")).alias("title"))
        .agg(*_refund_aggs())
    )
    # One row per payment method: a global rank window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("code").asc(), F.col("title").asc()))
    return (
        per_method.withColumn("rank", rank.cast("int"))
        .withColumn("refund_rate", pct_of_counts_1dp(F.col("refunds"), F.col("orders")))
        .select("rank", "code", "title", "orders", "revenue", "refunds", "refund_rate")
        .orderBy("rank")
    )


def is_cod(code: Column, title: Column | None = None, phrase: str = COD_PHRASE) -> Column:
    """Cash on delivery: 'cod' anywhere in the lower-cased code, or the phrase in the title."""
    cond = F.lower(code).contains("cod")
    if title is not None:
        cond = cond | F.coalesce(title.contains(phrase), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def risk_grade(refund_rate: Column) -> Column:
    return F.when(refund_rate > HIGH_RISK_ABOVE, "high").when(refund_rate > MEDIUM_RISK_ABOVE, "medium").otherwise("low")


def payment_risk(methods: DataFrame, phrase: str = COD_PHRASE) -> DataFrame:
    """Payment method rows with ``is_cod`` and a refund ``risk`` grade."""
    return methods.withColumn("is_cod", is_cod(F.col("code"), F.col("title"), phrase)).withColumn(
        "risk", risk_grade(F.col("refund_rate"))
    )


def payment_risk_by_country(facts: DataFrame, period: Period) -> DataFrame:
    """Refund rate and risk per (billing country, payment code) over a period."""
    return (
        facts.filter(period.contains(F.col("created_at")))
        .groupBy(
            country_code(F.col("country")).alias("country_code"),
            payment_code(F.col("payment_method")).alias("payment_code"),
        )
        .agg(*_refund_aggs())
        .withColumn("refund_rate", pct_of_counts_1dp(F.col("refunds"), F.col("orders")))
        .withColumn("is_cod", is_cod(F.col("payment_code")))
        .withColumn("risk", risk_grade(F.col("refund_rate")))
        .select("country_code", "payment_code", "orders", "refunds", "refund_rate", "is_cod", "risk")
        .orderBy("country_code", "payment_code")
    )
