"""Reconcile the typed and legacy order layouts of one store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["type", "status", "parent_order_id", "customer_id", "total"]


def layout_reconciliation(typed: DataFrame, legacy: DataFrame) -> DataFrame:
    """Orders present in one layout only, or present in both with different values.

    Type, status, parent, customer and total are compared null-safely (decimals by
    value); emails, addresses and payment fields are not compared.
    """
    t = typed.select("order_id", *[F.col(c).alias(f"t_{c}") for c in COMPARED], F.lit(True).alias("in_t"))
    lg = legacy.select("order_id", *[F.col(c).alias(f"l_{c}") for c in COMPARED], F.lit(True).alias("in_l"))
    differs = None
    for c in COMPARED:
        d = ~F.col(f"t_{c}").eqNullSafe(F.col(f"l_{c}"))
        differs = d if differs is None else (differs | d)
    issue = (
        F.when(F.col("in_l").isNull(), F.lit("missing_legacy"))
        .when(F.col("in_t").isNull(), F.lit("missing_typed"))
        .when(differs, F.lit("mismatch"))
    )
    return (
        t.join(lg, "order_id", "full_outer")
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(
            "order_id",
            "issue",
            F.col("t_status").alias("typed_status"),
            F.col("l_status").alias("legacy_status"),
            F.col("t_total").alias("typed_total"),
            F.col("l_total").alias("legacy_total"),
        )
        .orderBy("order_id")
    )
