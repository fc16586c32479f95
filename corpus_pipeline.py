"""Prepare a corpus for training: clean, deduplicate, decontaminate, redact and pack documents.

Each stage takes the session, the documents kept so far and the folder with the other tables. Its
result is written as Parquet and read again as the next stage's documents, so a lost executor
repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import decontaminate, ngram_join, packing, quality, secrets
from shopscope.session import run_folder


def clean(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id all stay. Where ids repeat, each text under an id is a document of its own.
    """
    with_id = docs.filter(F.col("doc_id").isNotNull())
    unique = with_id.groupBy("doc_id").count().filter("count > 1").isEmpty()
    named = with_id.withColumn("_name", F.col("doc_id") if unique else F.xxhash64("doc_id", "text"))
    groups = ngram_join.near_duplicate_groups(named, id_col="_name").select(F.col("doc_id").alias("_name"), "component_id")
    if unique:
        kept = named.join(groups.filter(F.col("_name") == F.col("component_id")), "_name", "left_semi")
    else:
        members = named.select("doc_id", "_name").distinct().join(groups.distinct(), "_name")
        first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_name")).alias("first")).select("first._name")
        kept = named.join(first, "_name", "left_semi").dropDuplicates(["_name"])
    return kept.select(*docs.columns).unionAll(docs.filter(F.col("doc_id").isNull()))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of the benchmark; those that consist mostly of them go."""
    found = decontaminate.find_benchmark_passages(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return decontaminate.remove_passages(docs, found)


def redact_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with secrets replaced by their kind in brackets."""
    found = secrets.scan_versions(docs, f"{run_folder(spark, 'secrets')}/ledger")
    return secrets.redact_documents(docs, found)


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack_in_order(docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of ``location``; returns the last one's result."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
