"""Merge successive typed order extracts into one table keyed by order id.

The target folder holds numbered snapshots ``v=<n>``; a snapshot counts only once
Spark's committer has written its ``_SUCCESS`` marker, so a merge that fails midway
leaves the previous snapshot current. Each merge keeps the newest version of every id
(the same rule as ``newest_versions``), which makes merging order-independent and
re-merging an extract a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.sources.orders import newest_versions, orders_from_typed
from shopscope.sources.tables import SCHEMAS, column_names

EXTRACT_SCHEMA = SCHEMAS["shop_orders"]
EXTRACT_COLUMNS = column_names(EXTRACT_SCHEMA)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Snapshot numbers of the target that finished writing, ascending."""
    fs, jvm = _filesystem(spark, target)
    root = jvm.org.apache.hadoop.fs.Path(target)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    return sorted(versions)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot's rows (newest version per id); empty before the first merge."""
    versions = committed_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    return spark.read.schema(EXTRACT_SCHEMA).parquet(f"{target.rstrip('/')}/v={versions[-1]}")


def merge_extract(spark: SparkSession, extract: DataFrame, target: str) -> int:
    """Merge one extract into the target; returns the new snapshot number.

    An older version never replaces a newer one; exact repeats change nothing.
    """
    versions = committed_versions(spark, target)
    current = read_target(spark, target)
    merged = newest_versions(current.unionByName(extract.select(*EXTRACT_COLUMNS)))
    number = (versions[-1] if versions else 0) + 1
    merged.select(*EXTRACT_COLUMNS).write.mode("overwrite").parquet(f"{target.rstrip('/')}/v={number}")
    return number


def canonical_target(spark: SparkSession, target: str, order_addresses: DataFrame, order_meta: DataFrame) -> DataFrame:
    """The merged target as canonical orders, with billing address and payment attributes."""
    return orders_from_typed(read_target(spark, target), order_addresses, order_meta)
