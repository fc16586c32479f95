"""Session settings every job relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Report semantics are defined on UTC instants: calendar days, months and hours are
# taken in UTC unless an operator shifts to store time explicitly.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume.

    The session time zone must be UTC so that ``to_date``/``trunc``/``hour`` and
    timestamp literals mean UTC. Adaptive execution stays on so that shuffles are
    coalesced and skewed join partitions (guest or anonymous keys) are split at run
    time.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there and streaming jobs keep their state and
    outputs under it. On a cluster the setting must come from whoever runs the
    session; only a local-mode session without it gets a fresh temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
        folder = tempfile.mkdtemp(prefix="shopscope-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shopscope-runs/{job}/{uuid.uuid4().hex}"
