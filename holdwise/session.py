"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans are written for: adaptive execution re-plans joins from runtime
# sizes (small sides become broadcasts only when measured small) and splits skewed
# shuffle partitions; the UI stays off. Coalesced partitions may be small: several
# stages are CPU-bound on little data (38-digit decimal sums, sorts of daily entries),
# and merging them into one task would leave the other cores idle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # a busy book is split by its measured size even where that costs one more shuffle
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = "local[*]", app_name: str = "holdwise", **conf: str) -> SparkSession:
    """A session with the recommended settings; `master=None` keeps the one given by
    spark-submit or the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, where jobs keep written tables.

    Raises if the session names none: a job that writes must not fall back to a
    machine-local folder, which other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of `job` run over the data folder `source`."""
    import hashlib

    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/holdwise/{job}/{tag}"


def new_run_id() -> str:
    """Increasing run identifier: zero-padded nanoseconds, so text order is run order."""
    import time

    return f"{time.time_ns():020d}"
