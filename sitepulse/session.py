"""Spark session settings and shared storage locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing, skew-join
# splitting and broadcast conversion from measured sizes), session time zone
# pinned so that dates never shift, and dynamic partition overwrite so that a
# rewrite of a date replaces it instead of adding copies.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sitepulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session SQL settings the load depends on."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep intermediate tables and warehouses.

    This is the cluster's ``spark.checkpoint.dir`` (read from the session),
    which must be reachable from every executor (HDFS, object store). When it
    is unset, the context's checkpoint folder is used. Only where Spark itself
    runs on this machine alone may its warehouse folder stand in.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sitepulse-work"
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
