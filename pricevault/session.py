"""Session settings the jobs are tuned for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes: small sides
# become broadcasts only when measured below the threshold, skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Provider XML is windows-1251, which `decode` reads only with the Java charsets on.
    "spark.sql.legacy.javaCharsets": "true",
}


def builder(master: str | None = None, app_name: str = "pricevault", **conf: str) -> SparkSession.Builder:
    """A session builder with the recommended settings and any ``conf`` overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that publish tables without an explicit location, and every ``checkpoint()``, use
    it, so their output survives the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output location")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under the session's shared work root."""
    return f"{work_root(spark)}/pricevault/{name}-{uuid.uuid4().hex[:12]}"
