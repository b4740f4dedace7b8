"""Where jobs keep tables and lineage cuts: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without one gets a fresh folder only when it runs in local
    mode (tests, a laptop); on a cluster a missing setting is an error, since
    a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="transitlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: fix and ingest times are zone-less wall-clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
