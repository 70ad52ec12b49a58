"""Session settings the jobs rely on, and where jobs put the files they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Times in the data are instants; month labels, day boundaries and the
    producer's time text are all defined in UTC, so every job renders and
    parses time in that zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, a local session gets a fresh scratch folder; any other
    session must name one, since a machine-local folder is not visible to
    every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their checkpoints and outputs under it"
        )
    scratch = tempfile.mkdtemp(prefix="mentionflow-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/mentionflow/{job}-{uuid.uuid4().hex[:12]}"
