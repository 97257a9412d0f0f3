"""Where jobs keep the tables they build.

A job writes its bronze/silver tables and quarantines into a run folder
inside the shared folder the cluster names in `spark.checkpoint.dir`. When
a local session names none, a fresh local folder is created and registered
as the checkpoint directory; on a cluster it must be set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = jdir.get() if jdir.isDefined() else None
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`."""
    return f"{shared_dir(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"


def utc_session(spark: SparkSession) -> SparkSession:
    """Jobs report times in UTC; the library's expressions do not depend on this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
