"""Session construction and shared storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "textscreen", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the context's checkpoint folder or the session's ``spark.checkpoint.dir``. On a
    cluster one of them must be set, because executors and the driver share no local disk. A
    session in local mode, where everything runs on one machine, falls back to a new
    temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="textscreen-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


# Folders made by fresh_location in this process; discard() removes no others.
_MADE: set[str] = set()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    location = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(location)
    return location


def materialize(df, name: str):
    """Write ``df`` once as a parquet table in a new folder under the checkpoint root and
    return a DataFrame reading it: lineage is cut and later reads are columnar."""
    return stored(df, name)[0]


def stored(df, name: str):
    """Like ``materialize``, but returns the table and its folder, for ``discard``."""
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location), location


def discard(spark: SparkSession, location: str) -> None:
    """Remove an intermediate table that this process wrote and no later plan reads."""
    if location not in _MADE:
        raise ValueError(f"{location} is not an intermediate table of this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.discard(location)
