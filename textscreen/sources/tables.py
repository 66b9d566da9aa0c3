"""Stored tables, read with explicit schemas so scans prune columns and push filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textscreen.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry message text worth spreading over every core.
TEXT_TABLES = ("comment_log", "chat_records")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one of the known tables (``comment_log``, ``chat_records``, ``blocklist``,
    ``accounts``, ``mod_actions``) stored under ``root``."""
    reader = spark.read.format(fmt).schema(TABLES[name]).options(**(options or {}))
    df = reader.load(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A large table is split into many scan partitions and is returned unchanged; a table
    stored as a few unsplittable files (one row group each) would otherwise run all of its
    text work in a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Read a known table as a stream of newly arriving files (or a broker topic when
    ``fmt`` is ``kafka`` and ``options`` name the servers and topic)."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    return reader.schema(TABLES[name]).load(table_path(root, name))
