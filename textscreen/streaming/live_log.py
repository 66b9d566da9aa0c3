"""The moderation log kept current while moderators work.

The log is stored in buckets of comment ids. Actions stream into a journal with the same
buckets, and a bucket is rewritten only when the journal holds actions that it has not seen. It
is always made anew from the rows it started with and all its actions, so neither the order in
which actions arrive nor a run that broke off in between can change the outcome.

Under one folder lie ``start`` (the log as it began), ``journal``, ``current`` (rewritten
buckets), ``rejected`` (actions that apply to nothing) and ``seen`` (actions worked in for each bucket).
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.operators.actions import actions_are_small, classify_actions, decisions
from textscreen.operators.sizing import broadcast_when
from textscreen.schemas import ACCOUNTS, COMMENT_LOG, MOD_ACTIONS
from textscreen.session import discard, stored
from textscreen.streaming.jobs import SINGLE_BATCH, Source, append_stream, finish_batch, stream_path

BUCKETS = 64  # some hundred MB of the log each


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("comment_id"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, folder: str) -> None:
    """Replace the buckets that ``rows`` name and leave all others alone."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder)


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A bucketed table; without rows if nothing has been written there so far."""
    try:
        return spark.read.schema(f"{schema}, bucket int").parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, bucket int")


def _fields(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


LOG, ACTIONS = _fields(COMMENT_LOG), _fields(MOD_ACTIONS)
CURRENT = f"{LOG}, blocked_by string, blocked_at timestamp, deleted boolean"


def start_log(log: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Store the log as it is now; nothing happens if that was done before."""
    rows = log.select(*COMMENT_LOG.names).withColumn("bucket", _bucket(buckets)).repartition("bucket")
    rows.write.mode("ignore").partitionBy("bucket").parquet(f"{folder}/start")


def work_in_actions(spark: SparkSession, folder: str, accounts: DataFrame) -> list[int]:
    """Rewrite the buckets whose journal holds unseen actions, and return their numbers."""
    journal = _read(spark, f"{folder}/journal", ACTIONS)
    held = journal.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"))
    seen = _read(spark, f"{folder}/seen", "held bigint")
    stale = held.join(seen, ["bucket", "held"], "left_anti").collect()  # at most one row for each bucket
    numbers = [r["bucket"] for r in stale]
    if not numbers:
        return []
    touched = F.col("bucket").isin(numbers)
    log, actions = _read(spark, f"{folder}/start", LOG).filter(touched), journal.filter(touched)
    small = actions_are_small(actions)
    judged, location = stored(classify_actions(actions, log, small), "judged-actions")
    names = accounts.select(F.col("admin_id").alias("actor"), F.col("user_name").alias("actor_name"))
    decided = decisions(judged.filter("reason IS NULL")).join(names, F.col("last.admin_id") == F.col("actor"), "left")
    rows = log.join(broadcast_when(decided, small), "comment_id", "left")
    if not small:  # else each task still has the rows of the few buckets that it read
        rows = rows.repartition("bucket")
    kind, blocks = F.col("last.kind"), F.col("last.kind") == "block"
    _write(rows.select(
        *[c for c in COMMENT_LOG.names if c not in ("status", "updated_at")],
        F.when(blocks, "Blocked").when(kind == "unblock", "Allowed").otherwise(F.col("status")).alias("status"),
        F.coalesce("last.acted_at", "updated_at").alias("updated_at"),
        F.when(blocks, F.col("actor_name")).alias("blocked_by"), F.when(blocks, F.col("last.acted_at")).alias("blocked_at"),
        F.coalesce("deleted", F.lit(False)).alias("deleted"), "bucket"), f"{folder}/current")
    _write(judged.filter("reason IS NOT NULL").select(*MOD_ACTIONS.names, "reason", "bucket").repartition("bucket"), f"{folder}/rejected")
    _write(spark.createDataFrame(stale, held.schema).select("held", "bucket").repartition("bucket"), f"{folder}/seen")
    discard(spark, location)
    return numbers


def current_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with all actions worked in so far, and who blocked what and when."""
    current = _read(spark, f"{folder}/current", CURRENT)
    rewritten = [r[0] for r in _read(spark, f"{folder}/seen", "held bigint").select("bucket").distinct().collect()]
    untouched = _read(spark, f"{folder}/start", LOG).filter(~F.col("bucket").isin(rewritten))
    origin = {"blocked_by": F.lit(None).cast("string"), "blocked_at": F.lit(None).cast("timestamp")}
    return (current.filter("NOT deleted").drop("deleted").unionByName(untouched.withColumns(origin))
            .select(*COMMENT_LOG.names, "blocked_by", "blocked_at"))


def rejected_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions set aside so far, each with the reason."""
    return _read(spark, f"{folder}/rejected", f"{ACTIONS}, reason string").drop("bucket")


def keep_log_current(spark: SparkSession, source: Source, log: DataFrame, accounts: Callable[[], DataFrame], folder: str,
                     checkpoint: str, buckets: int = BUCKETS, stop: Event | None = None, interval: float = 1.0) -> None:
    """Apply actions as they arrive until ``stop`` is set; without it, until none is left.

    ``source`` is a folder of action files. ``accounts()`` gives a fresh read of the accounts.
    """
    start_log(log, folder, buckets)
    work_in_actions(spark, folder, accounts())  # what an earlier run left undone
    while stop is None or not stop.is_set():
        reader = spark.readStream.format(source.fmt).schema(MOD_ACTIONS).options(**(source.options or {}))
        if source.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
        actions = reader.load(stream_path(source.path)).withColumn("bucket", _bucket(buckets))
        if finish_batch(append_stream(actions, f"{folder}/journal", checkpoint, SINGLE_BATCH, partition_by=("bucket",))):
            work_in_actions(spark, folder, accounts())
        elif stop is None:
            return
        else:
            stop.wait(interval)
