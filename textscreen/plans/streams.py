"""The streaming jobs run once over a folder of stored tables, returning their final output.

Each call uses new checkpoint and output folders under the session's checkpoint root,
processes every available record and reads the finished result back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.plans.common import accounts, blocklist, comment_log
from textscreen.session import fresh_location
from textscreen.sources.tables import read_table, table_path
from textscreen.streaming import jobs, live_log, moderation, trailing_hour


def _source(spark: SparkSession, root: str, cap: int | None = None) -> jobs.Source:
    # the stored records are one file, so each micro-batch is spread over every core
    return jobs.Source(path=table_path(root, "chat_records"), max_per_trigger=cap,
                       repartition=spark.sparkContext.defaultParallelism)


def normalize_stream(spark: SparkSession, root: str) -> DataFrame:
    """Normalizer over all records: decoded fields, key and processed JSON payload."""
    base = fresh_location(spark, "normalize_stream")
    jobs.normalize_stream(spark, _source(spark, root), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def _detector(spark: SparkSession, root: str, name: str, start) -> DataFrame:
    base = fresh_location(spark, name)
    jobs.run_detector(lambda bl, trigger: start(spark, _source(spark, root), bl, f"{base}/out", f"{base}/checkpoint", trigger),
                      lambda: blocklist(spark, root))
    return spark.read.parquet(f"{base}/out")


def screen_exact_stream(spark: SparkSession, root: str) -> DataFrame:
    """Exact-key detector log rows, one per decoded message."""
    return _detector(spark, root, "screen_exact_stream", jobs.screen_exact_stream)


def screen_similar_stream(spark: SparkSession, root: str) -> DataFrame:
    """MinHash similarity detector log rows, one per decoded message."""
    return _detector(spark, root, "screen_similar_stream", jobs.screen_similar_stream)


def screen_hybrid_stream(spark: SparkSession, root: str) -> DataFrame:
    """Exact-or-similar detector log rows, one per decoded message."""
    return _detector(spark, root, "screen_hybrid_stream", jobs.screen_hybrid_stream)


def screen_as_of_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Exact-key verdicts against the blocklist as of each record's arrival."""
    return _detector(spark, root, "screen_as_of_arrival_stream", jobs.screen_as_of_arrival_stream)


def moderate_live_chat(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of live moderation by the blocklist and what moderators had taught, as of each record's arrival."""
    base = fresh_location(spark, "moderate_live_chat")
    moderation.moderate_live_chat(spark, _source(spark, root), lambda name: read_table(spark, root, name),
                                  moderation.Sink(f"{base}/out"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute throughput of the record stream."""
    base = fresh_location(spark, "stream_minute_counts")
    name = f"minute_counts_{uuid.uuid4().hex[:8]}"
    jobs.stream_minute_counts(spark, _source(spark, root), blocklist(spark, root), name,
                              f"{base}/checkpoint").awaitTermination()
    return spark.table(name)


def live_dashboard_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running dashboard totals after the whole log has streamed in."""
    base = fresh_location(spark, "live_dashboard_stream")
    name = f"dashboard_{uuid.uuid4().hex[:8]}"
    jobs.live_dashboard_stream(spark, table_path(root, "comment_log"), name, f"{base}/checkpoint").awaitTermination()
    # Before any row has arrived the complete-mode table is empty; summing its zero or one
    # row reports zeros then.
    totals = spark.table(name).agg(F.coalesce(F.sum("total_count"), F.lit(0)).cast("long").alias("total_count"),
                                   F.coalesce(F.sum("blocked_count"), F.lit(0)).cast("long").alias("blocked_count"))
    return jobs.with_percentage(totals)


def apply_actions_stream(spark: SparkSession, root: str) -> DataFrame:
    """The log after all moderator actions have streamed in, with who blocked what and when."""
    base = fresh_location(spark, "apply_actions_stream")
    live_log.keep_log_current(spark, jobs.Source(path=table_path(root, "mod_actions")), comment_log(spark, root),
                              lambda: accounts(spark, root), f"{base}/log", f"{base}/checkpoint")
    return live_log.current_log(spark, f"{base}/log")


def trailing_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """The last-hour numbers at every minute after the whole log has streamed in."""
    base = fresh_location(spark, "trailing_hour_stream")
    log = jobs.read_log_stream(spark, table_path(root, "comment_log"))
    trailing_hour.count_minutes(log, f"{base}/minutes", f"{base}/checkpoint").awaitTermination()
    return trailing_hour.trailing_hours(spark, f"{base}/minutes")
