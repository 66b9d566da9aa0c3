"""The dashboard's last-hour numbers, kept current for every minute.

Each task of the stream sums up its log rows by the minute they were created in and appends
these few sums to a table. The stream keeps no state, so it needs no more memory after months,
and a row counts in its own minute however late it comes. Readers add up the sums of the minutes
they ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscreen.functions.metrics import half_up_percentage, utc_day, utc_minute
from textscreen.streaming.jobs import append_stream

MINUTES = 60
_SUMS = "minute timestamp, total bigint, blocked bigint"


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.groupby("minute", as_index=False).agg(total=("blocked", "size"), blocked=("blocked", "sum"))


def count_minutes(log: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the sums of arriving log rows to the table at ``folder``, by day."""
    flagged = log.filter(F.col("created_at").isNotNull()).select(
        utc_minute("created_at").alias("minute"), F.coalesce(F.col("status") == "Blocked", F.lit(False)).cast("long").alias("blocked"))
    sums = flagged.mapInPandas(_sum_up, _SUMS).withColumn("day", utc_day("minute"))
    return append_stream(sums, folder, checkpoint, trigger, partition_by=("day",))


def trailing_hours(spark: SparkSession, folder: str, since: date | None = None) -> DataFrame:
    """For every whole minute, the rows created in the hour before it and how many are blocked.

    ``since`` limits the days that are read, for a dashboard that shows the latest minutes.
    """
    sums = spark.read.schema(f"{_SUMS}, day date").parquet(folder)
    if since:
        sums = sums.filter(F.col("day") >= F.lit(since))
    minutes = sums.groupBy("minute").agg(F.sum("total").alias("total"), F.sum("blocked").alias("blocked"))
    later = F.explode(F.sequence(F.lit(1), F.lit(MINUTES)))
    seen_from = minutes.select("total", "blocked", "minute", later.alias("later")).withColumn(
        "as_of", F.timestamp_micros(F.unix_micros("minute") + F.col("later").cast("long") * 60_000_000))
    hours = seen_from.groupBy("as_of").agg(F.sum("total").alias("total_last_hour"), F.sum("blocked").alias("blocked_last_hour"))
    return hours.withColumn("blocked_percentage_last_hour", half_up_percentage("blocked_last_hour", "total_last_hour"))
