"""Blocking rules with the times from which they hold, for screening records as of their arrival.

A rule is a message key. It comes from blocklist entries, which hold from their creation on
(always, if that is unknown), and from texts that moderators taught by blocking a comment, which
hold from the block on and for good. Whatever joins the list later leaves earlier records alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.text import message_key, unicode_lower
from textscreen.operators.actions import distinct_actions
from textscreen.operators.conform import trim_white_space
from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded

#: What is known of each block action. Without ``found``, its comment is in no log so far; a
#: null ``key`` teaches nothing.
LESSONS = "action_id bigint, comment_id string, acted_at timestamp, found boolean, key string"

_ALWAYS = -62_135_596_800_000_000  # microseconds from 1970 back to the year 1


def taught_keys(spark: SparkSession, actions: DataFrame, log: DataFrame, lessons: str) -> DataFrame:
    """``key, taught_from`` of all texts that block actions taught.

    The table at ``lessons`` remembers each action's key, so the log is read only when an
    action is new; actions on comments unknown until then are looked up again with it. A lesson
    written twice, after an interrupted run, changes nothing.
    """
    spark.createDataFrame([], LESSONS).write.mode("ignore").parquet(lessons)
    blocks = distinct_actions(actions).filter("kind = 'block'").select("action_id", "comment_id", "acted_at")
    known = spark.read.schema(LESSONS).parquet(lessons)
    if not blocks.join(known, "action_id", "left_anti").isEmpty():
        pending = broadcast_if_bounded(blocks.join(known.filter("found"), "action_id", "left_anti"))
        text = unicode_lower("text")
        key = F.when(F.length(trim_white_space(text)) > 0, message_key(text))
        texts = log.join(pending.select("comment_id").distinct(), "comment_id", "left_semi").select(
            "comment_id", F.lit(True).alias("found"), key.alias("key"))
        looked_up = pending.join(texts, "comment_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
        looked_up.select("action_id", "comment_id", "acted_at", "found", "key").write.mode("append").parquet(lessons)
        known = spark.read.schema(LESSONS).parquet(lessons)
    return known.filter(F.length("key") > 0).groupBy("key").agg(F.min("acted_at").alias("taught_from"))


def timed_rules(blocklist: DataFrame, taught: DataFrame) -> DataFrame:
    """``key, entry_from, taught_from``: since when entries and taught texts block a key."""
    created = F.coalesce("created_at", F.timestamp_micros(F.lit(_ALWAYS)))
    entries = (blocklist.select(message_key("text").alias("key"), created.alias("created_at"))
               .filter(F.length("key") > 0).groupBy("key").agg(F.min("created_at").alias("entry_from")))
    return entries.join(taught, "key", "full_outer")


def match_as_of(messages: DataFrame, rules: DataFrame, at: str = "broker_ts") -> DataFrame:
    """Messages with ``status`` by the rules in force at ``at``, and ``learned``: true where only
    taught texts block."""
    keyed = messages.withColumn("rule_key", message_key("text"))
    sized = broadcast_if_bounded(rules.withColumnRenamed("key", "rule_key"), WIDE_ROWS)
    by_entry, by_taught = (F.coalesce(F.col(c) <= F.col(at), F.lit(False)) for c in ("entry_from", "taught_from"))
    return (keyed.join(sized, "rule_key", "left")
            .withColumns({"status": F.when(by_entry | by_taught, "Blocked").otherwise("Allowed"), "learned": by_taught & ~by_entry})
            .drop("rule_key", "entry_from", "taught_from"))
