"""Trend and profile reports over the moderation log, the blocklist and moderator actions.

All time buckets are UTC, computed from epoch values so they do not depend on the session
time zone. Hot keys (one author or one day holding a large share of rows) are handled by
partial aggregation before every shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textscreen.functions.metrics import half_up_percentage, utc_day, utc_hour, utc_instant
from textscreen.functions.text import has_key, message_key
from textscreen.operators.actions import ACTION_KINDS, actions_are_small, distinct_actions, valid_actions
from textscreen.operators.ranking import global_rank, top_k
from textscreen.operators.sessions import sessions
from textscreen.operators.sizing import broadcast_when, is_bounded
from textscreen.plans.common import accounts, blocklist, comment_log, mod_actions
from textscreen.plans.reports import attribute, is_blocked
from textscreen.session import materialize

DEFAULT_BLOCKLIST_AS_OF = "2025-03-15 00:00:00"
APPROX_RELATIVE_ERROR = 0.01
MIN_REPEAT_AUTHORS = 5
TOP_BLOCKED_USERS = 20
SESSION_GAP = timedelta(minutes=30)


def hourly_block_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of creation: total and blocked rows and the whole-number block rate."""
    log = comment_log(spark, root).filter(F.col("created_at").isNotNull())
    per_hour = log.groupBy(utc_hour("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(is_blocked()).alias("blocked_count"))
    return per_hour.withColumn("blocked_percentage", half_up_percentage("blocked_count", "total_count"))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: messages, blocks, distinct authors and the busiest author."""
    log = comment_log(spark, root).filter(F.col("created_at").isNotNull())
    per_user = log.groupBy(utc_day("created_at").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_blocked()).alias("b"))
    busiest = F.min(F.when(F.col("user_id").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "user_id")))
    per_day = per_user.groupBy("day").agg(
        F.sum("n").alias("messages"), F.sum("b").alias("blocked_count"),
        F.count("user_id").alias("distinct_users"), busiest.alias("top"))
    return per_day.select("day", F.col("messages").cast("long"), F.col("blocked_count").cast("long"),
                          F.col("distinct_users").cast("long"), F.col("top.user_id").alias("top_user_id"),
                          (-F.col("top.neg_n")).alias("top_user_messages"))


def approx_hourly_users(spark: SparkSession, root: str, rsd: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """Per UTC hour: exact rows and a HyperLogLog++ estimate of distinct authors."""
    log = comment_log(spark, root).filter(F.col("created_at").isNotNull())
    per_hour = log.groupBy(utc_hour("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("user_id").alias("_with_user"),
        F.approx_count_distinct("user_id", rsd).alias("_users"))
    return per_hour.select("hour_start", "messages",
                           F.least("_users", "_with_user").cast("long").alias("users"))


def top_blocked_users(spark: SparkSession, root: str, limit: int = TOP_BLOCKED_USERS) -> DataFrame:
    """The authors with the most blocked rows (ties by user id)."""
    log = comment_log(spark, root).filter(F.col("user_id").isNotNull())
    per_user = log.groupBy("user_id").agg(F.count_if(is_blocked()).alias("blocked_count"),
                                          F.count(F.lit(1)).alias("total_count"))
    order = [F.col("blocked_count").desc(), F.col("user_id").asc()]
    head = top_k(per_user.filter(F.col("blocked_count") > 0), order, limit)
    return head.select(F.col("rank").cast("int"), "user_id", "blocked_count", "total_count")


def user_moderation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per author: volume, blocks, block rate, activity span and distinct display names."""
    log = comment_log(spark, root).filter(F.col("user_id").isNotNull())
    per_user = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_blocked()).alias("blocked_count"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.count_distinct("username").alias("usernames"))
    return per_user.select("user_id", "messages", "blocked_count",
                           half_up_percentage("blocked_count", "messages").alias("blocked_percentage"),
                           "first_seen", "last_seen", "usernames")


def moderator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per acting account: blocks, unblocks, deletes, comments touched and active period."""
    acts = distinct_actions(mod_actions(spark, root)).filter(F.col("kind").isin(*ACTION_KINDS))
    per_admin = acts.groupBy("admin_id").agg(
        F.count_if(F.col("kind") == "block").alias("blocks"),
        F.count_if(F.col("kind") == "unblock").alias("unblocks"),
        F.count_if(F.col("kind") == "delete").alias("deletes"),
        F.count_distinct("comment_id").alias("comments"),
        F.min("acted_at").alias("first_action"), F.max("acted_at").alias("last_action"))
    names = accounts(spark, root).select("admin_id", "user_name")
    return per_admin.join(names, "admin_id", "left").select(
        "admin_id", "user_name", "blocks", "unblocks", "deletes", "comments", "first_action", "last_action")


def blocklist_growth(spark: SparkSession, root: str) -> DataFrame:
    """Entries added per UTC day and source, with running totals per source."""
    bl = blocklist(spark, root).filter(F.col("created_at").isNotNull())
    per_day = bl.groupBy(utc_day("created_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("entries"))
    running = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative", F.sum("entries").over(running).cast("long"))


def repeated_messages(spark: SparkSession, root: str, min_authors: int = MIN_REPEAT_AUTHORS) -> DataFrame:
    """Keys posted by many distinct authors (copypasta, coordinated spam)."""
    keyed = comment_log(spark, root).filter(has_key("text")).withColumn("key", message_key("text"))
    # most texts are rare: count short hashes first, so that only frequent texts are shuffled
    frequent = materialize(keyed.groupBy(F.xxhash64("key").alias("key_hash")).agg(F.count("user_id").alias("n"))
                           .filter(F.col("n") >= min_authors).select("key_hash"), "frequent-keys")
    if is_bounded(frequent):
        keyed = keyed.join(F.broadcast(frequent), F.xxhash64("key") == F.col("key_hash"), "left_semi")
    per_key = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("distinct_users"),
        F.count_if(is_blocked()).alias("blocked_count"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    return per_key.filter(F.col("distinct_users") >= min_authors)


def attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocked rows split by admin and system attribution."""
    blocked = (comment_log(spark, root).filter(is_blocked() & F.col("created_at").isNotNull())
               .select("comment_id", "text", "created_at"))
    attributed = attribute(blocked, blocklist(spark, root))
    return attributed.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("blocked_count"),
        F.count_if(F.col("blocked_by") == "admin").alias("by_admin"),
        F.count_if(F.col("blocked_by") == "system").alias("by_system"),
        F.count_if(F.col("matched_entry_id").isNull()).alias("unmatched"))


def moderation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per acting account: delay from comment creation to action, in seconds.

    The median is the exact lower median. It is selected by rank rather than by a
    per-group percentile buffer, so one account holding most actions never has to fit its
    delays into one task: delays are globally ranked in ``(admin_id, delay)`` order over
    range partitions, and each account's median is the row ``ceil(n / 2) - 1`` places after
    its first.
    """
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    small = actions_are_small(actions)
    valid = valid_actions(actions, log, small)
    created = log.filter(F.col("created_at").isNotNull()).select("comment_id", "created_at")
    delays = broadcast_when(valid, small).join(created, "comment_id").select(
        "admin_id", ((F.unix_micros("acted_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("delay"))
    ranked = global_rank(delays, [F.col("admin_id").asc_nulls_first(), F.col("delay").asc()], "_r")
    stats = ranked.groupBy("admin_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("delay") < 0).alias("negative"),
        F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay"), F.min("_r").alias("_first"))
    target = stats.select(F.col("admin_id").alias("_a"),
                          (F.col("_first") + F.ceil(F.col("actions") / 2) - 1).alias("_target"))
    median = (ranked.join(target,
                          ranked["admin_id"].eqNullSafe(target["_a"]) & (ranked["_r"] == target["_target"]))
              .select(F.col("_a"), F.col("delay").alias("median_delay")))
    out = stats.join(median, stats["admin_id"].eqNullSafe(median["_a"]), "left")
    return out.select("admin_id", "actions", "negative", "mean_delay", "median_delay", "max_delay")


def blocklist_as_of(spark: SparkSession, root: str, as_of: str | datetime = DEFAULT_BLOCKLIST_AS_OF) -> DataFrame:
    """The entries present at ``as_of`` (created then or earlier, or with no creation time)."""
    bl = blocklist(spark, root)
    return bl.filter(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(utc_instant(as_of))))


REPEAT_MIN_DAILY_MESSAGES = 3
REPEAT_MIN_BLOCKED_SHARE = "0.5"
REPEAT_MIN_DAYS = 3


def author_repeat_offenders(spark: SparkSession, root: str, min_messages: int = REPEAT_MIN_DAILY_MESSAGES,
                            min_share: str = REPEAT_MIN_BLOCKED_SHARE, min_days: int = REPEAT_MIN_DAYS) -> DataFrame:
    """Authors whose blocked share reaches ``min_share`` on at least ``min_days`` UTC days
    (counting days with at least ``min_messages`` rows): a watch list for moderators.

    ``user_id, offending_days, first_day, last_day, blocked_count, total_count``; the counts
    cover the offending days only.
    """
    from fractions import Fraction

    share = Fraction(min_share)
    log = comment_log(spark, root).filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    per_day = log.groupBy("user_id", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_blocked()).alias("b"))
    offending = per_day.filter((F.col("n") >= min_messages)
                               & (F.col("b") * F.lit(share.denominator) >= F.col("n") * F.lit(share.numerator)))
    per_user = offending.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("offending_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("b").cast("long").alias("blocked_count"), F.sum("n").cast("long").alias("total_count"))
    return per_user.filter(F.col("offending_days") >= min_days)


def name_switching_authors(spark: SparkSession, root: str, min_names: int = 2) -> DataFrame:
    """Authors posting under at least ``min_names`` display names within one UTC hour, a sign
    of evasion after blocks: ``user_id, hour_start, names`` (sorted, distinct),
    ``name_count, messages``. The name list of one author-hour is small by nature."""
    log = comment_log(spark, root).filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    per_hour = log.groupBy("user_id", utc_hour("created_at").alias("hour_start")).agg(
        F.array_sort(F.collect_set("username")).alias("names"), F.count(F.lit(1)).alias("messages"))
    return (per_hour.withColumn("name_count", F.size("names").cast("long"))
            .filter(F.col("name_count") >= min_names)
            .select("user_id", "hour_start", "names", "name_count", "messages"))


def author_sessions(spark: SparkSession, root: str, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each author's chat in sessions separated by silence, with what was blocked and how much
    they went on to write after the first block."""
    found = sessions(comment_log(spark, root), "user_id", "created_at", is_blocked(), gap)
    return found.withColumnsRenamed({"marked": "blocked_count", "after_mark": "after_block"})
