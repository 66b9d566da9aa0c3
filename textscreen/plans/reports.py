"""Dashboard and feed reports over the moderation log.

The feed orders rows newest first by creation time (null last, ties by id descending); the
dashboard's latest list orders blocked rows by update time. Attribution (which entry blocked
a row) is recomputed from the current blocklist, and only for the rows a report returns:
top-k lists and pages are cut before attribution runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.metrics import half_up_percentage, utc_instant
from textscreen.operators.attribution import blocked_by, first_contained_entry
from textscreen.operators.page_index import read_page, write_page_index
from textscreen.operators.ranking import global_rank, page, top_k
from textscreen.plans.common import accounts, blocklist, comment_log

DEFAULT_AS_OF = "2025-03-30 20:00:00"
DEFAULT_LATEST_LIMIT = 5
DEFAULT_PAGE_SIZE = 10
LAST_HOUR = timedelta(hours=1)

FEED_COLUMNS = ["id", "text", "user_name", "status", "blocked_by", "event_time"]


def is_blocked() -> Column:
    """A stored status counts as blocked only when it is exactly ``Blocked``."""
    return F.coalesce(F.col("status") == "Blocked", F.lit(False))


def event_time_with_fallback() -> Column:
    """``created_at``, or the epoch-millisecond ``timestamp`` when it is missing."""
    return F.coalesce(F.col("created_at"), F.timestamp_millis(F.col("timestamp")))


def since(as_of: str | datetime, span: timedelta = LAST_HOUR) -> Column:
    """Created at or after ``as_of - span``, with no upper bound; null creation is never recent."""
    start = utc_instant(as_of) - span
    return F.coalesce(F.col("created_at") >= F.lit(start), F.lit(False))


def parse_limit(limit: object, default: int = DEFAULT_LATEST_LIMIT) -> int:
    """A positive whole limit, fractions dropped; missing, zero or non-numeric values give
    ``default``."""
    try:
        value = int(float(str(limit).strip()))
    except (ValueError, OverflowError):
        return default
    return value if value > 0 else default


def attribute(rows: DataFrame, bl: DataFrame) -> DataFrame:
    """Add ``matched_entry_id`` and ``blocked_by`` to blocked rows."""
    found = first_contained_entry(rows, bl)
    return found.withColumn("blocked_by", blocked_by()).drop("matched_source")


def _feed_order() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("comment_id").desc()]


def _feed_rows(log: DataFrame, bl: DataFrame) -> DataFrame:
    """Feed-shaped rows; only blocked rows go through attribution."""
    blocked = attribute(log.filter(is_blocked()), bl).withColumn("view_status", F.lit("blocked"))
    normal = (log.filter(~is_blocked())
              .withColumn("matched_entry_id", F.lit(None).cast("long"))
              .withColumn("blocked_by", F.lit(None).cast("string"))
              .withColumn("view_status", F.lit("normal")))
    return blocked.unionByName(normal)


def _feed_select(df: DataFrame, rank_col: str, rank_type: str = "long") -> DataFrame:
    return df.select(F.col(rank_col).cast(rank_type).alias(rank_col), F.col("comment_id").alias("id"), "text",
                     F.col("username").alias("user_name"), F.col("view_status").alias("status"),
                     "blocked_by", F.col("created_at").alias("event_time"))


def comment_view(spark: SparkSession, root: str) -> DataFrame:
    """Report-shaped log rows with the epoch fallback for the event time."""
    log = comment_log(spark, root)
    view = F.when(is_blocked(), F.lit("blocked")).otherwise(F.lit("normal"))
    return log.select(F.col("comment_id").alias("id"), "text", F.col("username").alias("user_name"),
                      F.col("status").alias("raw_status"), view.alias("view_status"),
                      event_time_with_fallback().alias("event_time"))


def summary(log: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The six dashboard numbers from one scan of one log snapshot."""
    recent = since(as_of)
    counts = log.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_blocked()).alias("blocked_count"),
        F.count_if(recent).alias("total_last_hour"),
        F.count_if(recent & is_blocked()).alias("blocked_last_hour"))
    return counts.select(
        "total_count", "blocked_count",
        half_up_percentage("blocked_count", "total_count").alias("blocked_percentage"),
        "total_last_hour", "blocked_last_hour",
        half_up_percentage("blocked_last_hour", "total_last_hour").alias("blocked_percentage_last_hour"))


def dashboard_summary(spark: SparkSession, root: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total and blocked counts and rates, all-time and over the trailing hour."""
    return summary(comment_log(spark, root), as_of)


def last_hour(spark: SparkSession, root: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Log rows created in the trailing hour before ``as_of`` (later rows included)."""
    return comment_log(spark, root).filter(since(as_of))


def latest_blocked(spark: SparkSession, root: str, limit: object = DEFAULT_LATEST_LIMIT) -> DataFrame:
    """The most recently updated blocked rows, with attribution."""
    k = parse_limit(limit)
    log = comment_log(spark, root).filter(is_blocked())
    order = [F.col("updated_at").desc_nulls_last(), F.col("comment_id").desc()]
    head = attribute(top_k(log, order, k), blocklist(spark, root))
    return head.select(F.col("rank").cast("int").alias("rank"), F.col("comment_id").alias("id"), "text",
                       F.col("username").alias("user_name"), "status", "blocked_by",
                       event_time_with_fallback().alias("event_time"))


def admin_entries(spark: SparkSession, root: str) -> DataFrame:
    """Blocklist entries added by moderators, with the moderator's name and email."""
    entries = blocklist(spark, root).filter(F.col("source") == "admin").select("entry_id", "text", "admin_id")
    people = accounts(spark, root).select("admin_id", "user_name", "email")
    return entries.join(people, "admin_id", "left").select("entry_id", "text", "admin_id", "user_name", "email")


def attribute_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Each blocked row's first contained blocklist entry and whether an admin added it."""
    blocked = comment_log(spark, root).filter(is_blocked()).select("comment_id", "text")
    return attribute(blocked, blocklist(spark, root)).select("comment_id", "matched_entry_id", "blocked_by")


def comment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every log row, newest first, with report status and attribution; ``feed_rank`` 1-based."""
    rows = _feed_rows(comment_log(spark, root), blocklist(spark, root))
    return _feed_select(global_rank(rows, _feed_order(), "feed_rank"), "feed_rank")


def newest_blocked(spark: SparkSession, root: str, limit: int = DEFAULT_LATEST_LIMIT) -> DataFrame:
    """The first blocked rows of the feed, by creation time."""
    log = comment_log(spark, root).filter(is_blocked())
    head = attribute(top_k(log, _feed_order(), limit, "blocked_rank"), blocklist(spark, root))
    return _feed_select(head.withColumn("view_status", F.lit("blocked")), "blocked_rank", "int")


def _matches(log: DataFrame, query: str, status: str) -> DataFrame:
    """Rows whose text or user name contains ``query`` (case-insensitive, literal)."""
    q = (query or "").lower()
    if status == "blocked":
        log = log.filter(is_blocked())
    elif status == "normal":
        log = log.filter(~is_blocked())
    elif status != "all":
        raise ValueError(f"status must be all, blocked or normal, not {status!r}")
    if not q:
        return log
    needle = F.lit(q)
    text_hit = F.lower(F.coalesce(F.col("text"), F.lit(""))).contains(needle)
    name_hit = F.lower(F.coalesce(F.col("username"), F.lit(""))).contains(needle)
    return log.filter(text_hit | name_hit)


def search_comments(spark: SparkSession, root: str, query: str = "Free", status: str = "all") -> DataFrame:
    """Feed rows matching a literal, case-insensitive search, ranked in feed order."""
    rows = _feed_rows(_matches(comment_log(spark, root), query, status), blocklist(spark, root))
    return _feed_select(global_rank(rows, _feed_order(), "match_rank"), "match_rank")


def comment_page(spark: SparkSession, root: str, query: str = "Free", status: str = "all",
                 page_number: int = 3, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One 1-based page of the search results; empty beyond the end."""
    matches = _matches(comment_log(spark, root), query, status)
    first = (page_number - 1) * size + 1
    cut = page(matches, _feed_order(), first, size, "match_rank")
    rows = _feed_rows(cut, blocklist(spark, root))
    return _feed_select(rows, "match_rank")


def write_feed_index(spark: SparkSession, root: str, folder: str) -> None:
    """Store the log in feed order under ``folder``, so that any page of it is read at once."""
    write_page_index(comment_log(spark, root), _feed_order(), folder)


def feed_page(spark: SparkSession, root: str, folder: str, page_number: int, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One 1-based page of the stored feed, attributed by the current blocklist."""
    return _feed_select(_feed_rows(read_page(spark, folder, page_number, size, "feed_rank"), blocklist(spark, root)), "feed_rank")


def page_count(spark: SparkSession, root: str, query: str = "Free", status: str = "all",
               size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Matching rows and pages (at least one page)."""
    n = _matches(comment_log(spark, root), query, status).agg(F.count(F.lit(1)).alias("matching_rows"))
    pages = F.greatest(F.ceil(F.col("matching_rows") / F.lit(size)), F.lit(1)).cast("long")
    return n.select("matching_rows", pages.alias("page_count"))


def dashboard_report(spark: SparkSession, root: str, as_of: str | datetime = DEFAULT_AS_OF,
                     limit: object = DEFAULT_LATEST_LIMIT) -> DataFrame:
    """The stats endpoint as one long table: ``section, item_rank, payload`` (JSON).

    Sections are ``summary`` (one row), ``latest_blocked`` (top rows by update time, with
    attribution) and ``admin_entry`` (entries added by moderators, ranked by entry id).
    """
    head = summary(comment_log(spark, root), as_of)
    s = head.select(F.lit("summary").alias("section"), F.lit(1).cast("long").alias("item_rank"),
                    F.to_json(F.struct(*head.columns)).alias("payload"))
    latest = latest_blocked(spark, root, limit)
    lb = latest.select(F.lit("latest_blocked").alias("section"), F.col("rank").cast("long").alias("item_rank"),
                       F.to_json(F.struct(*latest.columns)).alias("payload"))
    entries = admin_entries(spark, root)
    ranked = global_rank(entries, [F.col("entry_id").asc()], "item_rank")
    ae = ranked.select(F.lit("admin_entry").alias("section"), "item_rank",
                       F.to_json(F.struct(*entries.columns)).alias("payload"))
    return s.unionByName(lb).unionByName(ae)


def validate_log(spark: SparkSession, root: str) -> DataFrame:
    """Counts of departures from the log's declared model."""
    log = comment_log(spark, root)
    odd = F.col("status").isNull() | ~F.col("status").isin("Blocked", "Allowed")
    inverted = F.col("updated_at") < F.col("created_at")
    return log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("username").isNull()).alias("null_username"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(odd).alias("odd_status"),
        F.count_if(F.col("created_at").isNull() & F.col("timestamp").isNull()).alias("no_time"),
        F.count_if(F.coalesce(inverted, F.lit(False))).alias("updated_before_created"))
