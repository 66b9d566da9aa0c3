"""Exact whole-message screening: a message is blocked when its key equals an entry's key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.functions.text import message_key
from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded


def blocklist_keys(blocklist: DataFrame) -> DataFrame:
    """Distinct non-empty keys of the blocklist: ``key, first_entry_id, entries``.

    Entries that differ only in case, ASCII punctuation or spacing share one key.
    """
    keyed = (blocklist.filter(F.col("text").isNotNull())
             .select("entry_id", message_key("text").alias("key"))
             .filter(F.length("key") > 0))
    return keyed.groupBy("key").agg(F.min("entry_id").alias("first_entry_id"),
                                    F.count(F.lit(1)).alias("entries"))


def with_key(messages: DataFrame, text_col: str = "text", key_col: str = "processed_text") -> DataFrame:
    """Add the normalized key of ``text_col``."""
    return messages.withColumn(key_col, message_key(text_col))


def match_exact(messages: DataFrame, keys: DataFrame, key_col: str = "processed_text",
                matched_col: str = "matched_entry_id", max_broadcast_rows: int = WIDE_ROWS) -> DataFrame:
    """Left-join each message to the blocklist key equal to its key.

    ``keys`` has one row per key, so every message keeps exactly one row; ``matched_col``
    is the least entry id with that key, null on a miss. Null and empty keys never match.

    The key table is a blocklist-sized dimension. It is broadcast when its measured size
    permits, so that no message moves; otherwise the same join runs shuffled.
    """
    hits = broadcast_if_bounded(keys.select(F.col("key").alias("_hit_key"), F.col("first_entry_id").alias(matched_col)),
                                max_broadcast_rows)
    return messages.join(hits, messages[key_col] == hits["_hit_key"], "left").drop("_hit_key")


def exact_status(matched_col: str = "matched_entry_id") -> F.Column:
    return F.when(F.col(matched_col).isNotNull(), F.lit("Blocked")).otherwise(F.lit("Allowed"))
