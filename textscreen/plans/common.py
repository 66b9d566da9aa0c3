"""Table access and the screening steps shared by several jobs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.text import token_array, token_set
from textscreen.operators.exact import blocklist_keys, match_exact, with_key
from textscreen.operators.similar import DEFAULT_THRESHOLD, entry_token_sets, score_messages
from textscreen.sources.messages import decode_messages
from textscreen.sources.tables import read_table


def comment_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comment_log")


def chat_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_records")


def blocklist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blocklist")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def mod_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mod_actions")


def messages(spark: SparkSession, root: str, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Decoded chat messages (records without any message field are dropped)."""
    return decode_messages(chat_records(spark, root), keep=keep)


def screen_texts(df: DataFrame, entries_source: DataFrame, text_col: str = "text",
                 threshold: str | float | Fraction = DEFAULT_THRESHOLD, similar: bool = True,
                 hits_only: bool = False) -> DataFrame:
    """Screen every row's text with both detectors against a blocklist.

    Adds ``processed_text`` (the key), ``matched_entry_id`` and ``exact_hit`` (key equals a
    blocklist key) and, with ``similar``, ``best_similarity``, ``best_entry_id`` and
    ``similar_hit`` (Jaccard at least ``threshold``). One output row per input row. Jobs that
    use no score below the threshold set ``hits_only``; such scores are then 0.0.
    """
    keyed = with_key(df, text_col)
    out = match_exact(keyed, blocklist_keys(entries_source))
    out = out.withColumn("exact_hit", F.col("matched_entry_id").isNotNull())
    if similar:
        tokens = token_set(token_array("processed_text"))
        out = score_messages(out.withColumn("tset", tokens), entry_token_sets(entries_source), threshold, hits_only)
    return out


def verdict(hit: F.Column) -> F.Column:
    return F.when(hit, F.lit("Blocked")).otherwise(F.lit("Allowed"))
