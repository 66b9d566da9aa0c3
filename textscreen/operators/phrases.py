"""Blocklisted phrases inside longer texts.

A phrase occurs in a text when its words stand there next to each other, whatever surrounds them.
To occur, its rarest word must be among the text's words; an equality join on that word finds the
few phrases worth comparing with a text. Each distinct text is searched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.functions.text import token_array
from textscreen.operators.sizing import broadcast_if_bounded


def phrase_index(keys: DataFrame) -> DataFrame:
    """``anchor, phrase, first_entry_id, n_words`` of all blocklist keys with a token; ``anchor`` is
    the token that fewest keys hold."""
    tokens = keys.select("key", "first_entry_id", F.explode(F.array_distinct(token_array("key"))).alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held"))
    rarest = tokens.join(held, "token").groupBy("key", "first_entry_id").agg(F.min(F.struct("held", "token")).alias("t"))
    return rarest.select(F.col("t.token").alias("anchor"), F.col("key").alias("phrase"), "first_entry_id",
                         F.size(F.split("key", " ")).alias("n_words"))


def phrases_in(texts: DataFrame, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """``phrase_count, phrase, first_entry_id`` for each distinct message key in which a phrase occurs.

    ``phrase`` is the longest one in words, among several the least in code-point order.
    """
    index = broadcast_if_bounded(phrase_index(keys))
    words = texts.select(key_col).distinct().select(key_col, F.explode(F.array_distinct(F.split(key_col, " "))).alias("anchor"))

    def framed(c: str) -> F.Column:
        return F.concat(F.lit(" "), F.col(c), F.lit(" "))

    found = words.join(index, "anchor").filter(framed(key_col).contains(framed("phrase")))
    best = F.min(F.struct((-F.col("n_words")).alias("n"), "phrase", "first_entry_id"))
    return found.groupBy(key_col).agg(F.count(F.lit(1)).alias("phrase_count"), best.alias("b")).select(
        key_col, "phrase_count", "b.phrase", "b.first_entry_id")
