"""Three-table MinHash signatures and the candidate search built on them.

Signature value ``i`` is the least ``h_i(token)`` over a row's distinct tokens, with
``h_i(t) = xxhash64(i, t)``: one fixed 64-bit function per table of the token text alone.
Two sets agree in one table with probability equal to their Jaccard similarity, so a pair
at similarity ``s`` collides in at least one of ``b`` tables with probability
``1 - (1 - s)^b`` (95.7 % at 0.65 with three tables).

Candidates are found with an equi-join on ``(table, value)``; only colliding pairs are ever
formed, and each candidate is verified with its exact Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded

DEFAULT_TABLES = 3


def signature(tset: Column | str, num_tables: int = DEFAULT_TABLES) -> Column:
    """``array<bigint>`` of ``num_tables`` minimum hashes; null for an empty set."""
    s = F.col(tset) if isinstance(tset, str) else tset
    return F.array(*[F.array_min(F.transform(s, _table_hash(i))) for i in range(num_tables)])


def _table_hash(table: int):
    return lambda token: F.xxhash64(F.lit(table), token)


def _entry_index(entries: DataFrame, num_tables: int) -> DataFrame:
    """``tbl, h, entry_id, e_tset, e_signature`` for each signature value of every entry with tokens."""
    signed = entries.filter(F.size("e_tset") > 0).select("entry_id", "e_tset", signature("e_tset", num_tables).alias("e_signature"))
    return signed.select("*", F.posexplode("e_signature").alias("tbl", "h"))


def candidate_pairs(messages: DataFrame, entries: DataFrame, id_col: str,
                    num_tables: int = DEFAULT_TABLES) -> DataFrame:
    """Message-entry pairs colliding in at least one table and sharing a token, once each:
    ``id, entry_id, shared, union, similarity`` with the exact Jaccard similarity.

    ``messages`` holds ``id_col`` and ``tset``; ``entries`` holds ``entry_id`` and ``e_tset``. A
    pair counts in the first table where it collides, so pairs need not be gathered.
    """
    signed = messages.filter(F.size("tset") > 0).select(id_col, "tset", signature("tset", num_tables).alias("signature"))
    index = broadcast_if_bounded(_entry_index(entries, num_tables), WIDE_ROWS)
    met = signed.select("*", F.posexplode("signature").alias("tbl", "h")).join(index, ["tbl", "h"])
    for table in range(num_tables - 1):
        met = met.filter((F.col("tbl") <= table) | (F.col("signature")[table] != F.col("e_signature")[table]))
    shared = F.size(F.array_intersect("tset", "e_tset"))
    scored = met.select(id_col, "entry_id", shared.alias("shared"), (F.size("tset") + F.size("e_tset") - shared).alias("union"))
    return (scored.filter(F.col("shared") > 0)
            .withColumn("similarity", (F.col("shared") / F.col("union")).cast("double")))


def score_messages(messages: DataFrame, entries: DataFrame, id_col: str,
                   num_tables: int = DEFAULT_TABLES) -> DataFrame:
    """``id, similarity, shared, union``: the best MinHash candidate of every message.

    Entries with the same signature value are one row of the index, so each table adds its
    candidates to a message by a join that keeps one row for it. Messages without a candidate get
    similarity 0.0.
    """
    index = broadcast_if_bounded(_entry_index(entries, num_tables).groupBy("tbl", "h").agg(F.collect_set("e_tset").alias("sets")), WIDE_ROWS)
    rows = messages.select(id_col, "tset", signature("tset", num_tables).alias("signature"))
    for table in range(num_tables):
        met = index.filter(F.col("tbl") == table).select(F.col("h").alias(f"h{table}"), F.col("sets").alias(f"sets{table}"))
        rows = rows.join(met, F.col("signature")[table] == F.col(f"h{table}"), "left")

    def score(e_tset: F.Column) -> F.Column:
        shared = F.size(F.array_intersect("tset", e_tset))
        union = F.size("tset") + F.size(e_tset) - shared
        return F.struct((shared / union).cast("double").alias("similarity"), shared.alias("shared"), union.alias("union"))

    best = F.greatest(*[F.array_max(F.transform(f"sets{table}", score)) for table in range(num_tables)])
    found = rows.select(id_col, best.alias("b")).withColumn("b", F.when(F.col("b.shared") > 0, F.col("b")))
    return found.select(id_col, F.coalesce(F.col("b.similarity"), F.lit(0.0)).alias("similarity"),
                        F.col("b.shared").alias("shared"), F.col("b.union").alias("union"))
