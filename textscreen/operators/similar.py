"""Token-set similarity between messages and blocklist entries.

Similarity is the Jaccard index |M ∩ E| / |M ∪ E| of the two token sets. Chat repeats
itself, so each distinct token set is scored once, however many messages carry it, and
entries with equal sets stand as one. Scores return to the messages by a join on the set's
key, where adaptive execution can split a popular text over many tasks.

Two ways lead to the entries of a set:

* :func:`overlaps` finds every entry that shares a token, for jobs that report scores below
  the threshold as well;
* :func:`hits` finds only the entries that reach the threshold. Such an entry shares some of
  its rarest tokens with the set, so tokens that many entries have in common never pair sets
  with all those entries.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscreen.functions.text import message_key, token_array, token_set
from textscreen.operators.setsim import (
    fewest_beside_long,
    in_order,
    key_of,
    rarity_of,
    reaches,
    threshold_fraction,
    with_keys,
    with_parts,
)
from textscreen.operators.sizing import NARROW_ROWS, broadcast_if_bounded
from textscreen.session import materialize

DEFAULT_THRESHOLD = "0.65"

#: Messages whose token sets one task scores. A task keeps every entry that its sets touch in memory.
MESSAGES_PER_TASK = 50_000


def with_token_set(df: DataFrame, text_col: str = "text", out_col: str = "tset",
                   stop_words: list[str] | None = None) -> DataFrame:
    """Add the token set (distinct, sorted) of ``text_col``; null text gives an empty set."""
    return df.withColumn(out_col, token_set(token_array(message_key(text_col), stop_words)))


def entry_token_sets(blocklist: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """``entry_id, e_tset, e_size`` for entries with a non-empty token set."""
    sets = with_token_set(blocklist.select("entry_id", "text"), out_col="e_tset", stop_words=stop_words)
    return (sets.select("entry_id", "e_tset", F.size("e_tset").alias("e_size"))
            .filter(F.col("e_size") > 0))


def with_set_key(df: DataFrame) -> DataFrame:
    """Add ``set_key``, a 128-bit digest of ``tset``; null for an empty set."""
    return df.withColumn("set_key", F.when(F.size("tset") > 0, F.unhex(F.md5(F.array_join("tset", " ")))))


def distinct_sets(messages: DataFrame) -> DataFrame:
    """``set_key, tset`` of every distinct non-empty token set, partitioned by ``set_key``."""
    return _with_distinct_key(messages).repartition("set_key")


def _with_distinct_key(messages: DataFrame) -> DataFrame:
    return with_set_key(messages.select("tset").distinct()).filter("set_key IS NOT NULL")


def _sized_sets(stored: DataFrame) -> DataFrame:
    """``distinct_sets`` of a stored table, in more partitions the more messages it has."""
    tasks = max(stored.sparkSession.sparkContext.defaultParallelism, stored.count() // MESSAGES_PER_TASK + 1)
    return _with_distinct_key(stored).repartition(tasks, "set_key")


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Entries with equal token sets as one, under the least of their ids."""
    return entries.groupBy("e_tset", "e_size").agg(F.min("entry_id").alias("entry_id"))


def _exploded(sets: DataFrame) -> DataFrame:
    return sets.select("set_key", F.size("tset").alias("m_size"), F.explode("tset").alias("token"))


def overlaps(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """``set_key, entry_id, shared, union`` of every set and entry that share a token."""
    index = broadcast_if_bounded(entries.select("entry_id", "e_size", F.explode("e_tset").alias("token")), NARROW_ROWS)
    counted = (_exploded(sets).join(index, "token").groupBy("set_key", "entry_id")
               .agg(F.count(F.lit(1)).alias("shared"), F.first("m_size").alias("m_size"),
                    F.first("e_size").alias("e_size")))
    return counted.select("set_key", "entry_id", "shared",
                          (F.col("m_size") + F.col("e_size") - F.col("shared")).alias("union"))


def rarest_tokens(entries: DataFrame, threshold: str | float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``token, entry_id, e_size, e_tset`` for the tokens by which an entry can be found.

    A set that reaches the threshold ``t`` shares at least ``ceil(t * n)`` of an entry's ``n``
    tokens, hence one of any ``n - ceil(t * n) + 1``; those that fewest entries have are taken.
    """
    t = threshold_fraction(threshold)
    tokens = entries.select("entry_id", "e_size", F.explode("e_tset").alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held"))
    needed = F.expr(f"(e_size * {t.numerator} + {t.denominator - 1}) div {t.denominator}")
    place = F.row_number().over(Window.partitionBy("entry_id").orderBy("held", "token"))
    rare = (tokens.join(held, "token").withColumn("place", place)
            .filter(F.col("place") <= F.col("e_size") - needed + 1).select("token", "entry_id"))
    return rare.join(entries.select("entry_id", "e_size", "e_tset"), "entry_id")


def _short_candidates(sets: DataFrame, entries: DataFrame, t: Fraction) -> DataFrame:
    """Short sets and entries, once for each pair: they meet on all the tokens that they share."""
    index = broadcast_if_bounded(with_parts(entries.select("entry_id", F.col("e_size").alias("n"), F.col("e_tset").alias("s")), t).select(
        "key", "entry_id", F.col("s").alias("e_tset"), F.col("n").alias("e_size")), NARROW_ROWS)
    parts = with_parts(sets.select("set_key", F.size("tset").alias("n"), F.col("tset").alias("s")), t)
    return (parts.select("key", "common", "set_key", F.col("s").alias("known"), F.col("n").alias("m_size")).join(index, "key")
            .filter(reaches(F.col("common"), F.col("m_size") + F.col("e_size") - F.col("common"), t)
                    & (F.size(F.array_intersect("known", "e_tset")) == F.col("common"))).drop("key", "common"))


def _long_candidates(sets: DataFrame, entries: DataFrame, t: Fraction) -> DataFrame:
    """Pairs of which one is not short, once for each combination of rare tokens that they share."""
    fewest = fewest_beside_long(t)
    long = entries.filter(F.col("e_size") >= fewest)
    tokens = long.select("entry_id", F.col("e_size").alias("n"), F.explode("e_tset").alias("token"))
    rarity = rarity_of(tokens)
    index = broadcast_if_bounded(with_keys(in_order(tokens, rarity, "entry_id", "n"), t, beside_long=True).select(
        key_of("mate"), "entry_id", F.col("s").alias("e_tset"), F.col("n").alias("e_size")), NARROW_ROWS)
    # only sets of a size that some entry can match are looked at
    least, most = (F.expr(e).cast("int") for e in (f"(e_size * {t.numerator} + {t.denominator - 1}) div {t.denominator}",
                                                   f"(e_size * {t.denominator}) div {t.numerator}"))
    sizes = long.select("e_size").distinct().select(F.explode(F.sequence(least, most)).alias("m_size")).distinct()
    sized = (sets.select("set_key", "tset", F.size("tset").alias("m_size")).filter(F.col("m_size") >= fewest)
             .join(F.broadcast(sizes), "m_size", "left_semi"))
    known = in_order(_exploded(sized).withColumnRenamed("m_size", "n"), rarity, "set_key", "n").filter(reaches(F.size("s"), F.col("n"), t))
    return (with_keys(known, t, beside_long=True).select(key_of("part"), "set_key", F.col("s").alias("known"), F.col("n").alias("m_size"))
            .join(index, "key").filter(reaches(F.least("m_size", "e_size"), F.greatest("m_size", "e_size"), t)).drop("key"))


def candidates(sets: DataFrame, entries: DataFrame, threshold: str | float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``set_key, known, m_size, entry_id, e_tset, e_size``: pairs that can reach the threshold by
    the tokens that they share and by their sizes. ``known`` are the set's tokens, at least those
    that any entry has. A pair may appear more than once."""
    t = threshold_fraction(threshold)
    return _short_candidates(sets, entries, t).unionByName(_long_candidates(sets, entries, t))


def hits(sets: DataFrame, entries: DataFrame, threshold: str | float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``set_key, entry_id, shared, union`` of every set and entry that reach the threshold."""
    shared = F.size(F.array_intersect("known", "e_tset")).cast("long")
    return (candidates(sets, entries, threshold)
            .select("set_key", "entry_id", shared.alias("shared"), (F.col("m_size") + F.col("e_size") - shared).alias("union"))
            .filter(reaches(F.col("shared"), F.col("union"), threshold)).distinct())


def score_messages(messages: DataFrame, entries: DataFrame, threshold: str | float | Fraction = DEFAULT_THRESHOLD,
                   hits_only: bool = False) -> DataFrame:
    """Attach the best entry to every message (0.0 and no entry when nothing overlaps).

    Replaces ``tset`` by ``best_similarity``, ``best_entry_id`` (ties: the least id) and
    ``similar_hit``. With ``hits_only``, entries below the threshold count as no overlap,
    which spares looking at them.

    Messages are stored once with their token sets, so that decoding and splitting them is not
    repeated for each step that reads them. The best entries are stored as well, so that the join
    back is between plain tables, where the messages of a popular text can be dealt to many tasks.
    Messages without tokens, a share of any chat, take no part in it: having no key, they would all
    meet in one task.
    """
    messages = materialize(with_set_key(messages), "screened-messages")
    sets, single = _sized_sets(messages), distinct_entries(entries)
    found = hits(sets, single, threshold) if hits_only else overlaps(sets, single)
    ranked = F.struct((F.col("shared") / F.col("union")).cast("double").alias("similarity"),
                      (-F.col("entry_id")).alias("neg_id"), "shared", "union")
    best = found.groupBy("set_key").agg(F.max(ranked).alias("b")).select(
        "set_key", F.col("b.similarity").alias("best_similarity"), (-F.col("b.neg_id")).alias("best_entry_id"),
        reaches(F.col("b.shared"), F.col("b.union"), threshold).alias("similar_hit"))
    best = materialize(best, "best-entries")
    without = messages.filter("set_key IS NULL").select("*", *[F.lit(None).cast(best.schema[c].dataType).alias(c) for c in best.columns[1:]])
    return (messages.filter("set_key IS NOT NULL").join(best, "set_key", "left").unionByName(without)
            .drop("set_key", "tset").fillna({"best_similarity": 0.0, "similar_hit": False}))


def similar_pairs(messages: DataFrame, entries: DataFrame, id_col: str,
                  threshold: str | float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``id, entry_id, similarity`` of all message-entry pairs that reach ``threshold``.

    Pairs are found between distinct sets; only the result names each message and entry.
    """
    messages = materialize(with_set_key(messages.select(id_col, "tset")), "screened-messages")
    found = hits(_sized_sets(messages), distinct_entries(entries), threshold)
    alike = entries.select("entry_id", F.min("entry_id").over(Window.partitionBy("e_tset")).alias("first_id"))
    named = found.withColumnRenamed("entry_id", "first_id").join(alike, "first_id")
    return messages.select(id_col, "set_key").join(named, "set_key").select(
        id_col, "entry_id", (F.col("shared") / F.col("union")).cast("double").alias("similarity"))
