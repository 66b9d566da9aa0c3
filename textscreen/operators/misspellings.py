"""Token sets that match blocklist entries once words misspelled by one letter are put right.

Two words are one slip apart when inserting, deleting or replacing one character, or swapping two
neighbouring ones, turns one into the other. Such words become equal when at most one character is
left out of each, so an equality join on what remains finds them without comparing all words.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.operators.similar import DEFAULT_THRESHOLD, rarest_tokens, reaches
from textscreen.operators.sizing import NARROW_ROWS, broadcast_if_bounded

#: Shorter words are not put right: too many of them lie one letter apart.
LEAST_LENGTH = 5


def _shortened(words: DataFrame, name: str) -> DataFrame:
    """``rest`` of every word with the character at ``place`` left out, and whole at place 0."""
    word, place = F.col("token"), F.col("place")
    places = words.select("token", F.explode(F.sequence(F.lit(0), F.length(word))).alias("place"))
    rest = F.when(place == 0, word).otherwise(F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word))))
    left_out = F.when(place > 0, F.substring(word, place, F.lit(1)))
    return places.select(rest.alias("rest"), F.struct("token", "place", left_out.alias("character")).alias(name))


def one_slip_apart(words: DataFrame, targets: DataFrame) -> DataFrame:
    """``token, target``: pairs of a word and a target (both ``token``) that are one slip apart.

    Words longer than any target by more than a character are left out at once.
    """
    longest = targets.agg(F.max(F.length("token"))).first()[0] or 0
    short_enough = words.filter(F.length("token") <= longest + 1).select("token")
    pairs = _shortened(short_enough, "a").join(broadcast_if_bounded(_shortened(targets, "b"), NARROW_ROWS), "rest")
    added = (F.col("a.place") == 0) != (F.col("b.place") == 0)
    replaced = F.col("a.place") == F.col("b.place")
    swapped = (F.abs(F.col("a.place") - F.col("b.place")) == 1) & (F.col("a.character") == F.col("b.character"))
    return (pairs.filter((F.col("a.token") != F.col("b.token")) & (added | replaced | swapped))
            .select(F.col("a.token").alias("token"), F.col("b.token").alias("target")).distinct())


def corrected_hits(sets: DataFrame, entries: DataFrame, least_length: int = LEAST_LENGTH,
                   threshold: str | float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``set_key, entry_id, similarity``: the best entry of each set that reaches the threshold
    after correction; among equals, that with the least id.

    ``sets`` has ``set_key, tset``; ``entries`` has ``entry_id, e_tset, e_size``. For each entry,
    tokens of ``least_length`` characters or more that it lacks become the least of its tokens one
    slip away. Sets without a misspelled word are left out.
    """
    tokens = sets.select("set_key", F.explode("tset").alias("token"))
    long_words = tokens.filter(F.length("token") >= least_length)
    slips = one_slip_apart(long_words.select("token").distinct(), entries.select(F.explode("e_tset").alias("token")).distinct())
    known = slips.groupBy("token").agg(F.collect_set("target").alias("targets"))
    misspelled = (long_words.join(known, "token").groupBy("set_key")
                  .agg(F.map_from_entries(F.collect_list(F.struct("token", "targets"))).alias("targets")).join(sets, "set_key"))
    # an entry in reach holds enough of the set's words or their corrections, one of its rarest among them
    in_reach = F.array_union("tset", F.flatten(F.map_values("targets")))
    index = broadcast_if_bounded(rarest_tokens(entries, threshold), NARROW_ROWS)
    found = (misspelled.select("*", F.explode(in_reach).alias("token")).join(index, "token")
             .filter(reaches(F.size("tset"), F.col("e_size"), threshold)))

    def corrected(token: F.Column) -> F.Column:
        fits = F.array_min(F.array_intersect(F.col("targets")[token], F.col("e_tset")))
        return F.when(F.array_contains("e_tset", token), token).otherwise(F.coalesce(fits, token))

    compared = found.withColumn("corrected", F.array_distinct(F.transform("tset", corrected)))
    shared, union = F.size(F.array_intersect("corrected", "e_tset")), F.size(F.array_union("corrected", "e_tset"))
    best = F.max(F.struct((shared / union).alias("similarity"), (-F.col("entry_id")).alias("negative")))
    return (compared.filter(reaches(shared, union, threshold)).groupBy("set_key").agg(best.alias("best"))
            .select("set_key", (-F.col("best.negative")).alias("entry_id"), "best.similarity"))
