"""Attribution of blocked messages to the first blocklist entry their text contains.

For a message with lowercased text ``t`` (null as ``''``), the matching entry is the one with
the least ``entry_id`` whose stored text is a substring of ``t``; an empty entry text matches
every message and a null one none. This is a substring (theta) join. Instead of testing every
message against every entry, it runs as an equi-join on character q-grams:

* an entry shorter than ``q`` characters matches exactly when it equals one of the message's
  substrings of its own length, which the message enumerates;
* a longer entry is indexed by its rarest q-gram (rarest among entries), and every message
  holding that gram is a candidate that is then verified with ``contains``.

Each distinct lowercased text is attributed once, however many messages repeat it. Texts are
hash-partitioned by a digest; the candidate join (to a blocklist-sized index), the minimum per
text and the verification keep that partitioning.
The first match is the minimum of ``2 * entry_id + is_admin``, a single long, so the
aggregate stays a hash aggregate and still yields both the entry and its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded

DEFAULT_Q = 3


def _grams(text: F.Column, length: int) -> F.Column:
    """Every substring of ``text`` of ``length`` characters, found in one linear regex pass.

    The lookahead match is zero-width, so matches overlap. Past a character outside the
    Basic Multilingual Plane the scan also yields a gram starting inside it; entries and
    messages produce such grams alike and every candidate is verified, so they are harmless.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)


def entry_index(blocklist: DataFrame, q: int = DEFAULT_Q) -> DataFrame:
    """``gram, entry_id, text, source, exact``: one index row per non-empty entry.

    ``exact`` marks entries shorter than ``q`` whose gram is the whole text.
    """
    entries = blocklist.filter(F.col("text").isNotNull() & (F.length("text") > 0)).select(
        "entry_id", "text", "source")
    short = (entries.filter(F.length("text") < q)
             .select(F.col("text").alias("gram"), "entry_id", "text", "source", F.lit(True).alias("exact")))
    long_entries = entries.filter(F.length("text") >= q)
    grams = long_entries.select("entry_id", F.explode(F.array_distinct(_grams(F.col("text"), q))).alias("gram"))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    rarest = (grams.join(freq, "gram")
              .withColumn("r", F.row_number().over(Window.partitionBy("entry_id").orderBy("df", "gram")))
              .filter(F.col("r") == 1)
              .select("gram", "entry_id"))
    indexed = (rarest.join(long_entries, "entry_id")
               .select("gram", "entry_id", "text", "source", F.lit(False).alias("exact")))
    return short.unionByName(indexed)


def first_contained_entry(rows: DataFrame, blocklist: DataFrame, text_col: str = "text", q: int = DEFAULT_Q) -> DataFrame:
    """``rows`` plus ``matched_entry_id`` and ``matched_source`` of the first entry whose text
    is a substring of ``lower(text)``; both null when none matches."""
    lowered = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = (rows.select(lowered.alias("_t")).distinct()
             .select(F.unhex(F.md5("_t")).alias("_text_key"), "_t").repartition("_text_key"))
    index = broadcast_if_bounded(entry_index(blocklist, q), WIDE_ROWS)
    lengths = _short_lengths(blocklist, q) + [q]
    grams = texts.select("_text_key", F.explode(F.array_distinct(F.flatten(F.array(
        *[_grams(F.col("_t"), n) for n in lengths])))).alias("gram"))
    cand = grams.join(index, "gram").select("_text_key", "text", "exact", _packed().alias("_k"))
    # Exact (short) hits need no check; long candidates are verified against the whole text.
    verified = (cand.join(texts, "_text_key")
                .filter(F.col("exact") | F.col("_t").contains(F.col("text")))
                .groupBy("_text_key")
                .agg(F.min("_k").alias("_k")))
    empty_entries = blocklist.filter(F.col("text") == "")
    catch_all = empty_entries.select(F.min(_packed()).alias("k")).scalar()
    joined = rows.withColumn("_text_key", F.unhex(F.md5(lowered))).join(verified, "_text_key", "left")
    first = F.least(F.col("_k"), catch_all)
    return (joined.withColumn("matched_entry_id", F.shiftright(first, 1))
            .withColumn("matched_source", F.when(first.isNull(), F.lit(None).cast("string"))
                        .when(F.pmod(first, F.lit(2)) == 1, F.lit("admin")).otherwise(F.lit("system")))
            .drop("_text_key", "_k"))


def _short_lengths(blocklist: DataFrame, q: int) -> list[int]:
    """Lengths below ``q`` that some entry has (at most ``q - 1`` values), so messages only
    enumerate the substring lengths that can match."""
    short = (blocklist.filter(F.col("text").isNotNull() & (F.length("text") > 0) & (F.length("text") < q))
             .select(F.length("text").alias("n")).distinct())
    return sorted(r["n"] for r in short.collect())


def _packed() -> F.Column:
    """``2 * entry_id + 1`` for admin entries, ``2 * entry_id`` otherwise: ordered by id."""
    return F.col("entry_id") * 2 + F.when(F.col("source") == "admin", F.lit(1)).otherwise(F.lit(0))


def blocked_by(source_col: str = "matched_source") -> F.Column:
    """``admin`` when the matching entry's source is exactly ``admin``, else ``system``."""
    return F.when(F.col(source_col) == "admin", F.lit("admin")).otherwise(F.lit("system"))
