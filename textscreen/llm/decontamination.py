"""Benchmark passages in training text: finding them, cutting them out, dropping their documents.

Texts are compared by words in windows of ten: runs of digits, letters and characters beyond
ASCII, with A-Z lower-cased. The hashes of all windows of the benchmark items are broadcast,
and every window of every document is looked up there while its text is scanned. What is found
is then compared word by word, so a clash of hashes never marks a text. An item of fewer
words is one window of its own length.

A benchmark with more windows than one broadcast may hold is looked up in several scans. Texts
never move; only found windows and one short row for each document do. Spark expressions only.

Null texts hold no words, and so do empty ones; items without words are found nowhere. Repeated
rows and ids are documents of their own, repeated items count once. Passages of items whose id
is null count as hits, but name no item. Empty tables give empty results, an empty benchmark
finds nothing. Other columns are left alone, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.operators.sizing import broadcast_if_bounded
from textscreen.session import materialize

WINDOW = 10
#: Windows looked up in one scan; their hashes take about 100 MB on each executor.
MAX_BROADCAST = 4_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII without digits and letters


def words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; an empty array for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(f"[^{_BETWEEN}]+"), F.lit(0))


def _window(start: Column, length: Column) -> Column:
    return F.slice("words", start + 1, length)


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window, hash, items``: every distinct window and the items that hold it."""
    split = items.select("item_id", words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    placed = split.select("item_id", "words", length.alias("length"), F.posexplode("words").alias("start", "word"))
    held = placed.filter(F.col("start") + F.col("length") <= F.size("words"))
    window = _window(F.col("start"), F.col("length"))
    found = held.select("item_id", window.alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("items"))
    return found.select("window", F.xxhash64("window").alias("hash"), "items")


def find_passages(docs: DataFrame, items: DataFrame, key: str, size: int = WINDOW,
                  max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """``key, n_words, hits, items`` for every row of ``docs``, whose ``key`` must be unique.

    ``hits`` are the positions (from 0) of all words inside a benchmark window, ``items`` the
    ids of the items whose windows occur.
    """
    windows = materialize(benchmark_windows(items, size), "benchmark-windows")
    lengths = [r[0] for r in windows.select(F.size("window")).distinct().collect()] or [size]
    scans = -(-windows.count() // max_broadcast) or 1
    placed = (docs.select(F.col(key).alias("row"), words(F.col("text")).alias("words"))
              .select("row", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("start", "word"))
              .withColumn("length", F.explode(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0])))
    whole = F.col("start") + F.col("length") <= F.col("n_words")
    hashed = placed.withColumn("at", F.when(whole, F.xxhash64(_window(F.col("start"), F.col("length")))))
    first = F.coalesce(F.col("start"), F.lit(0)) == 0  # one row for each text, found or not
    seen = None
    for scan in range(scans):
        known = windows.filter(F.pmod("hash", F.lit(scans)) == scan).select(F.col("hash").alias("known")).distinct()
        # at most max_broadcast numbers, give or take the spread of the hashes
        looked_up = hashed.join(F.broadcast(known), F.col("at") == F.col("known"), "left")
        kept = looked_up.filter(F.col("known").isNotNull() | first).select(
            "row", "n_words", "start", "length",
            F.when(F.col("known").isNotNull(), _window(F.col("start"), F.col("length"))).alias("window"))
        seen = kept if seen is None else seen.unionByName(kept)
    confirmed = seen.join(broadcast_if_bounded(windows.select("window", "items")), "window", "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    per_text = confirmed.groupBy("row").agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"),
                                            F.collect_set("items").alias("items"))
    covered = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return per_text.select(F.col("row").alias(key), "n_words", F.array_distinct(F.flatten(covered)).alias("hits"),
                           F.array_distinct(F.flatten("items")).alias("items"))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents as a stored table with a key for each row, under a name of its own."""
    key = "passage_key"
    while key in docs.columns:
        key += "_"
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "passages"), key


def drop_documents(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage."""
    keyed, key = _keyed(docs)
    found = find_passages(keyed, items, key, size).filter(F.size("hits") > 0).select(key)
    return keyed.join(broadcast_if_bounded(found), key, "left_anti").select(docs.columns)


def cut_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """All documents, without the words of benchmark passages and what stands before each."""
    keyed, key = _keyed(docs)
    hits = "passage_hits" if "passage_hits" not in docs.columns else f"{key}_hits"
    found = find_passages(keyed, items, key, size).filter(F.size("hits") > 0).select(key, F.col("hits").alias(hits))
    pieces = F.regexp_extract_all("text", F.lit(f"[{_BETWEEN}]*[^{_BETWEEN}]+"), F.lit(0))
    # the outer transform splits the text once, not once for each word
    rest = F.transform(F.array(pieces), lambda all_pieces: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_pieces) - 1), F.col(hits)), lambda i: F.get(all_pieces, i)), ""))[0]
    tail = F.regexp_extract("text", f"[{_BETWEEN}]*$", 0)
    text = F.when(F.col(hits).isNull(), F.col("text")).otherwise(F.concat(rest, tail))
    return keyed.join(broadcast_if_bounded(found), key, "left").withColumn("text", text).select(docs.columns)
