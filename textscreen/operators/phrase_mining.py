"""Phrases that many authors' blocked messages share: candidates for the blocklist.

What too few authors wrote stays rare however it grows, and a phrase that already qualifies, or that
the blocklist has, makes longer ones needless. So longer phrases are only looked for in passages
where every shorter one is still open, and few are after the first rounds.

Each round doubles the length. In a passage whose phrases of ``n`` words are all open, a phrase of up
to ``2 * n`` words is known by its first ``n`` words, its last ``n`` words and its length. Messages
that repeat a word a thousand times therefore take about ten rounds, not a thousand.

A round first looks at the blocked messages alone, which are few. Only phrases that enough authors
were blocked for are then counted in the whole log, and only passages that hold one are kept.

Equal messages of one author are searched once. A phrase that only one distinct message holds is
settled as well: longer ones stand in the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscreen.functions.text import message_key, token_array
from textscreen.operators.phrases import phrases_in
from textscreen.operators.sizing import broadcast_if_bounded
from textscreen.session import discard, materialize, stored
from textscreen.sources.tables import spread

LEAST_AUTHORS = 5

_POST = ["post", "message", "author", "n", "blocked"]


def _joint(first: Column, last: Column, more: Column) -> Column:
    """What tells a phrase from others: its beginning, its end, and how many words later the end starts."""
    return F.concat_ws(" ", first, last, more)


def _blocked(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("author").isNotNull())


def _counted(posts: DataFrame, phrases: Column) -> DataFrame:
    """Counts for each of the ``phrases`` (distinct in each post)."""
    # a few posts with long passages are enough work for every core
    held = spread(posts).select(F.explode(phrases).alias("joint"), "message", "author", "n", "blocked")
    return held.groupBy("joint").agg(
        F.sum("n").alias("row_count"), F.sum("blocked").alias("blocked_count"), F.count_distinct("author").alias("authors"),
        (F.min("message") < F.max("message")).alias("shared"))


def _places(posts: DataFrame, length: int) -> DataFrame:
    """The ``joint`` of the ``2 * length`` words at each ``place`` of a ``part`` of a post's ``passages``."""
    parts = posts.select("post", F.posexplode("passages").alias("part", "names")).filter(F.size("names") > length)
    return parts.select("post", "part", "names", F.explode(F.sequence(F.lit(0), F.size("names") - 1 - length)).alias("place")).select(
        "post", "part", "place", _joint(F.get("names", F.col("place")), F.get("names", F.col("place") + length), F.lit(length)).alias("joint"))


def _passages(posts: DataFrame, length: int, still_open: DataFrame) -> DataFrame:
    """``posts`` with new ``passages``: the names of open phrases of ``2 * length`` words that start at neighbouring words."""
    known = _places(posts, length).join(broadcast_if_bounded(still_open.select("joint", "name")), "joint")
    nth = F.row_number().over(Window.partitionBy("post", "part").orderBy("place"))
    runs = (known.select("post", "part", "place", "name", (F.col("place") - nth).alias("run")).groupBy("post", "part", "run")
            .agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("run_names")).filter(F.size("run_names") > 1))
    return runs.groupBy("post").agg(F.collect_list("run_names.name").alias("passages")).join(posts.select(_POST), "post")


def _longer(length: int) -> Column:
    """The distinct phrases of ``length + 1`` to ``2 * length`` words in a post's ``passages``."""
    def starting(names: Column, place: Column) -> Column:
        ends = F.sequence(F.lit(1), F.least(F.lit(length), F.size(names) - 1 - place))
        return F.transform(ends, lambda more: _joint(F.get(names, place), F.get(names, place + more), more))

    def inside(names: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(names) - 2), lambda place: starting(names, place)))

    return F.array_distinct(F.flatten(F.transform("passages", inside)))


def _spelled(joints: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``phrase``, the words behind ``joint``, the names of its ``first`` and ``last`` part, and ``more``,
    how many words follow the first."""
    part = F.split("joint", " ")
    names = broadcast_if_bounded(known.select("name", "phrase"))
    return (joints.select("*", part[0].cast("long").alias("first"), part[1].cast("long").alias("last"), part[2].cast("int").alias("more"))
            .join(names.toDF("first", "beginning"), "first").join(names.toDF("last", "end"), "last")
            .withColumn("phrase", F.expr("concat_ws(' ', beginning, substring_index(end, ' ', -more))"))
            .drop("beginning", "end"))


def _candidates(blocked: DataFrame, length: int, still_open: DataFrame, least_authors: int) -> DataFrame:
    """The phrases of ``length + 1`` to ``2 * length`` words that enough authors of ``blocked`` posts wrote."""
    shared = _counted(blocked, _longer(length)).filter(F.col("authors") >= least_authors)
    return materialize(_spelled(shared.select("joint"), still_open), "phrase-candidates")


def _extended(still_open: DataFrame, candidates: DataFrame) -> DataFrame:
    """The open phrases that stand in a candidate: each is an end of one that is a word longer."""
    ends = candidates.filter("more = 1").select(F.explode(F.array("first", "last")).alias("name")).distinct()
    return still_open.join(ends, "name", "left_semi")


def blocked_phrases(log: DataFrame, keys: DataFrame, least_authors: int = LEAST_AUTHORS) -> DataFrame:
    """``phrase, row_count, blocked_count, authors`` of the shortest phrases that qualify.

    A phrase is one or more neighbouring words of a message key, at least one of them a token. It
    qualifies when blocked rows (``status`` exactly ``Blocked``) of ``least_authors`` or more known
    authors hold it and more than half of all rows that hold it are blocked. Phrases that contain a
    shorter one or a blocklist key (``keys``: ``key``) are left out. Null texts hold no phrase.
    """
    spark = log.sparkSession
    keyed = log.select(message_key("text").alias("key"), "user_id", (F.col("status") == "Blocked").alias("blocked")).filter("key <> ''")
    counted = keyed.groupBy("key", "user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("blocked"))
    posts, location = stored(counted.select(
        F.monotonically_increasing_id().alias("post"), F.xxhash64("key").alias("message"), F.split("key", " ").alias("words"),
        F.when(F.col("blocked") > 0, F.col("user_id")).alias("author"), "n", "blocked"), "phrase-posts")
    listed = keys.filter(F.size(token_array("key")) > 0).select(F.col("key").alias("phrase"), F.lit(True).alias("listed")).distinct()
    # single words first; from then on, all phrases of up to twice the length at once
    words = _counted(posts, F.array_distinct("words")).filter(F.col("authors") >= least_authors)
    judged = words.withColumns({"phrase": F.col("joint"), "more": F.lit(1)})
    results, length, whole = [], 1, True
    while True:
        mostly_blocked = 2 * F.col("blocked_count") > F.col("row_count")
        judged = materialize(
            judged.join(listed, "phrase", "left").withColumn("listed", F.col("listed").isNotNull())
            .withColumn("qualifies", ~F.col("listed") & mostly_blocked & (F.size(token_array("phrase")) > 0))
            .withColumn("open", ~F.col("listed") & ~F.col("qualifies") & (F.col("shared") | mostly_blocked))
            .withColumn("name", F.xxhash64("joint")), "phrases")
        ends = judged.filter("listed OR qualifies").select(F.col("phrase").alias("key"), F.lit(0).alias("first_entry_id"))
        # phrases of one round can contain each other; each one that ends the search is found in itself as well
        inside = phrases_in(judged.withColumnRenamed("phrase", "key"), ends).select(F.col("key").alias("phrase"), "phrase_count")
        settled = judged.join(inside, "phrase", "left")
        results.append(settled.filter("qualifies AND phrase_count = 1").select("phrase", "row_count", "blocked_count", "authors"))
        still_open = materialize(settled.filter((F.col("more") == length) & F.col("open") & F.col("phrase_count").isNull())
                                 .select("joint", "name", "phrase"), "open-phrases")
        if still_open.isEmpty():
            return reduce(DataFrame.unionByName, results)
        if whole:
            # whole texts are the first passages: _spelled drops pairs with a settled word, which costs less than cutting every text
            posts = posts.filter(F.size("words") > 1).select(*_POST, F.array(F.transform("words", lambda w: F.xxhash64(w))).alias("passages"))
            candidates = _candidates(_blocked(posts), length, still_open, least_authors)
            whole = False
        else:
            blocked, cut = stored(_passages(_blocked(posts), length, still_open), "blocked-passages")
            candidates = _candidates(blocked, 2 * length, still_open, least_authors)
            old = location
            posts, location = stored(_passages(posts, length, _extended(still_open, candidates)), "phrase-passages")
            discard(spark, cut)
            discard(spark, old)
            length *= 2
        # Spark moves this semi-join before the aggregation if it can broadcast the candidates
        counts = _counted(posts, _longer(length)).join(broadcast_if_bounded(candidates.select("joint")), "joint", "left_semi")
        judged = counts.join(candidates, "joint")
