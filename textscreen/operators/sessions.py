"""Sessions: an author's rows in order of time, cut wherever the author was silent too long.

Time is divided into ranges as long as the gap that ends a session. Rows of one author in one
range always belong together, so each range is summed up on its own, and a busy author's rows
spread over as many tasks as there are ranges. Only these sums, at most one for each range, are
then put in order for each author and stitched where one range's end is near the next one's start.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(rows: DataFrame, author: str, at: str, marked: Column, gap: timedelta) -> DataFrame:
    """``author, session_start, session_end, messages, marked, after_mark`` for each session.

    ``marked`` counts the rows for which the condition holds, ``after_mark`` the rows later than
    the first of them. Rows without author or time belong to no session.
    """
    width = gap // timedelta(microseconds=1)
    if width < 1:
        raise ValueError("the gap must be positive")
    staged = (rows.filter(F.col(author).isNotNull() & F.col(at).isNotNull())
              .select(F.col(author).alias("author"), F.col(at).alias("at"), F.coalesce(marked, F.lit(False)).alias("hit"))
              .withColumn("range", F.unix_micros("at") - F.pmod(F.unix_micros("at"), F.lit(width))))
    first_hit = F.min(F.when(F.col("hit"), F.col("at"))).over(Window.partitionBy("author", "range"))
    ranges = staged.withColumn("first_hit", first_hit).groupBy("author", "range").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"),
        F.count_if(F.col("at") > F.col("first_hit")).alias("after"))
    in_order = Window.partitionBy("author").orderBy("range")
    silence = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = ranges.withColumn("session", F.count_if(F.coalesce(silence > width, F.lit(True))).over(in_order))
    before = Window.partitionBy("author", "session").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    hit_before = F.coalesce(F.sum("hits").over(before), F.lit(0)) > 0
    counted = numbered.withColumn("after", F.when(hit_before, F.col("n")).otherwise(F.col("after")))
    return counted.groupBy("author", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("messages"),
        F.sum("hits").alias("marked"), F.sum("after").alias("after_mark")).drop("session").withColumnRenamed("author", author)
