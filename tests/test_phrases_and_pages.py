"""Phrases inside texts, the review queue and stored pages against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.plain import key
from textscreen.jobs import JOBS
from textscreen.operators.page_index import read_page, write_page_index
from textscreen.operators.phrases import phrases_in
from textscreen.plans.common import comment_log
from textscreen.plans.reports import feed_page, write_feed_index


def test_phrases_are_whole_words_in_order(spark):
    keys = spark.createDataFrame([("free money", 4), ("money", 5), ("the", 6), ("get free money now", 7), ("free cash", 8), ("a b", 9)],
                                 "key string, first_entry_id long")
    texts = ["get free money now ok", "free moneys", "money free", "the a b", "so free cash and free money", None, ""]
    found = phrases_in(spark.createDataFrame([(t,) for t in texts * 2], "key string"), keys).collect()
    assert sorted(map(tuple, found)) == [
        ("get free money now ok", 3, "get free money now", 7), ("money free", 1, "money", 5), ("so free cash and free money", 3, "free cash", 8)]


def test_pages_of_a_stored_order(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), "id")
    write_page_index(rows, [F.col("a").desc(), F.col("id")], f"{tmp_path}/i", parts=6)
    ordered = sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    for number, size in ((1, 10), (14, 10), (100, 10), (101, 10), (2, 400), (1, 5000)):
        want = [(*r, rank) for rank, r in enumerate(ordered, 1)][(number - 1) * size:number * size]
        assert sorted(map(tuple, read_page(spark, f"{tmp_path}/i", number, size).collect()), key=lambda r: r[2]) == want


def test_feed_pages_equal_the_feed(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    write_feed_index(spark, root, f"{tmp_path}/feed")
    feed = {r["feed_rank"]: r for r in JOBS["comment_feed"](spark, root).collect()}
    for number in (1, 60, -(-len(feed) // 10), len(feed)):
        want = [feed[i] for i in range(number * 10 - 9, number * 10 + 1) if i in feed]
        assert sorted(feed_page(spark, root, f"{tmp_path}/feed", number).collect(), key=lambda r: r["feed_rank"]) == want
    assert comment_log(spark, root).count() == len(feed)
