"""Sessions, backfilled verdicts, wave timelines and the conformed log against plain Python and their laws."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.plain import THRESHOLD, Screen
from textscreen.functions.text import has_key, message_key
from textscreen.jobs import JOBS
from textscreen.operators.conform import conform_log
from textscreen.operators.sessions import sessions
from textscreen.plans import analytics
from textscreen.plans.common import comment_log, mod_actions
from textscreen.plans.maintenance import backfilled, write_backfill, write_conformed_log
from textscreen.schemas import COMMENT_LOG


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(seconds=7), timedelta(days=400)])
def test_sessions_equal_a_loop(spark, gap):
    """One author holds most rows, times tie, and gaps fall right on the limit."""
    draw, start = random.Random(3), datetime(1969, 12, 31, 22)
    rows = [(draw.choice(["bot", "bot", "bot", "ann", None]), start + draw.randrange(400) * draw.choice([gap / 7, gap]), draw.random() < 0.2)
            for _ in range(900)] + [("eve", None, True)]
    want, by_author = [], defaultdict(list)
    for who, at, hit in rows:
        if who and at:
            by_author[who].append((at, hit))
    for who, times in by_author.items():
        times.sort()
        parts = [[times[0]]]
        for row in times[1:]:
            if row[0] - parts[-1][-1][0] > gap:
                parts.append([])
            parts[-1].append(row)
        for part in parts:
            hits = [at for at, hit in part if hit]
            want.append((who, part[0][0], part[-1][0], len(part), len(hits), sum(at > hits[0] for at, _ in part) if hits else 0))
    table = spark.createDataFrame(rows, "who string, at timestamp, hit boolean")
    assert sorted(map(tuple, sessions(table, "who", "at", F.col("hit"), gap).collect())) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill(spark, data_dir, tmp_path, scale):
    root = f"{data_dir}/{scale}"
    bulk = {r["comment_id"]: r["status"] for r in JOBS["apply_moderator_actions"](spark, root).collect()}
    decided = {r["comment_id"] for n in ("block_comments", "unblock_comments") for r in JOBS[n](spark, root).collect()}
    screen = Screen([r["text"] for r in JOBS["learn_blocklist"](spark, root).collect()])
    rows, verdicts = JOBS["backfill_verdicts"](spark, root).collect(), {}
    assert {r["comment_id"] for r in rows} == set(bulk) and len(rows) == len(bulk)
    for r in rows:
        if r["comment_id"] in decided:
            want = bulk[r["comment_id"]], "moderator"
        else:
            exact, best = verdicts.get(r["text"]) or verdicts.setdefault(r["text"], screen(r["text"]))
            by = "exact" if exact else "similar" if best >= THRESHOLD else None
            want = "Blocked" if by else "Allowed", by
        assert (r["status"], r["decided_by"]) == want
    out = write_backfill(spark, root, str(tmp_path))
    log, learned = spark.read.parquet(out["comment_log"]), spark.read.parquet(out["blocklist"])
    again = backfilled(log, mod_actions(spark, root), learned)
    assert sorted(again.select("comment_id", "status").collect()) == sorted(log.select("comment_id", "status").collect())


def test_conformed_log_stays_as_it_is(spark, data_dir, tmp_path):
    out = write_conformed_log(spark, f"{data_dir}/odd", str(tmp_path))
    kept, aside = (spark.read.parquet(out[t]) for t in ("comment_log", "quarantine"))
    assert kept.count() + aside.count() == comment_log(spark, f"{data_dir}/odd").count() and aside.count()
    again = conform_log(kept)
    assert again.filter("problem IS NOT NULL").isEmpty() and again.drop("problem").exceptAll(kept).isEmpty()
    assert conform_log(aside.drop("problem")).exceptAll(aside).isEmpty()


@pytest.mark.parametrize("bounded", [True, False])
def test_rare_texts_are_dropped_before_repeats_are_counted(spark, tmp_path, monkeypatch, bounded):
    # made-up chat: only the first text has five known authors
    said = [("Buy, NOW!", str(i % 5), "Blocked" if i % 2 else None) for i in range(7)] + [("buy now", None, "Blocked")]
    said += [("hello", str(i % 4), "Allowed") for i in range(9)] + [("no name", None, "Allowed")] * 9
    said += [(text, str(i), "Allowed") for i in range(6) for text in (None, "", " ", "?!\n", f"only once {i}")]
    start = datetime(2025, 3, 3)
    rows = [(str(i), user, None, text, status, start + timedelta(i) if i else None, None, None) for i, (text, user, status) in enumerate(said)]
    spark.createDataFrame(rows, COMMENT_LOG).write.parquet(f"{tmp_path}/comment_log.parquet")
    monkeypatch.setattr(analytics, "is_bounded", lambda df: bounded)
    found = analytics.repeated_messages(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("buy now", 8, 5, 4, start + timedelta(1), start + timedelta(7))]
    assert ("LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()) is bounded


def test_texts_with_a_key(spark):
    texts = [None, "", " ", "\n", "a", "?\n", "?\na", "\u00a0", "\u0130", "...\U0001f600", "_" * 5000, "_" * 5000 + "1", "\x00", "\u2028"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        has_key("text"), F.coalesce(F.length(message_key("text")) > 0, F.lit(False))).collect()
    assert [r[0] for r in rows] == [r[1] for r in rows] and {r[0] for r in rows} == {True, False}
