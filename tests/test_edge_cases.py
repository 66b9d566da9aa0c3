"""Hand-written edge cases for keys, both detectors, attribution, rates, windows and paging.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from textscreen.functions.metrics import half_up_percentage
from textscreen.operators.exact import blocklist_keys
from textscreen.plans.common import screen_texts
from textscreen.plans.reports import attribute, summary

BLOCKLIST = [
    (1, "spam", "system", None),
    (2, "buy cheap followers now", "admin", "1"),
    (3, "you are a total clown!", "admin", "99"),
    (4, "the and or", "system", None),
    (5, "!!!", "system", None),
    (6, "free crypto giveaway click link", "system", None),
]

# id, text, key, exact hit, best Jaccard, attribution when blocked
MESSAGES = [
    ("c01", "SPAM!!!", "spam", True, Fraction(1), "system"),
    ("c02", "spam, spam", "spam spam", False, Fraction(1), "system"),
    ("c03", "this spam ruins chat", "this spam ruins chat", False, Fraction(1, 3), "system"),
    ("c04", "Buy   cheap-followers NOW", "buy cheap followers now", True, Fraction(1), "system"),
    ("c05", "buy cheap followers now today", "buy cheap followers now today", False, Fraction(3, 4), "admin"),
    ("c06", "you are not a total clown", "you are not a total clown", False, Fraction(1), "system"),
    ("c07", "the, and... or", "the and or", True, Fraction(0), "system"),
    ("c08", "!!!", "", False, Fraction(0), "system"),
    ("c09", None, None, False, Fraction(0), "system"),
    ("c10", "free crypt0 giveaway click link", "free crypt0 giveaway click link", False, Fraction(2, 3), "system"),
    ("c11", "buy cheap f0llowers", "buy cheap f0llowers", False, Fraction(1, 2), "system"),
    ("c12", "spam: buy cheap followers now", "spam buy cheap followers now", False, Fraction(3, 4), "system"),
    ("c13", "isn't spam", "isn t spam", False, Fraction(1, 2), "system"),
    ("c14", "spam\U0001F600", "spam\U0001F600", False, Fraction(0), "system"),
]


@pytest.fixture(scope="module")
def blocklist(spark):
    return spark.createDataFrame(BLOCKLIST, "entry_id long, text string, source string, admin_id string")


@pytest.fixture(scope="module")
def screened(spark, blocklist):
    msgs = spark.createDataFrame([(m[0], m[1]) for m in MESSAGES], "comment_id string, text string")
    return {r["comment_id"]: r for r in screen_texts(msgs, blocklist).collect()}


@pytest.mark.parametrize("case", MESSAGES, ids=[m[0] for m in MESSAGES])
def test_key_exact_and_similarity(screened, case):
    cid, _, key, exact, jaccard, _ = case
    row = screened[cid]
    assert row["processed_text"] == key
    assert row["exact_hit"] == exact
    assert row["best_similarity"] == pytest.approx(float(jaccard), abs=1e-12)
    assert row["similar_hit"] == (jaccard >= Fraction(13, 20))


def test_attribution(spark, blocklist):
    rows = spark.createDataFrame([(m[0], m[1]) for m in MESSAGES], "comment_id string, text string")
    got = {r["comment_id"]: r["blocked_by"] for r in attribute(rows, blocklist).collect()}
    assert got == {m[0]: m[5] for m in MESSAGES}


def test_threshold_boundary(spark):
    entry = " ".join(f"w{i:02d}" for i in range(13)) + " " + " ".join(f"e{i}" for i in range(4))
    message = " ".join(f"w{i:02d}" for i in range(13)) + " " + " ".join(f"m{i}" for i in range(3))
    bl = spark.createDataFrame([(1, entry, "system", None)], "entry_id long, text string, source string, admin_id string")
    msgs = spark.createDataFrame([("x", message)], "comment_id string, text string")
    row = screen_texts(msgs, bl).first()
    assert row["similar_hit"] and row["best_similarity"] == pytest.approx(13 / 20)


def test_keys_collapse_variants(spark, blocklist):
    extra = spark.createDataFrame([(7, " SPAM ", "system", None), (8, "spam!!!", "admin", "2")],
                                  "entry_id long, text string, source string, admin_id string")
    keys = {r["key"]: (r["first_entry_id"], r["entries"]) for r in blocklist_keys(blocklist.unionByName(extra)).collect()}
    assert keys["spam"] == (1, 3)
    assert "" not in keys and "!!!" not in keys


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(0, 0), (1, 8), (29, 200), (1, 200)], "b long, n long")
    assert [r[0] for r in df.select(half_up_percentage("b", "n")).collect()] == [0, 13, 14, 1]


def test_last_hour_bounds(spark):
    as_of = datetime(2025, 3, 30, 20, 0, tzinfo=timezone.utc)
    rows = [("in", "Blocked", as_of - timedelta(hours=1)), ("out", "Blocked", as_of - timedelta(hours=1, microseconds=1)),
            ("later", "Allowed", as_of + timedelta(hours=3)), ("none", "Blocked", None)]
    log = spark.createDataFrame(rows, "comment_id string, status string, created_at timestamp")
    s = summary(log, as_of).first()
    assert (s["total_count"], s["blocked_count"], s["total_last_hour"], s["blocked_last_hour"]) == (4, 3, 2, 1)
    assert s["blocked_percentage"] == 75 and s["blocked_percentage_last_hour"] == 50


def test_empty_log_rates(spark):
    log = spark.createDataFrame([], "comment_id string, status string, created_at timestamp")
    s = summary(log, "2025-03-30 20:00:00").first()
    assert s["total_count"] == 0 and s["blocked_percentage"] == 0 and s["blocked_percentage_last_hour"] == 0
