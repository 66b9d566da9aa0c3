"""Texts without their disguises equal ``unicodedata``'s, and hidden messages equal a plain search."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.plain import Screen, key
from textscreen.functions.text import undisguised
from textscreen.jobs import JOBS
from textscreen.plans.common import blocklist, messages

LETTERS = str.maketrans("013457", "oieast")


def plain(text):
    seen = (c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c) not in ("Mn", "Cf"))
    return "".join(seen).translate(LETTERS).lower()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.characters(exclude_categories=("Cs", "Cn"))), min_size=200, max_size=200))
def test_equals_unicodedata(spark, texts):
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", undisguised("t").alias("plain")).collect()
    assert [r["plain"] for r in found] == [plain(r["t"]) for r in found]


def test_examples(spark):
    # made-up disguises
    texts = ["FR33 m0ney", "ｆｒｅｅ", "fre​e", "frée", "ﬁne ½", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(undisguised("t")).collect()
    assert [r[0] for r in rows] == ["free money", "free", "free", "free", "fine i⁄2", None, ""]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_disguised_messages(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    texts = [r["text"] for r in blocklist(spark, root).collect()]
    written, hidden = Screen(texts), Screen([t and plain(t) for t in texts])
    want = set()
    for r in messages(spark, root).filter("text IS NOT NULL").collect():
        shown = plain(r["text"])
        if hidden.blocks(shown) and not written.blocks(r["text"]):
            exact, best = hidden(shown)
            want.add((r["record_id"], r["user_id"], r["text"], key(shown), exact, round(float(best), 9)))
    got = {(*r[:5], round(r[5], 9)) for r in JOBS["disguised_messages"](spark, root).collect()}
    assert got == want and want
