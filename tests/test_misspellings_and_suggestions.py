"""Misspelled messages and suggested phrases against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.plain import STOP_WORDS, THRESHOLD, Screen, key, similarity, token_set
from textscreen.jobs import JOBS
from textscreen.operators import phrase_mining
from textscreen.operators.misspellings import one_slip_apart
from textscreen.operators.phrase_mining import blocked_phrases
from textscreen.plans.common import blocklist, messages


def slips(word):
    """All words over the test's letters that are one slip from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    near |= {a + c + b for a, b in cuts for c in "abé"} | {a + c + b[1:] for a, b in cuts if b for c in "abé"}
    return near - {word}


def one_slip(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])


def test_slips_equal_all_edits(spark):
    words = [w + x + y + z for w in "abé" for x in "abé" for y in ("", "a", "b") for z in ("", "é", "ab")]
    table = spark.createDataFrame([(w,) for w in sorted(set(words))], "token string")
    got = [tuple(r) for r in one_slip_apart(table, table).collect()]
    want = {(a, b) for a in words for b in words if b in slips(a)}
    assert set(got) == want == {(a, b) for a in words for b in words if one_slip(a, b)} and len(got) == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_misspelled_messages(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    listed = [(r["entry_id"], r["text"]) for r in blocklist(spark, root).collect()]
    screen = Screen([t for _, t in listed])
    sets = [(i, token_set(t)) for i, t in listed if token_set(t)]
    near, best = defaultdict(set), {}
    said = messages(spark, root).collect()
    targets = {t for _, s in sets for t in s}
    for word in {w for r in said for w in token_set(r["text"]) if len(w) >= 5}:
        near[word] = {t for t in targets if one_slip(word, t)}
    want = set()
    for r in said:
        own = token_set(r["text"])
        if own not in best:
            scores = [(similarity(frozenset(w if w in e else min(near[w] & e, default=w) for w in own), e), -i) for i, e in sets] \
                if any(near[w] for w in own if len(w) >= 5) else []
            best[own] = max(scores, default=(0, 0))
        score, entry = best[own]
        if score >= THRESHOLD and not screen.blocks(r["text"]):
            want.add((r["record_id"], r["user_id"], r["text"], -entry, float(score)))
    got = JOBS["misspelled_messages"](spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def suggestions(rows, keys, least):
    """All phrases of up to eight words, counted one by one."""
    held = defaultdict(lambda: [0, 0, set()])
    for user, text, status in rows:
        words = key(text or "").split()
        for phrase in {tuple(words[i:i + n]) for n in range(1, 9) for i in range(len(words) - n + 1)}:
            held[phrase][0] += 1
            if status == "Blocked":
                held[phrase][1] += 1
                held[phrase][2].add(user)
    good = {p: (n, b, len(a - {None})) for p, (n, b, a) in held.items()
            if len(a - {None}) >= least and 2 * b > n and any(len(w) > 1 and w not in STOP_WORDS for w in p)}
    known = {tuple(k.split()) for k in keys if token_set(k)}

    def parts(p, whole):
        return (p[i:i + n] for n in range(1, len(p) + whole) for i in range(len(p) - n + 1))
    return {(" ".join(p), *c) for p, c in good.items()
            if not any(q in good for q in parts(p, 0)) and not any(q in known for q in parts(p, 1))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggested_phrases(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = [(r["user_id"], r["text"], r["status"]) for r in JOBS["apply_moderator_actions"](spark, root).collect()]
    keys = [r["key"] for r in JOBS["blocklist_keys"](spark, root).collect()]
    got = [tuple(r) for r in JOBS["suggest_phrases"](spark, root).collect()]
    assert {g for g in got if g[0].count(" ") < 8} == suggestions(rows, keys, 5) and len(set(got)) == len(got)


def test_suggestions_from_small_logs(spark):
    # made-up spam: single words are harmless, only their order is blocked
    rows = [(str(i), f"{i} win to be rich", "Blocked") for i in range(3)] + [("7", "to be rich", "Blocked"), (None, "to be rich!", "Blocked")]
    rows += [(str(i), t, "Allowed") for i in range(4) for t in ("rich be to", "win", "be", None, "")]
    rows += [(str(i), "same long line of words " * 40, s) for i in range(6) for s in ("Blocked", "Allowed")]
    log, none = spark.createDataFrame(rows, "user_id string, text string, status string"), spark.createDataFrame([], "key string")
    found = {tuple(r) for r in blocked_phrases(log, none, least_authors=3).collect()}
    assert found == suggestions(rows, [], 3) and found
    listed = spark.createDataFrame([(f[0],) for f in found], "key string")
    assert blocked_phrases(log, listed, least_authors=3).count() == 0
    assert blocked_phrases(log.limit(0), none).count() == 0


def test_long_repetitions_take_few_rounds(spark, monkeypatch):
    # made-up spam: one word, repeated 60 to 75 times; only from 68 times on is it blocked
    rows = [(str(n), "lol " * n, "Blocked" if n >= 68 else "Allowed") for n in range(60, 76)]
    log, none = spark.createDataFrame(rows, "user_id string, text string, status string"), spark.createDataFrame([], "key string")
    tables = []
    materialize = phrase_mining.materialize
    monkeypatch.setattr(phrase_mining, "materialize", lambda df, name: tables.append(name) or materialize(df, name))
    assert [tuple(r) for r in blocked_phrases(log, none).collect()] == [(" ".join(["lol"] * 61), 15, 8, 8)]
    assert len(tables) < 25


def test_only_passages_with_a_candidate_are_kept(spark, monkeypatch):
    # made-up chat: authors are blocked for both pairs of words, but never for all three in a row
    rows = [(str(i), text, "Blocked") for i in range(5) for text in (f"cheap red tail{i} red shoes", f"head{i} cheap red x{i}")]
    rows += [(user, f"cheap red shoes {i}", "Allowed") for i in range(20) for user in ("a", None)]
    # these four words in a row qualify, though each pair of them is mostly allowed
    rows += [(str(i), f"one two six ten {i}", "Blocked") for i in range(5)]
    rows += [("a", f"{text} {i}", "Allowed") for i in range(9) for text in ("one two six", "two six ten")]
    log, none = spark.createDataFrame(rows, "user_id string, text string, status string"), spark.createDataFrame([], "key string")
    kept = []
    stored = phrase_mining.stored

    def counted(df, name):
        table, location = stored(df, name)
        if name == "phrase-passages":
            kept.append(table.count())
        return table, location

    monkeypatch.setattr(phrase_mining, "stored", counted)
    found = {tuple(r) for r in blocked_phrases(log, none).collect()}
    assert found == suggestions(rows, [], 5) == {("one two six ten", 5, 5, 5)}
    # the 40 allowed messages about shoes are dropped; 5 blocked and 18 allowed ones hold three words of the other phrase
    assert kept[0] == 23
