"""Similarity between distinct token sets: candidates by rare tokens lose no pair and do not
grow with a token that every entry has. All texts are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from textscreen.operators import minhash, similar, sizing

MESSAGE, ENTRY = "id long, tset array<string>", "entry_id long, e_tset array<string>, e_size int"


def _tables(spark, messages, entries):
    return (spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(messages)], MESSAGE),
            spark.createDataFrame([(i, sorted(s), len(s)) for i, s in enumerate(entries)], ENTRY))


@pytest.mark.parametrize("broadcast", [True, False])
def test_pairs_and_best_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(similar, "broadcast_if_bounded", lambda df, *bounds: df)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(9)]
    messages = [set(draw.choices(words, k=draw.randint(1, 8))) for _ in range(60)] + [set(), {"unseen"}]
    entries = [set(draw.choices(words, k=draw.randint(1, 8))) for _ in range(30)]
    jaccard = {(m, e): Fraction(len(a & b), len(a | b)) for m, a in enumerate(messages) for e, b in enumerate(entries)}
    left, right = _tables(spark, messages, entries)

    pairs = similar.similar_pairs(left, right, "id").collect()
    assert sorted((r["id"], r["entry_id"]) for r in pairs) == sorted(p for p, j in jaccard.items() if j >= Fraction(13, 20))

    for hits_only in (False, True):
        found = {r["id"]: r for r in similar.score_messages(left, right, hits_only=hits_only).collect()}
        assert len(found) == len(messages)
        for m in range(len(messages)):
            top = max(jaccard[m, e] for e in range(len(entries)))
            hit = top >= Fraction(13, 20)
            assert found[m]["similar_hit"] == hit
            seen = top > 0 and (hit or not hits_only)
            assert found[m]["best_similarity"] == pytest.approx(float(top) if seen else 0.0)
            first = min(e for e in range(len(entries)) if jaccard[m, e] == top)
            assert found[m]["best_entry_id"] == (first if seen else None)


def test_common_token_forms_no_pairs(spark):
    messages = [{"common", f"m{i}", f"n{i}"} for i in range(50)]
    entries = [{"common", f"e{i}", f"f{i}"} for i in range(50)]
    left, right = _tables(spark, [*messages, entries[7]], entries)
    found = similar.candidates(similar.distinct_sets(left), similar.distinct_entries(right))
    assert {r["entry_id"] for r in found.collect()} == {7}


def test_short_sets_meet_once_and_only_if_similar(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(8)]
    messages = list({frozenset(draw.choices(words, k=6)) for _ in range(60)})
    entries = list({frozenset(draw.choices(words, k=6)) for _ in range(40)})
    left, right = _tables(spark, messages, entries)
    similar_ones = sum(Fraction(len(m & e), len(m | e)) >= Fraction(13, 20) for m in messages for e in entries)
    assert similar.candidates(similar.distinct_sets(left), similar.distinct_entries(right)).count() == similar_ones


def test_tasks_grow_in_number_instead_of_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(similar, "MESSAGES_PER_TASK", 10)
    left, _ = _tables(spark, [{f"w{i}"} for i in range(400)], [{"w1"}])
    assert similar._sized_sets(left).rdd.getNumPartitions() == 41


def test_minhash_moves_no_messages(spark):
    messages, entries = _tables(spark, [{"a", "b"}, {"c"}, set()], [{"a", "b"}, {"a", "b", "d"}])
    for search in (minhash.candidate_pairs, minhash.score_messages):
        plan = search(messages, entries, "id")._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(id" not in plan and "SortMergeJoin" not in plan


def test_broadcast_is_judged_by_bytes(spark):
    few = spark.createDataFrame([(1, "x" * 5000)], "id long, text string")
    assert "ResolvedHint" in sizing.broadcast_if_bounded(few)._jdf.queryExecution().analyzed().toString()
    assert sizing.broadcast_if_bounded(few, max_bytes=1000) is few


def test_messages_without_tokens_take_no_part_in_the_join(spark):
    left, right = _tables(spark, [set(), set(), {"a"}], [{"a"}])
    found = similar.score_messages(left, right)
    assert "isnotnull(set_key" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["id"], r["best_similarity"]) for r in found.collect()) == [(0, 0.0), (1, 0.0), (2, 1.0)]
