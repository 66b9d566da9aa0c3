"""Laws of the approximate and structural jobs, checked against exact counterparts."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from textscreen.functions.stopwords import ENGLISH_STOP_WORDS
from textscreen.functions.text import message_key
from textscreen.jobs import JOBS
from textscreen.plans.maintenance import next_log
from textscreen.sources.tables import read_table


def test_stop_words_equal_spark_default(spark):
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=30), min_size=50, max_size=50))
def test_key_is_idempotent_and_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(message_key("text").alias("k")).select("k", message_key("k").alias("kk")).collect()
    for r in rows:
        assert r["k"] == r["kk"]
        assert not re.search(r"[\x09-\x0D!-/:-@\[-`{-~A-Z]|  ", r["k"])


@pytest.fixture(scope="module")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


def test_bloom_has_no_false_negatives_and_few_false_positives(spark, sf001):
    exact = {r["record_id"]: r["status"] for r in JOBS["screen_exact"](spark, sf001).collect()}
    bloom = JOBS["screen_bloom"](spark, sf001).collect()
    by_key = {}
    for r in bloom:
        if exact[r["record_id"]] == "Blocked":
            assert r["status"] == "Blocked"
        by_key.setdefault(r["processed_text"], set()).add(r["status"])
    assert all(len(v) == 1 for v in by_key.values())
    audit = JOBS["bloom_false_positive_audit"](spark, sf001).first()
    assert audit["fp_rate"] <= 0.05


def test_minhash_is_bounded_by_exact(spark, sf001):
    exact = {r["record_id"]: r for r in JOBS["screen_similar"](spark, sf001).collect()}
    approx = JOBS["screen_minhash"](spark, sf001).collect()
    blocked_exact = sum(r["status"] == "Blocked" for r in exact.values())
    blocked_both = 0
    for r in approx:
        e = exact[r["record_id"]]
        assert r["similarity"] <= e["best_similarity"] + 1e-9
        if r["status"] == "Blocked":
            assert e["status"] == "Blocked"
            blocked_both += 1
    assert blocked_both >= 0.95 * blocked_exact
    pairs = {(r["record_id"], r["entry_id"]): r["similarity"] for r in JOBS["similar_pairs"](spark, sf001).collect()}
    cands = {(r["record_id"], r["entry_id"]): r["similarity"]
             for r in JOBS["minhash_candidate_pairs"](spark, sf001).collect()}
    assert len(set(pairs) & set(cands)) >= 0.93 * len(pairs)
    for key, sim in cands.items():
        assert sim > 0
        if key in pairs:
            assert abs(pairs[key] - sim) < 1e-9
    recall = JOBS["minhash_recall_audit"](spark, sf001).first()
    assert recall["recall"] >= 0.95 and recall["missed"] >= 0


def test_term_vectors_and_signatures(spark, sf001):
    tokens = {r["record_id"]: r["tokens"] for r in JOBS["message_tokens"](spark, sf001).collect()}
    for r in JOBS["term_frequency_vectors"](spark, sf001).collect():
        toks = tokens[r["record_id"]]
        assert sum(r["term_counts"]) == len(toks)
        assert len(r["term_indices"]) <= len(set(toks))
        assert r["term_indices"] == sorted(r["term_indices"])
        assert all(0 <= i < 262144 for i in r["term_indices"])
    sigs = JOBS["minhash_signatures"](spark, sf001).filter(F.col("kind") == "message").collect()
    by_set = {}
    for r in sigs:
        by_set.setdefault(frozenset(tokens[r["id"]]), set()).add(tuple(r["signature"]))
    assert all(len(v) == 1 for v in by_set.values())


def test_screening_keeps_one_row_per_message(spark, sf001):
    n = JOBS["decode_messages"](spark, sf001).count()
    for name in ("screen_exact", "screen_similar", "screen_hybrid", "screen_minhash", "screen_bloom",
                 "best_similarity", "message_tokens"):
        df = JOBS[name](spark, sf001)
        assert df.count() == n == df.select("record_id").distinct().count(), name


def test_applying_actions_twice_changes_nothing(spark, sf001):
    log = read_table(spark, sf001, "comment_log")
    actions = read_table(spark, sf001, "mod_actions")
    once = next_log(log, actions)
    twice = next_log(once, actions)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_shuffled_exact_match_equals_broadcast_match(spark, sf001):
    from textscreen.operators.exact import blocklist_keys, match_exact, with_key
    from textscreen.plans.common import blocklist, messages

    keys = blocklist_keys(blocklist(spark, sf001))
    msgs = with_key(messages(spark, sf001))
    direct = match_exact(msgs, keys).select("record_id", "matched_entry_id")
    shuffled = match_exact(msgs, keys, max_broadcast_rows=10).select("record_id", "matched_entry_id")
    assert sorted(direct.collect()) == sorted(shuffled.collect())
    hints = ["strategy=broadcast" in df._jdf.queryExecution().optimizedPlan().toString() for df in (direct, shuffled)]
    assert hints == [True, False]


def test_few_large_rows_are_not_broadcast(spark):
    from textscreen.operators.sizing import broadcast_if_bounded

    gathered = spark.range(1000).groupBy((F.col("id") % 2).alias("k")).agg(F.collect_list("id").alias("ids"))
    hints = ["strategy=broadcast" in broadcast_if_bounded(gathered, 10, size)._jdf.queryExecution().analyzed().toString()
             for size in (10_000, 1_000)]
    assert hints == [True, False]


@pytest.mark.parametrize("n", [0, 1, 3000, 200_000])
def test_bloom_filter_holds_every_key(spark, n):
    from textscreen.operators.bloom import bloom_filter, might_contain

    def keys(start, end):
        return spark.range(start, end).select(F.concat(F.lit("key "), F.col("id")).alias("key"))

    built = bloom_filter(keys(0, n))
    assert built.groupBy("block").count().filter("count > 1").isEmpty()
    held = might_contain(keys(0, n).unionByName(spark.createDataFrame([(None,)], "key string")), built, "key")
    assert held.filter(~F.col("bloom_hit")).collect() == [(None, False)] and held.count() == n + 1
    assert might_contain(keys(n, n + 10_000), built, "key").filter("bloom_hit").count() < 300


@pytest.mark.parametrize("given_limit, limit", [("3.7", 3), (2.0, 2), ("0", 5), (None, 5), ("x", 5), ("inf", 5), (-1, 5)])
def test_latest_limit(given_limit, limit):
    from textscreen.plans.reports import parse_limit

    assert parse_limit(given_limit) == limit
