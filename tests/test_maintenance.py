"""Table versions: next log and blocklist are written to new locations and are stable
under re-application; producer and quarantine writers."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from textscreen.plans.maintenance import learned_blocklist, next_log, write_next_versions
from textscreen.plans.screening import publish_job, write_quarantine
from textscreen.sources.tables import read_table


def test_versions_written_and_stable(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    target = tempfile.mkdtemp(prefix="versions-")
    with pytest.raises(ValueError):
        write_next_versions(spark, root, root)
    out = write_next_versions(spark, root, f"{target}/v1")
    log1 = spark.read.parquet(out["comment_log"])
    bl1 = spark.read.parquet(out["blocklist"])
    actions = read_table(spark, root, "mod_actions")
    assert sorted(next_log(log1, actions).collect()) == sorted(log1.collect())
    bl2 = learned_blocklist(bl1, log1.unionByName(read_table(spark, root, "comment_log")).dropDuplicates(["comment_id"]),
                            actions)
    key = ["entry_id", "text", "source", "admin_id"]
    assert sorted(bl2.select(*key).collect()) == sorted(bl1.select(*key).collect())
    assert bl1.select("text").distinct().count() == bl1.count()
    assert bl1.count() >= read_table(spark, root, "blocklist").count()


def test_learning_upserts(spark):
    # made-up rows: one comment text already on the list in another case, one new
    bl = spark.createDataFrame([(1, "spam", "system", None, None, None)],
                               "entry_id long, text string, source string, admin_id string, "
                               "created_at timestamp, updated_at timestamp")
    log = spark.createDataFrame([("a", "Spam", "Allowed"), ("b", "New Thing ", "Allowed"), ("c", "  ", "Allowed")],
                                "comment_id string, text string, status string")
    acts = spark.createDataFrame(
        [(1, "a", "m1", "block"), (2, "b", "m2", " BLOCK"), (3, "c", "m3", "block"), (4, "zz", "m4", "block")],
        "action_id long, comment_id string, admin_id string, action string").withColumn(
        "acted_at", F.current_timestamp())
    rows = {r["text"]: r for r in learned_blocklist(bl, log, acts).collect()}
    assert rows["spam"]["entry_id"] == 1 and rows["spam"]["source"] == "admin" and rows["spam"]["admin_id"] == "m1"
    assert rows["new thing "]["entry_id"] == 2 and rows["new thing "]["admin_id"] == "m2"
    assert set(rows) == {"spam", "new thing "}


def test_writers(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="writers-")
    q = spark.read.parquet(write_quarantine(spark, root, f"{base}/quarantine"))
    assert q.count() > 0 and set(q.columns) == {"record_id", "broker_ts", "value", "reason"}
    # made-up JSON Lines input
    lines = [json.dumps({"user_id": 7, "username": "u", "text": "hi", "extra": 1}), json.dumps({"text": "only"})]
    with open(f"{base}/in.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    publish_job(spark, f"{base}/in.jsonl", f"{base}/out")
    got = sorted((json.loads(r["value"]) for r in spark.read.parquet(f"{base}/out").collect()), key=len)
    assert got == [{"text": "only"}, {"user_id": "7", "username": "u", "text": "hi"}]


def test_batch_append_is_idempotent(spark, data_dir):
    from textscreen.sources.sinks import append_log_batch, with_file_ids

    target = tempfile.mkdtemp(prefix="log-append-") + "/log"
    log = read_table(spark, f"{data_dir}/sf0.001", "comment_log")
    pivot = sorted(r["comment_id"] for r in log.select("comment_id").collect())[100]
    first, second = log.filter(F.col("comment_id") < pivot), log.filter(F.col("comment_id") >= pivot)
    append_log_batch(first, target, 0)
    append_log_batch(second, target, 1)
    append_log_batch(first, target, 0)  # a replayed batch replaces itself
    stored = spark.read.parquet(target)
    assert stored.count() == log.count()
    assert stored.select("comment_id").distinct().count() == log.count()
    ids = with_file_ids(spark.read.parquet(f"{data_dir}/sf0.001/chat_records.parquet"), "rid")
    assert ids.select("rid").distinct().count() == ids.count()
