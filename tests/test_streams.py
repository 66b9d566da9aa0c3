"""Streaming jobs: same verdicts as batch, no duplicates on restart, blocklist edits apply
to later records only."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from textscreen.jobs import JOBS
from textscreen.schemas import BLOCKLIST, CHAT_RECORDS
from textscreen.streaming import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_matches_batch(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    batch = {r["record_id"]: r["status"] for r in JOBS["screen_exact"](spark, root).collect()}
    streamed = JOBS["screen_exact_stream"](spark, root).collect()
    assert {r["record_id"]: r["status"] for r in streamed} == batch
    assert len(streamed) == len(batch)
    assert all(r["created_at"] == r["updated_at"] for r in streamed)
    normalized = {r["record_id"]: r["processed_text"] for r in JOBS["normalize_stream"](spark, root).collect()}
    keys = {r["record_id"]: r["processed_text"] for r in JOBS["screen_exact"](spark, root).collect()}
    assert all(normalized[k] == v for k, v in keys.items())


def _records(spark, rows):
    return spark.createDataFrame(
        [(rid, "t", 0, rid, None, payload.encode()) for rid, payload in rows],
        CHAT_RECORDS).withColumn("broker_ts", F.current_timestamp())


def test_restart_and_blocklist_edit(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, chk, bl_dir = f"{base}/in", f"{base}/out", f"{base}/chk", f"{base}/blocklist"
    # made-up chat payloads
    _records(spark, [(1, '{"text": "Buy cheap followers!"}'), (2, '{"text": "hello"}')]).write.parquet(f"{src}/1")
    empty = spark.createDataFrame([], BLOCKLIST)
    empty.write.parquet(f"{bl_dir}/v0")
    source = jobs.Source(path=f"{src}/*")

    def run():
        jobs.run_detector(lambda bl, trigger: jobs.screen_exact_stream(spark, source, bl, out, chk, trigger),
                          lambda: spark.read.schema(BLOCKLIST).parquet(f"{bl_dir}/*"))

    run()
    first = {r["record_id"]: r["status"] for r in spark.read.parquet(out).collect()}
    assert first == {1: "Allowed", 2: "Allowed"}
    run()  # nothing new: a rerun adds no rows
    assert spark.read.parquet(out).count() == 2
    spark.createDataFrame([(1, "buy cheap followers", "admin", None, None, None)], BLOCKLIST).write.parquet(
        f"{bl_dir}/v1")
    _records(spark, [(3, '{"text": "BUY cheap followers"}')]).write.parquet(f"{src}/2")
    run()
    final = {r["record_id"]: r["status"] for r in spark.read.parquet(out).collect()}
    assert final == {1: "Allowed", 2: "Allowed", 3: "Blocked"}


def test_blocklist_edit_between_queued_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    # made-up chat payloads: three files wait, and each micro-batch takes one
    for i in range(3):
        _records(spark, [(i, '{"text": "Buy cheap followers!"}')]).coalesce(1).write.mode("append").parquet(f"{base}/in")
    reads = []

    def current():
        reads.append(1)
        entries = [(1, "buy cheap followers", "admin", None, None, None)] if len(reads) > 1 else []
        return spark.createDataFrame(entries, BLOCKLIST)

    source = jobs.Source(path=f"{base}/in", max_per_trigger=1)
    jobs.run_detector(lambda bl, trigger: jobs.screen_exact_stream(spark, source, bl, f"{base}/out", f"{base}/chk", trigger),
                      current)
    found = sorted(r["status"] for r in spark.read.parquet(f"{base}/out").collect())
    assert found == ["Allowed", "Blocked", "Blocked"]


def test_monitor_restart_neither_loses_nor_double_counts(spark, data_dir):
    base = tempfile.mkdtemp(prefix="monitor-test-")
    log = spark.read.parquet(f"{data_dir}/sf0.001/comment_log.parquet")
    halves = log.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{base}/log/1")
    name = "monitor_restart_test"
    jobs.live_dashboard_stream(spark, f"{base}/log/*", name, f"{base}/chk").awaitTermination()
    first = spark.table(name).first()
    assert first["total_count"] == halves[0].count()
    halves[1].write.parquet(f"{base}/log/2")
    jobs.live_dashboard_stream(spark, f"{base}/log/*", name + "_2", f"{base}/chk").awaitTermination()
    again = spark.table(name + "_2").first()
    assert again["total_count"] == log.count()
    assert again["blocked_count"] == log.filter(F.col("status") == "Blocked").count()


def test_hybrid_stream_is_union_of_detectors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["record_id"]: r["status"] for r in JOBS["screen_exact"](spark, root).collect()}
    similar = {r["record_id"]: r["status"] for r in JOBS["screen_similar_stream"](spark, root).collect()}
    hybrid = JOBS["screen_hybrid_stream"](spark, root).collect()
    assert len(hybrid) == len(exact)
    for r in hybrid:
        want = "Blocked" if "Blocked" in (exact[r["record_id"]], similar[r["record_id"]]) else "Allowed"
        assert r["status"] == want
        assert r["exact_hit"] == (exact[r["record_id"]] == "Blocked")


def test_normalizer_matches_python(spark, data_dir):
    import json
    import re

    from tests.test_decode import reference

    root = f"{data_dir}/odd"
    sep = re.compile(r"[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+")
    raw = spark.read.parquet(f"{root}/chat_records.parquet").select("record_id", "value").collect()
    want = {}
    for r in raw:
        value = None if r["value"] is None else bytes(r["value"])
        state, fields = reference(value)
        if state == "empty":
            continue
        user_id, username, text = fields if state == "ok" else (None, None, None)
        key = None if text is None else sep.sub(" ", text.lower()).strip(" ")
        payload = {k: v for k, v in (("user_id", user_id), ("username", username), ("text", text),
                                     ("processed_text", key)) if v is not None}
        want[r["record_id"]] = (user_id, username, text, key, payload)
    got = {r["record_id"]: (r["user_id"], r["username"], r["text"], r["processed_text"], json.loads(r["processed_json"]))
           for r in JOBS["normalize_stream"](spark, root).collect()}
    assert got == want
