"""Live jobs: rules apply from the time they came about, restarts lose and repeat nothing, and
stored parts that no action concerns stay as they are."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import pytest

from textscreen.jobs import JOBS
from textscreen.plans.common import accounts, comment_log, mod_actions
from textscreen.plans.maintenance import LOG_COLUMNS
from textscreen.schemas import ACCOUNTS, BLOCKLIST, CHAT_RECORDS, COMMENT_LOG, MOD_ACTIONS
from textscreen.streaming import live_log, trailing_hour
from textscreen.streaming.jobs import Source, read_log_stream
from textscreen.streaming.moderation import Sink, moderate_live_chat

NOON = datetime(2025, 3, 3, 12)


def at(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def chat(spark, tmp_path):
    """Made-up chat, entries and actions that a test can add to while the job runs."""
    class Chat:
        log, sink = f"{tmp_path}/out", Sink(f"{tmp_path}/out")

        def say(self, *records):
            rows = [(i, "chat", 0, i, at(minute), f'{{"text": "{text}"}}'.encode()) for i, minute, text in records]
            spark.createDataFrame(rows, CHAT_RECORDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/chat")

        def block(self, action_id, comment_id, minute):
            spark.createDataFrame([(action_id, comment_id, "mod", " Block", at(minute))], MOD_ACTIONS).write.mode("append").parquet(
                f"{tmp_path}/mod_actions")

        def read(self, name):
            return spark.read.schema({"blocklist": BLOCKLIST, "mod_actions": MOD_ACTIONS, "comment_log": COMMENT_LOG}[name]).parquet(
                f"{tmp_path}/{name}")

        def run(self, **kwargs):
            moderate_live_chat(spark, Source(path=f"{tmp_path}/chat", max_per_trigger=1), self.read, self.sink, f"{tmp_path}/chk", **kwargs)

        def verdicts(self):
            return sorted((r["record_id"], r["status"], r["learned"]) for r in
                          spark.read.schema("record_id long, status string, learned boolean").parquet(self.log).collect())

    spark.createDataFrame([(1, "Old rule", "system", None, None, None), (2, "new rule", "admin", None, at(30), None)], BLOCKLIST).write.parquet(
        f"{tmp_path}/blocklist")
    comments = [("a", "u", "n", "Buy  NOW!", "Allowed", NOON, NOON, None), ("b", "u", "n", " ", "Allowed", NOON, NOON, None)]
    spark.createDataFrame(comments, COMMENT_LOG).write.parquet(f"{tmp_path}/comment_log")
    spark.createDataFrame([], MOD_ACTIONS).write.parquet(f"{tmp_path}/mod_actions")
    return Chat()


def test_rules_apply_from_their_time_on(chat):
    chat.say((1, 1, "buy now"), (2, 1, "old RULE"), (3, 29, "new rule"), (4, 30, "new rule"))
    chat.run()
    first = [(1, "Allowed", False), (2, "Blocked", False), (3, "Allowed", False), (4, "Blocked", False)]
    assert chat.verdicts() == first
    chat.block(1, "a", 40)
    chat.block(2, "b", 0)  # a blank text teaches nothing
    chat.block(3, "unknown", 0)
    chat.say((5, 41, "buy now"), (6, 39, "buy now"), (7, 41, ""))  # one arrives late
    chat.run()
    chat.run()  # nothing new
    assert chat.verdicts() == [*first, (5, "Blocked", True), (6, "Allowed", False), (7, "Allowed", False)]


def test_runs_until_stopped(chat):
    stop = Event()
    chat.say((1, 1, "buy now"))
    job = Thread(target=chat.run, kwargs={"stop": stop, "interval": 0.1})
    job.start()

    def wait_for(n):
        limit = time.monotonic() + 60
        while not Path(chat.log, "_spark_metadata").exists() or len(chat.verdicts()) < n:
            assert job.is_alive() and time.monotonic() < limit
            time.sleep(0.2)

    try:
        wait_for(1)
        chat.block(1, "a", 2)
        chat.say((2, 3, "buy now"))
        wait_for(2)
    finally:
        stop.set()
        job.join(60)
    assert not job.is_alive() and chat.verdicts() == [(1, "Allowed", False), (2, "Blocked", True)]


def test_actions_in_any_order_and_batches(spark, data_dir, tmp_path):
    """Shuffled actions with copies, over several batches, give the bulk job's log."""
    root = f"{data_dir}/sf0.001"
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    rows = [tuple(r) for r in actions.collect()] * 2
    random.Random(1).shuffle(rows)
    for i in range(3):
        spark.createDataFrame(rows[i::3], MOD_ACTIONS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/actions")
    live_log.keep_log_current(spark, Source(path=f"{tmp_path}/actions", max_per_trigger=1), log, lambda: accounts(spark, root),
                              f"{tmp_path}/log", f"{tmp_path}/chk", buckets=4)
    bulk, live = JOBS["apply_moderator_actions"](spark, root), live_log.current_log(spark, f"{tmp_path}/log")
    assert sorted(map(repr, live.select(*LOG_COLUMNS).collect())) == sorted(map(repr, bulk.select(*LOG_COLUMNS).collect()))
    rejected = live_log.rejected_actions(spark, f"{tmp_path}/log").select("action_id", "reason").collect()
    assert sorted(rejected) == sorted(JOBS["rejected_actions"](spark, root).select("action_id", "reason").collect())


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    log = spark.createDataFrame([(str(i), "u", "n", "t", "Allowed", NOON, NOON, None) for i in range(50)], COMMENT_LOG)
    people = spark.createDataFrame([("m", "Mo", "mo@mail.example", "admin", NOON)], ACCOUNTS)  # made up
    files, folder = f"{tmp_path}/actions", f"{tmp_path}/log"

    def act(*actions):
        spark.createDataFrame([(i, c, who, kind, at(i)) for i, c, who, kind in actions], MOD_ACTIONS).write.mode("append").parquet(files)

    def stored():
        """The files of each bucket."""
        return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in Path(folder, "current").glob("bucket=*")}

    def run():
        live_log.keep_log_current(spark, Source(path=files), log, lambda: people, folder, f"{tmp_path}/chk", buckets=8)

    act((3, "7", "m", "block"), (4, "8", "m", "delete"), (5, "9", None, "block"))
    run()
    before = stored()
    run()
    assert stored() == before
    act((2, "7", "m", "unblock"), (6, "none", "m", "block"))  # older than what decided, and unknown
    run()
    concerned = {f"bucket={r[0]}" for r in spark.createDataFrame([("7",), ("none",)], "comment_id string").select(live_log._bucket(8)).collect()}
    after = stored()
    assert {b for b in before if before[b] != after[b]} == concerned & before.keys() and before.keys() - concerned
    rows = {r["comment_id"]: (r["status"], r["blocked_by"], r["blocked_at"]) for r in live_log.current_log(spark, folder).collect()}
    assert len(rows) == 49 and rows["7"] == ("Blocked", "Mo", at(3)) and rows["9"] == ("Blocked", None, at(5))
    assert {v for k, v in rows.items() if k not in "79"} == {("Allowed", None, None)}


@pytest.mark.parametrize("small", [True, False])
def test_actions_are_judged_once_and_few_move_no_rows(spark, tmp_path, monkeypatch, small):
    log = spark.createDataFrame([(str(i), None, None, None, None, None, None, i) for i in range(6)], COMMENT_LOG)
    # made up; one account is stored twice
    people = spark.createDataFrame([("m", "Mo", "mo@mail.example", "admin", NOON)] * 2 + [("n", None, "n@mail.example", None, NOON)], ACCOUNTS)
    acts = [(1, "0", "m", "block"), (1, "0", "m", "block"), (2, "1", "n", "block"), (3, "2", None, " BLOCK "), (4, "3", "x", "delete"),
            (5, "4", "m", None), (6, "none", "m", "block")]
    spark.createDataFrame([(i, c, who, kind, at(i)) for i, c, who, kind in acts], MOD_ACTIONS).write.parquet(f"{tmp_path}/actions")
    plans, reads, write = {}, {}, live_log._write

    def watched(rows, folder):
        name = Path(folder).name
        plans[name], reads[name] = rows._jdf.queryExecution().optimizedPlan().toString(), rows.inputFiles()
        write(rows, folder)

    monkeypatch.setattr(live_log, "_write", watched)
    monkeypatch.setattr(live_log, "actions_are_small", lambda actions: small)
    live_log.keep_log_current(spark, Source(path=f"{tmp_path}/actions"), log, lambda: people, f"{tmp_path}/log", f"{tmp_path}/chk", buckets=2)
    assert not any("/log/start/" in f or "/log/journal/" in f for f in reads["rejected"])
    assert ("RepartitionByExpression" in plans["current"]) is not small
    rows = [(r["comment_id"], r["status"], r["blocked_by"], r["blocked_at"]) for r in live_log.current_log(spark, f"{tmp_path}/log").collect()]
    assert sorted(rows) == [("0", "Blocked", "Mo", at(1))] * 2 + [("1", "Blocked", None, at(2)), ("2", "Blocked", None, at(3)),
                                                                  ("4", None, None, None), ("5", None, None, None)]
    rejected = live_log.rejected_actions(spark, f"{tmp_path}/log").select("action_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(5, "unknown_action"), (6, "unknown_comment")]


def test_actions_left_over_from_a_broken_run(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([("7", "u", "n", "t", "Allowed", NOON, NOON, None)], COMMENT_LOG)
    people = spark.createDataFrame([], ACCOUNTS)
    spark.createDataFrame([(1, "7", None, "block", at(1))], MOD_ACTIONS).write.parquet(f"{tmp_path}/actions")

    def run():
        live_log.keep_log_current(spark, Source(path=f"{tmp_path}/actions"), log, lambda: people, f"{tmp_path}/log", f"{tmp_path}/chk")

    with monkeypatch.context() as broken:
        broken.setattr(live_log, "work_in_actions", lambda *args: [])  # the journal is written, then the job dies
        run()
    assert live_log.current_log(spark, f"{tmp_path}/log").first()["status"] == "Allowed"
    run()
    assert live_log.current_log(spark, f"{tmp_path}/log").first()["status"] == "Blocked"


def test_minutes_add_up_over_restarts(spark, tmp_path):
    def arrive(*minutes):
        rows = [(str(m), "u", "n", "t", "Blocked" if m % 2 else None, None if m < 0 else at(m), None, None) for m in minutes]
        spark.createDataFrame(rows, COMMENT_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        trailing_hour.count_minutes(read_log_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/sums", f"{tmp_path}/chk").awaitTermination()

    arrive(0, 5, 61, -1)
    arrive(1)  # late
    found = {r["as_of"]: tuple(r)[1:] for r in trailing_hour.trailing_hours(spark, f"{tmp_path}/sums").collect()}
    assert found[at(1)] == (1, 0, 0) and found[at(2)] == (2, 1, 50) and found[at(60)] == (3, 2, 67)
    assert found[at(61)] == (2, 2, 100) and found[at(62)] == (2, 2, 100) and max(found) == at(121)
    assert sum(v[0] for v in found.values()) == 4 * 60
