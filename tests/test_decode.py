"""Payload decoding agrees with Python's strict JSON parser on every stored record."""

from __future__ import annotations

import json

import pytest

from textscreen.sources.messages import decode_messages, quarantine_records
from textscreen.sources.tables import read_table

FIELDS = ("user_id", "username", "text")


def _reject_constant(name):
    raise ValueError(name)


def reference(value: bytes | None):
    """(state, fields) of one payload by Python's standard library."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    fields = []
    for name in FIELDS:
        v = obj.get(name)
        if v is None or isinstance(v, str):
            fields.append(v)
        elif isinstance(v, bool):
            fields.append("true" if v else "false")
        elif isinstance(v, int):
            fields.append(str(v))
        else:
            fields.append(json.dumps(v, separators=(",", ":")))
    if all(f is None for f in fields):
        return "no_fields", None
    return "ok", tuple(fields)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_dir, scale):
    records = read_table(spark, f"{data_dir}/{scale}", "chat_records")
    raw = {r["record_id"]: r["value"] for r in records.select("record_id", "value").collect()}
    want_ok = {}
    want_bad = {}
    for rid, value in raw.items():
        state, fields = reference(None if value is None else bytes(value))
        if state == "ok":
            want_ok[rid] = fields
        else:
            want_bad[rid] = state
    got_ok = {r["record_id"]: (r["user_id"], r["username"], r["text"])
              for r in decode_messages(records).collect()}
    got_bad = {r["record_id"]: r["reason"] for r in quarantine_records(records).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad
    assert not set(got_ok) & set(got_bad)


def test_decode_edge_payloads(spark):
    # made-up payloads covering each outcome
    values = [b'{"user_id": 7, "text": "hi"}', b'{"text": "x"} trailing', b"{'text': 'x'}", b"[1]", b"null",
              b"", None, b"{}", b'{"channel": "c"}', b'{"text": "caf\xff"}', b'  {"text": "ws"}\n']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value binary")
    df = df.withColumn("broker_ts", df["record_id"].cast("timestamp"))
    ok = {r["record_id"]: (r["user_id"], r["text"]) for r in decode_messages(df).collect()}
    bad = {r["record_id"]: r["reason"] for r in quarantine_records(df).collect()}
    assert ok == {0: ("7", "hi"), 10: (None, "ws")}
    assert bad == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "empty", 6: "empty",
                   7: "no_fields", 8: "no_fields", 9: "malformed"}


def published(value: bytes | None):
    """The producer's payload for one raw line, by Python's standard library (None: no row)."""
    if value is None or len(value) == 0:
        return None
    line = value.decode("utf-8", errors="replace")
    if line.strip(" \t\n\r\x0b\x0c") == "":
        return None
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return {}
    if not isinstance(obj, dict):
        return {}
    out = {}
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        if isinstance(v, str):
            out[name] = v
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        elif isinstance(v, int):
            out[name] = str(v)
        else:
            out[name] = json.dumps(v, separators=(",", ":"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_matches_python(spark, data_dir, scale):
    from textscreen.sources.messages import encode_lines

    records = read_table(spark, f"{data_dir}/{scale}", "chat_records").select("record_id", "value")
    want = {}
    for r in records.collect():
        payload = published(None if r["value"] is None else bytes(r["value"]))
        if payload is not None:
            want[r["record_id"]] = payload
    got = {r["record_id"]: json.loads(r["value_json"]) for r in encode_lines(records).collect()}
    assert got == want


def test_each_payload_is_checked_once(spark, data_dir):
    plan = decode_messages(read_table(spark, f"{data_dir}/sf0.001", "chat_records"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lengthOfJsonArray") == 2


def test_one_object_and_nothing_else(spark):
    # payloads made up for the test, broken on purpose so that they close a surrounding array early
    good = [b'{"text": "a]"}', b' \t\r\n{"text": "[a"} ', b'{"text": "b", "tags": [1]}']
    bad = [b'{"text": "a"}, 5]', b'{"text": "a"}]', b'{"text":"a"},{}]{}', b'{"text": "a"},', b'{"text": "a"}, {}', b'[{"text": "a"}]', b'"text"', b'{"text": "a"']
    records = spark.createDataFrame(list(enumerate([*good, *bad])), "record_id long, value binary")
    assert sorted(r["record_id"] for r in decode_messages(records).collect()) == [0, 1, 2]
