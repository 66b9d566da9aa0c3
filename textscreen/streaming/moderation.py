"""Live moderation: screen chat as it arrives by all that is on the blocklist or was taught by then.

The job runs until it is told to stop, in two steps for each micro-batch. First new records are
decoded into an inbox. Then the blocklist and the moderators' actions are read afresh, and what
lies in the inbox is screened and appended to the log. So the rules are never older than the
records that they apply to. Both steps are streaming queries that go on from their checkpoints:
with a file sink every record gets exactly one log row, over stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.operators.rules import match_as_of, taught_keys, timed_rules
from textscreen.schemas import MESSAGE_FIELDS
from textscreen.sources.messages import decode_messages
from textscreen.streaming.jobs import DETECTOR_CAP, SINGLE_BATCH, Source, append_stream, finish_batch, read_records


@dataclass
class Sink:
    """Where log rows go: a folder in ``fmt``, or a broker topic named in ``options``."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def admit_records(spark: SparkSession, source: Source, folder: str) -> bool:
    """Decode the next micro-batch into the inbox; whether there was one."""
    messages = decode_messages(read_records(spark, source, DETECTOR_CAP), keep=("record_id", "broker_ts"))
    return finish_batch(append_stream(messages, f"{folder}/inbox", f"{folder}/admitted", SINGLE_BATCH))


def screen_inbox(spark: SparkSession, rules: DataFrame, sink: Sink, folder: str) -> None:
    """One log row for each message in the inbox, by the rules in force at its arrival."""
    fields = ", ".join(f"{c} string" for c in MESSAGE_FIELDS)
    messages = spark.readStream.schema(f"record_id bigint, broker_ts timestamp, {fields}").parquet(f"{folder}/inbox")
    now = F.current_timestamp()
    rows = match_as_of(messages, rules).select("record_id", *MESSAGE_FIELDS, "status", "learned",
                                               now.alias("created_at"), now.alias("updated_at"))
    if sink.fmt == "kafka":
        rows = rows.select(F.col("record_id").cast("string").alias("key"), F.to_json(F.struct("*")).alias("value"))
    finish_batch(append_stream(rows, sink.path, f"{folder}/screened", SINGLE_BATCH, sink.fmt, sink.options))


def moderate_live_chat(spark: SparkSession, source: Source, read: Callable[[str], DataFrame], sink: Sink, folder: str,
                       stop: Event | None = None, interval: float = 1.0) -> None:
    """Screen records until ``stop`` is set; without it, until none is left.

    ``read(name)`` gives a fresh read of ``blocklist``, ``mod_actions`` or ``comment_log``, in
    whatever format they are kept. ``folder`` holds the job's own state: checkpoints, inbox and
    what moderators taught. With no new records the job looks again after ``interval`` seconds.
    """
    restarted = True  # an earlier run may have left messages in the inbox
    while stop is None or not stop.is_set():
        admitted = admit_records(spark, source, folder)
        if admitted or restarted:
            taught = taught_keys(spark, read("mod_actions"), read("comment_log"), f"{folder}/lessons")
            try:
                screen_inbox(spark, timed_rules(read("blocklist"), taught), sink, folder)
            except AnalysisException as missing:
                if admitted or missing.getCondition() != "PATH_NOT_FOUND":  # no record has ever come
                    raise
        restarted = False
        if not admitted:
            if stop is None:
                return
            stop.wait(interval)
