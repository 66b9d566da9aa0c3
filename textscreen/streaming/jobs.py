"""Structured Streaming jobs built from the same operators as the batch jobs.

Records come from a broker topic (``fmt="kafka"``, capped by ``maxOffsetsPerTrigger``) or
from a folder of record files (capped by ``maxFilesPerTrigger``). Every job checkpoints, so a
restart after a stop resumes after the last committed micro-batch.

* Stateless jobs (normalizer, detectors) append to a file sink, whose commit log makes each
  micro-batch's output exactly-once: a replayed batch never adds rows twice.
* The blocklist is joined as a static side, which keeps the file list it had when the query
  started. Detectors are therefore stopped after each micro-batch and resumed from the
  checkpoint with a fresh read, so edits apply to all records that are read after them.
* Monitors keep running totals as streaming aggregates with their state in the checkpoint
  and publish the complete (small) result table on every trigger.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscreen.functions.metrics import half_up_percentage, utc_minute
from textscreen.functions.text import message_key
from textscreen.operators import minhash as minhash_ops
from textscreen.operators.exact import blocklist_keys
from textscreen.operators.similar import entry_token_sets, reaches, with_token_set
from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded
from textscreen.schemas import CHAT_RECORDS, COMMENT_LOG, MESSAGE_FIELDS
from textscreen.sources.messages import decode_payloads

NORMALIZER_CAP = 10
DETECTOR_CAP = 30
KAFKA_PARTITION_SHIFT = 40


@dataclass
class Source:
    """Where records come from: a folder of files in ``fmt`` or a broker topic.

    ``repartition`` spreads each micro-batch over that many tasks before decoding, for
    sources with fewer partitions (topic partitions, files) than the cluster has cores.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] | None = None
    max_per_trigger: int | None = None
    repartition: int | None = None


def read_records(spark: SparkSession, source: Source, default_cap: int) -> DataFrame:
    """Chat records as a stream with the stored record schema."""
    records = _read_records(spark, source, default_cap)
    return records.repartition(source.repartition) if source.repartition else records


def _read_records(spark: SparkSession, source: Source, default_cap: int) -> DataFrame:
    cap = str(source.max_per_trigger or default_cap)
    if source.fmt == "kafka":
        raw = (spark.readStream.format("kafka").options(**(source.options or {}))
               .option("maxOffsetsPerTrigger", cap).load())
        record_id = F.shiftleft(F.col("partition").cast("long"), KAFKA_PARTITION_SHIFT) + F.col("offset")
        return raw.select(record_id.alias("record_id"), "topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"), "value")
    reader = (spark.readStream.format(source.fmt).schema(CHAT_RECORDS)
              .options(**(source.options or {})).option("maxFilesPerTrigger", cap))
    return reader.load(stream_path(source.path))


def stream_path(path: str) -> str:
    """A file stream lists a folder; a single stored file is streamed through a glob that
    matches exactly that file."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(COMMENT_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(stream_path(path))


def append_stream(df: DataFrame, target: str | None, checkpoint: str, trigger: dict | None,
                  fmt: str = "parquet", options: dict[str, str] | None = None,
                  partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append").options(**(options or {}))
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if fmt == "kafka":
        return writer.start()
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(target)


# ---------------------------------------------------------------- normalizer

def normalized(records: DataFrame) -> DataFrame:
    """Records with a non-empty value: decoded fields (all null when malformed), the key and
    the processed JSON payload with null fields omitted."""
    decoded = decode_payloads(records.select("record_id", "value"))
    kept = decoded.filter(F.col("payload_state") != "empty")
    keyed = kept.withColumn("processed_text", message_key("text"))
    payload = F.to_json(F.struct(*MESSAGE_FIELDS, "processed_text"))
    return keyed.select("record_id", *MESSAGE_FIELDS, "processed_text", payload.alias("processed_json"))


def normalize_stream(spark: SparkSession, source: Source, target: str, checkpoint: str,
                     trigger: dict | None = None, sink_fmt: str = "parquet",
                     sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Normalizer job: decode, add the key, publish processed records."""
    out = normalized(read_records(spark, source, NORMALIZER_CAP))
    if sink_fmt == "kafka":
        out = out.select(F.col("record_id").cast("string").alias("key"), F.col("processed_json").alias("value"))
    return append_stream(out, target, checkpoint, trigger, sink_fmt, sink_options)


# ---------------------------------------------------------------- detectors

def _decoded(records: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    decoded = decode_payloads(records.select(*keep, "value"))
    return decoded.filter(F.col("payload_state") == "ok").select(*keep, *MESSAGE_FIELDS)


def _log_rows(df: DataFrame, status: F.Column, extra: tuple[str, ...] = ()) -> DataFrame:
    now = F.current_timestamp()
    return df.select("record_id", *MESSAGE_FIELDS, *extra, status.alias("status"),
                     now.alias("created_at"), now.alias("updated_at"))


def screened_exact(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Stream-static left join of message keys to the (unique) blocklist keys."""
    keys = broadcast_if_bounded(
        blocklist_keys(blocklist).select(F.col("key").alias("processed_text"), F.lit(True).alias("_hit")), WIDE_ROWS)
    keyed = messages.withColumn("processed_text", message_key("text"))
    return keyed.join(keys, "processed_text", "left").withColumn("exact_hit", F.coalesce("_hit", F.lit(False)))


def minhash_index(blocklist: DataFrame, num_tables: int = minhash_ops.DEFAULT_TABLES) -> DataFrame:
    """``tbl, h, cands``: the entries whose signature holds ``h`` in table ``tbl``."""
    entries = entry_token_sets(blocklist)
    exploded = entries.select("entry_id", "e_tset",
                              F.posexplode(minhash_ops.signature("e_tset", num_tables)).alias("tbl", "h"))
    return exploded.groupBy("tbl", "h").agg(F.collect_list(F.struct("entry_id", "e_tset")).alias("cands"))


def screened_minhash(messages: DataFrame, blocklist: DataFrame, num_tables: int = minhash_ops.DEFAULT_TABLES,
                     threshold: str = "0.65") -> DataFrame:
    """Per message: the exact Jaccard of the best MinHash candidate, without aggregation.

    The index has one row per ``(table, value)``, so one left join per table adds exactly
    one candidate list to each message and the stream stays stateless.
    """
    index = broadcast_if_bounded(minhash_index(blocklist, num_tables), WIDE_ROWS)
    df = with_token_set(messages, "text").withColumn("_sig", minhash_ops.signature("tset", num_tables))
    lists = []
    for i in range(num_tables):
        side = index.filter(F.col("tbl") == i).select(F.col("h").alias(f"_h{i}"), F.col("cands").alias(f"_c{i}"))
        df = df.withColumn(f"_h{i}", F.col("_sig")[i]).join(side, f"_h{i}", "left")
        lists.append(F.coalesce(F.col(f"_c{i}"), F.array()))
    cands = F.array_distinct(F.concat(*lists))
    scored = F.transform(cands, lambda c: F.struct(
        (F.size(F.array_intersect(F.col("tset"), c["e_tset"]))
         / F.size(F.array_union(F.col("tset"), c["e_tset"]))).alias("sim"),
        F.size(F.array_intersect(F.col("tset"), c["e_tset"])).alias("shared"),
        F.size(F.array_union(F.col("tset"), c["e_tset"])).alias("union"),
        (-c["entry_id"]).alias("neg_id")))
    best = F.array_max(scored)
    out = df.withColumn("_best", best)
    similarity = F.when(F.col("_best.shared") > 0, F.col("_best.sim")).otherwise(F.lit(0.0))
    hit = F.coalesce((F.col("_best.shared") > 0) & reaches(F.col("_best.shared"), F.col("_best.union"), threshold),
                     F.lit(False))
    drop = ["_sig", "_best", "tset"] + [f"_h{i}" for i in range(num_tables)] + [f"_c{i}" for i in range(num_tables)]
    return (out.withColumn("similarity", similarity.cast("double")).withColumn("similar_hit", hit)
            .withColumn("best_entry_id", F.when(hit, -F.col("_best.neg_id"))).drop(*drop))


def screened_as_of_arrival(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Match each message only against entries created at or before its ``broker_ts``."""
    keyed = (blocklist.filter(F.col("text").isNotNull())
             .select("entry_id", "created_at", message_key("text").alias("processed_text"))
             .filter(F.length("processed_text") > 0))
    versions = broadcast_if_bounded(
        keyed.groupBy("processed_text").agg(F.collect_list(F.struct("created_at", "entry_id")).alias("_v")), WIDE_ROWS)
    joined = messages.withColumn("processed_text", message_key("text")).join(versions, "processed_text", "left")
    present = F.filter(F.coalesce(F.col("_v"), F.array()),
                       lambda e: e["created_at"].isNull() | (e["created_at"] <= F.col("broker_ts")))
    matched = F.array_min(F.transform(present, lambda e: e["entry_id"]))
    return joined.withColumn("matched_entry_id", matched).drop("_v")


def screen_exact_stream(spark: SparkSession, source: Source, blocklist: DataFrame, target: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Exact-key detector: one moderation log row per decoded message."""
    msgs = _decoded(read_records(spark, source, DETECTOR_CAP))
    screened = screened_exact(msgs, blocklist)
    status = F.when(F.col("exact_hit"), F.lit("Blocked")).otherwise(F.lit("Allowed"))
    return append_stream(_log_rows(screened, status), target, checkpoint, trigger)


def screen_similar_stream(spark: SparkSession, source: Source, blocklist: DataFrame, target: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Similarity detector: MinHash candidates, exact Jaccard, block at 0.65."""
    msgs = _decoded(read_records(spark, source, DETECTOR_CAP))
    screened = screened_minhash(msgs, blocklist)
    status = F.when(F.col("similar_hit"), F.lit("Blocked")).otherwise(F.lit("Allowed"))
    return append_stream(_log_rows(screened, status, ("similarity",)), target, checkpoint, trigger)


def screen_hybrid_stream(spark: SparkSession, source: Source, blocklist: DataFrame, target: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Both detectors in one stream: blocked on an exact key hit or a MinHash candidate with
    Jaccard at least 0.65; one log row per decoded message."""
    msgs = _decoded(read_records(spark, source, DETECTOR_CAP))
    screened = screened_minhash(screened_exact(msgs, blocklist), blocklist)
    status = F.when(F.col("exact_hit") | F.col("similar_hit"), F.lit("Blocked")).otherwise(F.lit("Allowed"))
    return append_stream(_log_rows(screened, status, ("exact_hit", "similarity")), target, checkpoint, trigger)


def screen_as_of_arrival_stream(spark: SparkSession, source: Source, blocklist: DataFrame, target: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Exact-key detector against the blocklist as it stood when each record arrived."""
    msgs = _decoded(read_records(spark, source, DETECTOR_CAP), keep=("record_id", "broker_ts"))
    screened = screened_as_of_arrival(msgs, blocklist)
    status = F.when(F.col("matched_entry_id").isNotNull(), F.lit("Blocked")).otherwise(F.lit("Allowed"))
    out = screened.select("record_id", "broker_ts", "processed_text", status.alias("status"), "matched_entry_id")
    return append_stream(out, target, checkpoint, trigger)


#: A trigger that fires once and then not again before the query is stopped.
SINGLE_BATCH = {"processingTime": "365 days"}


def finish_batch(query: StreamingQuery) -> bool:
    """Stop a query started with ``SINGLE_BATCH`` after its batch; whether it read anything."""
    while query.isActive and query.status["message"] != "Waiting for next trigger":
        time.sleep(0.02)
    if failure := query.exception():
        raise failure
    batches = query.recentProgress
    query.stop()
    return any(source.startOffset != source.endOffset for batch in batches for source in batch.sources)


def run_detector(start, blocklist_loader) -> None:
    """Run a detector until no record is left, with a fresh blocklist for each micro-batch.

    ``start(blocklist, trigger) -> StreamingQuery`` starts the detector from its checkpoint;
    ``blocklist_loader()`` returns a fresh read of the current blocklist. Every query is
    stopped after one micro-batch, so edits reach all records that are read after them.
    """
    while finish_batch(start(blocklist_loader(), SINGLE_BATCH)):
        pass


# ---------------------------------------------------------------- monitors

def minute_counts(records: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per UTC minute of broker time: records, decodable messages and exact-key blocks."""
    decoded = decode_payloads(records.select("record_id", "broker_ts", "value"))
    is_msg = F.col("payload_state") == "ok"
    keys = broadcast_if_bounded(blocklist_keys(blocklist).select(F.col("key").alias("_k"), F.lit(True).alias("_hit")),
                                WIDE_ROWS)
    keyed = decoded.withColumn("_key", F.when(is_msg, message_key("text")))
    joined = keyed.join(keys, keyed["_key"] == keys["_k"], "left")
    return joined.groupBy(utc_minute("broker_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_msg).alias("messages"),
        F.count_if(is_msg & F.coalesce(F.col("_hit"), F.lit(False))).alias("blocked"))


def stream_minute_counts(spark: SparkSession, source: Source, blocklist: DataFrame, query_name: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Throughput monitor; late records count in their own minute whenever they arrive."""
    counts = minute_counts(read_records(spark, source, DETECTOR_CAP), blocklist)
    return (counts.writeStream.outputMode("complete").format("memory").queryName(query_name)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def dashboard_totals(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("total_count"),
                   F.count_if(F.coalesce(F.col("status") == "Blocked", F.lit(False))).alias("blocked_count"))


def live_dashboard_stream(spark: SparkSession, log_path: str, query_name: str, checkpoint: str,
                          trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Running total and blocked counts of the moderation log as rows stream in."""
    totals = dashboard_totals(read_log_stream(spark, log_path, fmt))
    return (totals.writeStream.outputMode("complete").format("memory").queryName(query_name)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def with_percentage(totals: DataFrame) -> DataFrame:
    return totals.select("total_count", "blocked_count",
                         half_up_percentage("blocked_count", "total_count").alias("blocked_percentage"))
