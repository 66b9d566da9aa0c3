"""Screening jobs over incoming chat records: decoding, keys, tokens, both detectors,
their Bloom and MinHash variants, and audits comparing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.metrics import half_up_percentage, utc_instant
from textscreen.functions.text import message_key, token_array, undisguised
from textscreen.operators import bloom as bloom_ops
from textscreen.operators import minhash as minhash_ops
from textscreen.operators.exact import blocklist_keys as keys_of
from textscreen.operators.exact import exact_status, match_exact, with_key
from textscreen.operators.misspellings import corrected_hits
from textscreen.operators.phrases import phrases_in
from textscreen.operators.similar import (
    distinct_entries,
    distinct_sets,
    entry_token_sets,
    reaches,
    similar_pairs as similar_pairs_of,
    with_set_key,
    with_token_set,
)
from textscreen.plans.common import accounts, blocklist, chat_records, messages, screen_texts, verdict
from textscreen.operators.setsim import similar_set_pairs
from textscreen.operators.sizing import WIDE_ROWS, broadcast_if_bounded
from textscreen.sources.messages import decode_messages, encode_lines, encode_messages, publish, quarantine_records, read_messages

NUM_FEATURES = 1 << 18


def decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed messages from raw broker records: ``record_id, user_id, username, text``."""
    return messages(spark, root)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records decoding drops, with ``reason`` empty / malformed / no_fields."""
    return quarantine_records(chat_records(spark, root))


def publish_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Producer output: each non-blank raw line re-encoded as ``{user_id, username, text}``."""
    return encode_lines(chat_records(spark, root).select("record_id", "value"))


def write_quarantine(spark: SparkSession, root: str, target: str) -> str:
    """Write the quarantined records as their own table at ``target`` (a new location)."""
    quarantine(spark, root).write.mode("errorifexists").parquet(target)
    return target


def publish_job(spark: SparkSession, lines_path: str, target: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Producer job: read JSON Lines with the explicit three-field schema and publish each
    message as one JSON payload to a broker topic (``fmt="kafka"``) or a folder."""
    encoded = encode_messages(read_messages(spark, lines_path), name="value").select("value")
    publish(encoded, target, fmt, options)


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """``record_id, tokens``: key split on spaces, short tokens and stop words removed."""
    return messages(spark, root).select("record_id", token_array(message_key("text")).alias("tokens"))


def term_frequencies(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse term-count vectors of each message's tokens, ``num_features`` buckets wide.

    A token's bucket is ``pmod(hash(token), num_features)`` (Murmur3); counts per bucket are
    computed inside each row, so the job needs no shuffle.
    """
    toks = tokens(spark, root).filter(F.size("tokens") > 0)
    buckets = F.transform("tokens", lambda t: F.pmod(F.hash(t), F.lit(num_features)))
    staged = toks.select("record_id", buckets.alias("b"))
    staged = staged.withColumn("term_indices", F.array_sort(F.array_distinct("b")))
    counts = F.transform("term_indices", lambda i: F.size(F.filter("b", lambda x: x == i)).cast("double"))
    return staged.select("record_id", F.lit(num_features).cast("int").alias("num_features"),
                         F.col("term_indices").cast("array<int>").alias("term_indices"),
                         counts.alias("term_counts"))


def signatures(spark: SparkSession, root: str) -> DataFrame:
    """Three-table MinHash signatures of message and entry token sets: ``kind, id, signature``."""
    msgs = with_token_set(messages(spark, root), "text").filter(F.size("tset") > 0)
    ents = entry_token_sets(blocklist(spark, root))
    m = msgs.select(F.lit("message").alias("kind"), F.col("record_id").alias("id"),
                    minhash_ops.signature("tset").alias("signature"))
    e = ents.select(F.lit("entry").alias("kind"), F.col("entry_id").alias("id"),
                    minhash_ops.signature("e_tset").alias("signature"))
    return m.unionByName(e)


def blocklist_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty blocklist keys: ``key, first_entry_id, entries``."""
    return keys_of(blocklist(spark, root))


def exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact screening: ``record_id, processed_text, status``."""
    keyed = with_key(messages(spark, root))
    return match_exact(keyed, keys_of(blocklist(spark, root))).select(
        "record_id", "processed_text", exact_status().alias("status"))


def bloom_build(spark: SparkSession, root: str) -> DataFrame:
    """The Bloom filter of blocklist keys: ``block, words, num_blocks``."""
    return bloom_ops.bloom_filter(keys_of(blocklist(spark, root)))


def _bloom_flagged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    keys = keys_of(blocklist(spark, root))
    keyed = bloom_ops.might_contain(with_key(messages(spark, root)), bloom_ops.bloom_filter(keys), "processed_text")
    return keyed.withColumn("bloom_hit", F.coalesce((F.length("processed_text") > 0) & F.col("bloom_hit"), F.lit(False))), keys


def bloom(spark: SparkSession, root: str) -> DataFrame:
    """Unconfirmed Bloom screening: ``record_id, processed_text, status``."""
    flagged, _ = _bloom_flagged(spark, root)
    return flagged.select("record_id", "processed_text", verdict(F.col("bloom_hit")).alias("status"))


def bloom_audit(spark: SparkSession, root: str) -> DataFrame:
    """False-positive rate of the unconfirmed Bloom detector over distinct message keys."""
    flagged, keys = _bloom_flagged(spark, root)
    distinct = (flagged.filter(F.length("processed_text") > 0)
                .groupBy("processed_text").agg(F.max("bloom_hit").alias("bloom_hit")))
    truth = broadcast_if_bounded(keys.select(F.col("key").alias("processed_text"), F.lit(True).alias("true_key")),
                                 WIDE_ROWS)
    joined = distinct.join(truth, "processed_text", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("true_key").isNotNull()).alias("true_hits"),
        F.count_if(F.col("bloom_hit") & F.col("true_key").isNull()).alias("false_positives"))
    negatives = F.col("distinct_keys") - F.col("true_hits")
    rate = F.when(negatives == 0, F.lit(0.0)).otherwise(F.col("false_positives") / negatives)
    return counts.select("distinct_keys", "true_hits", "false_positives", rate.cast("double").alias("fp_rate"))


def _scored(spark: SparkSession, root: str, hits_only: bool = False) -> DataFrame:
    return screen_texts(messages(spark, root), blocklist(spark, root), hits_only=hits_only)


def similar(spark: SparkSession, root: str) -> DataFrame:
    """Exact-Jaccard similarity screening: ``record_id, best_similarity, status``."""
    return _scored(spark, root).select("record_id", "best_similarity", verdict(F.col("similar_hit")).alias("status"))


def best_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Best entry per message: ``record_id, best_similarity, best_entry_id``."""
    return _scored(spark, root).select("record_id", "best_similarity", "best_entry_id")


def hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors: ``record_id, exact_hit, best_similarity, status``."""
    scored = _scored(spark, root)
    return scored.select("record_id", "exact_hit", "best_similarity",
                         verdict(F.col("exact_hit") | F.col("similar_hit")).alias("status"))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Message-entry pairs with Jaccard at least 0.65: ``record_id, entry_id, similarity``."""
    msgs = with_token_set(messages(spark, root), "text")
    return similar_pairs_of(msgs, entry_token_sets(blocklist(spark, root)), "record_id")


def _minhash_candidates(spark: SparkSession, root: str) -> DataFrame:
    msgs = with_token_set(messages(spark, root), "text")
    return minhash_ops.candidate_pairs(msgs, entry_token_sets(blocklist(spark, root)), "record_id")


def minhash_pairs(spark: SparkSession, root: str) -> DataFrame:
    """MinHash candidate pairs with exact similarity: ``record_id, entry_id, similarity``."""
    return _minhash_candidates(spark, root).select("record_id", "entry_id", "similarity")


def _minhash_scored(spark: SparkSession, root: str) -> DataFrame:
    msgs = with_token_set(messages(spark, root), "text")
    best = minhash_ops.score_messages(msgs, entry_token_sets(blocklist(spark, root)), "record_id")
    hit = F.coalesce(reaches(F.col("shared"), F.col("union")), F.lit(False))
    return best.select("record_id", "similarity", hit.alias("minhash_hit"))


def minhash(spark: SparkSession, root: str) -> DataFrame:
    """MinHash similarity screening: ``record_id, similarity, status``."""
    return _minhash_scored(spark, root).select("record_id", "similarity",
                                                verdict(F.col("minhash_hit")).alias("status"))


def minhash_recall(spark: SparkSession, root: str) -> DataFrame:
    """How many exactly similar messages the MinHash detector misses."""
    exact_side = _scored(spark, root, hits_only=True).select("record_id", "similar_hit")
    approx = _minhash_scored(spark, root).select("record_id", "minhash_hit")
    counts = exact_side.join(approx, "record_id").agg(
        F.count_if("similar_hit").alias("exact_blocked"),
        F.count_if("minhash_hit").alias("minhash_blocked"))
    recall = F.when(F.col("exact_blocked") == 0, F.lit(1.0)).otherwise(
        F.col("minhash_blocked") / F.col("exact_blocked"))
    return counts.select("exact_blocked", "minhash_blocked",
                         (F.col("exact_blocked") - F.col("minhash_blocked")).alias("missed"),
                         recall.cast("double").alias("recall"))


def entry_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per blocklist key: exact hits, distinct users and first and last hit time."""
    keys = keys_of(blocklist(spark, root))
    msgs = with_key(messages(spark, root, keep=("record_id", "broker_ts")))
    # keep only messages on a key (a join to the blocklist-sized key table) before grouping
    key_set = broadcast_if_bounded(keys.select(F.col("key").alias("processed_text")), WIDE_ROWS)
    on_key = msgs.join(key_set, "processed_text", "left_semi")
    hits = (on_key.groupBy(F.col("processed_text").alias("key"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("distinct_users"),
                 F.min("broker_ts").alias("first_hit"), F.max("broker_ts").alias("last_hit")))
    joined = keys.select("key").join(hits, "key", "left")
    return joined.select("key", F.coalesce("hits", F.lit(0)).alias("hits"),
                         F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
                         "first_hit", "last_hit")


def entry_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: messages it blocks by similarity (as best entry), users and mean score."""
    scored = _scored(spark, root, hits_only=True)
    blocked = scored.filter("similar_hit")
    return blocked.groupBy(F.col("best_entry_id").alias("entry_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("distinct_users"),
        F.avg("best_similarity").alias("mean_similarity"))


def admin_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per moderator: admin entries added, how many fire and how many messages they block."""
    bl = blocklist(spark, root)
    admin = (bl.filter((F.col("source") == "admin") & F.col("admin_id").isNotNull())
             .select("entry_id", "admin_id", message_key("text").alias("key")))
    admin_key_set = admin.filter(F.length("key") > 0).select("key").distinct()
    msg_keys = with_key(messages(spark, root)).select(F.col("processed_text").alias("key"))
    key_counts = (msg_keys.join(broadcast_if_bounded(admin_key_set, WIDE_ROWS), "key", "left_semi")
                  .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    fired = admin.join(key_counts, "key", "left")
    per_admin_entries = fired.groupBy("admin_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("n").isNotNull()).alias("firing_entries"))
    admin_keys = admin.filter(F.length("key") > 0).select("admin_id", "key").distinct()
    blocked = (admin_keys.join(key_counts, "key")
               .groupBy("admin_id").agg(F.sum("n").alias("messages_blocked")))
    names = accounts(spark, root).select("admin_id", "user_name")
    out = per_admin_entries.join(blocked, "admin_id", "left").join(names, "admin_id", "left")
    return out.select("admin_id", "user_name", "entries", "firing_entries",
                      F.coalesce("messages_blocked", F.lit(0)).cast("long").alias("messages_blocked"))


def entry_overlap(spark: SparkSession, root: str, threshold: str = "0.65") -> DataFrame:
    """Pairs of blocklist entries whose token sets reach Jaccard ``threshold``: redundant
    entries that screen the same messages. ``entry_id_a < entry_id_b``, with the similarity."""
    ents = entry_token_sets(blocklist(spark, root))
    found = similar_set_pairs(ents, "entry_id", "e_tset", threshold)
    sets = ents.select("entry_id", "e_tset")
    scored = (found.join(sets.withColumnRenamed("entry_id", "a").withColumnRenamed("e_tset", "sa"), "a")
              .join(sets.withColumnRenamed("entry_id", "b").withColumnRenamed("e_tset", "sb"), "b"))
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return scored.select(F.col("a").alias("entry_id_a"), F.col("b").alias("entry_id_b"),
                         sim.cast("double").alias("similarity"))


DEFAULT_STALE_SINCE = "2025-03-24 00:00:00"


def stale_entries(spark: SparkSession, root: str, since: str = DEFAULT_STALE_SINCE) -> DataFrame:
    """Blocklist entries that have blocked no incoming message since ``since``: candidates
    for removal.

    An entry blocks a message exactly when its key equals the message key, and by similarity
    when it is the message's best entry at Jaccard >= 0.65. One row per entry with a non-empty
    key or token set whose last hit (greatest broker time of either kind) is before ``since``
    or absent: ``entry_id, text, source, exact_hits, similar_hits, last_hit`` (hit counts
    over all time).
    """
    bl = blocklist(spark, root)
    scored = screen_texts(messages(spark, root, keep=("record_id", "broker_ts")), bl, hits_only=True)
    exact_hits = (scored.filter("exact_hit").groupBy(F.col("processed_text").alias("key"))
                  .agg(F.count(F.lit(1)).alias("exact_hits"), F.max("broker_ts").alias("exact_last")))
    similar_hits = (scored.filter("similar_hit").groupBy(F.col("best_entry_id").alias("entry_id"))
                    .agg(F.count(F.lit(1)).alias("similar_hits"), F.max("broker_ts").alias("similar_last")))
    entries = bl.select("entry_id", "text", "source", message_key("text").alias("key"))
    with_sets = entries.join(entry_token_sets(bl).select("entry_id", F.lit(True).alias("has_tokens")),
                             "entry_id", "left")
    screened = with_sets.filter((F.length("key") > 0) | F.col("has_tokens").isNotNull())
    joined = (screened.join(exact_hits, "key", "left")
              .join(similar_hits, "entry_id", "left"))
    last = F.greatest("exact_last", "similar_last")
    out = joined.select("entry_id", "text", "source",
                        F.coalesce("exact_hits", F.lit(0)).alias("exact_hits"),
                        F.coalesce("similar_hits", F.lit(0)).alias("similar_hits"), last.alias("last_hit"))
    return out.filter(F.col("last_hit").isNull() | (F.col("last_hit") < F.lit(utc_instant(since))))


def disguised_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that both detectors allow, but would block if neither they nor the entries were
    disguised by look-alike digits, accents, full-width letters or invisible characters."""
    entries = blocklist(spark, root)
    as_written = screen_texts(messages(spark, root, keep=("record_id",)), entries, hits_only=True)
    allowed = as_written.filter(~F.col("exact_hit") & ~F.col("similar_hit") & F.col("text").isNotNull())
    plain = allowed.select("record_id", "user_id", "text", undisguised("text").alias("plain"))
    # scores below the threshold can't make a row, so only hits are looked for
    found = screen_texts(plain, entries.withColumn("text", undisguised("text")), text_col="plain", hits_only=True)
    return found.filter(F.col("exact_hit") | F.col("similar_hit")).select(
        "record_id", "user_id", "text", F.col("processed_text").alias("plain_text"), "exact_hit", "best_similarity")


def channel_block_rates(spark: SparkSession, root: str) -> DataFrame:
    """Messages and block rates of both detectors for each chat channel; messages without a
    channel are their own row."""
    named = decode_messages(chat_records(spark, root), extra=("channel",))
    screened = screen_texts(named, blocklist(spark, root), hits_only=True)
    counts = screened.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("exact_hit").alias("exact_blocked"),
        F.count_if("similar_hit").alias("similar_blocked"),
        F.count_if(F.col("exact_hit") | F.col("similar_hit")).alias("blocked_count"))
    rates = {"exact": "exact_blocked", "similar": "similar_blocked", "blocked": "blocked_count"}
    return counts.select("*", *[half_up_percentage(c, "messages").alias(f"{name}_percentage") for name, c in rates.items()])


def screen_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Block messages that contain a blocklisted phrase anywhere, with the longest such phrase."""
    keyed = with_key(messages(spark, root))
    found = phrases_in(keyed, keys_of(blocklist(spark, root)), "processed_text")
    return keyed.join(found, "processed_text", "left").select(
        "record_id", F.coalesce("phrase_count", F.lit(0)).alias("phrase_count"), "phrase", "first_entry_id",
        verdict(F.col("phrase").isNotNull()).alias("status"))


def misspelled_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that both detectors allow only because words of a blocklist entry are misspelled by
    one letter, with the entry that the corrected message resembles most."""
    entries = blocklist(spark, root)
    screened = screen_texts(messages(spark, root), entries, hits_only=True)
    allowed = with_token_set(screened.filter(~F.col("exact_hit") & ~F.col("similar_hit")))
    found = corrected_hits(distinct_sets(allowed), distinct_entries(entry_token_sets(entries)))
    return with_set_key(allowed).join(found, "set_key").select("record_id", "user_id", "text", "entry_id", "similarity")
