"""Table maintenance: moderator actions applied in bulk, blocklist learning and conforming.

Tables are versioned by location: every job reads one version and writes the next to a new
folder, never over the one it reads, so a rerun with the same inputs gives the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.metrics import half_up_percentage
from textscreen.functions.text import message_key
from textscreen.operators.actions import (
    actions_are_small,
    apply_decisions,
    classify_actions,
    decisions,
    latest_per_comment,
    valid_actions,
)
from textscreen.operators.conform import classify_blocklist, conform_accounts as conform_accounts_of
from textscreen.operators.conform import conform_log as conform_log_of
from textscreen.operators.conform import conformed_entry_text
from textscreen.operators.exact import blocklist_keys
from textscreen.operators.phrase_mining import blocked_phrases
from textscreen.operators.ranking import global_rank
from textscreen.operators.sizing import broadcast_when
from textscreen.plans.common import (
    accounts,
    blocklist,
    comment_log,
    mod_actions,
    screen_texts,
)
from textscreen.session import materialize

LOG_COLUMNS = ["comment_id", "user_id", "username", "text", "status", "created_at", "updated_at", "timestamp"]
BLOCKLIST_COLUMNS = ["entry_id", "text", "source", "admin_id", "created_at", "updated_at"]


def next_log(log: DataFrame, actions: DataFrame) -> DataFrame:
    """The log after applying ``actions``: deletes removed, latest block/unblock applied."""
    small = actions_are_small(actions)
    return apply_decisions(log, decisions(valid_actions(actions, log, small)), small)


def rejected(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Distinct actions that cannot be applied, with ``reason``."""
    classified = classify_actions(actions, log)
    return classified.filter(F.col("reason").isNotNull()).select(
        "action_id", "comment_id", "admin_id", "action", "acted_at", "reason")


def learned_blocklist(bl: DataFrame, log: DataFrame, actions: DataFrame) -> DataFrame:
    """The blocklist after learning from every valid block action.

    Each block teaches its comment's text lowercased (not trimmed); texts that are null or
    blank teach nothing. The latest teaching block per text gives the moderator. An entry with
    exactly that text becomes an admin entry of that moderator; other texts are appended with
    new ids above every existing id.
    """
    small = actions_are_small(actions)
    blocks = valid_actions(actions, log, small).filter(F.col("kind") == "block")
    texts = log.select("comment_id", F.lower(F.col("text")).alias("taught"))
    teaching = (broadcast_when(blocks, small).join(texts, "comment_id")
                .filter(F.col("taught").isNotNull() & (F.length(conformed_entry_text(F.col("taught"))) > 0)))
    taught = teaching.groupBy("taught").agg(
        F.max(F.struct("acted_at", "action_id", "admin_id")).alias("t"))
    taught = taught.select(F.col("taught").alias("text"), F.col("t.admin_id").alias("t_admin"),
                           F.col("t.acted_at").alias("t_at"))
    existing = bl.select(*BLOCKLIST_COLUMNS)
    merged = existing.join(taught, "text", "full_outer")
    known = merged.filter(F.col("entry_id").isNotNull())
    updated = known.select(
        "entry_id", "text",
        F.when(F.col("t_at").isNotNull(), F.lit("admin")).otherwise(F.col("source")).alias("source"),
        F.when(F.col("t_at").isNotNull(), F.col("t_admin")).otherwise(F.col("admin_id")).alias("admin_id"),
        "created_at",
        F.when(F.col("t_at").isNotNull(), F.col("t_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    fresh = merged.filter(F.col("entry_id").isNull()).select("text", "t_admin", "t_at")
    top = existing.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("m")).select("m").scalar()
    numbered = global_rank(fresh, [F.col("text").asc()], "_n")
    added = numbered.select((top + F.col("_n")).alias("entry_id"), "text", F.lit("admin").alias("source"),
                            F.col("t_admin").alias("admin_id"), F.col("t_at").alias("created_at"),
                            F.col("t_at").alias("updated_at"))
    return updated.unionByName(added)


def apply_moderator_actions(spark: SparkSession, root: str) -> DataFrame:
    """Block-comment job in bulk: the next version of the log."""
    return next_log(comment_log(spark, root), mod_actions(spark, root))


def rejected_actions(spark: SparkSession, root: str) -> DataFrame:
    """Moderator actions that cannot be applied: unknown comments or unknown kinds."""
    return rejected(comment_log(spark, root), mod_actions(spark, root))


def learn_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """The next blocklist version after folding in moderator blocks."""
    return learned_blocklist(blocklist(spark, root), comment_log(spark, root), mod_actions(spark, root))


def block_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments named by valid block actions, marked blocked at the latest block time."""
    log = comment_log(spark, root)
    named = latest_per_comment(valid_actions(mod_actions(spark, root), log), "block")
    return named.select("comment_id", F.lit("Blocked").alias("status"), "updated_at")


def unblock_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments named by valid unblock actions, restored at the latest unblock time."""
    log = comment_log(spark, root)
    named = latest_per_comment(valid_actions(mod_actions(spark, root), log), "unblock")
    return named.select("comment_id", F.lit("Allowed").alias("status"), "updated_at")


def delete_comments(spark: SparkSession, root: str) -> DataFrame:
    """The log without comments named by valid delete actions."""
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    small = actions_are_small(actions)
    deleted = valid_actions(actions, log, small).filter(F.col("kind") == "delete").select("comment_id")
    return log.join(broadcast_when(deleted.distinct(), small), "comment_id", "left_anti").select(*LOG_COLUMNS)


def conform_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Blocklist entries that satisfy the declared model, conformed."""
    classified = classify_blocklist(blocklist(spark, root))
    return classified.filter(F.col("reason").isNull()).select(
        "entry_id", F.col("c_text").alias("text"), F.col("c_source").alias("source"), "admin_id")


def rejected_blocklist_entries(spark: SparkSession, root: str) -> DataFrame:
    """Blocklist rows that fail the declared model, with the first rule broken."""
    classified = classify_blocklist(blocklist(spark, root))
    return classified.filter(F.col("reason").isNotNull()).select("entry_id", "text", "source", "reason")


def conform_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a unique normalized email and a valid role."""
    return conform_accounts_of(accounts(spark, root))


def moderator_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Comments moderators block (and keep blocked) that neither detector would block."""
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    small = actions_are_small(actions)
    decided = decisions(valid_actions(actions, log, small))
    kept_blocks = decided.filter(~F.col("deleted") & (F.col("last.kind") == "block")).select(
        "comment_id", F.col("last.admin_id").alias("admin_id"), F.col("last.acted_at").alias("acted_at"))
    rows = log.select("comment_id", "text").join(broadcast_when(kept_blocks, small), "comment_id")
    screened = screen_texts(rows, blocklist(spark, root), hits_only=True)
    missed = screened.filter(~F.col("exact_hit") & ~F.col("similar_hit"))
    return missed.select("comment_id", "text", message_key("text").alias("processed_text"), "admin_id", "acted_at")


def rescreen(log: DataFrame, bl: DataFrame, hits_only: bool = False) -> DataFrame:
    """Every log row screened with both detectors against ``bl``."""
    screened = screen_texts(log.select("comment_id", "text", "status"), bl, hits_only=hits_only)
    new_status = F.when(F.col("exact_hit") | F.col("similar_hit"), F.lit("Blocked")).otherwise(F.lit("Allowed"))
    return screened.select("comment_id", F.col("status").alias("stored_status"), "exact_hit", "best_similarity",
                           "similar_hit", new_status.alias("new_status"))


def rescreen_log(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: the current verdict of every stored row and whether it differs."""
    out = rescreen(comment_log(spark, root), blocklist(spark, root))
    changed = ~F.coalesce(F.col("stored_status") == F.col("new_status"), F.lit(False))
    return out.select("comment_id", "stored_status", "exact_hit", "best_similarity", "new_status",
                      changed.alias("changed"))


def verdict_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts of stored verdict against both detectors' current verdicts."""
    out = rescreen(comment_log(spark, root), blocklist(spark, root), hits_only=True)
    return out.groupBy("stored_status", "exact_hit", F.col("similar_hit")).agg(
        F.count(F.lit(1)).alias("row_count"))


def write_next_versions(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Apply logged actions and write the next log, the next blocklist and the rejected
    actions as new tables under ``target`` (which must not be the folder being read).

    Returns the written locations. Writing the same inputs again gives the same tables.
    """
    if target.rstrip("/") == root.rstrip("/"):
        raise ValueError("write the next versions to a new location, not over the tables being read")
    log, actions, bl = comment_log(spark, root), mod_actions(spark, root), blocklist(spark, root)
    out = {
        "comment_log": f"{target}/comment_log.parquet",
        "blocklist": f"{target}/blocklist.parquet",
        "rejected_actions": f"{target}/rejected_actions.parquet",
    }
    next_log(log, actions).write.mode("errorifexists").parquet(out["comment_log"])
    learned_blocklist(bl, log, actions).write.mode("errorifexists").parquet(out["blocklist"])
    rejected(log, actions).write.mode("errorifexists").parquet(out["rejected_actions"])
    return out


def write_conformed_blocklist(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write conformed and rejected blocklist entries as two separate new tables."""
    out = {"blocklist": f"{target}/blocklist.parquet",
           "rejected_blocklist_entries": f"{target}/rejected_blocklist_entries.parquet"}
    conform_blocklist(spark, root).write.mode("errorifexists").parquet(out["blocklist"])
    rejected_blocklist_entries(spark, root).write.mode("errorifexists").parquet(out["rejected_blocklist_entries"])
    return out


def moderator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per acting account: how often its valid blocks and unblocks agree with both detectors'
    verdict on the comment's text against the current blocklist.

    A block agrees when the text is blocked (exact key or Jaccard >= 0.65), an unblock when
    it is allowed. ``admin_id, user_name, actions, agree, disagree, agreement_percentage``
    (whole number, rounded half up); null ``admin_id`` is its own row.
    """
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    small = actions_are_small(actions)
    acts = valid_actions(actions, log, small).filter(F.col("kind").isin("block", "unblock"))
    named = broadcast_when(acts.select("comment_id").distinct(), small)
    rows = log.select("comment_id", "text").join(named, "comment_id", "left_semi")
    screened = screen_texts(rows, blocklist(spark, root), hits_only=True).select(
        "comment_id", (F.col("exact_hit") | F.col("similar_hit")).alias("blocked_now"))
    judged = acts.join(broadcast_when(screened, small), "comment_id")
    agrees = (F.col("kind") == "block") == F.col("blocked_now")
    per_admin = judged.groupBy("admin_id").agg(F.count(F.lit(1)).alias("actions"), F.count_if(agrees).alias("agree"))
    names = accounts(spark, root).select("admin_id", "user_name")
    return per_admin.join(names, "admin_id", "left").select(
        "admin_id", "user_name", "actions", "agree", (F.col("actions") - F.col("agree")).alias("disagree"),
        half_up_percentage("agree", "actions").alias("agreement_percentage"))


def conform_log(spark: SparkSession, root: str) -> DataFrame:
    """Every log row repaired as far as its model allows, with the first ``problem`` that is left."""
    return conform_log_of(comment_log(spark, root)).select(*LOG_COLUMNS, "problem")


def write_conformed_log(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write rows without a problem as the next log version, the others to a quarantine table."""
    out = {"comment_log": f"{target}/comment_log.parquet", "quarantine": f"{target}/comment_log_quarantine.parquet"}
    rows = conform_log(spark, root)
    rows.filter("problem IS NULL").drop("problem").write.mode("errorifexists").parquet(out["comment_log"])
    rows.filter("problem IS NOT NULL").write.mode("errorifexists").parquet(out["quarantine"])
    return out


def backfilled(log: DataFrame, actions: DataFrame, learned: DataFrame) -> DataFrame:
    """The log in line with moderation: their latest decision on a comment stands, all other
    rows are screened by the ``learned`` blocklist. ``decided_by`` says which it was."""
    small = actions_are_small(actions)
    decided = decisions(valid_actions(actions, log, small))
    rows = log.join(broadcast_when(decided, small), "comment_id", "left").filter(~F.coalesce("deleted", F.lit(False)))
    judged = rows.filter(F.col("last").isNotNull()).select(
        *[c for c in LOG_COLUMNS if c not in ("status", "updated_at")],
        F.when(F.col("last.kind") == "block", "Blocked").otherwise("Allowed").alias("status"),
        F.col("last.acted_at").alias("updated_at"), F.lit("moderator").alias("decided_by"))
    screened = screen_texts(rows.filter(F.col("last").isNull()).select(*LOG_COLUMNS), learned, hits_only=True)
    found = F.when(F.col("exact_hit"), "exact").when(F.col("similar_hit"), "similar")
    others = screened.withColumn("decided_by", found).withColumn("status", F.when(found.isNull(), "Allowed").otherwise("Blocked"))
    columns = [*LOG_COLUMNS[:5], "decided_by", *LOG_COLUMNS[5:]]
    return judged.select(columns).unionByName(others.select(columns))


def backfill_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The whole log by moderators' decisions and the blocklist that they extended."""
    log, actions = comment_log(spark, root), mod_actions(spark, root)
    return backfilled(log, actions, materialize(learned_blocklist(blocklist(spark, root), log, actions), "learned-blocklist"))


def write_backfill(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write the learned blocklist and the log screened by it as new tables under ``target``.

    All three tables are read as they are when the job starts.
    """
    log, actions, bl = comment_log(spark, root), mod_actions(spark, root), blocklist(spark, root)
    out = {"comment_log": f"{target}/comment_log.parquet", "blocklist": f"{target}/blocklist.parquet"}
    learned_blocklist(bl, log, actions).write.mode("errorifexists").parquet(out["blocklist"])
    learned = spark.read.schema(bl.schema).parquet(out["blocklist"])
    backfilled(log, actions, learned).write.mode("errorifexists").parquet(out["comment_log"])
    return out


def suggest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """New blocklist entries learned from moderation: the shortest phrases that at least five
    authors' blocked messages share, more often blocked than not, that no entry covers yet."""
    return blocked_phrases(apply_moderator_actions(spark, root), blocklist_keys(blocklist(spark, root)))
