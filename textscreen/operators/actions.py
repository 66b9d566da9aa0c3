"""Moderator actions applied in bulk: validation, per-comment decisions and log updates.

An action is valid when its kind, trimmed and lowercased, is ``block``, ``unblock`` or
``delete`` and its ``comment_id`` names a logged comment exactly. Rows shipped twice share an
``action_id`` and count once. For each comment, any valid delete removes it; otherwise the
latest valid block or unblock by ``(acted_at, action_id)`` sets the status and update time.
Applying the same actions again to the result changes nothing.

The log is far larger than the actions, so it is never shuffled here: the comment ids the
actions name and the per-comment decisions are broadcast when the stored action table's row
count (which bounds both) is proven small, and the log streams past them in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.operators.conform import trim_white_space
from textscreen.operators.sizing import NARROW_ROWS, broadcast_when, is_bounded

ACTION_KINDS = ("block", "unblock", "delete")


def actions_are_small(actions: DataFrame) -> bool:
    """Whether tables derived from ``actions`` may be broadcast (one cheap count)."""
    return is_bounded(actions, NARROW_ROWS)


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per ``action_id`` with the normalized kind in ``kind``."""
    return (actions.dropDuplicates(["action_id"])
            .withColumn("kind", F.lower(trim_white_space(F.col("action")))))


def classify_actions(actions: DataFrame, log: DataFrame, small: bool | None = None) -> DataFrame:
    """Distinct actions with ``reason``: null when valid, else ``unknown_comment`` or
    ``unknown_action`` (checked in that order)."""
    small = actions_are_small(actions) if small is None else small
    acts = distinct_actions(actions)
    named = broadcast_when(acts.select("comment_id").distinct(), small)
    known = log.select("comment_id").join(named, "comment_id", "left_semi").withColumn("_known", F.lit(True))
    acts = acts.join(known, "comment_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_comment"))
              .when(F.col("kind").isNull() | ~F.col("kind").isin(*ACTION_KINDS), F.lit("unknown_action")))
    return acts.withColumn("reason", reason).drop("_known")


def valid_actions(actions: DataFrame, log: DataFrame, small: bool | None = None) -> DataFrame:
    """The applicable actions: ``action_id, comment_id, admin_id, kind, acted_at``."""
    classified = classify_actions(actions, log, small)
    return (classified.filter(F.col("reason").isNull())
            .select("action_id", "comment_id", "admin_id", "kind", "acted_at"))


def decisions(valid: DataFrame) -> DataFrame:
    """Per comment: ``deleted`` and the deciding (latest) block or unblock action."""
    latest = F.max(F.when(F.col("kind") != "delete",
                          F.struct("acted_at", "action_id", "kind", "admin_id")))
    return valid.groupBy("comment_id").agg(
        F.max(F.col("kind") == "delete").alias("deleted"),
        latest.alias("last"))


def apply_decisions(log: DataFrame, decided: DataFrame, small: bool = False) -> DataFrame:
    """The next log version: deleted comments removed, decided comments updated.

    ``small`` says the decisions are proven small enough to broadcast."""
    joined = log.join(broadcast_when(decided, small), "comment_id", "left")
    kept = joined.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    kind = F.col("last.kind")
    status = (F.when(kind == "block", F.lit("Blocked")).when(kind == "unblock", F.lit("Allowed"))
              .otherwise(F.col("status")))
    updated = F.when(kind.isNotNull(), F.col("last.acted_at")).otherwise(F.col("updated_at"))
    return kept.select("comment_id", "user_id", "username", "text", status.alias("status"),
                       "created_at", updated.alias("updated_at"), "timestamp")


def latest_per_comment(valid: DataFrame, kind: str) -> DataFrame:
    """``comment_id, updated_at``: the latest ``acted_at`` of the comment's ``kind`` actions."""
    return (valid.filter(F.col("kind") == kind)
            .groupBy("comment_id").agg(F.max("acted_at").alias("updated_at")))
