"""Enforcing declared models on stored tables (blocklist, accounts, moderation log)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed from entry texts: Unicode space separators, tabs and line breaks
# (U+0009-U+000D, U+001C-U+001F, U+0085, U+2028, U+2029), no-break spaces and the byte-order
# mark U+FEFF. The zero-width space U+200B is not white space and is kept.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{A0}\x{2007}\x{202F}\x{FEFF}]"
_TRIM = rf"^{_WS}+|{_WS}+$"

SOURCES = ("system", "admin")
ROLES = ("user", "admin")
STATUSES = ("Blocked", "Allowed")
YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)  # in epoch milliseconds


def trim_white_space(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def conformed_entry_text(c: Column) -> Column:
    """Entry text trimmed of white space and lowercased."""
    return F.lower(trim_white_space(c))


def classify_blocklist(blocklist: DataFrame) -> DataFrame:
    """Every entry with ``c_text``, ``c_source`` and ``reason`` (null when kept): the first
    rule it breaks among ``missing_text``, ``bad_source`` and ``duplicate_text``."""
    c_text = conformed_entry_text(F.col("text"))
    c_source = F.coalesce(F.col("source"), F.lit("system"))
    staged = blocklist.withColumn("c_text", c_text).withColumn("c_source", c_source)
    missing = F.col("c_text").isNull() | (F.col("c_text") == "")
    bad_source = ~F.col("c_source").isin(*SOURCES)
    staged = staged.withColumn("_valid", ~missing & ~bad_source)
    firsts = (staged.filter("_valid").groupBy("c_text")
              .agg(F.min("entry_id").alias("_first")))
    joined = staged.join(firsts, "c_text", "left")
    reason = (F.when(missing, F.lit("missing_text")).when(bad_source, F.lit("bad_source"))
              .when(F.col("entry_id") != F.col("_first"), F.lit("duplicate_text")))
    return joined.withColumn("reason", reason).drop("_valid", "_first")


def conform_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with trimmed lowercase unique email and a valid role (null means ``user``).

    Among equal emails the earliest ``created_at`` wins, ties by least ``admin_id``.
    """
    staged = (accounts.withColumn("email", F.lower(trim_white_space(F.col("email"))))
              .withColumn("role", F.coalesce(F.col("role"), F.lit("user")))
              .filter(F.col("role").isin(*ROLES)))
    first = staged.groupBy("email").agg(F.min(F.struct("created_at", "admin_id")).alias("_w"))
    return (staged.join(first, "email")
            .filter(F.col("admin_id") == F.col("_w.admin_id"))
            .select("admin_id", "user_name", "email", "role"))


def conform_log(log: DataFrame) -> DataFrame:
    """Log rows with what can be repaired repaired, and ``problem``: the first column that still
    breaks the model, null if none does.

    Statuses get one spelling, and creation time, update time and epoch milliseconds fill each
    other in. Conforming the result again changes nothing.
    """
    word = F.lower(trim_white_space(F.col("status")))
    status = F.coalesce(*[F.when(word == s.lower(), s) for s in STATUSES], F.col("status"))
    from_epoch = F.when(F.col("timestamp").between(*YEARS_1_TO_9999), F.timestamp_millis("timestamp"))
    dated = log.withColumns({"status": status, "created_at": F.coalesce("created_at", from_epoch)})
    filled = dated.withColumns({"updated_at": F.coalesce("updated_at", "created_at"),
                                "timestamp": F.coalesce("timestamp", F.unix_millis("created_at"))})
    broken = [F.when(F.coalesce(F.length(c), F.lit(0)) == 0, c) for c in ("user_id", "username", "text")]
    broken += [F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "status"),
               F.when(F.col("created_at").isNull(), "created_at")]
    return filled.withColumn("problem", F.coalesce(*broken))
