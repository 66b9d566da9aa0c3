"""Explicit schemas of the stored tables and of decoded messages."""

from pyspark.sql import types as T

COMMENT_LOG = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("timestamp", T.LongType()),
])

CHAT_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

BLOCKLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("admin_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("admin_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MOD_ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("admin_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("acted_at", T.TimestampType()),
])

# The three fields a chat payload carries; every field is a nullable string.
MESSAGE_FIELDS = ("user_id", "username", "text")
RAW_MESSAGE = T.StructType([T.StructField(c, T.StringType()) for c in MESSAGE_FIELDS])

TABLES = {
    "comment_log": COMMENT_LOG,
    "chat_records": CHAT_RECORDS,
    "blocklist": BLOCKLIST,
    "accounts": ACCOUNTS,
    "mod_actions": MOD_ACTIONS,
}
