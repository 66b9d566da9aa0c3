"""Readers and writers: stored tables, broker payloads and JSON Lines files."""

from textscreen.sources.sinks import append_log_batch, with_file_ids
from textscreen.sources.tables import read_table, read_table_stream
from textscreen.sources.messages import (
    decode_messages,
    decode_payloads,
    encode_messages,
    publish,
    quarantine_records,
    read_messages,
)

__all__ = [
    "append_log_batch",
    "with_file_ids",
    "decode_messages",
    "decode_payloads",
    "encode_messages",
    "publish",
    "quarantine_records",
    "read_messages",
    "read_table",
    "read_table_stream",
]
