"""Conversations formatted for training, in windows that fit a token budget.

Turns are written as ``<s>role``, a line break, the text and ``</s>``. Characters that could
start a control string are escaped inside roles and texts, so the format reads back exactly.

Prefix sums of the turns' tokens decide where a window ends: a window takes whole turns while
they fit. The next window opens with the system turn and with as many of the latest turns as
fit the history limit, then goes on with new turns. Only new assistant turns count towards
the loss; a repeated one is masked, so each answer is trained on once.

Turns are ordered by their number, then role and text. Null roles and texts count as empty.
A turn longer than the budget stays whole, in a window that exceeds it. Repeated rows are
turns of their own. Other columns are ignored. Rows are read in order, conversation by
conversation, so a task holds the turns of one window, however long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.llm.token_counts import token_count

OPEN, CLOSE = "<s>", "</s>"
WINDOWS = "conv_id bigint, window int, text string, repeated int, loss array<struct<start:int,end:int>>, n_tokens bigint"
READ_BACK = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_PLAIN = {v: k for k, v in _ESCAPES.items()}


def escape(text: str) -> str:
    """The text without any character that opens a control string."""
    return re.sub(r"[\\<\[]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lb]", lambda m: _PLAIN[m[0]], text)


def parse(window: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    turns = (t.removeprefix(OPEN).split("\n", 1) for t in window.split(CLOSE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


class _Turn(NamedTuple):
    role: str
    formatted: str
    upto: int  # prefix sum of the conversation's tokens, with this turn
    tokens: int


def _window(conv_id: int, number: int, repeated: list[_Turn], new: list[_Turn]) -> tuple:
    at, loss = sum(len(t.formatted) for t in repeated), []
    for t in new:
        if t.role == "assistant":
            loss.append({"start": at + len(OPEN) + len(t.role) + 1, "end": at + len(t.formatted) - len(CLOSE)})
        at += len(t.formatted)
    held = repeated + new
    return conv_id, number, "".join(t.formatted for t in held), len(repeated), loss, sum(t.tokens for t in held)


def windows_of(conv_id: int, turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation; ``turns`` are role, text and tokens in order."""
    upto, number, system = 0, 0, []
    repeated: list[_Turn] = []
    new: list[_Turn] = []
    for role, text, tokens in turns:
        turn = _Turn(role, f"{OPEN}{escape(role)}\n{escape(text)}{CLOSE}", upto + tokens, tokens)
        if new and sum(t.tokens for t in repeated) + turn.upto - (new[0].upto - new[0].tokens) > budget:
            yield _window(conv_id, number, repeated, new)
            number += 1
            room = min(history, budget - tokens - sum(t.tokens for t in system))
            repeated = system + [t for t in new if t not in system and upto - (t.upto - t.tokens) <= room]
            new = []
        upto = turn.upto
        if role == "system" and not number and not new:
            system = [turn]
        new.append(turn)
    if new:
        yield _window(conv_id, number, repeated, new)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _in_batches(rows: Iterator[tuple], schema: str, size: int = 500) -> Iterator[pd.DataFrame]:
    names, held = [c.split(" ")[0] for c in re.sub(r"<.*>", "", schema).split(", ")], []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=names)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def format_conversations(conversations: DataFrame, content: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: ``conv_id, window, text, repeated, loss, n_tokens``.

    ``repeated`` is the number of leading turns that an earlier window holds too, ``loss`` the
    code points trained on. ``content`` is the file content of the vocabulary that counts
    tokens. All windows of a conversation lie in one partition, in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .withColumn("tokens", token_count(F.concat_ws("\n", "role", "text"), content) + 2)
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
             .select("conv_id", "role", "text", "tokens"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_conversation = groupby(_rows(batches), key=lambda r: r[0])
        return _in_batches((w for c, rows in by_conversation for w in windows_of(c, (r[1:] for r in rows), budget, history)), WINDOWS)
    return turns.mapInPandas(write, WINDOWS)


def _read(conv_id: int, windows: Iterator[tuple]) -> tuple:
    turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for _, _, text, repeated, spans, _ in windows:
        for role, said in parse(text)[repeated:]:
            turns.update(f"{role}\n{said}\n".encode())
            n_turns += 1
        for span in spans:
            learned = unescape(text[span["start"] : span["end"]])
            loss.update(learned.encode())
            loss_chars += len(learned)
        chars += len(text)
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold, per conversation: digests of the turns and of the text
    under the loss. ``windows`` must come straight from ``format_conversations``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _in_batches((_read(c, rows) for c, rows in groupby(_rows(batches), key=lambda r: r[0])), READ_BACK)
    return windows.mapInPandas(run, READ_BACK)
