"""Token counts without token ids.

A text's count is the sum, over its distinct words, of how often the word occurs times the
number of pieces it splits into. Pieces are counted once per distinct word that a Python
worker meets and remembered in a table; each document contributes only its word frequencies,
which are joined to that table. No list of ids is ever built for a text, and no row leaves
its partition.

Null and empty texts have no tokens. Texts are counted whole, however long.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.llm.arrow import over_texts
from textscreen.llm.bpe import REMEMBERED, Vocabulary, vocabulary


class _Pieces(dict):
    """Pieces per word, filled as words are met."""

    def __init__(self, tables: Vocabulary):
        super().__init__()
        self.tables = tables
        self.by_word = functools.lru_cache(REMEMBERED // 2)(lambda word: len(tables.encode_word(word)))

    def __missing__(self, chunk: str) -> int:
        self[chunk] = n = sum(map(self.by_word, self.tables.pre_tokens(chunk)))
        return n


@functools.lru_cache(maxsize=2)
def _pieces(content: str) -> _Pieces:
    return _Pieces(vocabulary(content))


def count_texts(texts: Iterable[str | None], content: str) -> list[int]:
    """Number of tokens of every text, null as empty."""
    pieces = _pieces(content)
    if len(pieces) > REMEMBERED:
        pieces.clear()
    tables, counts = pieces.tables, []
    for text in texts:
        total, frequencies = 0, Counter()
        for section in tables.sections(text or ""):
            if section in tables.special:
                total += 1
            else:
                frequencies.update(tables.chunks(section))
        counts.append(total + sum(n * pieces[word] for word, n in frequencies.items()))
    return counts


def token_count(text: Column, content: str) -> Column:
    """``bigint``: tokens of each text under the vocabulary with this file content."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(count_texts((t.as_py() for t in texts), content), pa.int64())
    return over_texts(run, "bigint")(text)


def count_tokens(docs: DataFrame, content: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8 and ``over_limit`` tells whether the text has
    more than ``limit`` tokens. Other columns of ``docs`` are ignored; repeated rows each
    get their row.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, content).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
