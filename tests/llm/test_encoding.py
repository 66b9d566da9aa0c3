"""Encoding, decoding and counting against the tokenizers library."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textscreen.llm import bpe, token_counts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def content():
    return bpe.read_vocabulary(bpe.default_vocabulary())


def texts(library) -> list[str | None]:
    drawn, pieces = random.Random(4), [t.replace("</w>", "") for t in sorted(library.get_vocab())]
    made = ["".join(drawn.choice(pieces) for _ in range(drawn.randint(1, 6))) for _ in range(3000)]
    odd = [None, "", "  \n", "ΑΣ σ İ é é", "a\x1cb\x85c", "<|endoftext|>x<|startoftext|>", "it's 2020!!", "日本 👍🏽", "</w>", "ab" * 20_000]
    return odd + made


def test_round_trip_equals_the_library(spark, library, content):
    rows = texts(library)
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    ids = df.select("doc_id", bpe.encode(F.col("text"), content).alias("ids"))
    found = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), content).alias("back")).collect()
    for row in found:
        expected = library.encode(rows[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["back"] == library.decode(expected, skip_special_tokens=False)


def test_counts_equal_the_library(spark, library, content):
    rows = texts(library)
    # a column of the input may bear the name of a result
    df = spark.createDataFrame([(i, t, -1) for i, t in enumerate(rows)], "doc_id long, text string, n_tokens int")
    for row in token_counts.count_tokens(df, content, limit=100).collect():
        text = rows[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len(text.encode()), n > 100)


def test_empty_table(spark, content):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), content).count() == 0
