"""Benchmark passages against a plain scan of the words, and what is left after cutting them out."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textscreen.llm import decontamination, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"word{i}" for i in range(14))
# made up for the tests
ITEMS = [(1, LONG), (2, "Tiny ÉCLAIR"), (3, ""), (4, None), (5, "?!"), (None, "nameless item"), (1, LONG), (6, LONG + " more")]
DOCS = [(0, None), (1, ""), (2, "nothing here"), (3, LONG), (4, f"before, {LONG.upper()}! After."), (5, LONG[:40]),
        (6, "tiny ÉCLAIR tiny\néclair"), (7, "a NAMELESS, item."), (8, f"{LONG} {LONG}"), (9, " ".join(["x"] * 3000) + " " + LONG), (9, "again")]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(docs, items, size=10):
    """``(words, hits, items)`` of each text."""
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        length = min(size, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows[tuple(words[i:i + length])] |= {item} - {None}
    out = []
    for _, text in docs:
        words, hits, found = split(text), set(), set()
        for i in range(len(words)):
            for length in {len(w) for w in windows}:
                if (window := tuple(words[i:i + length])) in windows and len(window) == length:
                    hits |= set(range(i, i + length))
                    found |= windows[window]
        out.append((len(words), hits, found))
    return out


@pytest.mark.parametrize("max_broadcast", [decontamination.MAX_BROADCAST, 3])
def test_hits_equal_a_plain_scan(spark, max_broadcast):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(k, t, "a clash") for k, (_, t) in enumerate(DOCS)], "key long, text string, words string")
    rows = decontamination.find_passages(docs, items, "key", max_broadcast=max_broadcast).collect()
    got = {r["key"]: (r["n_words"], set(r["hits"]), set(r["items"])) for r in rows}
    assert len(rows) == len(DOCS) and got == dict(enumerate(plain(DOCS, ITEMS)))


def test_passages_are_cut_and_documents_dropped(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(*d, i, None) for i, d in enumerate(DOCS)], "doc_id long, text string, passage_key int, passage_hits int")
    cut = {r["passage_key"]: r["text"] for r in decontamination.cut_passages(docs, items).collect()}
    assert cut == {0: None, 1: "", 2: "nothing here", 3: "", 4: "before! After.", 5: LONG[:40], 6: " tiny\néclair", 7: "a.", 8: "",
                   9: " ".join(["x"] * 3000), 10: "again"}
    kept = decontamination.drop_documents(docs, items)
    assert kept.columns == docs.columns and {r["passage_key"] for r in kept.collect()} == {0, 1, 2, 5, 10}


def test_empty_tables(spark):
    items, docs = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((ITEMS, "item_id"), (DOCS[:9], "doc_id")))
    assert decontamination.find_passages(docs.limit(0), items, "doc_id").count() == 0
    clean = decontamination.find_passages(docs, items.limit(0), "doc_id")
    assert clean.count() == 9 and clean.filter(F.size("hits") > 0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_over_a_whole_table(spark, data_dir, scale):
    docs, items = (spark.read.parquet(f"{data_dir}/{scale}/{t}.parquet").select(k, "text").collect()
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(d[0], n, len(hits), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hits))
            for d, (n, hits, found) in zip(docs, plain(docs, items))]
    got = queries.document_contamination(spark, f"{data_dir}/{scale}").collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(w[-1] for w in want)
