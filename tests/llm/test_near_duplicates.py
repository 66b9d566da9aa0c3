"""Near-duplicate groups against all pairs of small, partly copied texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from textscreen.llm import near_duplicates as forest
from textscreen.llm.near_duplicates import near_duplicates


def shingle_set(text, width):
    words = [w for w in (text or "").lower().replace("\x0b", " ").split() if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets, label = {i: shingle_set(t, width) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and label[a] != label[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [1000, 4])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(forest, "BLOCK", block)
    drawn = random.Random(2)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, " \t"), (5, "one two three")]
    for _ in range(12):
        words = [f"w{drawn.randrange(10**6)}" for _ in range(drawn.choice((40, 150)))]
        for _ in range(drawn.randint(1, 12)):
            copy = [w if drawn.random() > 0.02 else f"x{drawn.randrange(99)}" for w in words]
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, label string")
    found = {r["doc_id"]: r for r in near_duplicates(df, width=4, percent=80).collect()}
    wanted = expected(rows, 4, 80)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == wanted
    assert all(r["kept"] == (i == wanted[i][1]) for i, r in found.items())


@pytest.mark.parametrize("block", [1000, 25])
def test_links_are_found_among_texts_of_shared_passages(spark, monkeypatch, block):
    # with small blocks, regions are divided
    monkeypatch.setattr(forest, "BLOCK", block)
    # each value is one of three, as if all texts were dealt from a few passages
    drawn = np.random.default_rng(5)
    first = drawn.integers(0, 3, (3000, 96))
    second = np.where(drawn.random((300, 96)) < 0.18, 3, first[:300])
    signatures = np.concatenate([first, second])
    nodes = spark.createDataFrame(list(enumerate(signatures.tolist())), "node long, signature array<int>")
    label = {r["node"]: r["label"] for r in forest.rough_groups(nodes).collect()}
    agree = (first[:300] == second).sum(1) >= forest.LEAST_AGREEMENT * 96
    assert agree.sum() > 290
    assert all(label.get(i, -1) == label.get(3000 + i, -2) for i in np.flatnonzero(agree).tolist())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_remembered_word_hashes_take_little_memory():
    tracemalloc.start()
    hashes = forest._WordHashes()
    for i in range(forest.REMEMBERED):
        hashes[b"word%d" % i]
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 32 << 20
