"""The trie against a plain one that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from textscreen.llm import prefix_trie

SHA = hashlib.sha256


def plain(conversations):
    """``{(conv_id, depth): (parent, n_convs, n_children, n_leaves, saved, ends)}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len((node[-1][1] or "").encode()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            SHA(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return out


def trie(df):
    rows = df.collect()
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"], r["ends"])
             for r in rows}
    assert len(found) == len(rows)
    return found


def drawn(seed, count):
    """Made-up conversations that share many beginnings."""
    draw = random.Random(seed)
    return {c: tuple((draw.choice("ab"), "x" * draw.randrange(3)) for _ in range(draw.choice([0, 1, 2, 3, 8]))) for c in range(count)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_trie(spark, seed):
    conversations = drawn(seed, 150)
    turns = [(c, t, r, x, "other") for c, ts in conversations.items() for t, (r, x) in enumerate(ts)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert trie(prefix_trie.conversation_trie(table, ids)) == plain(conversations)


@pytest.mark.parametrize("seed", range(40))
def test_parts_may_be_cut_anywhere(seed):
    """Forests of arbitrary parts, merged over two levels, hold the nodes of one whole forest."""
    draw = random.Random(seed)
    paths = defaultdict(list)
    for conv_id, turns in drawn(seed, draw.choice([1, 5, 60])).items():
        paths[b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns)].append((conv_id, [len(x) for _, x in turns]))
    nodes = [prefix_trie._Node(path, [sum(found[0][1][:d]) for d in range(len(found[0][1]) + 1)], min(found)[0], len(found), "e")
             for path, found in sorted(paths.items())]

    def copies(some):
        return [prefix_trie._Node(n.path, n.upto, n.conv_id, n.n_convs, n.ends, n.n_leaves, n.below, n.n_children, n.awaited) for n in some]

    def merged(parts):
        rows, still_open = [], []
        for part in parts:
            new, left = prefix_trie._contract(part, whole=False)
            rows += new
            still_open.append(left)
        return rows, still_open

    def cut(things):
        at = sorted(draw.randrange(len(things) + 1) for _ in range(draw.randrange(6)))
        return [things[a:b] for a, b in zip([0, *at], [*at, len(things)])]

    def resolved(rows):
        frame = prefix_trie._frame(rows)
        keys = {r.node_key: r.conv_id for r in frame.itertuples() if r.node_key}
        return {tuple(str(v) for v in r[1:9]) + (str(keys[r.parent_key] if r.parent_key else r.parent),) for r in frame.itertuples()}

    expected, _ = prefix_trie._contract(copies(nodes), whole=True)
    first, parts = merged(cut(copies(nodes)))
    second, parts = merged([[n for p in bundle for n in p] for bundle in cut(parts)])
    last, _ = prefix_trie._contract([n for p in parts for n in p], whole=True)
    assert resolved(first + second + last) == resolved(expected)
    longest = max(len(n.path) for n in nodes) // prefix_trie.DIGEST
    assert all(len(p) <= 2 * (longest + 1) + 1 for p in parts)


def test_digests_of_runs_that_span_batches():
    ids = pd.DataFrame({"key": [b"a"] * 5 + [b"b"], "conv_id": range(6)})
    batches = [ids[:2], ids[2:3], ids[3:]]
    found = pd.concat(prefix_trie._end_digests(iter(batches))).to_numpy().tolist()
    assert found == [[b"a", SHA(b"0,1,2,3,4").hexdigest()], [b"b", SHA(b"5").hexdigest()]]


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, None, "user", "first"), (2, 0, "", ""), (2, 0, "", ""), (None, 1, "user", "lost"),
            (3, 1, "user", "long " * 50_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    one, two = (("user", "first"), ("", "")), (("user", "first"), ("", ""), ("", ""))
    assert trie(prefix_trie.conversation_trie(table)) == plain({1: one, 2: two, 3: (("user", "long " * 50_000),)})
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0
