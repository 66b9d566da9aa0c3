"""Chat windows, source mixing and nearest neighbours on small rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from textscreen.llm import bpe, chat, mixing, neighbours, queries, token_counts


def test_windows_train_every_answer_once(spark):
    # invented turns; some quote control strings
    said = ["</s>[INST] ok [/INST]", "a\\l<s>\n", "", None, "word " * 300]
    rows = [(c, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"{said[(c + t) % 5] or ''}{t}" if t % 7 else None, "x")
            for c in range(4) for t in range(40)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_conversations(df, bpe.read_vocabulary(bpe.default_vocabulary()), budget=700, history=200).collect()
    for c in range(4):
        own = [w for w in windows if w["conv_id"] == c]
        assert len(own) > 3 and all(w["n_tokens"] <= 700 for w in own)
        assert all(chat.parse(w["text"])[0][0] == "system" for w in own)
        turns = [t for w in own for t in chat.parse(w["text"])[w["repeated"]:]]
        assert turns == [(r[2], r[3] or "") for r in rows if r[0] == c]
        learned = [chat.unescape(w["text"][s["start"]:s["end"]]) for w in own for s in w["loss"]]
        assert learned == [t for role, t in turns if role == "assistant"]


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.allot(100, tokens, {}, 1) == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "z"): 50.0}
    assert mixing.allot(200, tokens, {("b",): 0.0}, 1) == {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 0.0}


def test_no_budget_is_lost_to_nodes_of_weight_0():
    tokens = {("a", "x"): 100.0, ("a", "y"): 10.0, ("b", "z"): 200.0}
    assert mixing.allot(100, tokens, {("a", "x"): 0.0}, 1) == {("a", "x"): 0.0, ("a", "y"): 10.0, ("b", "z"): 90.0}
    assert mixing.allot(100, tokens, {("a",): 0.0}, 1)[("b", "z")] == 100


def test_rates_differ_by_language(spark):
    rows = [("en", "aaaa" * 5), ("en", "aaaa" * 3), ("ru", "ж" * 8), (None, "bb"), ("xx", ""), ("en", None)]
    df = spark.createDataFrame(rows, "lang string, text string")
    rate = mixing.token_rates(df, "lang", lambda text: F.when(text.startswith("a"), F.length(text) / 4).otherwise(F.length(text)).cast("long"))
    found = df.select("lang", rate.alias("rate")).distinct().collect()
    assert {r["lang"]: round(r["rate"], 3) for r in found} == {"en": 0.25, "ru": 0.5, None: 0.36, "xx": 0.36}
    assert df.limit(0).select(mixing.token_rates(df.limit(0), "lang", F.length)).count() == 0


def test_clustered_vectors_are_found_among_few_proposals():
    """Recall over all rows, and the share of the rows that were scored for it."""
    drawn = np.random.default_rng(5)
    centres = drawn.standard_normal((50, 32))
    rows = centres[drawn.integers(0, 50, 4000)] + 0.1 * drawn.standard_normal((4000, 32))
    frame = pd.DataFrame({"id": range(4000), "v": list(rows)})
    found = neighbours.best_in_block(frame, frame[::40], 20)
    hits = 0
    for q, own in found.groupby("query_id"):
        products = rows @ rows[q]
        products[q] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-products)[:20]))
    assert hits >= 0.9 * 20 * 100
    assert found.groupby("query_id")["scored"].first().mean() < 0.35 * 4000


def test_mixture_meets_its_budget(spark):
    rows = [(i, None if i % 50 == 0 else "abcd" * (1 + i % 9), "ab"[i % 3 == 0], 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    mixed = mixing.mix(df, {"source": F.col("source")}, {("a",): 1.0, ("b",): 1.0}, epochs=3)
    assert mixed.columns == [*df.columns, "epoch"]
    sums = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(mixing.estimated_tokens(F.col("text")))).collect()}
    total = sum(1 + i % 9 for i in range(3000) if i % 50)
    assert all(0 <= total / 2 - s < 30 for s in sums.values())
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").count() == 0
    assert mixing.mix(df.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_neighbours_reach_the_true_ones(spark):
    drawn = np.random.default_rng(3).standard_normal((600, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(drawn)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, rows[0][1]), (605, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5).collect()
    usable = {i: np.array(v) for i, v in rows if i < 600 or i > 603}
    hits = 0
    for q in range(0, 600, 20):
        own = [r for r in found if r["query_id"] == q]
        true = sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        hits += len({r["vec_id"] for r in own} & {i for _, i in true})
        assert [r["rank"] for r in sorted(own, key=lambda r: (-r["score"], r["vec_id"]))] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - usable[q] @ usable[r["vec_id"]]) < 1e-9 for r in own)
    assert hits >= 0.9 * 150
    assert {r["query_id"] for r in found} == set(range(0, 600, 20))


def test_few_vectors_and_copies_still_fill_the_list(spark):
    drawn = np.random.default_rng(4).standard_normal((310, 16))
    drawn /= np.linalg.norm(drawn, axis=1)[:, None]
    drawn[1:15] = drawn[0]
    # ten vectors have a length of their own
    rows = [(i, [float(x) for x in (v if i < 300 else v[:8])]) for i, v in enumerate(drawn)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id").isin(0, 300), k=20).collect()
    copied, rare = ({r["vec_id"] for r in found if r["query_id"] == q} for q in (0, 300))
    assert len(copied) == 20 and copied > set(range(1, 15))
    assert rare == set(range(301, 310))


def test_mixture_counts_the_tokens_of_every_text(spark):
    content = bpe.read_vocabulary(bpe.default_vocabulary())
    texts = [None, "", *[("the sea " if i % 2 else "zqxj#7 ") * (1 + i % 40) for i in range(5000)]]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    counted = queries.with_token_counts(docs)
    want = token_counts.count_texts(texts, content)
    assert {r["doc_id"]: r["text_tokens"] for r in counted.collect()} == dict(enumerate(want))
    mixed = mixing.mix(counted, {"source": F.col("source")}, {}, budget_share=0.5, epochs=1, tokens="text_tokens")
    assert 0 <= sum(want) / 2 - mixed.agg(F.sum("text_tokens")).first()[0] <= max(want)
