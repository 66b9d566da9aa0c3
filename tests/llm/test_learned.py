"""Language, toxicity and quality models on held-out rows and on small cases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from textscreen.llm import language_id, quality_rules, queries, toxicity


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_language_accuracy_on_held_out_documents(spark, root):
    known = queries.documents(spark, root).select("doc_id", "lang")
    rows = queries.document_languages(spark, root).filter("held_out").join(known, "doc_id").filter("lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_cross_parsing_counts_longest_phrases():
    sample, text = "the cat sat on the mat", "the mat sat on a cat"
    parser = language_id.CrossParser({"x": sample})
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    assert parser.phrases([text])[0][0, 0] == phrases


def test_language_of_odd_texts(spark):
    df = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "hello " * 30_000)], "doc_id long, text string")
    guess = language_id.predict_language(df["text"], {"en": "hello world", "de": "guten tag"})
    assert [r[0] for r in df.orderBy("doc_id").select(guess["lang"]).collect()] == ["und", "und", "und", "en"]


def test_letters_beyond_all_samples_get_a_learned_language():
    parser = language_id.CrossParser({"en": "hello world", "de": "guten tag"})
    # Russian, Japanese
    assert parser.predict(["привет мир", "こんにちは世界"]) == (["de", "de"], [0, 0])


def test_large_alphabets_are_told_apart():
    # made-up languages of 400 letters each from one script, besides one with few letters
    drawn = np.random.default_rng(6)
    words = {k: ["".join(chr(at + c) for c in drawn.integers(0, 400, 3)) for _ in range(300)] for k, at in (("b", 0x4E00), ("c", 0x5200))}
    parser = language_id.CrossParser({"a": "plain words", **{k: " ".join(w) for k, w in words.items()}})
    texts = [" ".join(drawn.choice(words[k], 20)) for k in "bcbc"]
    names, scores = parser.predict([*texts, "\u03b1\u03b2\u03b3", "1 !"])
    assert names == ["b", "c", "b", "c", "a", "und"] and scores[4:] == [0, 0]  # no sample holds a Greek letter
    text, sample = "".join(words["b"][:9]) + "".join(words["b"][3:7]), "".join(words["b"])
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    assert language_id.CrossParser({"b": sample}).phrases([text])[0][0, 0] == phrases


def test_samples_reach_their_length_with_distinct_texts(spark):
    # made-up texts: many short ones, and as many copies of one
    rows = [(i, "x", f"short text number {i} of many") for i in range(900)] + [(i, "x", "the same again") for i in range(900, 1800)]
    rows += [(1800, "y", "all there is"), (1801, None, "no language"), (1802, "y", None)]
    samples = language_id.learn_samples(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert len(samples["x"]) == 12_000 and samples["x"].count("the same again") <= 1
    assert samples["y"] == "all there is" and set(samples) == {"x", "y"}


def test_toxicity_on_held_out_documents(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.document_toxicity(spark, root).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.8
    assert np.mean([s >= 0.5 for s in clean]) < 0.03


def test_identity_terms_carry_no_verdict():
    # made-up sample: toxic texts mention one group more often than neutral ones do
    terms = ["muslim", "christian", "awful"]
    present = np.array([[1, 0, 1]] * 30 + [[1, 0, 0]] * 10 + [[0, 1, 0]] * 40 + [[0, 0, 0]] * 20)
    toxic = np.array([1] * 30 + [1] * 4 + [0] * 6 + [0] * 60)
    fair, plain = (toxicity.fit(present, toxic, terms, fairness=f).weights for f in (20.0, 0.0))

    def gap(weights):
        return abs(weights.get("muslim", 0) - weights.get("christian", 0))
    assert gap(fair) < 0.2 * gap(plain)
    assert fair["awful"] > 1


def test_measures_equal_plain_python(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [None, "", " \n\t", "a b", f"{passage}\nx {passage}\n\n{passage}", "a " * 40, "#* a|b <c>\nsame\nsame\nSame", "q r s", f"{passage} " * 300]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in quality_rules.measured(df).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(8)} if len(words) < 999 else range(len(words))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_symbols"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_rules_separate_low_quality():
    drawn = np.random.default_rng(0)
    a, b = drawn.random(600), drawn.random(600)
    low = (a > 0.8) | ((a < 0.3) & (b > 0.7))
    rules = quality_rules.learn_rules({"a": a, "b": b}, low).rules
    found = np.logical_or.reduce([np.logical_and.reduce([c.holds({"a": a, "b": b}) for c in r]) for r in rules])
    assert (found & ~low).mean() < 0.02 and (found & low).sum() > 0.9 * low.sum()
