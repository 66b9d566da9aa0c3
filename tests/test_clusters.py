"""Near-duplicate clusters equal a brute-force union-find over all pairs of rows."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from textscreen.operators.setsim import key_of, similar_set_links, similar_set_pairs, with_keys


def brute_force(rows):
    ids = [r[0] for r in rows]
    sets = [frozenset(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    t = Fraction(13, 20)
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = sets[i], sets[j]
            if not a or not b:
                continue
            if Fraction(len(a & b), len(a | b)) >= t:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        if sets[i]:
            groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        cid = min(ids[m] for m in members)
        for m in members:
            out[ids[m]] = (cid, len(members))
    return out


def test_length_bands_keep_every_qualifying_pair(spark):
    from textscreen.operators.setsim import _length_band

    t = Fraction(13, 20)
    sizes = spark.range(1, 2001).select(F.col("id").alias("n"), _length_band(F.col("id"), t).alias("band"))
    band = {r["n"]: r["band"] for r in sizes.collect()}
    for b in range(1, 2001):
        for a in range(1, b + 1):
            if a * t.denominator >= b * t.numerator:
                assert abs(band[b] - band[a]) <= 1, (a, b)


def test_one_rare_word_in_common_forms_no_candidates(spark):
    """Pairs proposed by a single shared word would grow with the square of the log."""
    sets = spark.range(300).select("id", F.lit(5).alias("n"), F.array(F.lit("wave"), *[
        F.concat(F.lit(f"w{i}-"), F.col("id")) for i in range(4)]).alias("s"))
    keys = with_keys(sets, Fraction(13, 20)).select(key_of("part"), "id").distinct()
    assert keys.groupBy("key").count().filter("count > 1").isEmpty()


@pytest.mark.parametrize("threshold", ["0.3", "0.65", "0.9", "1"])
def test_pairs_of_all_sizes_match_brute_force(spark, threshold):
    dice = random.Random(7)
    sets = [frozenset(f"w{dice.randrange(12)}" for _ in range(dice.randrange(1, 12))) for _ in range(120)]
    for n in (*range(13, 130, 9), 300):  # long sets, each with a copy that lacks some words
        words = [f"x{i}" for i in range(n)]
        sets += [frozenset(words), frozenset(dice.sample(words, int(n * 0.8)))]
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "set_id long, tset array<string>")
    want = {(a, b) for b in range(len(sets)) for a in range(b)
            if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(threshold)}
    assert {tuple(r) for r in similar_set_pairs(rows, threshold=threshold).collect()} == want


def test_links_of_a_wave_do_not_grow_with_its_square(spark):
    # made-up wave: 60 texts that differ in one word, so all 1,770 pairs are similar
    wave = spark.range(60).select(F.col("id").alias("set_id"), F.array_sort(F.array(
        *[F.lit(w) for w in "abcd"], F.concat(F.lit("w"), F.col("id")))).alias("tset"))
    links = similar_set_links(wave).distinct().collect()
    assert {(r["a"], r["b"]) for r in links} == {(0, i) for i in range(1, 60)}
