"""Exact similarity joins of token sets: within one table, and between two.

Short sets are joined on the tokens that they have in common. A set has few parts that are large
enough to be all that it shares with a similar set, and two sets with such a part in common are
similar if their sizes allow it. So no pair is proposed in vain, however many sets a log has.

Longer sets have too many such parts and are joined on fewer tokens. Two sets of ``a`` and ``b`` tokens that reach Jaccard ``t`` share at least
``o = ceil(t * (a + b) / (1 + t))`` tokens. List the tokens of every set in one order for all;
then the first ``a - o + k`` of the one and the first ``b - o + k`` of the other have ``k``
tokens in common (the prefix filter of Bayardo, Ma and Srikant, WWW 2007, for ``k`` tokens
instead of one). So sets are joined on combinations of ``k`` tokens, rare ones first. A single
word, even a rare one, stands in ever more texts as a log grows, and the pairs that it proposes
grow with their square; few texts share several words.

``k`` depends on the sizes, since long sets have too many combinations. Sizes are dealt into
bands, so wide that similar sets lie in the same band or in neighbouring ones, and each band
and each two neighbouring bands have keys of their own. Candidates are verified exactly; no
pair at or above ``t`` is missed.

The threshold test is done in integers (``shared * den >= union * num`` for a threshold
``num/den``), so 13 shared tokens in a union of 20 reach 0.65 exactly.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache
from itertools import combinations
from math import ceil, comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscreen.operators.sizing import NARROW_ROWS, broadcast_if_bounded
from textscreen.session import materialize

#: Sets of up to about this many tokens are joined on all that they have in common.
SHORT = 8
#: Most tokens in a key, and most keys of a set for one band; longer sets have keys of fewer tokens.
MOST_TOKENS = 4
MOST_KEYS = 150
#: Sets in bands that start beyond this have keys of single tokens.
LONGEST = 64

PLACES = [f"p{i}" for i in range(MOST_TOKENS)]
PART_PLACES = [f"p{i}" for i in range(SHORT)]

# The parts that two sets play: both in one band, or one in the lower and one in the upper band.
SAME, LOWER, UPPER = 0, 1, 2


def threshold_fraction(threshold: str | float | Fraction) -> Fraction:
    """The threshold as an exact fraction (``"0.65"`` and ``0.65`` both give 13/20)."""
    if isinstance(threshold, Fraction):
        return threshold
    return Fraction(str(threshold))


def reaches(shared: Column, union: Column, threshold: str | float | Fraction = "0.65") -> Column:
    """Exact test of ``shared / union >= threshold`` in integer arithmetic."""
    t = threshold_fraction(threshold)
    return (shared.cast("long") * F.lit(t.denominator)) >= (union.cast("long") * F.lit(t.numerator))


@cache
def _band_starts(t: Fraction, limit: int = 1 << 40) -> list[int]:
    """Exact integer starts of the length bands: ``ceil(w^k)`` for k = 0, 1, ..., where ``w`` is
    ``1/t``, or a little more if that is nearly 1."""
    starts, power = [], Fraction(1)
    while ceil(power) <= limit:
        if not starts or ceil(power) > starts[-1]:
            starts.append(ceil(power))
        power *= max(1 / t, Fraction(11, 10))
    return starts


def _length_band(n: F.Column, t: Fraction) -> F.Column:
    """Band of a set size: how many band starts it reaches, minus one. Sizes ``a <= b`` with
    ``a >= t * b`` are never more than one band apart, and the test is exact in integers."""
    starts = F.array(*[F.lit(v).cast("long") for v in _band_starts(t)])
    return (F.size(F.filter(starts, lambda v: v <= n)) - 1).cast("int")


@cache
def short_bands(t: Fraction) -> tuple[int, int]:
    """How many length bands hold short sets only, and the size of the longest short set."""
    starts = _band_starts(t)
    bands = sum(start <= SHORT + 1 for start in starts) - 1
    return bands, starts[bands] - 1


def fewest_beside_long(t: Fraction) -> int:
    """The size of the smallest set that can be similar to one that is not short."""
    return ceil(t * (short_bands(t)[1] + 1))


def with_parts(sets: DataFrame, t: Fraction) -> DataFrame:
    """Every short set once for each part of it that may be all it shares with a similar set:
    ``common``, the number of tokens in the part, ``key``, their hash, and ``check``, another one.

    ``sets`` has ``s``, the sorted tokens, and ``n``, their number.
    """
    rows = [(n, k, *places, *[None] * (SHORT - k)) for n in range(1, short_bands(t)[1] + 1)
            for k in range(ceil(t * n), n + 1) for places in combinations(range(n), k)]
    columns = zip(["n", "common", *PART_PLACES], zip(*rows) if rows else [()] * (SHORT + 2))
    places = sets.sparkSession.createDataFrame(pa.table({name: pa.array(values, pa.int32()) for name, values in columns}))
    part = [F.get("s", F.col(p)) for p in PART_PLACES]
    return sets.join(F.broadcast(places), "n").select(
        *sets.columns, "common", F.xxhash64(*part).alias("key"), F.xxhash64(F.lit(1), *part).alias("check"))


@cache
def _key_places(t: Fraction) -> tuple[list[tuple], int]:
    """``n, part, mate, p0, p1, ...`` for every key of a set of ``n`` tokens: the places of its
    tokens, the part that the set plays, and that of the sets which it meets by this key.

    Also the first band from which on all keys are single tokens, too many to be listed here.
    """
    starts, rows = _band_starts(t), []
    for band, start in enumerate(starts):
        sizes = range(start, starts[band + 1])
        longest = sizes[-1]
        fewest = ceil(t * (longest + max(start, ceil(t * longest))) / (1 + t))
        if start > LONGEST or comb(longest - fewest + 2, 2) > MOST_KEYS:
            break
        for mine, other, others in ((SAME, SAME, sizes), (LOWER, UPPER, range(starts[band + 1], starts[band + 2]))):
            shared: dict[tuple[int, int, int], int] = {}  # the fewest tokens that a set shares with a similar one
            for a in sizes:
                for b in others:
                    if min(a, b) >= t * max(a, b):
                        both = ceil(t * (a + b) / (1 + t))
                        for end in ((a, mine, other), (b, other, mine)):
                            shared[end] = min(both, shared.get(end, both))
            k = min([MOST_TOKENS, *shared.values()])
            while k > 1 and any(comb(n - o + k, k) > MOST_KEYS for (n, _, _), o in shared.items()):
                k -= 1
            rows += [(n, 3 * band + part, 3 * band + mate, *places, *[None] * (MOST_TOKENS - k))
                     for (n, part, mate), o in shared.items() for places in combinations(range(n - o + k), k)]
    return rows, band


def with_keys(sets: DataFrame, t: Fraction, beside_long: bool = False) -> DataFrame:
    """Every set once for each of its keys, with ``part``, ``mate`` and the places of its tokens.

    ``beside_long`` leaves out keys by which only short sets meet.

    ``sets`` has ``s``, tokens in the common order, and ``n``, the size of the whole set. Of a set
    larger than ``s``, the first tokens are missing; keys that need them are left out.
    """
    listed, single = _key_places(t)
    columns = zip(["n", "part", "mate", *PLACES], zip(*listed))
    places = sets.sparkSession.createDataFrame(pa.table({name: pa.array(values, pa.int32()) for name, values in columns}))
    several = sets.join(F.broadcast(places), "n")
    # long sets: the keys are the first tokens, for the set's own band and both neighbours
    band = _length_band(F.col("n"), t)
    parts = [F.struct((3 * band).alias("part"), (3 * band).alias("mate")),
             F.struct((3 * band + LOWER).alias("part"), (3 * band + UPPER).alias("mate")),
             F.struct((3 * band - 3 + UPPER).alias("part"), (3 * band - 3 + LOWER).alias("mate"))]
    last = F.expr(f"cast(n - (n * {t.numerator} + {t.denominator - 1}) div {t.denominator} as int)")
    long = (sets.filter(F.col("n") >= _band_starts(t)[single]).select("*", F.explode(F.array(*parts)).alias("meets"))
            .select(*sets.columns, "meets.*").filter(F.col("part") >= 3 * single)
            .select("*", F.explode(F.sequence(F.lit(0), last)).alias(PLACES[0]), *[F.lit(None).cast("int").alias(p) for p in PLACES[1:]]))
    missing = F.col("n") - F.size("s")
    both = several.select(long.columns).unionByName(long).filter(F.col(PLACES[0]) >= missing)
    if beside_long:
        both = both.filter(F.col("part") >= 3 * (short_bands(t)[0] - 1) + LOWER)
    return both.select(*sets.columns, "part", "mate", *[(F.col(p) - missing).alias(p) for p in PLACES])


def key_of(part: str) -> Column:
    """The join key of a row of ``with_keys``: its tokens and the part named by the column ``part``."""
    return F.xxhash64(part, *[F.get("s", F.col(p)) for p in PLACES]).alias("key")


def in_order(tokens: DataFrame, rarity: DataFrame, *by: str) -> DataFrame:
    """The tokens (``token``) of each set, rarest first, as ``s``; those without a rarity are left out."""
    ranked = tokens.join(rarity, "token").groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("held", "token"))).alias("s"))
    return ranked.select(*by, F.col("s.token").alias("s"))


def rarity_of(tokens: DataFrame) -> DataFrame:
    """``token, held``: how many sets hold each token."""
    return broadcast_if_bounded(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")), NARROW_ROWS)


def _pairs_with_long(sets: DataFrame, t: Fraction) -> DataFrame:
    """``a, b`` (``a < b``) of the similar sets (``id, n, s``) of which at least one is not short.

    Sets are stored once with their tokens in order; every key carries the whole set, so that
    candidates are verified without a join back.
    """
    tokens = (sets.filter(F.col("n") >= fewest_beside_long(t)).repartition("id").select("id", "n", F.explode("s").alias("token")))
    keyed = with_keys(materialize(in_order(tokens, rarity_of(tokens), "id", "n"), "ordered-sets"), t, beside_long=True)
    role = F.col("part") % 3
    left = keyed.filter(role != UPPER).select(key_of("part"), F.col("id").alias("a"), F.col("s").alias("sa"), (role == SAME).alias("same"))
    right = keyed.filter(role != LOWER).select(key_of("mate"), F.col("id").alias("b"), F.col("s").alias("sb"))
    small, large = F.least(F.size("sa"), F.size("sb")), F.greatest(F.size("sa"), F.size("sb"))
    met = left.join(right, "key").filter((~F.col("same") | (F.col("a") < F.col("b"))) & reaches(small, large, t))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (met.filter(reaches(shared, small + large - shared, t))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_set_pairs(sets: DataFrame, id_col: str = "set_id", set_col: str = "tset",
                      threshold: str | float | Fraction = "0.65") -> DataFrame:
    """``a, b`` (``a < b``) for every pair of non-empty sets (sorted tokens) with Jaccard >= t."""
    t = threshold_fraction(threshold)
    listed = sets.select(F.col(id_col).alias("id"), F.size(set_col).alias("n"), F.col(set_col).alias("s"))
    parts = with_parts(listed, t)
    left, right = (parts.select("key", "common", F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("s").alias(f"s{x}")) for x in "ab")
    # of the parts that two sets share, the whole intersection counts
    short = left.join(right, ["key", "common"]).filter(
        (F.col("a") < F.col("b")) & reaches(F.col("common"), F.col("na") + F.col("nb") - F.col("common"), t)
        & (F.size(F.array_intersect("sa", "sb")) == F.col("common")))
    return short.select("a", "b").unionByName(_pairs_with_long(listed, t))


def similar_set_links(sets: DataFrame, id_col: str = "set_id", set_col: str = "tset",
                      threshold: str | float | Fraction = "0.65") -> DataFrame:
    """``a, b``: similar pairs that connect the same sets as all pairs of ``similar_set_pairs``.

    Of the short sets with a part in common, the smallest is similar to each one that is similar
    to any of them. One link for each set and part is therefore enough, however many sets share it.
    """
    t = threshold_fraction(threshold)
    listed = sets.select(F.col(id_col).alias("id"), F.size(set_col).alias("n"), F.col(set_col).alias("s"))
    smallest = F.first(F.struct("n", "id")).over(Window.partitionBy("key", "check").orderBy("n", "id"))
    parts = with_parts(listed, t).select("id", "n", "common", "key", "check").withColumn("first", smallest)
    short = parts.filter((F.col("first.id") != F.col("id")) & reaches(F.col("common"), F.col("n") + F.col("first.n") - F.col("common"), t))
    return short.select(F.col("first.id").alias("a"), F.col("id").alias("b")).unionByName(_pairs_with_long(listed, t))
