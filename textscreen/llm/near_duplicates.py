"""Near-duplicate documents by word shingles, with a MinHash forest as candidate search.

A document's set holds its distinct shingles of ``width`` lower-cased words. Two documents
are linked when the Jaccard similarity of their sets reaches the threshold, and groups are
the connected components of the links.

1. Documents with equal sets become one node, so copies never form pairs.
2. Every node has a MinHash signature, and one path per tree that starts at the tree's own
   place in it. In each tree the nodes stand in the order of their paths, and those next to a
   node, which share the longest prefixes with it, are its neighbours.
3. Neighbours whose signatures agree well enough are chained into rough groups. Where texts
   are made of widely shared passages, more nodes share the start of a path than a node has
   neighbours. In such crowded regions nodes of different rough groups are compared. The more a
   region holds, the more values its nodes must share to be compared: it is divided by the
   starts of further paths, which near duplicates share as well and other texts hardly ever.
4. Within rough groups all links are confirmed on the full sets. A large group is dealt out
   as pairs of blocks, so no task holds more than two blocks; a task returns only links that
   connect something new, never all pairs. Copies with small changes are mostly linked with their
   group's first text, and what that links is not compared again.

Null texts and texts without a word have an empty set, which is linked with nothing. A text
with fewer words than ``width`` has its whole word sequence as its one shingle. Repeated
rows are copies. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscreen.llm.arrow import over_texts
from textscreen.operators.components import connected_components
from textscreen.session import materialize

VALUES = 96
#: Leading values of a path that make a region. At a similarity of 0.8 two nodes share no
#: region in any tree about three times in a million pairs.
REGION = 4
TREES, PATH = VALUES // REGION, 8
#: Nodes on either side in a tree's order that count as neighbours.
REACH = 3
#: Agreement of signatures that makes neighbours candidates. At a similarity of 0.8 the
#: agreement of 96 values lies below it once in about a million pairs.
LEAST_AGREEMENT = 0.6
#: Nodes in a block when a large region or group is compared.
BLOCK = 1000
#: Trees whose leading values may together divide a crowded region. At a similarity of 0.8 two nodes
#: share the start of fewer than three trees about four times in ten thousand pairs.
DEPTH = 3
#: Word hashes that a Python worker remembers before it starts afresh. Workers outlive a job, and
#: with them what they remember; rare words are hashed again as fast as they are looked up.
REMEMBERED = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        self[word] = value = xxhash.xxh3_64_digest(word)
        return value


@functools.lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of a text."""
    # splitting bytes cuts at ASCII white space only
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(_word_hashes().__getitem__, words)), np.uint64)
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + hashes[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


@functools.lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    drawn = np.random.default_rng(17).integers(1, 2**63, VALUES, dtype=np.uint64)
    return (drawn * np.uint64(2) + np.uint64(1))[:, None]


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, in pieces so that long texts need little memory."""
    parts = [((found[i : i + 2048] * _factors()) >> np.uint64(33)).min(1) for i in range(0, len(found), 2048)]
    return np.minimum.reduce(parts).astype(np.int32)


def sketch(text: Column, width: int) -> Column:
    """``struct<n, key, signature>``: set size, a 128-bit key of the set, MinHash values."""
    def run(texts: pa.Array) -> pa.Array:
        if len(hashes := _word_hashes()) > REMEMBERED:
            hashes.clear()
        rows = []
        for value in texts:
            found = shingles(value.as_py(), width)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found)) if len(found) else (0, None, None))
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                                          if rows else [pa.array([], k) for k in kinds], ["n", "key", "signature"])
    return over_texts(run, "n bigint, key binary, signature array<int>")(text)


def shingle_set(text: Column, width: int) -> Column:
    """The full set as packed 64-bit hashes."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), width).tobytes() for t in texts], pa.binary())
    return over_texts(run, "binary")(text)


def _each_tree(value) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), value)


def neighbour_pairs(nodes: DataFrame) -> DataFrame:
    """``a, b``: neighbours in at least one tree whose signatures agree well enough."""
    around = F.concat("signature", F.slice("signature", 1, PATH))
    trees = _each_tree(lambda t: F.struct(t.alias("tree"), F.slice(around, t * REGION + 1, PATH).alias("path")))
    paths = nodes.select("node", F.inline(trees))
    order = Window.partitionBy("tree", F.col("path")[0], F.col("path")[1]).orderBy("path", "node")
    before = F.array(*[F.lag("node", k).over(order) for k in range(1, REACH + 1)])
    pairs = (paths.select(F.col("node").alias("a"), before.alias("near"))
             .select("a", F.explode(F.array_compact("near")).alias("b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    left = nodes.select(F.col("node").alias("a"), F.col("signature").alias("sa"))
    right = nodes.select(F.col("node").alias("b"), F.col("signature").alias("sb"))
    agreeing = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda same: same))
    return (pairs.join(left, "a").join(right, "b")
            .filter(agreeing >= F.lit(LEAST_AGREEMENT * VALUES)).select("a", "b"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks ``i, j`` of their group so that each row that ``seeks`` meets every row.

    The group's rows are cut into ``blocks``, those that seek into ``seeker_blocks``. ``seeks`` then
    says in which role a row came.
    """
    place = F.xxhash64("node")
    i, j = F.pmod(place, "seeker_blocks").cast("int"), F.pmod(place, "blocks").cast("int")

    def tasks(count: str, task) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count).cast("int") - 1), task)

    met = tasks("seeker_blocks", lambda k: F.struct(k.alias("i"), j.alias("j"), F.lit(False).alias("seeks")))
    meets = tasks("blocks", lambda k: F.struct(i.alias("i"), k.alias("j"), F.lit(True).alias("seeks")))
    both = F.concat(F.filter(met, lambda task: task["i"] != i), meets)
    return rows.withColumn("tasks", F.when(F.col("seeks"), both).otherwise(met)).drop("seeks", "blocks", "seeker_blocks").select(
        "*", F.inline("tasks")).drop("tasks")


def agreeing_links(region: pd.DataFrame) -> pd.DataFrame:
    """Links from the nodes that seek to nodes of other groups (``label``) whose signatures agree
    well enough, as many as it takes to join the groups."""
    signatures, nodes = np.stack(region["signature"]), region["node"].to_numpy()
    root, links = np.unique(region["label"], return_inverse=True)[1], []
    for i in np.flatnonzero(region["seeks"]):
        # eight comparisons are added at a time, as the bytes of one number
        same = (signatures == signatures[i]).view(np.uint64).sum(1) * np.uint64(0x0101010101010101) >> np.uint64(56)
        near = np.flatnonzero((same >= LEAST_AGREEMENT * VALUES) & (root != root[i]))
        for r in np.unique(root[near]):
            links.append((nodes[i], nodes[near[root[near] == r][0]]))
            root[root == r] = root[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def region_sizes(places: DataFrame) -> DataFrame:
    """``region, n, main, strangers`` of crowded regions that hold several groups: the group with
    most nodes there, and how many nodes belong to others."""
    each = places.groupBy("region", "label").agg(F.count(F.lit(1)).alias("n"))
    sizes = each.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("most"))
    return (sizes.select("region", "n", F.col("most.label").alias("main"), (F.col("n") - F.col("most.n")).alias("strangers"))
            .filter((F.col("n") > REACH + 1) & (F.col("strangers") > 0)))


def crowded_pairs(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: agreeing nodes of different ``groups`` (``node, label``) in regions that hold
    more nodes than a node has neighbours.

    A region's largest group is one already, so only the other nodes seek. Where these are too many
    for a block, the region is divided by the values that its nodes share in further trees.
    """
    starts = _each_tree(lambda t: F.xxhash64(t, F.slice("signature", t * REGION + 1, REGION)))
    region = F.xxhash64("path")
    labelled = nodes.join(groups.hint("merge"), "node", "left").select("node", F.coalesce("label", "node").alias("label"), starts.alias("starts"))
    places = labelled.select("node", "label", F.explode("starts").alias("start")).select("node", "label", F.array("start").alias("path"))
    places, found = places.withColumn("region", region), []
    for depth in range(1, DEPTH + 1):
        sizes = materialize(region_sizes(places), "regions")
        divided = (F.col("strangers") > BLOCK) & F.lit(depth < DEPTH)
        members = places.drop("path").join(sizes.filter(~divided), "region").select(
            "region", "node", "label", (F.col("label") != F.col("main")).alias("seeks"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
            F.ceil(F.col("strangers") / BLOCK).alias("seeker_blocks"))
        signed = members.join(nodes.select("node", "signature"), "node")
        found.append(in_blocks(signed).groupBy("region", "i", "j").applyInPandas(agreeing_links, "a bigint, b bigint"))
        if sizes.filter(divided).isEmpty():
            break
        further = F.filter("starts", lambda start: ~F.array_contains("path", start))
        deeper = (places.join(sizes.filter(divided).select("region"), "region").join(labelled.select("node", "starts"), "node")
                  .select("node", "label", "path", F.explode(further).alias("start"))
                  .select("node", "label", F.array_sort(F.concat("path", F.array("start"))).alias("path")))
        places = materialize(deeper.withColumn("region", region).distinct(), "region-places")
    return functools.reduce(DataFrame.unionByName, found)


def rough_groups(nodes: DataFrame) -> DataFrame:
    """``node, label``: groups within which all links are looked for."""
    near = connected_components(neighbour_pairs(nodes), "a", "b")
    more = materialize(crowded_pairs(nodes, near), "crowded-pairs")
    if more.isEmpty():
        return near
    return connected_components(near.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more), "a", "b")


def confirmed_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from the sets that seek, as many as connect what is linked, confirmed on the full sets."""
    group = group.sort_values(["seeks", "node"], ascending=[False, True]).drop_duplicates("node")
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    held = np.bincount(codes, minlength=len(values))
    starts = np.cumsum(held) - held
    root, links = np.arange(len(sets)), []
    for i, own in enumerate(np.split(codes, np.cumsum(sizes)[:-1])[:group["seeks"].sum()]):
        counts = held[own]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(owners[np.repeat(starts[own], counts) + within], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        for r in np.unique(root[near]):
            if r != root[i]:
                links.append((i, near[root[near] == r][0]))
                root[root == r] = root[i]
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"a": nodes[[x for x, _ in links]], "b": nodes[[y for _, y in links]]}, dtype="int64")


def links_within(groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: confirmed links within rough groups (``node, label``).

    In a group of more than a block, all sets are first compared with that of the least node. Those
    linked with it are connected; afterwards only the others seek.
    """
    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        return confirmed_links(group, percent)

    def links(members: DataFrame) -> DataFrame:
        # groups grow with the corpus, so they are never broadcast, whatever their size today
        texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.hint("merge"), "node")
        sets = texts.withColumn("shingles", shingle_set(F.col("text"), width)).drop("text")
        return in_blocks(sets).groupBy("label", "i", "j").applyInPandas(confirm, "a bigint, b bigint")

    sizes = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    sized = groups.join(sizes, "label")
    seeks = (F.col("blocks") == 1) | (F.col("node") == F.col("label"))
    first = materialize(links(sized.select("*", seeks.alias("seeks"), F.lit(1).alias("seeker_blocks"))), "links")
    large = sized.filter("blocks > 1")
    if large.isEmpty():
        return first
    linked = first.select(F.col("b").alias("node"), F.lit(False).alias("apart"))
    apart = large.join(linked, "node", "left").select(
        "node", "label", "blocks", (F.col("apart").isNull() & (F.col("node") != F.col("label"))).alias("seeks"))
    left = apart.filter("seeks").groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("seeker_blocks"))
    return first.unionByName(links(apart.join(left, "label")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked at ``percent`` hundredths of Jaccard similarity or more.
    ``component_id`` is the least id that links lead to, and ``kept`` marks the document
    that bears it.
    """
    sketches = materialize(docs.select("doc_id", sketch(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = materialize(sketches.filter("n > 0").groupBy("key")
                        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "sketch-nodes")
    labels = connected_components(links_within(rough_groups(nodes), docs, width, percent), "a", "b")
    named = (nodes.select("key", "node").join(labels, "node", "left")
             .select("key", F.coalesce("label", "node").alias("label")))
    return (sketches.join(named, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
