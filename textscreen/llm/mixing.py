"""Mixing sources to target weights under one token budget.

Documents form a tree, for example domain, language, source. The budget flows from the root:
every node divides what it gets among its children by their weights. A child cannot take more
than its tokens times the permitted epochs; what it leaves goes to its siblings, and only
what a whole branch cannot take goes to the branches beside it. Nodes of weight 0 take nothing.

Tokens are those that the caller has counted for every document. Without such counts they are
bytes times a rate, which may differ by language (or another column): a fixed rate would give
languages with long words or large scripts too much.

A leaf then reads its documents in a pseudo-random order that is fixed by the seed and the
epoch, whole epochs first, and ends with the longest prefix that fits its budget. The prefix
is found from token sums of hash buckets; only the bucket in which it ends is sorted, so a
leaf that holds a large part of the corpus is never gathered in one task.

Null tree values count as ``unknown``; null and empty texts have no tokens and are read with
their bucket. Repeated rows are documents of their own. All columns of the input stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets of a leaf.
BUCKETS = 1024


def estimated_tokens(text: Column, per_byte: Column | float = 0.25) -> Column:
    """A text's UTF-8 bytes times its tokens per byte; a quarter is usual for English prose."""
    rate = F.lit(per_byte) if isinstance(per_byte, float) else per_byte
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) * rate)


def token_rates(docs: DataFrame, group: str, count: Callable[[Column], Column]) -> Column:
    """Tokens per byte of each document's ``group``, counted by ``count`` on all texts.

    A group without texts gets the rate of the whole corpus.
    """
    sums = (docs.filter(F.length("text") > 0).select(group, count(F.col("text")).alias("tokens"), F.octet_length("text").alias("bytes"))
            .groupBy(group).agg(F.sum("tokens"), F.sum("bytes")).collect())
    overall = F.lit(sum(r[1] for r in sums) / sum(r[2] for r in sums) if sums else 0.25)
    named = [F.lit(v) for r in sums if r[0] is not None for v in (r[0], r[1] / r[2])]
    return F.coalesce(F.create_map(*named)[F.col(group)], overall) if named else overall


def allot(budget: float, tokens: Mapping[tuple[str, ...], float], weights: Mapping[tuple[str, ...], float],
          epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens to read from every leaf.

    ``tokens`` holds each leaf's tokens by path, ``weights`` the weights of nodes by path,
    relative to their siblings; a node without one weighs 1.
    """
    def counts(leaf: tuple[str, ...], above: int) -> bool:
        """Whether the budget of the node ``above`` levels down can reach the leaf."""
        return all(weights.get(leaf[:n], 1.0) > 0 for n in range(above + 1, len(leaf) + 1))

    def share(path: tuple[str, ...], amount: float, leaves: list[tuple[str, ...]]) -> dict[tuple[str, ...], float]:
        if leaves == [path]:
            return {path: min(amount, tokens[path] * epochs)}
        children: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
        for leaf in leaves:
            children.setdefault(leaf[: len(path) + 1], []).append(leaf)
        room = {c: epochs * sum(tokens[leaf] for leaf in under if counts(leaf, len(c))) for c, under in children.items()}
        given, open_ = dict.fromkeys(children, 0.0), {c for c in children if weights.get(c, 1.0) > 0}
        left = amount
        while open_ and left > 1e-6:
            total = sum(weights.get(c, 1.0) for c in open_)
            full = {c for c in open_ if given[c] + left * weights.get(c, 1.0) / total >= room[c]}
            if not full:
                for c in open_:
                    given[c] += left * weights.get(c, 1.0) / total
                break
            # children that fill up leave the rest to their siblings
            left -= sum(room[c] - given[c] for c in full)
            given |= {c: room[c] for c in full}
            open_ -= full
        return {leaf: v for c, under in children.items() for leaf, v in share(c, given[c], under).items()}
    return share((), budget, sorted(tokens)) if tokens else {}


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], budget_share: float = 1.0,
        epochs: int = 4, seed: int = 0, epoch_name: str = "epoch", per_byte: Column | float = 0.25,
        tokens: str | None = None) -> DataFrame:
    """The documents to train on: all columns of ``docs`` and the epoch of each reading.

    ``levels`` name the tree from the top down, with the expression that gives a document's
    value. ``tokens`` names the column with each document's tokens; without it they are estimated
    by ``per_byte``. The budget is ``budget_share`` times the tokens of the corpus. The number of leaves
    is that of the configured sources; one row for each comes to the driver.
    """
    spark = docs.sparkSession
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("unknown")) for c in levels.values()])
    size = F.col(tokens) if tokens else estimated_tokens(F.col("text"), per_byte)

    # the last epoch that a leaf reads is partial, and has an order of its own
    at = F.pmod(F.xxhash64("doc_id", F.lit(seed), "mix_full"), F.lit(BUCKETS)).cast("int")
    leaves = {tuple(r["path"]): float(r["tokens"]) for r in docs.groupBy(path.alias("path")).agg(F.sum(size).alias("tokens")).collect()}
    targets = allot(budget_share * sum(leaves.values()), leaves, weights, epochs)
    plan = spark.createDataFrame(
        [(list(p), int(t // leaves[p]) if leaves[p] else 1, float(t % leaves[p]) if leaves[p] else 0.0) for p, t in targets.items()],
        "mix_path array<string>, mix_full int, mix_rest double")
    # the bucket in which each leaf's last, partial epoch ends, and the tokens left for it
    ends_in = (docs.select(path.alias("mix_path"), size.alias("tokens"), "doc_id").join(F.broadcast(plan), "mix_path")
               .groupBy("mix_path", "mix_full", "mix_rest", at.alias("bucket")).agg(F.sum("tokens").alias("tokens"))
               .withColumn("before", F.sum("tokens").over(Window.partitionBy("mix_path").orderBy("bucket")) - F.col("tokens"))
               .filter(F.col("before") <= F.col("mix_rest")).groupBy("mix_path")
               .agg(F.max_by(F.struct("bucket", (F.col("mix_rest") - F.col("before")).alias("room")), "bucket").alias("mix_end")))
    plan = F.broadcast(plan.join(ends_in, "mix_path", "left"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row"), path.alias("mix_path"),
                       "doc_id", size.alias("mix_size")).join(plan, "mix_path")
    read = F.col("mix_full") + F.when(at < F.col("mix_end.bucket"), 1).otherwise(0)
    whole = rows.filter(read > 0).select("mix_row", F.explode(F.sequence(F.lit(0), read - 1)).alias("mix_epoch"))
    order = Window.partitionBy("mix_path").orderBy(F.xxhash64("doc_id", F.lit(seed + 1), "mix_full"), "doc_id")
    last = (rows.filter(at == F.col("mix_end.bucket")).withColumn("mix_sum", F.sum("mix_size").over(order))
            .filter(F.col("mix_sum") <= F.col("mix_end.room")).select("mix_row", F.col("mix_full").alias("mix_epoch")))
    return whole.unionByName(last).select("mix_row.*", F.col("mix_epoch").alias(epoch_name))
