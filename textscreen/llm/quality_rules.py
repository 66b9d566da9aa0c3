r"""Quality filter: a decision list of readable threshold rules, learned from labels.

Texts are measured by a few counts: words, symbols, repeated lines, repeated passages.
Sequential covering then learns rules from labelled texts. A rule starts empty and takes on
the threshold that best separates low quality from the rest among the texts it still covers;
it then drops conditions that do not help on texts set aside for pruning. Texts that a
finished rule covers are removed, and the next rule is learned on the remainder, until no
rule is precise enough. The list is applied in order as one conditional Spark expression.

Everything that touches texts is a Spark expression. Words are runs of characters other than
ASCII white space. Null and empty texts measure 0 throughout. Texts are measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"
#: Words in a window whose repetition counts.
WINDOW = 8


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text."""
    def combined(hashes: Column, step: int) -> Column:
        # hashes of spans twice as long, from those of two spans side by side
        return _bind(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))),
                                                   lambda x, i: F.xxhash64(x, F.get(h, i + step))))
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = combined(windows, step)

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        starts = _bind(placed, lambda p: F.sort_array(F.transform(F.filter(p, lambda s, k: (
            (F.get(p, k - 1)["x"] == s["x"]) | F.coalesce(F.get(p, k + 1)["x"] == s["x"], F.lit(False)))), lambda s: s["i"])))
        # each window adds the words up to the next one, at most its own
        return _bind(starts, lambda s: F.aggregate(F.transform(s, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n))
    return _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """``struct`` of counts that describe a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(of: Column, pattern: str) -> Column:
        return F.length(of) - F.length(F.regexp_replace(of, pattern, ""))
    return F.struct(
        _bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"),
                                        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"))).alias("w"),
        (F.length(text) - count(text, _BLANK)).cast("long").alias("word_chars"),
        count(text, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        count(text, "[A-Z]+").cast("long").alias("n_capitals"),
        count(text, "!+").cast("long").alias("n_exclamations"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every row; other columns are ignored."""
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.w.*", *[
        f"m.{c}" for c in ("word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_dup_lines")])


def _features() -> dict[str, Column]:
    """What rules may set thresholds on: shares, so that they hold for texts of any length."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_per_char": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations_per_word": F.col("n_exclamations") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self) -> Column:
        value = _features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[tuple[Condition, ...], ...]

    def rule(self) -> Column:
        """Number of the first rule that a measured row meets, from 1; null if it meets none."""
        found = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            meets = F.lit(True)
            for condition in self.rules[i - 1]:
                meets = meets & condition.column()
            found = F.when(meets, i).otherwise(found)
        return found


def _covers(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(values) for c in rule)])


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray, precision: float = 0.95, least: int = 8,
                longest: int = 3, thresholds: int = 48) -> DecisionList:
    """Sequential covering over measured texts; ``low`` marks those of low quality.

    A rule needs ``precision`` on the texts it covers, at most 0.05 less on those set aside
    for pruning, and must cover at least ``least`` texts of low quality.
    """
    n = len(low)
    growing = np.arange(n) % 3 != 0
    cuts = {f: np.unique(np.quantile(v, np.linspace(0, 1, thresholds + 1)[1:-1])) for f, v in values.items()} if n else {}
    options = [Condition(f, up, float(t)) for f, ts in cuts.items() for t in ts for up in (True, False)]
    met = {c: c.holds(values) for c in options}
    left, rules, tried = np.ones(n, bool), [], np.zeros(n, bool)

    def share(covered: np.ndarray) -> float:
        return (low & covered).sum() / max(covered.sum(), 1)
    for _ in range(24):
        rule, covered = [], left & growing & ~tried
        while len(rule) < longest and share(covered) < 1:
            before, best, gain = share(covered), None, 0.0
            for c in options:
                inside = covered & met[c]
                hits = (low & inside).sum()
                if hits and (g := hits * (np.log2(share(inside)) - np.log2(max(before, 1e-9)))) > gain:
                    best, gain = c, g
            if not best:
                break
            rule.append(best)
            covered = covered & met[best]
        pruning = left & ~growing

        def worth(r: list[Condition], rows: np.ndarray = pruning) -> float:
            inside = rows & _covers(r, values, n)
            return ((low & inside).sum() - (~low & inside).sum()) / max(inside.sum(), 1)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule) and share(left & _covers(rule[:-1], values, n)) >= precision:
            rule.pop()
        covered = left & _covers(rule, values, n)
        if not rule:
            break
        if (low & covered).sum() < least or share(covered) < precision or share(covered & pruning) < precision - 0.05:
            tried |= low & covered  # no good rule starts here: grow the next one elsewhere
            continue
        rules.append(tuple(rule))
        left &= ~covered
    return DecisionList(tuple(rules))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> DecisionList:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 low).

    At most ``max_labelled`` labels are used, in pseudo-random order.
    """
    sample = (labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))
    # the broadcast side has max_labelled rows of two numbers at most
    rows = measured(docs.join(F.broadcast(sample), "doc_id").select("doc_id", "text")).join(F.broadcast(sample), "doc_id")
    names = list(_features())
    found = rows.select((F.col("quality") == 0).alias("low"), *[v.alias(k) for k, v in _features().items()]).collect()
    return learn_rules({k: np.array([r[k] for r in found], float) for k in names}, np.array([r["low"] for r in found], bool))


def judge(docs: DataFrame, rules: DecisionList, fewest_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Every row's measures, ``base_failed``, ``rule`` and ``kept``.

    The base rules fail texts of fewer than ``fewest_words`` words or with more than
    ``most_repeated`` percent of their words in repeated passages. A row is kept if it passes
    them and meets no learned rule; ``rule`` names the first that it meets.
    """
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (measured(docs).withColumn("base_failed", failed).withColumn("rule", rules.rule())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
