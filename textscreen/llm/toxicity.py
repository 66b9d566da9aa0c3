"""Toxicity classifier that learns to ignore which group a sentence is about.

A logistic model over the presence of words is fitted with two penalties. One keeps weights
at zero unless the labels call for them. The other is counterfactual: in every labelled text
that names a group, the identity term is swapped for each other term of its kind, and the
change in score is penalised. A term that merely occurs in toxic texts then cannot carry the
verdict, and neutral mentions of a group stay unmarked.

Word statistics come from the labelled sample; the model is fitted on the driver, on at most
``max_labelled`` texts reduced to the ``max_terms`` most telling words. Scoring is a Spark
expression over whole texts. Null and empty texts score what the model gives to a text
without telling words. Without labels of both kinds every text scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Interchangeable identity terms by kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "roma"),
    ("gay", "lesbian", "straight", "bisexual", "trans"),
    ("women", "men"),
    ("woman", "man"),
    ("german", "french", "spanish", "english", "turkish", "polish", "mexican", "chinese"),
    ("immigrants", "refugees", "locals", "foreigners"),
)


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        terms = sorted(self.weights)
        if not terms:
            return F.lit(1 / (1 + float(np.exp(-self.bias))))
        weight = F.create_map(*[F.lit(x) for t in terms for x in (t, self.weights[t])])
        found = F.array_intersect(distinct_words(text), F.array(*map(F.lit, terms)))
        total = F.aggregate(found, F.lit(self.bias), lambda acc, t: acc + F.element_at(weight, t))
        return 1 / (1 + F.exp(-total))


def distinct_words(text: Column) -> Column:
    """Distinct runs of letters in lower case."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def fit(present: np.ndarray, toxic: np.ndarray, terms: list[str], kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        sparsity: float = 0.0005, fairness: float = 1.0, steps: int = 600) -> ToxicityModel:
    """Fit the model by accelerated proximal gradient steps.

    ``present`` marks the terms of each text; identity terms must be among ``terms`` to be
    weighed at all.
    """
    at = {t: i for i, t in enumerate(terms)}
    # swaps: how often a term is exchanged for each other term of its kind (-1: a term without weight)
    share = present.mean(0)
    swaps = [(at[t], at.get(other, -1), share[at[t]] / (len(kind) - 1))
             for kind in kinds for t in kind if t in at for other in kind if other != t]
    a, b, often = (np.array(c) for c in zip(*swaps, strict=True)) if swaps else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    x, y = present.astype(float), toxic.astype(float)
    bound = 0.25 * (np.linalg.norm(x, 2) ** 2 / len(x) + 1) + 4 * fairness * often.sum() + 1e-9
    w = ahead = np.zeros(len(terms) + 2)  # the last two: a term without weight, and the bias
    pace = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead[:-2] + ahead[-1]))) - y
        slope = np.concatenate([x.T @ error / len(x), [0.0, error.mean()]])
        change = 2 * fairness * often * (ahead[a] - ahead[b - (b < 0)])
        np.add.at(slope, a, change)
        np.add.at(slope, b - (b < 0), -change)
        new = ahead - slope / bound
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - sparsity / bound, 0)
        new[-2] = 0
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / faster * (new - w)
        w, pace = new, faster
    return ToxicityModel(float(w[-1]), {t: float(v) for t, v in zip(terms, w, strict=False) if v})


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, max_terms: int = 600,
          least_evidence: float = 2.5) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labels are used, in pseudo-random order. A word needs a log-odds
    ratio of ``least_evidence`` standard errors to be considered.
    """
    sample = (labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    # the broadcast side has max_labelled rows of two numbers at most
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        (F.col("toxic") == 1).alias("toxic"), distinct_words(F.col("text")).alias("words")).persist()
    toxic, clean = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel(-1000.0, {})
    hit, miss = F.count_if("toxic") + 0.5, F.count_if(~F.col("toxic")) + 0.5
    # log-odds ratio in units of its standard error
    telling = (F.log(hit / (toxic + 1 - hit)) - F.log(miss / (clean + 1 - miss))) / F.sqrt(1 / hit + 1 / miss)
    named = [t for kind in IDENTITY_TERMS for t in kind]
    terms = (rows.select("toxic", F.explode("words").alias("word")).filter("word != ''").groupBy("word")
             .agg(F.abs(telling).alias("z"))
             .filter((F.col("z") >= least_evidence) | F.col("word").isin(named))
             .orderBy(F.col("word").isin(named).desc(), F.desc("z"), "word").limit(max_terms))
    terms = [r["word"] for r in terms.collect()]
    found = rows.select("toxic", F.array_intersect("words", F.array(*map(F.lit, terms))).alias("words")).collect()
    rows.unpersist()
    at = {t: i for i, t in enumerate(terms)}
    present = np.zeros((len(found), len(terms)), np.float32)
    for i, row in enumerate(found):
        present[i, [at[t] for t in row["words"]]] = 1
    toxic = np.array([r["toxic"] for r in found])
    # the first fit picks the words; the second weighs them without the pull towards zero
    picked = fit(present, toxic, terms).weights
    kept = [t for t in terms if t in picked or t in named]
    return fit(present[:, [at[t] for t in kept]], toxic, kept, sparsity=0.00002, steps=1500)
