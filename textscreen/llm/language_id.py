"""Language identification by cross-parsing.

Each language is represented by a sample of labelled text and a suffix automaton over it.
Parsing a text against a language cuts it into the longest phrases that occur somewhere in
the language's sample; a text in that language needs few phrases. The language with the
fewest phrases per symbol wins.

Texts are reduced to lower-case letters with a blank for every run of anything else. A batch
of texts is parsed in step: all texts advance by one symbol at a time through the automata's
transition tables, so the work per symbol is a table lookup. Long texts are cut into strips
of equal length, which adds at most one phrase per strip, the same for every language.

Each automaton has all letters of its sample. Those of large scripts would make the tables
wide, so transitions by a language's rarer letters are looked up in a sorted list instead.

Null texts, empty texts and texts without any letter get ``und`` and a score of 0. A text whose
letters no sample holds needs equally many phrases in every language: it gets the first language
in alphabetical order, with a score of 0, as do other ties.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.llm.arrow import over_texts

UNDETERMINED = "und"
#: Symbols per strip, and symbols parsed at once by a task.
STRIP, BATCH = 256, 8_000_000
#: Columns of a transition table; a language's further letters are kept in a sorted list.
COLUMNS = 128
#: Parts that texts are dealt into by their hash when samples are drawn.
PARTS = 1 << 30
_RESTART = 1 << 30  # set in a transition that ends a phrase


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def reduce_text(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one 0 for each run of other characters."""
    points = _code_points(text.lower())
    points = np.where(_letters()[points], points, 0)
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    return points[keep]


def suffix_edges(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence of symbols, by state."""
    edges: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new, at = len(edges), last
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            onward = edges[at][symbol]
            if longest[onward] == longest[at] + 1:
                link[new] = onward
            else:  # split the state: its shorter substrings now end in one more place
                copy = len(edges)
                edges.append(dict(edges[onward]))
                longest.append(longest[at] + 1)
                link.append(link[onward])
                while at >= 0 and edges[at].get(symbol) == onward:
                    edges[at][symbol] = copy
                    at = link[at]
                link[onward] = link[new] = copy
        last = new
    return edges


class Automaton:
    """Transitions of a language's suffix automaton over symbols below ``alphabet``.

    States are row offsets into the table, so that a step is one addition and one lookup. A
    transition that does not exist leads where the symbol leads from the start, with the
    restart bit set: the phrase ends and the symbol opens the next one.
    """

    def __init__(self, sample: np.ndarray, alphabet: int):
        counts = np.bincount(sample, minlength=alphabet)
        counts[:2] = 0
        letters = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        # as for all languages, 0 stands between words and 1 for a letter that the sample lacks
        self.column = np.ones(alphabet, np.int32)
        self.column[0] = 0
        self.column[letters] = np.arange(len(letters)) + 2
        self.letters = len(letters) + 2
        self.width = width = min(self.letters, COLUMNS)
        edges = suffix_edges(self.column[sample].tolist())
        self.first = np.full(self.letters, _RESTART, np.int32)
        for symbol, onward in edges[0].items():
            self.first[symbol] += onward * width
        table = np.tile(self.first[:width], (len(edges), 1))
        further = []
        for state, out in enumerate(edges):
            for symbol, onward in out.items():
                if symbol < width:
                    table[state, symbol] = onward * width
                else:
                    further.append((state * width * self.letters + symbol, onward * width))
        self.table = table.ravel()
        self.keys, self.onward = np.array(sorted(further), np.int64).reshape(-1, 2).T.copy()

    def step(self, state: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The next states, with the restart bit where a phrase ends."""
        if not len(self.keys):
            return self.table[state + column]
        onward = self.table[state + np.minimum(column, self.width - 1)]
        rare = np.flatnonzero(column >= self.width)
        keys = state[rare].astype(np.int64) * self.letters + column[rare]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        onward[rare] = np.where(self.keys[at] == keys, self.onward[at], self.first[column[rare]])
        return onward


class CrossParser:
    """Suffix automata of all languages, each over the letters of its own sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        reduced = [reduce_text(samples[k]) for k in self.languages]
        known = np.unique(np.concatenate(reduced))
        known = known[known != 0]
        # 0: between words; 1: a letter that no sample holds
        self.symbol = _letters().astype(np.min_scalar_type(len(known) + 2))
        self.symbol[known] = np.arange(len(known)) + 2
        self.automata = [Automaton(self.symbol[r], len(known) + 2) for r in reduced]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of each text by language (texts x languages), each text's symbols, and
        whether it has a letter."""
        coded = [self.symbol[reduce_text(t)] for t in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        strips = -(-sizes // STRIP)
        owner = np.repeat(np.arange(len(texts)), strips)
        grid = np.zeros((len(owner), STRIP), self.symbol.dtype)
        flat, at = grid.ravel(), 0
        for c, n in zip(coded, strips, strict=True):
            flat[at : at + len(c)] = c
            at += n * STRIP
        length = np.full(len(owner), STRIP)
        ends = np.cumsum(strips) - 1
        length[ends[strips > 0]] = (sizes - (strips - 1) * STRIP)[strips > 0]
        order = np.argsort(-length, kind="stable")  # strips that end early drop off the tail
        steps = np.ascontiguousarray(grid[order].T)
        live = np.searchsorted(-length[order], -np.arange(STRIP), side="left")
        found = np.zeros((len(texts), len(self.languages)))
        for i, automaton in enumerate(self.automata):
            state, count = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for step in range(STRIP):
                if not (n := live[step]):
                    break
                onward = automaton.step(state[:n], automaton.column[steps[step, :n]])
                count[:n] += onward >> 30
                state[:n] = onward & (_RESTART - 1)
            found[:, i] = np.bincount(owner[order], count, len(texts))
        return found, sizes, np.array([c.any() for c in coded], bool)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score (how far the runner-up is behind, from 0 to 1) of each text."""
        names, scores, batch, size = [], [], [], 0
        for i, text in enumerate(texts):
            batch.append(text)
            size += len(text)
            if size < BATCH and i + 1 < len(texts):
                continue
            phrases, symbols, known = self.phrases(batch)
            best = phrases.argmin(1)
            least = phrases[np.arange(len(batch)), best]
            phrases[np.arange(len(batch)), best] = np.inf
            second = phrases.min(1) if phrases.shape[1] > 1 else least + symbols
            names += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, known, strict=True)]
            scores += np.where(known, 1 - least / np.maximum(second, 1), 0).tolist()
            batch, size = [], 0
        return names, scores


def learn_samples(docs: DataFrame, sample_chars: int = 12_000, text_chars: int = 2_000) -> dict[str, str]:
    """Labelled text per language: distinct pieces of up to ``text_chars`` characters from
    texts in pseudo-random order, until each language has ``sample_chars`` or no more text.
    Rows without a text or a language are passed over."""
    piece = F.substring("text", 1, text_chars)
    rows = (docs.filter(piece.rlike(r"\p{L}") & F.col("lang").isNotNull())
            .select("lang", piece.alias("piece"), F.xxhash64(piece).alias("hash")).withColumn("part", F.pmod("hash", F.lit(PARTS))))
    lengths = rows.groupBy("lang", "hash").agg(F.max(F.length("piece")).alias("n")).groupBy("lang").agg(F.sum("n")).collect()
    # parts that should hold three times the text needed; where they hold too little, more are read
    parts = {lang: min(PARTS, 3 * sample_chars * PARTS // n + 1) for lang, n in lengths}
    samples = {}
    while parts:
        bound = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("lang")]
        picked = rows.filter(F.col("part") < bound).groupBy("lang", "part", "hash").agg(F.min("piece").alias("piece")).collect()
        for lang, read in list(parts.items()):
            sample = "\n".join(r["piece"] for r in sorted(picked, key=lambda r: (r["part"], r["hash"])) if r["lang"] == lang)
            if len(sample) >= sample_chars or read == PARTS:
                samples[lang] = sample[:sample_chars]
                del parts[lang]
            else:
                parts[lang] = min(PARTS, 4 * read)
    return samples


@functools.lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def predict_language(text: Column, samples: dict[str, str]) -> Column:
    """``struct<lang: string, score: double>`` of each text."""
    fixed = tuple(sorted(samples.items()))

    def run(texts: pa.Array) -> pa.Array:
        rows = ["" if t is None else t for t in texts.to_pylist()]
        names, scores = _parser(fixed).predict(rows) if fixed else ([UNDETERMINED] * len(rows), [0.0] * len(rows))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return over_texts(run, "lang string, score double")(text)
