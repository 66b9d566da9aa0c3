"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Encoding follows the backtracking method: at each position of a pre-token the encoder takes
the longest vocabulary entry (all matches come from one Aho-Corasick pass) and accepts it
only if merging would leave the boundary to the previous token alone, which a table of
compatible token pairs answers. When no entry fits, it backs up one token and tries the next
shorter entry. The result equals what the merge rules give, without replaying them.

The vocabulary is a ``tokenizers`` JSON file of the kind with word ends: NFC, lower case,
white space dropped, byte-level symbols, ``</w>`` closing each pre-token. Strings of special
tokens inside a text become those tokens, as the library does by default.

Null texts count as empty and encode to no ids. Very long texts are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from textscreen.llm.arrow import over_texts

WORD_END = "</w>"
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Encoded chunks of text that a Python worker remembers before it starts afresh.
REMEMBERED = 300_000


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, read once by the caller and shipped with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: bytes that are printable Latin-1
    characters stand for themselves, the others get code points from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tables of one vocabulary: matches, shorter prefixes, merges and token texts."""

    def __init__(self, content: str):
        spec = json.loads(content)
        entries, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self._symbols = dict(enumerate(_byte_symbols()))
        # a word's end is one more symbol, a blank, which no byte maps to
        closed = {(k[: -len(WORD_END)] + " " if k.endswith(WORD_END) else k): i for k, i in entries.items()}
        size = max([*entries.values(), *self.special.values()]) + 1
        self._tokens = closed
        self.length, self.shorter = [0] * size, [-1] * size
        self._matcher = ahocorasick.Automaton()
        for text, i in closed.items():
            self.length[i] = len(text)
            self.shorter[i] = next((closed[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in closed), -1)
            self._matcher.add_word(text, i)
        self._matcher.make_automaton()
        # merge results by pair, and the pair behind each token (a symbol is its own pair)
        self._merged, self._left, self._right = {}, list(range(size)), list(range(size))
        for rule in merges:
            a, b = rule if isinstance(rule, list) else rule.split(" ")
            made = entries[a + b]
            self._merged[entries[a], entries[b]] = made
            self._left[made], self._right[made] = entries[a], entries[b]
        self._compatible: dict[tuple[int, int], bool] = {}
        names = {i: k for k, i in {**entries, **self.special}.items()}
        self.texts = pa.array([names.get(i, "") for i in range(size)], pa.string())

    def sections(self, text: str) -> Iterable[str]:
        """The text cut at special tokens, which stay as sections of their own."""
        return self._special.split(text) if self._special and "<|" in text else (text,)

    def chunks(self, section: str) -> list[str]:
        """Pieces of a section between white space, which no pre-token crosses."""
        # the file separators count as white space for str.split, not for the pre-tokenizer
        return [section] if _SEPARATORS.search(section) else section.split()

    def pre_tokens(self, chunk: str) -> list[str]:
        """Pre-tokens of a text without special tokens."""
        if not chunk.isascii():
            # each letter is lowered by itself, so a sigma never takes its final form
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self.words(chunk.lower())

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves the boundary between two adjacent tokens alone."""
        known = self._compatible.get((a, b))
        if known is None:
            known = self._compatible[a, b] = self._boundary_holds(a, b)
        return known

    def _boundary_holds(self, a: int, b: int) -> bool:
        # Undo merges on both sides, latest first. The boundary falls if some pair of parts
        # that touch it merges before the merge that took one of those parts away from it.
        before = len(self.length)
        while True:
            if self._merged.get((a, b), before) < before:
                return False
            part_a, part_b = self._right[a], self._left[b]
            if part_a == a and part_b == b:
                return True
            if part_b == b or (part_a != a and a > b):
                before, a = a, part_a
            else:
                # of two equal merges the left one runs first
                before, b = b + 1, part_b

    def _longest(self, text: str, at: int) -> int:
        """The longest token that starts at a position, or -1."""
        rest = text[at:]
        return next((t for n in range(self._matcher.longest_prefix(rest), 0, -1)
                     if (t := self._tokens.get(rest[:n], -1)) >= 0), -1)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        text = word if word.isascii() else word.encode().decode("latin-1")
        text = text.translate(self._symbols) + " "
        known, found, at, token, dead = self._compatible, [], 0, -1, set()
        # one pass over the word finds the longest matches; they hold up to the first misfit
        for end, token in self._matcher.iter_long(text):
            if end + 1 != at + self.length[token]:
                token = self._longest(text, at)  # a word's end that no longest match covers
                break
            if found and not known.get((found[-1], token), 0) and not self.fits(found[-1], token):
                break
            found.append(token)
            at = end + 1
        else:
            token = -1
        while at < len(text):
            if token < 0:  # nothing fits here: shorten the token before
                dead.add(at)
                token = found.pop()
                at -= self.length[token]
                token = self.shorter[token]
                continue
            end = at + self.length[token]
            if end not in dead and (not found or known.get((found[-1], token), 0) or self.fits(found[-1], token)):
                found.append(token)
                at = end
                token = self._longest(text, at) if at < len(text) else -1
            else:
                token = self.shorter[token]
        return found


@functools.lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """The tables of a vocabulary, built once per process."""
    return Vocabulary(content)


class _Encoded(dict):
    """Encoded chunks of text as bytes of 32-bit ids, filled as they are asked for."""

    def __init__(self, tables: Vocabulary):
        super().__init__()
        self.tables, self.by_word = tables, functools.lru_cache(REMEMBERED // 2)(tables.encode_word)

    def __missing__(self, chunk: str) -> bytes:
        ids = [i for word in self.tables.pre_tokens(chunk) for i in self.by_word(word)]
        self[chunk] = packed = array("i", ids).tobytes()
        return packed


@functools.lru_cache(maxsize=2)
def _encoded(content: str) -> _Encoded:
    return _Encoded(vocabulary(content))


def encode_texts(texts: Iterable[str | None], content: str) -> pa.ListArray:
    """Ids of every text, null as empty."""
    known = _encoded(content)
    if len(known) > REMEMBERED:
        known.clear()
    tables, special = known.tables, known.tables.special
    rows = []
    for text in texts:
        parts = [np.int32(special[s]).tobytes() if s in special else b"".join(map(known.__getitem__, tables.chunks(s)))
                 for s in tables.sections(text or "")]
        rows.append(b"".join(parts))
    offsets = np.cumsum([0, *(len(r) // 4 for r in rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def decode_ids(ids: pa.ListArray, content: str) -> pa.Array:
    """Texts of lists of ids: token texts joined by one blank, as the library joins them for
    a vocabulary without a decoder. Null lists count as empty."""
    # a string array is an offset table: each id's text is the bytes between two offsets
    texts = vocabulary(content).texts.take(ids.flatten())
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), " ")


def encode(text: Column, content: str) -> Column:
    """``array<int>``: the ids of each text under the vocabulary with this file content."""
    def run(texts: pa.Array) -> pa.Array:
        return encode_texts((t.as_py() for t in texts), content)
    return over_texts(run, "array<int>")(text)


def decode(ids: Column, content: str) -> Column:
    """The text that each list of ids stands for."""
    def run(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, content)
    return over_texts(run, "string")(ids)
