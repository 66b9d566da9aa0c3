"""The screening rules in plain Python, for tests that compute expected results."""

from __future__ import annotations

import re
from fractions import Fraction

from textscreen.functions.text import SEPARATOR_RUN, english_stop_words

STOP_WORDS = frozenset(english_stop_words())
THRESHOLD = Fraction(13, 20)


def key(text: str) -> str:
    return re.sub(SEPARATOR_RUN, " ", text.lower()).strip(" ")


def token_set(text: str | None) -> frozenset[str]:
    return frozenset(t for t in key(text or "").split(" ") if len(t) > 1 and t not in STOP_WORDS)


def similarity(a: frozenset, b: frozenset) -> Fraction:
    return Fraction(len(a & b), len(a | b)) if a | b else Fraction(0)


class Screen:
    """Both detectors over one blocklist."""

    def __init__(self, texts):
        texts = [t for t in texts if t is not None]
        self.keys = {key(t) for t in texts} - {""}
        self.sets = {token_set(t) for t in texts} - {frozenset()}

    def __call__(self, text: str | None) -> tuple[bool, Fraction]:
        """Exact hit and best similarity."""
        own = token_set(text)
        return text is not None and key(text) in self.keys, max((similarity(own, s) for s in self.sets), default=Fraction(0))

    def blocks(self, text: str | None) -> bool:
        exact, best = self(text)
        return exact or best >= THRESHOLD
