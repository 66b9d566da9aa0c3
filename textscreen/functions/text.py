"""Message keys and tokens as native Spark expressions (no Python in the plan).

A message key is the text lowercased, with every run of ASCII white space or punctuation
turned into one space and the ends trimmed. Tokens are the key's space-separated words of at
least two characters that are not English stop words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from textscreen.functions.stopwords import ENGLISH_STOP_WORDS, EXTRA_STOP_WORDS

# A run of ASCII white space (code points 9-13 and 32) or ASCII punctuation
# (33-47, 58-64, 91-96, 123-126). Digits, letters and all non-ASCII characters are kept.
SEPARATOR_RUN = r"[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"

DEFAULT_EXTRA_STOP_WORDS = EXTRA_STOP_WORDS

MIN_TOKEN_LENGTH = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_lower(c: Column | str) -> Column:
    """Lowercase by the Unicode default case mapping."""
    return F.lower(_col(c))


def message_key(c: Column | str) -> Column:
    """The normalized key of a text column; null stays null."""
    replaced = F.regexp_replace(unicode_lower(c), SEPARATOR_RUN, " ")
    return F.trim(replaced)


def has_key(c: Column | str) -> Column:
    """Whether the key of a text column is neither null nor empty, found out without making the key."""
    return F.coalesce(~_col(c).rlike(rf"\A({SEPARATOR_RUN})?\z"), F.lit(False))


#: Digits written for letters, and these letters.
LOOK_ALIKE = ("013457", "oieast")


@cache
def _unseen() -> str:
    """The characters of categories Mn and Cf as ranges for a pattern."""
    points = [p for p in range(sys.maxunicode + 1) if unicodedata.category(chr(p)) in ("Mn", "Cf")]
    starts = [p for p, before in zip(points, [-1, *points]) if p != before + 1]
    ends = [p for p, after in zip(points, [*points[1:], -1]) if p != after - 1]
    return "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in zip(starts, ends))


def undisguised(c: Column | str) -> Column:
    """The plain text behind look-alikes: compatibility forms decomposed (NFKD), accents and
    invisible characters (categories Mn and Cf) removed, digits read as letters, lowercased.

    ICU, which Spark brings along, decomposes; no Python runs.
    """
    text = _col(c)
    # the class is spelled out, because Java versions differ in the characters that they know
    decomposed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), F.coalesce(text, F.lit("")), F.lit(True))
    ascii_only = F.octet_length(text) == F.char_length(text)
    visible = F.when(ascii_only, text).when(text.isNotNull(), F.regexp_replace(decomposed, f"[{_unseen()}]+", ""))
    return unicode_lower(F.translate(visible, *LOOK_ALIKE))


def english_stop_words(extra: Iterable[str] = DEFAULT_EXTRA_STOP_WORDS) -> list[str]:
    """Default English stop words plus ``extra``, lowercased and de-duplicated in order."""
    seen: dict[str, None] = {}
    for word in (*ENGLISH_STOP_WORDS, *extra):
        seen.setdefault(word.lower(), None)
    return list(seen)


def token_array(key: Column | str, stop_words: Iterable[str] | None = None,
                min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Tokens of a message key in order, repeats kept; a null key gives an empty array.

    The key is already lowercase, so comparing it with the lowercased stop words ignores case.
    """
    words = english_stop_words() if stop_words is None else [w.lower() for w in stop_words]
    parts = F.split(_col(key), " ")
    # isin looks long lists up by hash; array_contains would compare each token with every stop word
    kept = F.filter(parts, lambda t: (F.length(t) >= min_length) & ~t.isin(words))
    return F.coalesce(kept, F.array().cast("array<string>"))


def token_set(tokens: Column | str) -> Column:
    """The distinct tokens in a canonical (sorted) order, so equal sets compare equal."""
    return F.sort_array(F.array_distinct(_col(tokens)))
