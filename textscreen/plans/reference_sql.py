"""DuckDB reference SQL stating what several jobs return, used to test them.

Each ``sql/<job>.sql`` file runs against views named after the stored tables. A few
shorthands keep the files readable and are expanded here:

* ``ts_lower(col)`` - lowercase by the Unicode default mapping;
* ``ts_key(col)``, ``ts_tokens(col)``, ``ts_set(col)`` - message key, tokens, token set;
* ``@MESSAGES@`` - the decoded messages of ``chat_records``;
* ``@TRIM@`` - the pattern trimming white space from entry texts and emails.
"""

from __future__ import annotations

import re
from importlib import resources

from textscreen.functions.stopwords import ENGLISH_STOP_WORDS, EXTRA_STOP_WORDS
from textscreen.functions.text import SEPARATOR_RUN

_TRIM = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{A0}\x{2007}\x{202F}\x{FEFF}]+$"

_MESSAGES = """(
  SELECT record_id, broker_ts, user_id, username, text FROM (
    SELECT record_id, broker_ts,
           try(json_extract_string(s, '$.user_id')) AS user_id,
           try(json_extract_string(s, '$.username')) AS username,
           try(json_extract_string(s, '$.text')) AS text
    FROM (SELECT record_id, broker_ts, try(decode(value)) AS s FROM chat_records)
    WHERE s IS NOT NULL AND coalesce(try(json_valid(s)), false) AND try(json_type(s)) = 'OBJECT')
  WHERE user_id IS NOT NULL OR username IS NOT NULL OR text IS NOT NULL)"""


def _stop_list() -> str:
    words = dict.fromkeys(w.lower() for w in (*ENGLISH_STOP_WORDS, *EXTRA_STOP_WORDS))
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _lower(arg: str) -> str:
    # DuckDB lowercases U+0130 to a plain i and never uses the final sigma; the Unicode
    # default mapping gives i + U+0307 and a word-final sigma, so both are rewritten first.
    return ("lower(regexp_replace(replace(" + arg + ", '\u0130', 'i\u0307'), "
            "'(\\p{L})\u03a3(\\P{L}|$)', '\\1\u03c2\\2', 'g'))")


def _key(arg: str) -> str:
    return f"trim(regexp_replace({_lower(arg)}, '{SEPARATOR_RUN}', ' ', 'g'), ' ')"


def _tokens(arg: str) -> str:
    return (f"coalesce(list_filter(string_split({_key(arg)}, ' '), "
            f"lambda t: length(t) >= 2 AND NOT list_contains({_stop_list()}, t)), [])")


def _expand(sql: str) -> str:
    sql = re.sub(r"ts_set\(([\w.]+)\)", lambda m: f"list_distinct({_tokens(m.group(1))})", sql)
    sql = re.sub(r"ts_tokens\(([\w.]+)\)", lambda m: _tokens(m.group(1)), sql)
    sql = re.sub(r"ts_key\(([\w.]+)\)", lambda m: _key(m.group(1)), sql)
    sql = re.sub(r"ts_lower\(([\w.]+)\)", lambda m: _lower(m.group(1)), sql)
    return sql.replace("@MESSAGES@", _MESSAGES).replace("@TRIM@", _TRIM)


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job with a reference query."""
    folder = resources.files("textscreen.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = _expand(item.read_text(encoding="utf-8"))
    return out
