"""The learned blocklist equals a direct pandas computation of the same rules."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from textscreen.jobs import JOBS

# white space trimmed from taught texts: Python's Unicode white space (separators, line
# breaks, no-break spaces) plus the byte-order mark; the zero-width space is not included
_WS = re.compile(r"^[\s\ufeff]+|[\s\ufeff]+$")


def expected(folder: str) -> tuple[pd.DataFrame, int]:
    bl = pd.read_parquet(f"{folder}/blocklist.parquet")
    log = pd.read_parquet(f"{folder}/comment_log.parquet")
    acts = pd.read_parquet(f"{folder}/mod_actions.parquet").drop_duplicates("action_id")
    acts = acts[acts["comment_id"].isin(set(log["comment_id"]))]
    kind = acts["action"].map(lambda a: a.strip().lower() if isinstance(a, str) else None)
    blocks = acts[kind == "block"].merge(log[["comment_id", "text"]], on="comment_id")
    blocks = blocks[blocks["text"].notna()]
    blocks["taught"] = blocks["text"].map(str.lower)
    blocks = blocks[blocks["taught"].map(lambda t: _WS.sub("", t) != "")]
    latest = blocks.sort_values(["acted_at", "action_id"]).groupby("taught").tail(1)
    teach = dict(zip(latest["taught"], latest["admin_id"]))
    rows = []
    for r in bl.itertuples():
        if isinstance(r.text, str) and r.text in teach:
            rows.append((r.entry_id, r.text, "admin", teach.pop(r.text)))
        else:
            rows.append((r.entry_id, r.text, r.source, r.admin_id))
    for text, admin in teach.items():
        rows.append((None, text, "admin", admin))
    return pd.DataFrame(rows, columns=["entry_id", "text", "source", "admin_id"]), int(bl["entry_id"].max())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_learned_blocklist(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want, top = expected(folder)
    got = JOBS["learn_blocklist"](spark, folder).toPandas()
    assert len(got) == len(want)

    def norm(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else v

    old_want = {(int(r.entry_id), norm(r.text), norm(r.source), norm(r.admin_id))
                for r in want[want["entry_id"].notna()].itertuples()}
    old_got = {(int(r.entry_id), norm(r.text), norm(r.source), norm(r.admin_id))
               for r in got[got["entry_id"] <= top].itertuples()}
    assert old_got == old_want
    new_want = {(r.text, norm(r.admin_id)) for r in want[want["entry_id"].isna()].itertuples()}
    new = got[got["entry_id"] > top]
    assert {(r.text, norm(r.admin_id)) for r in new.itertuples()} == new_want
    assert set(new["source"]) <= {"admin"}
    assert new["entry_id"].is_unique
