"""Personal data in made-up texts, against plain regular expressions."""

from __future__ import annotations

import re

import pytest

from textscreen.llm import personal_data as pii

# all names, numbers and addresses are invented for the test
TEXTS = [None, "", "é a.b@c.example_d@e.test x@y", "at 1.2.3.4 or 300.1.1.1 or 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (555) 555-0100, +12, + 1", "9" * 5000, "a" * 50_000, "a@b.c " * 500, "call me on (555) 555-0100 today", "on 2024-05-06 we met",
         'token = "0123456789abcdef0123456789abcdef01234567"', "🙂 write@me.example 🙂",
         "api_key=" + "0a1b2c3d4e5f" * 30 + " end", "token = " + ".".join(["eyJhbGciOiJub25lIn0", "eyJzdWIiOiJhbm4ifQ" * 20, "c2lnbmF0dXJl"]) + ". Then",
         "192.168.10.25 555 123 4567", "2024-05-06 555 123 4567", "token=ab4111111111111111cdefgh"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, hit: str) -> bool:
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def found(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    return {r["doc_id"]: r for r in pii.find_personal_data(df, pii.train(spark)).collect()}


def test_fixed_formats(found):
    for i, text in enumerate(TEXTS):
        # Python needs quadratic time for the long run of letters, which holds no match
        hits = [] if len(text or "") == 50_000 else [(k, m.start(), m.end()) for k, p in BASE.items()
                                                     for m in re.finditer(p, text or "") if valid(k, m.group())]
        assert [tuple(s) for s in found[i]["fixed"]] == hits, text


def test_model_adds_other_forms_and_leaves_lookalikes(found):
    more = {i: [s["kind"] for s in r["spans"] if s not in r["fixed"]] for i, r in found.items()}
    assert more[9] == ["number"] and more[11] == ["secret"]
    assert more[10] == []


def test_secrets_are_covered_to_their_end(found):
    for i, rest in ((13, " end"), (14, ". Then")):
        assert ("secret", 0, len(TEXTS[i]) - len(rest)) in [tuple(s) for s in found[i]["spans"]]


def test_numbers_beside_other_matches_are_found(found):
    assert ("number", 14, 26) in [tuple(s) for s in found[15]["spans"]]
    assert ("number", 11, 23) in [tuple(s) for s in found[16]["spans"]]
    assert ("secret", 0, 30) in [tuple(s) for s in found[17]["spans"]]


# made-up sentences in words and forms that are not among the model's examples
PERSONAL = ["joe(at)host0 dot example", "please ask maria at school dot example", "contact: ann at host dot example", "password: administrator",
            "ring 020 555 0123 tonight", "my number 555-123-4567 works", "Token: 9f8e7d6c5b4a39281706f5e4"]
HARMLESS = ["parts 100-200-3000 in stock", "look at host.example now", "token = environment_variable", "isbn 978-03-1234-567-8", "it rained on 2023/11/30",
            "release version 10.04.22", "we sat at noon.nobody came"]


def test_model_judges_new_sentences(spark):
    df = spark.createDataFrame(list(enumerate(PERSONAL + HARMLESS)), "doc_id long, text string")
    marked = {r["doc_id"]: bool(r["spans"]) for r in pii.find_personal_data(df, pii.train(spark)).collect()}
    assert [t for i, t in enumerate(PERSONAL + HARMLESS) if marked[i] != (i < len(PERSONAL))] == []


def test_all_spans_are_in_one_order(found):
    kinds = [*pii.PATTERNS, "number", "secret"]
    for r in found.values():
        assert r["spans"] == sorted(r["spans"], key=lambda s: (kinds.index(s["kind"]), s["start"], s["end"]))
        assert {tuple(s) for s in r["fixed"]} <= {tuple(s) for s in r["spans"]}


def test_redaction(spark):
    df = spark.createDataFrame([("mail a@b.example now", [("email", 5, 16)]), ("none", []), ("abcdef", [("x", 1, 4), ("y", 2, 5)])],
                               "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert [r[0] for r in df.select(pii.redact(df["text"], df["spans"])).collect()] == ["mail <EMAIL> now", "none", "a<X>f"]
