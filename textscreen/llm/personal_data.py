r"""Personal data in texts: fixed formats, plus spans that a boosted model accepts.

Four kinds have exact rules: ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits
that pass the Luhn check) and ``phone`` (international form). Their matches always count.

Much personal data does not keep to those forms. Generous patterns propose further spans,
which may overlap: disguised addresses, numbers in groups, single numbers among others, assigned
secrets. Addresses and numbers are looked for between the matches of the fixed formats. Gradient-boosted
trees judge each proposal by its format and by the words before it. They are trained on examples
that ``examples`` puts together from independent parts: personal data and its look-alikes (dates,
versions, amounts, identifiers) in many forms, each after any of the words that usually precede it.
The threshold from which a proposal counts is set on forms that the trees have not seen.

Everything runs as Spark expressions. Offsets count code points, ends are exclusive. Null and
empty texts have no spans. Texts are searched whole. Repeated rows each get their row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A match starts at the beginning of its run of characters or where the last match ended.
# Saying so, and never giving back what a run took, keeps the search linear in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

PROPOSALS = {
    "email": r"(?i)[a-z0-9._-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[a-z0-9-]{2,63}){1,4}",
    "number": r"(?<![0-9A-Za-z.,+-])\(?[0-9]{2,5}\)?(?:[ ./-]{0,2}[0-9]{2,5}){2,6}(?![0-9A-Za-z])",
    "secret": r"(?i)(?:token|secret|password|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[a-z0-9+/_-]{12,}+(?:\.[a-z0-9+/_-]++)*+={0,2}",
}
#: Phone, identity and card numbers that a wider number span may hold together with others.
SINGLE = (r"(?<![0-9A-Za-z+]|[0-9][,./-])(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -]?[0-9]{4}){3})"
          r"(?![0-9A-Za-z]|[,./-][0-9])")
#: Stands for text that is already found; no proposal holds it.
FOUND = "\x00"
#: Characters before a proposal that count as its context.
CONTEXT = 24
FEATURES = ["is_email", "is_number", "is_secret", "digits", "letters", "length", "groups", "brackets", "spelled_at",
            "dashes", "dots", "slashes", "says_contact", "says_identity", "says_amount", "after_letter", "says_password"]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, hit, before>>`` of all matches, leftmost first, without overlap."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))
    kind = "array<struct<start:int,end:int,hit:string,before:string>>"

    def place(p: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(p["gaps"][i])
            end = start + F.length(p["hits"][i])
            span = F.struct(start.alias("start"), end.alias("end"), p["hits"][i].alias("hit"),
                            F.right(p["gaps"][i], F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
        places = F.when(F.size(p["hits"]) > 0, F.sequence(F.lit(0), F.size(p["hits"]) - 1))
        return F.coalesce(F.aggregate(places, begin, step)["found"], F.array().cast(kind))
    return _bind(parts, place)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _holds(kind: str, hit: Column) -> Column:
    """Whether a match of a fixed format is valid."""
    if kind == "ip":
        return hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(hit)).between(13, 19), F.call_function("luhn_check", _digits(hit))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _valid_spans(text: Column, kind: str) -> Column:
    spans = F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: _holds(kind, s["hit"])),
                        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    # a character that every match needs tells at once that most texts have none
    needed = {"email": "@", "ip": ".", "phone": "+"}.get(kind)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(text.contains(needed), spans).otherwise(none) if needed else spans


def fixed_spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>``: valid matches of the fixed formats, by kind, then start."""
    return F.concat(*[_valid_spans(text, kind) for kind in PATTERNS])


def without(text: Column, spans: Column) -> Column:
    """The text with ``FOUND`` for each character of the spans."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        start, end = F.greatest(done["at"], s["start"]), F.greatest(done["at"], s["end"])
        added = F.array(F.substring(text, done["at"] + 1, start - done["at"]), F.repeat(F.lit(FOUND), end - start))
        return F.struct(end.alias("at"), F.concat(done["parts"], added).alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(
        ordered, begin, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)


def _proposed(text: Column, kind: str, pattern: str) -> Column:
    return F.transform(located(text, pattern), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["hit"].alias("hit"), s["before"].alias("before")))


def proposals(text: Column, rest: Column) -> Column:
    """``array<struct<kind, start, end, hit, before>>``: spans that might be personal data.

    ``rest`` is the text without what the fixed formats found. Secrets are looked for in the
    whole text, since part of one may have a fixed format.
    """
    return F.concat(_proposed(rest, "email", PROPOSALS["email"]), _proposed(rest, "number", PROPOSALS["number"]),
                    _proposed(rest, "number", SINGLE), _proposed(text, "secret", PROPOSALS["secret"]))


def with_features(spans: DataFrame) -> DataFrame:
    """Adds the model's features to rows with ``kind``, ``hit`` and ``before``."""
    hit, before = F.col("hit"), F.lower("before")

    def count(pattern: str) -> Column:
        return F.length(hit) - F.length(F.regexp_replace(hit, pattern, ""))
    made = {
        "is_email": F.col("kind") == "email", "is_number": F.col("kind") == "number", "is_secret": F.col("kind") == "secret",
        "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "length": F.length(hit),
        "groups": F.size(F.split(hit, "[^0-9A-Za-z]+")), "brackets": count(r"[()\[\]]"),
        "spelled_at": hit.rlike(r"(?i)[(\[]at[)\]]| dot |[(\[]dot"), "dashes": count("-"), "dots": count("[.]"), "slashes": count("/"),
        "says_contact": before.rlike(r"call|phone|tel|fax|mobile|mail|write|contact|reach"),
        "says_identity": before.rlike(r"ssn|social|card|visa|account|iban|passport|born"),
        "says_amount": before.rlike(r"version|build|order|isbn|page|total|since|date|parts?|item|series|sold|stock|stamp|from |on $|in |[$€£] ?$"),
        "says_password": hit.rlike("(?i)^password"),
        "after_letter": before.rlike(r"\p{L}$"),
    }
    return spans.withColumns({k: v.cast("double") for k, v in made.items()})


#: Parts of the examples: label, words before, and the parts that make up the form. ``0`` stands
#: for a pseudo-random digit, ``#`` for a hexadecimal one. All names and hosts are invented.
_PHONES = ["(000) 000-0000", "000 000 0000", "00 00 00 00 00", "0000 000000", "000.000.0000", "000-000-0000", "(0000) 000000", "000/000 0000", "0000-000-000"]
_EXAMPLES = [
    (1, ["write to ", "contact: ", "mail ", "reach me: ", "ask ", "my address: ", "", "or "],
     [["ann", "joe", "lee00", "anna.b", "kim_smith", "info", "peter0", "j.doe"], ["(at)", " (at) ", "[at]", " [at] "],
      ["host", "mail0", "example-shop", "web00"], [" dot ", "(dot)", " (dot) ", "[dot]", "."], ["example", "test", "invalid"]]),
    (1, ["write to ", "contact: ", "reach me: ", "mail ", ""],
     [["ann", "joe", "lee00", "anna.b", "info"], [" at "], ["host", "mail0", "web-shop"], [" dot "], ["example", "test"]]),
    (0, ["", "we ", "they ", "so "], [["look", "met", "stop", "arrived", "read more", "sold"], [" at "],
                                     ["host0.example now", "noon.then left", "once.and stayed", "home.example today", "last.it was"]]),
    (1, ["call me on ", "tel ", "phone: ", "mobile ", "fax ", "reach me: ", "the ", "", "call "], [_PHONES]),
    (1, ["my ssn is ", "ssn: ", "social security ", ""], [["000-00-0000"]]),
    (1, ["card ", "visa ", "paid with ", "account ", "and ", ""], [["0000 0000 0000 0000", "0000-0000-0000-0000", "0000000000000000"]]),
    (0, ["on ", "since ", "date ", "at ", "", "version ", "build ", "page ", "the "],
     [["2000-00-00", "00/00/2000", "00.00.00", "0000.00.00", "00-00-00", "00.00.2000", "00 00 00", "2000/00/00"]]),
    (0, ["order ", "isbn ", "total ", "parts ", "item ", "series ", "sold ", "from ", "in "],
     [["978-00-0000-000-0", "00 000 000", "000 000 000", "000000", "0000000000000", "000-000", "0000 0000", "00000-000"]]),
    (0, ["parts ", "item ", "order ", "isbn ", "stock ", "series "], [["000-000-0000", "000-00-0000", "000.000.0000", "0000-000-000"]]),
    (1, ["", "the ", "use "], [["token", "secret", "api_key", "password", "API-KEY"], [" = ", ": ", "="],
                               ["########################################", "########################", '"################"',
                                "####################.########################.################"]]),
    (1, ["", "the ", "use "], [["password"], [" = ", ": ", "="], ["administrator", "correcthorsebattery", "letmeinplease00", "summer-holiday-0000", "qwertzuiopas"]]),
    (0, ["", "the ", "this "], [["token", "secret", "api_key"], [" = ", ": "],
                                ["authentication", "environment_variable", "confidential", "your_key_goes_here", "documentation", "configuration-file"]]),
]


def examples(spark: SparkSession, n: int = 700) -> DataFrame:
    """``text, label, form``: ``n`` sentences for each kind of personal data (1) or look-alike (0)."""
    def pick(options: list[str], place: int) -> Column:
        return F.array(*map(F.lit, options))[F.pmod(F.xxhash64("id", F.lit(place)), F.lit(len(options))).cast("int")]

    rows = None
    for kind, (label, before, parts) in enumerate(_EXAMPLES):
        form = F.concat(*[pick(options, i) for i, options in enumerate(parts, 1)])
        made = spark.range(kind * n, (kind + 1) * n).select("id", pick(before, 0).alias("before"), form.alias("form"), F.lit(float(label)).alias("label"))
        rows = made if rows is None else rows.unionByName(made)
    template = F.concat("before", "form", F.lit(" and more"))
    drawn = F.transform(F.split(template, ""), lambda c, i: F.when(c == "0", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string"))
                        .when(c == "#", F.lower(F.substring(F.hex(F.pmod(F.xxhash64("id", i), F.lit(16))), -1, 1))).otherwise(c))
    return rows.select("id", F.array_join(drawn, "").alias("text"), "label", "form")


class SpanModel:
    """Boosted trees over proposals, and the score from which a proposal counts."""

    def __init__(self, trees: GBTClassificationModel, threshold: float):
        self.trees, self.threshold = trees, threshold

    def accepted(self, spans: DataFrame) -> DataFrame:
        return self.scored(spans).filter(F.col("p") >= self.threshold)

    def scored(self, spans: DataFrame) -> DataFrame:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(spans))
        return self.trees.transform(vectors).withColumn("p", vector_to_array("probability")[1]).drop(
            *FEATURES, "features", "rawPrediction", "probability", "prediction")


def train(spark: SparkSession, precision: float = 0.98) -> SpanModel:
    """Set the lowest threshold that reaches the precision on forms that the trees have not
    seen, then fit the trees on all forms."""
    spans = (examples(spark).select("id", "label", "form", F.explode(proposals(F.col("text"), F.col("text"))).alias("s"))
             .select("id", "label", "form", "s.*").coalesce(1).persist())
    unseen = F.pmod(F.xxhash64("form"), F.lit(4)) == 0

    def fit(rows: DataFrame) -> GBTClassificationModel:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(rows))
        return GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, seed=5).fit(vectors)

    scores = SpanModel(fit(spans.filter(~unseen)), 0).scored(spans.filter(unseen)).groupBy(F.floor(F.col("p") * 50).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).orderBy(F.desc("step")).collect()
    trees = fit(spans)
    spans.unpersist()
    threshold, n, right = 1.0, 0, 0.0
    for row in scores:
        n, right = n + row["n"], right + row["right"]
        if right >= precision * n:
            threshold = row["step"] / 50
    return SpanModel(trees, threshold)


def _in_order(spans: Column) -> Column:
    """Spans by kind, fixed formats first, then by start."""
    kinds = F.array(*map(F.lit, [*PATTERNS, "number", "secret"]))
    placed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("place"), s["start"].alias("start"),
                                                   s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(placed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id, fixed, spans`` for every row: spans of the fixed formats, and all spans.

    Both are arrays of ``kind, start, end``, by kind and then start. Accepted spans may overlap: a number can stand
    alone and within a wider span, and a secret can hold a match of a fixed format.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), fixed_spans(text).alias("fixed"))
    rows = rows.select("*", without(F.col("text"), F.col("fixed")).alias("rest"))
    rows = rows.select("row", "doc_id", "fixed", proposals(F.col("text"), F.col("rest")).alias("proposed"))
    # a row without proposals gets one of no kind, so that it stays
    single = rows.select("row", "doc_id", "fixed", F.explode_outer("proposed").alias("p")).select("row", "doc_id", "fixed", "p.*")
    judged = model.scored(single.fillna("", ["kind", "hit", "before"]).fillna(0, ["start", "end"]))
    taken = F.when((F.col("kind") != "") & (F.col("p") >= model.threshold), F.struct("kind", "start", "end"))
    return (judged.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("fixed").alias("fixed"),
                                      F.sort_array(F.collect_set(taken)).alias("more"))
            .select("doc_id", "fixed", _in_order(F.concat("fixed", "more")).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlaps become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        added = F.when(s["start"] >= done["at"], F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["parts"], F.coalesce(added, F.array().cast("array<string>"))).alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(
        ordered, begin, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
