"""The operators applied to whole tables: one function of ``(spark, root)`` for each job.

``root`` holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where a
job learns from labels, a fixed share of the documents is held out and only scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.llm import bpe, decontamination, language_id, mixing, near_duplicates, neighbours, personal_data, quality_rules, token_counts, toxicity, whitening
from textscreen.session import materialize


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's decimal form, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(documents(spark, root), bpe.read_vocabulary(bpe.default_vocabulary()))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    content = bpe.read_vocabulary(bpe.default_vocabulary())
    ids = documents(spark, root).select("doc_id", bpe.encode(F.col("text"), content).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), content).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from learning."""
    docs = documents(spark, root)
    held_out = _fold(3) == 1
    samples = language_id.learn_samples(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predict_language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 4-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), width=4, percent=80)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them are held out from learning."""
    docs = documents(spark, root)
    held_out = _fold(5) == 0
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = toxicity.learn(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the exact formats' spans,
    and all spans."""
    found = personal_data.find_personal_data(documents(spark, root), personal_data.train(spark))
    counts = [personal_data.count_kind(F.col("fixed"), k).alias(f"n_{k}") for k in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal_data.describe(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data.describe(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return quality_rules.judge(docs, quality_rules.learn(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words inside them and the items that they come from."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_passages(documents(spark, root), items, "doc_id")
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four components of most variance, scaled to unit variance."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    found = whitening.whiten(vectors, "vec_id", "embedding", k=4)
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("place")).alias("explained"), "identity_error")


#: Target weights of the mixture, relative among siblings; others weigh 1.
MIXTURE = {("long",): 3.0, ("short",): 2.0, **{(d, "en"): 2.0 for d in ("long", "short")}}


def mixture_levels() -> dict[str, Column]:
    """The tree that weights apply to: long or short form, language, source."""
    long = F.length("text") >= 2000
    return {"domain": F.when(long, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def with_token_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_tokens``, the tokens of each whole text. Stored, since a mixture reads them several times."""
    content = bpe.read_vocabulary(bpe.default_vocabulary())
    return materialize(docs.withColumn("text_tokens", token_counts.token_count(F.col("text"), content)), "counted-documents")


def training_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed anew to target weights: which documents to read, in which epochs."""
    docs = with_token_counts(documents(spark, root))
    mixed = mixing.mix(docs, mixture_levels(), MIXTURE, budget_share=1.0, epochs=4, seed=1, tokens="text_tokens")
    return mixed.select("doc_id", "lang", "source", "epoch", F.col("text_tokens").alias("tokens"))
