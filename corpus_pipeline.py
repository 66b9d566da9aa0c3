"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that its predecessor kept and returns documents; the last one
returns token ids. Stages are written as Parquet tables in the shared checkpoint folder, so a
lost executor costs at most the current stage.

The first stage gives every row a key, by which later stages find it again: document ids may
be null or repeated.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.llm import bpe, language_id, mixing, near_duplicates, personal_data, queries
from textscreen.session import materialize

ROW = "row_key"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` is what the text says. Adds the row keys."""
    samples = language_id.learn_samples(docs)
    found = docs.withColumn("lang", language_id.predict_language(F.col("text"), samples)["lang"]).withColumn(ROW, F.monotonically_increasing_id())
    return found.filter(F.col("lang") != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the least id, if any has one."""
    groups = near_duplicates.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs.select(F.col(ROW).alias("doc_id"), "text"), personal_data.train(spark))
    spans = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias(ROW), F.col("spans").alias("found_spans"))
    text = F.when(F.col("found_spans").isNull(), F.col("text")).otherwise(personal_data.redact(F.col("text"), F.col("found_spans")))
    redacted = docs.join(spans, ROW, "left").withColumn("text", text)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen so that their tokens come closest to the target weights, each read once."""
    return mixing.mix(queries.with_token_counts(docs), queries.mixture_levels(), queries.MIXTURE, budget_share=0.8, epochs=1,
                      seed=1, tokens="text_tokens").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids`` of every document."""
    ids = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), bpe.read_vocabulary(bpe.default_vocabulary())).alias("ids"))
    return ids.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
