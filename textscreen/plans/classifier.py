"""Toxicity scores from a model trained on moderator decisions.

Labels come from moderators alone: a comment whose latest valid block or unblock is a block
is toxic (1), one whose latest is an unblock is not (0). Rows that no moderator decided carry
no label, since their status is only what a detector said. Features are the comment's tokens
and one token naming its author (moderators act mostly on a few accounts), hashed into 2^18
term counts; both classes carry equal weight. One in five of the labelled comments (by a hash
of the id, so the split is stable) is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.functions.text import message_key, token_array
from textscreen.operators.actions import actions_are_small, decisions, valid_actions
from textscreen.operators.sizing import broadcast_when
from textscreen.plans.common import comment_log, mod_actions
from textscreen.session import materialize

NUM_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5


def labelled(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Log rows with ``tokens``, ``label`` (null when no moderator decided) and ``split``."""
    small = actions_are_small(actions)
    label = F.when(F.col("last.kind") == "block", 1.0).when(F.col("last.kind") == "unblock", 0.0)
    decided = decisions(valid_actions(actions, log, small)).filter(~F.col("deleted")).select("comment_id", label.alias("label"))
    rows = log.select("comment_id", "user_id", "text").join(broadcast_when(decided, small), "comment_id", "left")
    author = F.when(F.col("user_id").isNotNull(), F.array(F.concat(F.lit("author="), F.col("user_id"))))
    features = F.concat(token_array(message_key("text")), F.coalesce(author, F.array().cast("array<string>")))
    holdout = F.pmod(F.xxhash64("comment_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    split = F.when(F.col("label").isNull(), "unlabeled").when(holdout, "holdout").otherwise("train")
    return rows.select("comment_id", features.alias("tokens"), "label", split.alias("split"))


def train(data: DataFrame):
    """Fit hashing + logistic regression on the ``train`` split with balanced class weights."""
    train_rows = data.filter(F.col("split") == "train")
    counts = train_rows.agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count(F.lit(1)).alias("n"))
    share = counts.select((F.col("pos") / F.col("n")).alias("p")).scalar()
    weighted = train_rows.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share)
                                     .otherwise(0.5 / (1 - share)))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=50),
    ])
    return pipeline.fit(weighted)


def holdout_auc(model, data: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled rows."""
    scored = model.transform(data.filter(F.col("split") == "holdout"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score(model, data: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``comment_id, toxicity, flagged, label, split`` for every row."""
    scored = model.transform(data)
    toxicity = vector_to_array("probability")[1]
    return scored.select("comment_id", toxicity.alias("toxicity"), (toxicity >= threshold).alias("flagged"),
                         F.col("label").cast("int").alias("label"), "split")


def toxicity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every logged comment from a model trained on moderator decisions."""
    data = materialize(labelled(comment_log(spark, root), mod_actions(spark, root)), "toxicity-rows")
    return score(train(data), data)
