"""The toxicity model beats chance on held-out moderator decisions and scores every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from textscreen.plans.classifier import holdout_auc, labelled, score, train
from textscreen.sources.tables import read_table


def test_classifier_held_out(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    log = read_table(spark, root, "comment_log")
    data = labelled(log, read_table(spark, root, "mod_actions")).cache()
    model = train(data)
    auc = holdout_auc(model, data)
    print("held-out AUC", auc)
    assert auc > 0.55
    scored = score(model, data)
    assert scored.count() == log.count()
    assert scored.filter((F.col("toxicity") < 0) | (F.col("toxicity") > 1)).count() == 0
    data.unpersist()
