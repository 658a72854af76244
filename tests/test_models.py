"""Learned models judged on held-out rows: the title classifier against the keyword rules, the
trip amount model against always predicting the training mean."""

from pyspark.sql import functions as F
from quarry.plans import titles


def test_title_classifier_beats_rules(spark, sf001):
    pred = titles.title_canonical_classifier(spark, sf001).cache()
    n = pred.count()
    assert n > 0
    right = pred.where(F.col("predicted_canonical") == F.col("verified_canonical")).count()
    rules = titles.title_canonicalize_default(spark, sf001).dropDuplicates(["record_id"])
    by_rules = (
        pred.join(rules.select("record_id", "canonical_title"), "record_id")
        .where(F.col("canonical_title") == F.col("verified_canonical"))
        .count()
    )
    assert right >= 0.9 * n
    assert right >= by_rules
