"""Filtering joins give the plain join's rows, broadcast or shuffled."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.joins import filter_join, salted_inner_join

from tabletools import normalize


@pytest.fixture(scope="module")
def tables(spark):
    # A third of the big side has key 0; the small side repeats some keys.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([(0, "a"), (0, "b"), (7, "c"), (99, "d")], "k bigint, label string")
    return big, small


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_join_equals_the_plain_join(spark, tables, how):
    big, small = tables
    want = big.join(small.select("k"), "k", how).collect()
    assert normalize(filter_join(big, small, ["k"], how).collect()) == normalize(want)


def test_small_key_sets_are_broadcast_and_hot_keys_of_others_are_split(spark, tables):
    big, small = tables
    assert "BroadcastHashJoin" in filter_join(big, small, ["k"])._jdf.queryExecution().toString()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        joined = filter_join(big.repartition(8), small, ["k"])
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().toString()
    finally:
        for name, value in saved.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_salted_inner_join_equals_the_plain_join(spark, tables):
    big, small = tables
    want = big.join(small, "k").collect()
    assert normalize(salted_inner_join(big, small, ["k"], buckets=5).collect()) == normalize(want)
