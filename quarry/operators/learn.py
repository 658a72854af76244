"""Learned alternatives to hand-written rules, trained and scored with Spark ML.

* ``title_classifier``: predicts a company's proper name from a raw account title. Titles are
  normalised (lower case, punctuation to spaces) and described by their words plus the
  character trigrams of the title without spaces, which catch compact spellings such as
  "BrightmoorLabs"; hashed term frequencies weighted by IDF feed a multinomial logistic
  regression. Training is distributed (gradient sums are tree-aggregated over partitions).
* ``trip_amount_model``: predicts a trip's total amount from distance, duration, passengers and
  pick-up time with gradient-boosted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def _title_features(title_col: str) -> list:
    normalise = SQLTransformer(
        statement=(
            "SELECT *, lower(regexp_replace(coalesce({c}, ''), '[^\\\\p{{L}}\\\\p{{N}}]+', ' ')) AS _norm, "
            "split(lower(regexp_replace(coalesce({c}, ''), '[^\\\\p{{L}}\\\\p{{N}}]+', '')), '') AS _chars "
            "FROM __THIS__"
        ).format(c=title_col)
    )
    words = RegexTokenizer(inputCol="_norm", outputCol="_words", pattern="\\s+", minTokenLength=1)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _trigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=1)
    return [normalise, words, trigrams, merge, tf, idf]


def title_classifier(
    train: DataFrame, score: DataFrame, title_col: str = "account_title", label_col: str = "verified_canonical"
) -> DataFrame:
    """``score`` with ``predicted_canonical``, learnt from ``train``'s titles and labels."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=40, regParam=1e-3, elasticNetParam=0.0,
        family="multinomial",
    )
    pipeline = Pipeline(stages=[*_title_features(title_col), indexer, lr])
    model = pipeline.fit(train)
    labels = model.stages[-2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_canonical", labels=labels)
    scored = to_name.transform(model.transform(score.drop("label")))
    return scored.select(*score.columns, "predicted_canonical")


TRIP_FEATURES = ("trip_distance", "duration_min", "passenger_count", "pickup_hour", "pickup_dow")


def trip_features(rows: DataFrame) -> DataFrame:
    """Numeric model inputs derived from the loaded trip columns."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return rows.select(
        "*",
        ((F.unix_micros(dropoff.cast("timestamp")) - F.unix_micros(pickup.cast("timestamp"))) / 6e7).alias(
            "duration_min"
        ),
        F.hour(pickup).cast("double").alias("pickup_hour"),
        F.dayofweek(pickup).cast("double").alias("pickup_dow"),
    )


def trip_amount_model(train: DataFrame, score: DataFrame, label_col: str = "total_amount") -> DataFrame:
    """``score`` with ``predicted_total`` from trees trained on ``train`` (label not used in scoring)."""
    assemble = VectorAssembler(inputCols=list(TRIP_FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features", labelCol=label_col, maxIter=25, maxDepth=5, stepSize=0.1, seed=7
    )
    model = Pipeline(stages=[assemble, gbt]).fit(trip_features(train))
    scored = model.transform(trip_features(score))
    return scored.select(*score.columns, F.col("prediction").alias("predicted_total"))
