"""From raw documents to packed training sequences, in five stages over whole tables.

Each stage takes (spark, docs, data_dir), works on all documents that the one before it kept, and
returns a DataFrame that is written as Parquet and read again as the next one's documents. All but the
last return the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from quarry.llm.queries import labels_to_learn
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below the threshold."""
    model = toxicity.fit_on_documents(docs, labels_to_learn(spark, data_dir))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by similar word n-grams: the one with the smallest id."""
    return ngram_join.drop_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return mixing.repeat_documents(mixing.mix_sources(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their place in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return what the last one wrote."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
