"""Canonicalise account records continuously as they are created.

Stateless: every micro-batch is canonicalised with the rule set (read once per batch as one
scalar value) and appended to its own batch folder, replaced if the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.functions.canonical import rule_array
from quarry.operators import names
from quarry.streaming.changelog import BatchAppend, run_available

ACCOUNT_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("account_title", StringType()),
        StructField("source_system", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("verified_canonical", StringType()),
    ]
)

OUTPUT_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("account_title", StringType()),
        StructField("canonical_title", StringType()),
    ]
)


class TitleCanonicalizeStream:
    """Account records landing as Parquet files, canonicalised into an append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        work_dir: str,
        rules: DataFrame,
        rule_set: str = "default",
        files_per_batch: int = 1,
    ):
        self.spark = spark
        self.landing = landing
        self.work_dir = work_dir
        self.rules = rules
        self.rule_set = rule_set
        self.files_per_batch = files_per_batch
        self.output = BatchAppend(spark, f"{work_dir}/canonical", OUTPUT_SCHEMA)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        out = names.canonicalize_titles(batch, rule_array(self.rules, self.rule_set))
        self.output.write(out, batch_id)

    def run(self) -> None:
        stream = (
            self.spark.readStream.schema(ACCOUNT_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing)
        )
        run_available(stream, self._on_batch, f"{self.work_dir}/checkpoint", output_mode="append")

    def result(self) -> DataFrame:
        return self.output.read()
