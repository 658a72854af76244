"""Ingest taxi CSV deliveries continuously as they land, once per file name.

The landing stream carries raw lines (file_name, arrived_at, line_no, line); a landed file holds
whole deliveries. Each micro-batch runs the ledgered load with the batch id as its run number:
first deliveries of names the ledger has not handled are checked, refused ones go whole to
quarantine, accepted ones are appended. A replayed batch rewrites its own run folders and
ignores its own earlier ledger entries, so restarts neither repeat nor lose a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from quarry.operators import trips
from quarry.sources.sinks import DeclaredTable
from quarry.streaming.changelog import run_available

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)


class TripFileIngestStream:
    """Streaming form of the incremental file load: same target, ledger and quarantine."""

    def __init__(self, spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1):
        self.spark = spark
        self.landing = landing
        self.work_dir = work_dir
        self.files_per_batch = files_per_batch
        self.target = DeclaredTable(spark, f"{work_dir}/target", trips.TARGET_SCHEMA).declare()
        self.ledger = DeclaredTable(spark, f"{work_dir}/ledger", trips.LEDGER_SCHEMA).declare()
        self.quarantine = DeclaredTable(spark, f"{work_dir}/quarantine", trips.QUARANTINE_SCHEMA).declare()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        handled = self.ledger.read().where(F.col("run") < batch_id).select("file_name", "arrived_at")
        split = batch.join(handled, ["file_name", "arrived_at"], "left_semi").select("file_name").first()
        if split:
            raise ValueError(f"delivery {split.file_name} came in several landed files; land each delivery as one file")
        trips.load_new_files(batch, self.target, self.ledger, self.quarantine, run=batch_id)

    def run(self) -> None:
        stream = (
            self.spark.readStream.schema(LINES_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing)
        )
        run_available(stream, self._on_batch, f"{self.work_dir}/checkpoint", output_mode="append")

    def result(self) -> DataFrame:
        return self.target.read()
