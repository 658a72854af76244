"""CSV files on disk as raw lines: (file_name, arrived_at, line_no, line).

This is the landing form every trip load works on, so files delivered to a folder load exactly
like the landing table. Lines are read once with Spark's text source, which splits large files
across tasks, and staged as Parquet with the file, the start of the file split and a per-task
increasing id. Lines of one split have consecutive ids, so the number of lines before each split,
a small table, is enough to number them all. Staging keeps the ids fixed: a second read of the files could
split them differently once more executors have joined, or find them changed.

``arrived_at`` is the file's modification time, so a file replaced by a new delivery counts as
a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

_SPLIT = ["file_name", "arrived_at", "split_start"]


def read_csv_lines(spark: SparkSession, path: str, line_separator: str | None = None) -> DataFrame:
    """Raw lines of every file under ``path`` (folders are searched recursively).

    Without ``line_separator``, lines end at any of the usual line breaks.
    """
    folder = new_work_dir(spark, "csv-lines")
    reader = spark.read.option("recursiveFileLookup", "true")
    reader = reader.option("lineSep", line_separator) if line_separator else reader
    reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    ).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    earlier_splits = (
        Window.partitionBy("file_name", "arrived_at")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines.groupBy(*_SPLIT).agg(F.min("row_id").alias("first_id"), F.count("*").alias("rows")).select(
        *_SPLIT, "first_id", F.coalesce(F.sum("rows").over(earlier_splits), F.lit(0)).alias("lines_before")
    ).write.parquet(f"{folder}/splits")
    return lines.join(spark.read.parquet(f"{folder}/splits"), _SPLIT).select(
        "file_name",
        "arrived_at",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "line",
    )
