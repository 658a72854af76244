"""Exact deduplication with an extendible-hash index kept on shared files.

Texts are compared by their bytes after runs of white space became single spaces. Each distinct
text is one index entry under a 60-bit hash key. A directory assigns key ranges to buckets: it
starts with one bucket and doubles its depth wherever a bucket holds too many entries. Owner tasks
then take whole key ranges, chain entries with equal keys, and write them as sorted index files.
Each document looks up its entry there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import single_spaced
from quarry.session import new_work_dir

KEY_BITS = 60
BUCKET_ENTRIES = 1_000_000


def _key(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")


def bucket_directory(entries: DataFrame, depth: int, bucket_entries: int) -> DataFrame:
    """Directory cells (``cell``, the leading ``depth`` key bits) with the bucket each points to.

    A bucket is named by its first cell. It covers the widest key range, halved from the whole
    space, whose entries fit. A range that is overfull at full depth stays one chained bucket.
    """
    cells = entries.groupBy(F.shiftright("key", KEY_BITS - depth).alias("cell")).agg(F.count("*").alias("entries"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn(
        "first_cell", F.expr(f"shiftleft(shiftright(cell, {depth} - level), {depth} - level)")
    )
    held = F.sum("entries").over(Window.partitionBy("level", "first_cell"))
    fitting = levels.withColumn("held", held).where((F.col("held") <= bucket_entries) | (F.col("level") == depth))
    return fitting.groupBy("cell").agg(F.min_by("first_cell", "level").alias("bucket"))


def build_text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per distinct text: ``text_sha256``, ``keep_id`` (smallest id), ``group_size``.

    ``bucket``, ``key`` and ``chain`` tell where the entry stands. Copies collapse inside each map
    task before any text is shuffled, so a text that a third of all rows share costs one row a task.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "text-index")
    (
        docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("text"))
        .groupBy("text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .withColumn("key", _key(F.col("text_sha256")))
        .write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")
    buckets_needed = max(1.0, entries.count() / bucket_entries)
    depth = math.ceil(math.log2(buckets_needed)) + 2
    directory = bucket_directory(entries, depth, bucket_entries)
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    (
        entries.withColumn("cell", F.shiftright("key", KEY_BITS - depth))
        .join(directory, "cell")
        .drop("cell")
        .repartitionByRange("bucket", "key")
        .withColumn("chain", F.row_number().over(chained))
        .write.parquet(f"{folder}/index")
    )
    return spark.read.parquet(f"{folder}/index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id is kept. Null text counts as empty, so it equals
    blank-free empty text. Rows that repeat both id and text are one document and are flagged
    alike; a null id is kept only if its group has no other id. Columns of ``docs`` with one of the
    new names are replaced. An empty table gives an empty result.
    """
    index = build_text_index(docs, id_col, text_col, bucket_entries)
    new = ["keep_id", "group_size", "kept", "text_sha256"]
    rows = docs.drop(*new).withColumn("text_sha256", F.sha2(single_spaced(F.col(text_col)), 256))
    found = rows.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256", "left")
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))).select(*[c for c in docs.columns if c not in new], *new)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, the one with the smallest id, in the columns of ``docs``.

    Ids may be missing or repeated: rows are matched by text and id, and of rows that agree in both one stays.
    """
    index = build_text_index(docs, id_col, text_col).select(
        F.col("text_sha256").alias("_sha256"), F.col("keep_id").alias("_keep_id"), (F.col("group_size") > 1).alias("_copied")
    )
    rows = docs.withColumn("_own_sha256", F.sha2(single_spaced(F.col(text_col)), 256))
    kept = rows.join(index, (F.col("_own_sha256") == F.col("_sha256")) & F.col(id_col).eqNullSafe(F.col("_keep_id")))
    # A text without copies has one row; only the others are shuffled to leave one.
    return kept.where("not _copied").unionByName(kept.where("_copied").dropDuplicates(["_sha256"])).select(*docs.columns)
