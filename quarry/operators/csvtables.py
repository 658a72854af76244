"""CSV files of any table, loaded whole or not at all into a declared table.

The caller gives the file's columns, bound by position, and the columns to keep. Every field is checked
against its type, kept or not. Fields may hold line breaks, so a file is read by one task; many files
load in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable, WriteReport

_BAD, _FILE = "_bad_record", "_file"


def read_csv_records(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Typed records of all files under ``path`` with their ``_file``, and ``_bad_record`` where one is malformed.

    The first record of a file is its header, whose names are ignored. An unquoted empty field is null,
    a quoted one the empty string. Text within quotes is kept as it is, line breaks and spaces included.
    """
    options = {
        "header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "recursiveFileLookup": True,
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD,
        # Spark takes fields equal to this text as null, so it must be one that no file holds.
        "nullValue": uuid.uuid4().hex,
    }
    schema = StructType([*columns.fields]).add(_BAD, StringType())
    return spark.read.options(**options).schema(schema).csv(path).withColumn(_FILE, F.col("_metadata.file_path"))


def load_csv_table(spark: SparkSession, path: str, columns: StructType, kept: Sequence[str], target: DeclaredTable) -> WriteReport:
    """Append the records of every file without a malformed record to ``target``.

    A value that doesn't fit its type or a wrong number of fields refuses its whole file. Columns of the
    target that are not in ``kept`` stay null.
    """
    folder = new_work_dir(spark, "csv-table")
    # All columns are parsed and kept here: Spark checks only the fields that a query uses.
    read_csv_records(spark, path, columns).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    records.where(F.col(_BAD).isNotNull()).select(_FILE).distinct().write.parquet(f"{folder}/refused")
    rows = records.join(spark.read.parquet(f"{folder}/refused"), _FILE, "left_anti")
    values = [F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    return target.declare().append(rows.select(*values))
