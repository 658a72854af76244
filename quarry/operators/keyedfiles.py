"""A keyed Parquet table that finds stored keys without reading the files that can't hold them.

Every run writes its rows in files that each hold some cells of the key's hash, and a Bloom filter of
32,768 bits for each cell. A new key is tested against one cell of each earlier run. Only files with a
cell that may hold one of the new keys are read, and their keys are then compared exactly.

A run writes its rows, refused rows and filters first, and its ledger last. The ledger entry is what makes
the rows part of the table: what a stopped run left behind is ignored and replaced by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

CELL_BITS = 32_768  # what Spark's bitmap functions hold in one value
# About ten bits for each key and five of them set: one wrong "may hold" in about a hundred.
CELL_KEYS = 3_000
BITS_SET = 5
CELLS_IN_FILE = 256

_CELL, _RUN = StructField("cell", LongType()), StructField("run", IntegerType())


class KeyedFiles:
    """The table at ``path``. ``handled`` is the schema of what its ledger says about each run."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], handled: StructType, cells_in_file: int = CELLS_IN_FILE):
        self.spark, self.path, self.schema, self.key, self.cells_in_file = spark, path, schema, list(key), cells_in_file
        self._ledger = StructType([*handled.fields, StructField("cells", LongType())])

    def create(self) -> "KeyedFiles":
        """Make an empty ledger; one that exists stays as it is."""
        self.spark.createDataFrame([], self._ledger).write.mode("append").parquet(f"{self.path}/ledger")
        return self

    def ledger(self) -> DataFrame:
        """What each complete run covered."""
        return self.spark.read.schema(StructType([*self._ledger.fields, _RUN])).parquet(f"{self.path}/ledger")

    def _runs(self) -> dict[int, int]:
        """Numbers of the complete runs and how many cells each has."""
        return {r.run: r.cells for r in self.ledger().select("run", "cells").distinct().collect()}

    def _read(self, name: str, fields: list[StructField], folders: list[str]) -> DataFrame:
        schema, base = StructType([*fields, _RUN]), f"{self.path}/{name}"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{folder}" for folder in folders))

    def read(self) -> DataFrame:
        """The rows of all complete runs."""
        return self._read("rows", self.schema.fields, [f"run={run}" for run in self._runs()]).select(*self.schema.names)

    def refused(self) -> DataFrame:
        """The refused rows of all complete runs, each with its ``reason``."""
        fields = [*self.schema.fields, StructField("reason", StringType())]
        return self._read("refused", fields, [f"run={run}" for run in self._runs()]).drop("run")

    def _bits(self) -> Column:
        return F.array(*(F.pmod(F.xxhash64(*self.key, F.lit(k)), F.lit(CELL_BITS)) for k in range(BITS_SET)))

    def files_to_read(self, keys: DataFrame) -> list[tuple[int, int]]:
        """Run and number of every file that may hold one of the keys."""
        runs = self._runs()
        if not runs:
            return []
        each = F.array(*(F.struct(F.lit(run).alias("run"), F.lit(cells).alias("cells")) for run, cells in runs.items()))
        tested = keys.select(F.xxhash64(*self.key).alias("hash"), self._bits().alias("bits"), F.inline(each))
        filters = self._read("filters", [_CELL, StructField("filter", BinaryType())], [f"run={run}" for run in runs])

        def is_set(bit: Column) -> Column:
            byte = F.conv(F.hex(F.substr("filter", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
            return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

        found = tested.withColumn("cell", F.pmod("hash", "cells")).join(filters, ["run", "cell"]).where(F.forall("bits", is_set))
        return sorted(map(tuple, found.select("run", F.floor(F.col("cell") / self.cells_in_file).alias("file")).distinct().collect()))

    def stored_keys(self, keys: DataFrame) -> DataFrame:
        """Those of the keys that the table holds. Reads only files whose filters may hold one of them."""
        folders = [f"run={run}/file={file}" for run, file in self.files_to_read(keys)]
        stored = self._read("rows", [self.schema[name] for name in self.key], folders)
        return stored.select(*self.key).join(keys, self.key, "left_semi")

    def append(self, rows: DataFrame, refused: DataFrame, handled: DataFrame) -> None:
        """Store rows whose keys are new and differ from each other, with refused rows and a ledger entry.

        ``rows`` and ``refused`` are worked out several times, so they should come from stored files.
        """
        run = max(self._runs(), default=-1) + 1
        cells = max(1, -(-rows.count() // CELL_KEYS))
        cell = F.pmod(F.xxhash64(*self.key), F.lit(cells))
        placed = rows.select(*self.schema.names).withColumn("file", F.floor(cell / self.cells_in_file))
        placed.repartition("file").write.mode("overwrite").partitionBy("file").parquet(f"{self.path}/rows/run={run}")
        refused.select(*self.schema.names, "reason").write.mode("overwrite").parquet(f"{self.path}/refused/run={run}")
        bits = rows.select(cell.alias("cell"), F.explode(self._bits()).alias("bit"))
        bits.groupBy("cell").agg(F.bitmap_construct_agg("bit").alias("filter")).write.mode("overwrite").parquet(f"{self.path}/filters/run={run}")
        handled.withColumn("cells", F.lit(cells).cast("bigint")).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/ledger/run={run}")


def append_deliveries(records: DataFrame, deliveries: DataFrame, table: KeyedFiles, order: Sequence[str]) -> None:
    """Append the records of successive deliveries to ``table``, as if they came one after another.

    ``order`` names the columns that tell deliveries apart and put them in order. ``deliveries`` lists all of
    them, also those without records; those in the ledger are left out. Exact repeats within a delivery count once.
    A record is refused if its key is null ('no_key'), if another record of its delivery has the same key
    ('conflict'), or if an earlier delivery brought it ('key_exists'). Stored rows never change.
    """
    spark, folder = records.sparkSession, f"{table.path}/work"
    order, key, done = list(order), table.key, table.ledger()
    waiting = deliveries.select(*order).distinct().join(done.select(*order), order, "left_anti")
    waiting.write.mode("overwrite").parquet(f"{folder}/deliveries")
    waiting = spark.read.parquet(f"{folder}/deliveries")
    if waiting.isEmpty():
        return
    known = F.forall(F.array(*(F.col(name).isNotNull() for name in key)), lambda given: given)
    rows = records.join(waiting, order, "left_semi").distinct()
    same = rows.where(known).groupBy(*order, *key).agg(F.count("*").alias("same"))
    first = same.where("same = 1").groupBy(*key).agg(F.min(F.struct(*order)).alias("first"))
    first.write.mode("overwrite").parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    stored = table.stored_keys(first.select(*key)).withColumn("stored", F.lit(True))
    reason = (
        F.when(~known, "no_key")
        .when(F.col("same") > 1, "conflict")
        .when(F.col("stored") | (F.col("first") != F.struct(*order)), "key_exists")
    )
    judged = rows.join(same, [*order, *key], "left").join(first, key, "left").join(stored, key, "left")
    judged.select(*table.schema.names, reason.alias("reason")).write.mode("overwrite").parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    table.append(judged.where("reason is null"), judged.where("reason is not null"), waiting)
