"""Exactly-once micro-batch output: a keyed change log and per-batch append folders.

Structured Streaming replays a micro-batch after a failure with the same batch id. Both sinks
here write each batch to its own folder ``batch=<id>`` and replace that folder on replay, so a
replayed batch never duplicates output. Progress itself lives in the query's checkpoint folder.

* ``Changelog``: the rows a batch updated (update output mode), keyed. The current table is,
  for every key, the rows of the latest batch that touched it.
* ``Tally``: what a batch adds to the counts of its keys. The current table has every key's sums.
* ``BatchAppend``: rows appended by each batch; the table is the union of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType([*schema.fields, StructField(BATCH, LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name != BATCH]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def all_rows(self) -> DataFrame:
        if not self._matching(self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _matching(self, pattern: str) -> list[JavaObject]:
        """Existing paths that match a pattern; other problems with the storage are errors."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path) or []
        return [status.getPath() for status in found]


class BatchAppend(_BatchFolders):
    """Append-only micro-batch output."""

    def read(self) -> DataFrame:
        return self.all_rows().drop(BATCH)


class Changelog(_BatchFolders):
    """Keyed micro-batch updates; ``current()`` keeps each key's latest batch.

    Every ``compact_every`` batches the current rows are also written as a snapshot under
    ``_snapshot/upto=<batch>`` (a folder Parquet readers of the log skip). ``current()`` then
    reads the newest snapshot plus only the batch folders after it, pruned by folder name, so
    its cost stays bounded by the key count and the recent batches. Nothing is deleted; a
    replayed batch rewrites its own folder and, if due, the same snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: tuple[str, ...],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_every = compact_every

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/_snapshot"

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Write the rows as of batch ``upto`` as a snapshot, built from the previous snapshot and
        the batches after it."""
        older = self._since_snapshot(upto)
        newest = self.all_rows().where(F.col(BATCH) == upto)
        self._latest(older.unionByName(newest)).write.mode("overwrite").parquet(
            f"{self._snapshots}/upto={upto}"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.key).agg(F.max(BATCH).alias(BATCH))
        return rows.join(newest, [*self.key, BATCH])

    def _newest_snapshot(self, before: int | None) -> int | None:
        """The batch of the newest finished snapshot, if any, older than ``before``."""
        files = self._matching(f"{self._snapshots}/upto=*/_SUCCESS")
        upto = [int(f.getParent().getName().removeprefix("upto=")) for f in files]
        return max((u for u in upto if before is None or u < before), default=None)

    def _since_snapshot(self, before: int | None) -> DataFrame:
        """Rows of the newest snapshot plus the batches after it, all older than batch ``before``
        (every batch when None)."""
        upto = self._newest_snapshot(before)
        rows = self.all_rows()
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        if upto is None:
            return rows
        base = self.spark.read.schema(self.schema).parquet(f"{self._snapshots}/upto={upto}")
        return base.unionByName(rows.where(F.col(BATCH) > upto))

    def before(self, batch_id: int) -> DataFrame:
        """The table as it was before a batch, whether or not that batch was written already."""
        return self._latest(self._since_snapshot(batch_id)).drop(BATCH)

    def current(self) -> DataFrame:
        return self._latest(self._since_snapshot(None)).drop(BATCH)


class Tally(Changelog):
    """Keyed counts, to which every micro-batch adds its own; ``current()`` adds them up.

    A batch needs nothing of what was counted before it, so its cost follows its own rows however
    many keys there are.
    """

    def _latest(self, rows: DataFrame) -> DataFrame:
        counts = [f.name for f in self.schema.fields if f.name not in (*self.key, BATCH)]
        return rows.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in counts], F.max(BATCH).alias(BATCH))


def run_available(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
