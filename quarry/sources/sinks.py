"""Declared file tables and their appends (the database target is in ``quarry.sources.jdbc``).

A declared table is a Parquet folder whose columns and constraints are fixed when it is declared,
so opening it later with others fails instead of silently changing the table. File appends become
visible when the write job commits; a failed job leaves only uncommitted temporary files.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.contracts import Contract


@dataclass
class WriteReport:
    """What one append did: rows written and wall-clock seconds."""

    rows: int
    seconds: float


class DeclaredTable:
    """A Parquet table at ``path`` with declared columns and, with a ``contract``, constraints.

    Files can't enforce constraints; the loads in ``quarry.operators.keyed`` check them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, contract: Contract | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.contract = contract

    @property
    def _marker(self) -> str:
        return f"{self.path}/_declared"

    def _declared(self) -> bool:
        """Whether the declaration file exists (a file-system lookup, no Spark job)."""
        sc = self.spark.sparkContext
        marker = sc._jvm.org.apache.hadoop.fs.Path(f"{self._marker}/_SUCCESS")
        return bool(marker.getFileSystem(sc._jsc.hadoopConfiguration()).exists(marker))

    def _declaration(self) -> str:
        constraints = self.contract.constraints() if self.contract else {}
        return json.dumps({"schema": self.schema.jsonValue(), "constraints": constraints}, sort_keys=True)

    def declare(self) -> "DeclaredTable":
        """Record the table's columns and constraints at its path, or check them if it has some.

        The declaration is a small text file under ``_declared`` (ignored by Parquet readers),
        so the table can be read, empty, before its first append. Raises ``ValueError`` if the
        table was declared with other columns or constraints.
        """
        if not self._declared():
            self.spark.createDataFrame([(self._declaration(),)], "declaration string").coalesce(1).write.mode(
                "overwrite"
            ).text(self._marker)
        elif self.spark.read.text(self._marker).first()[0] != self._declaration():
            raise ValueError(f"{self.path} was declared with other columns or constraints")
        return self

    def read(self) -> DataFrame:
        """The table's rows in the declared columns (partition folders are read too)."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*[f.name for f in self.schema.fields])
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, cast to the declared types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, df: DataFrame, partition_path: str | None = None) -> WriteReport:
        """Append rows (conformed to the schema); counts rows while writing, in the same job.

        With ``partition_path`` the rows replace the sub-folder of that name instead, which
        makes a retried write of the same batch idempotent.
        """
        obs = Observation("append")
        rows = self.conform(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        start = time.perf_counter()
        if partition_path is None:
            rows.write.mode("append").parquet(self.path)
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/{partition_path}")
        seconds = time.perf_counter() - start
        return WriteReport(int(obs.get.get("rows", 0)), seconds)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
