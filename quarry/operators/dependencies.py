"""Keys and column dependencies that hold in a table, found level by level.

A set of columns is disproved by any group of rows that agree on it and differ elsewhere. Spark looks
for such groups; the columns on which a whole group agrees are its evidence, and disprove all smaller
sets too. The smallest sets that no evidence disproves are tested next, until all of them hold. Only
evidence reaches the driver: distinct sets of column names, whose number depends on the columns alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quarry.session import new_work_dir

Columns = frozenset[str]
DEPENDENCIES = StructType([StructField("columns", ArrayType(StringType())), StructField("determines", StringType())])


def smallest_sets(columns: Iterable[str], evidence: Iterable[Columns]) -> set[Columns]:
    """The minimal sets of ``columns`` that are part of no set in ``evidence``."""
    found: set[Columns] = {frozenset()}
    for agreed in evidence:
        disproved = {s for s in found if s <= agreed}
        found -= disproved
        for larger in sorted({s | {c} for s in disproved for c in columns if c not in agreed}, key=len):
            if not any(s <= larger for s in found):
                found.add(larger)
    return found


def _candidates(columns: list[str], evidence: set[Columns]) -> set[tuple[Columns, str | None]]:
    """Sets that may still be keys (with None), or determine a column (with its name)."""
    keys = {(s, None) for s in smallest_sets(columns, evidence)}
    determining = {
        (s, c) for c in columns for s in smallest_sets([o for o in columns if o != c], [e for e in evidence if c not in e])
    }
    return keys | determining


def _evidence(rows: DataFrame, same: Columns) -> DataFrame:
    """The distinct sets of columns on which whole groups of rows agree that agree on ``same``.

    Null equals null. Least and greatest values are combined before the shuffle, so a group may be of any size.
    """
    rest = [c for c in rows.columns if c not in same]
    ends = [end(F.struct(c)).alias(f"{name}_{i}") for i, c in enumerate(rest) for name, end in (("least", F.min), ("most", F.max))]
    groups = rows.groupBy(*sorted(same)).agg(F.count("*").alias("rows_agreeing"), *ends).where("rows_agreeing > 1")
    equal = [F.when(F.col(f"least_{i}") == F.col(f"most_{i}"), F.lit(c)) for i, c in enumerate(rest)]
    return groups.select(F.array_compact(F.array(*map(F.lit, sorted(same)), *equal)).alias("agreed")).distinct()


def column_dependencies(rows: DataFrame) -> DataFrame:
    """Minimal keys of ``rows`` (``determines`` is null) and minimal sets that determine another column.

    Repeated rows count once, and null equals null. The empty set determines a column with one value
    throughout, and is the key of a table with at most one distinct row. Columns must be of types that
    Spark can order and group by. Each test groups the whole table, so cost grows with the number of
    minimal sets, which can be large for tables with dozens of columns.
    """
    spark, folder, columns = rows.sparkSession, new_work_dir(rows.sparkSession, "dependencies"), rows.columns
    rows.distinct().write.parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    evidence: set[Columns] = set()
    tested: set[Columns] = set()
    while untested := {s for s, _ in _candidates(columns, evidence) if len(s) < len(columns)} - tested:
        tests = [_evidence(stored, same) for same in sorted(untested, key=sorted)]
        evidence |= {frozenset(row.agreed) for row in reduce(DataFrame.unionByName, tests).distinct().collect()}
        tested |= untested
    found = [([c for c in columns if c in s], determined) for s, determined in _candidates(columns, evidence)]
    return spark.createDataFrame(found, DEPENDENCIES)
