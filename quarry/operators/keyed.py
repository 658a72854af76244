"""Constraint-checked appends: keyed tables and incremental, resumable appends.

``keyed_append`` plays the part of a database table with NOT NULL, length, domain and primary-key
constraints: refused rows go to a quarantine table with the rules they break, accepted rows are
appended, and keys are checked against the rows already stored, so a rerun adds nothing.

``incremental_append`` appends a growing source in order of a progress column (for example the
time a row was recorded). Every run takes the rows above the last recorded high-water mark and
up to the current maximum, writes them to its own run folder (replacing it), and then records
the new mark; the mark is the commit point, so a run stopped before it is redone in full and
replaces its own partial output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.contracts import Contract
from quarry.sources.sinks import DeclaredTable


def quarantine_schema(contract: Contract) -> StructType:
    """Schema of a quarantine table: the contract's columns and the broken rules."""
    return StructType([*contract.schema.fields, StructField("rules", ArrayType(StringType()))])


@dataclass
class AppendReport:
    accepted: int
    refused: int


def keyed_append(
    batch: DataFrame, contract: Contract, target: DeclaredTable, quarantine: DeclaredTable
) -> AppendReport:
    """Append the rows of ``batch`` that break no rule and whose key is new and unambiguous.

    Exact repeated rows count once. A key held by two different valid rows of the batch is
    refused as 'duplicate_key'; a key already stored with other values is refused as 'key_exists'.
    Rows that are stored or in quarantine already, such as those of a rerun, are left out.
    """
    key = list(contract.key)
    rows = batch.select(*contract.columns).dropDuplicates()
    checked = rows.withColumn("rules", contract.broken_rules())
    valid = checked.where(F.size("rules") == 0).drop("rules")
    dup_keys = valid.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*key)
    stored = target.read().select(*key).distinct()
    unique = valid.join(dup_keys, key, "left_anti").subtract(target.read().select(*contract.columns))
    accepted = unique.join(stored, key, "left_anti")
    refused = (
        checked.where(F.size("rules") > 0)
        .unionByName(
            valid.join(dup_keys, key, "left_semi").withColumn("rules", F.array(F.lit("duplicate_key")))
        )
        .unionByName(
            unique.join(stored, key, "left_semi").withColumn("rules", F.array(F.lit("key_exists")))
        )
    )
    refused_report = quarantine.append(refused.subtract(quarantine.read()))
    accepted_report = target.append(accepted)
    return AppendReport(accepted_report.rows, refused_report.rows)


PROGRESS_SCHEMA = StructType(
    [
        StructField("run", LongType()),
        StructField("high_water", StringType()),
        StructField("rows", LongType()),
    ]
)


def _stored_before(table: DeclaredTable, run: int) -> DataFrame:
    """Rows that runs before ``run`` stored; a stopped run's own leftovers will be replaced."""
    schema = StructType([*table.schema.fields, StructField("run", LongType())])
    return table.spark.read.schema(schema).parquet(table.path).where(F.col("run") < run)


def incremental_append(
    source: DataFrame,
    contract: Contract,
    order_column: str,
    target: DeclaredTable,
    quarantine: DeclaredTable,
    progress: DeclaredTable,
) -> AppendReport:
    """Append the source rows recorded since the last run, valid ones to the target.

    Rows are taken in ``order_column`` order: each run covers the rows from the last mark to the
    current maximum. Of the rows at the last mark and those without an order, it leaves out as many as
    earlier runs stored, so a late row with an equal mark still counts. Rows with a null in a NOT NULL
    column go to quarantine with their rules. Exact repeats are kept.
    """
    for t in (target, quarantine, progress):
        t.declare()
    done = progress.read().agg(F.max("run"), F.max_by("high_water", "run")).first()
    run = 0 if done[0] is None else int(done[0]) + 1
    order_type = source.schema[order_column].dataType
    order, pending = F.col(order_column), source
    if run:
        mark = F.lit(done[1]).cast(order_type)
        later = order.isNotNull() if done[1] is None else order > mark
        at_mark = order.isNull() | F.coalesce(order == mark, F.lit(False))
        accepted_before, refused_before = (_stored_before(t, run).select(*source.columns) for t in (target, quarantine))
        stored = accepted_before.unionByName(refused_before).where(at_mark)
        pending = source.where(later).unionByName(source.where(at_mark).exceptAll(stored))
    count, latest = pending.agg(F.count("*"), F.max(order_column)).first()
    if not count:
        return AppendReport(0, 0)
    latest = done[1] if latest is None else latest
    batch = pending.where(order.isNull() | (order <= F.lit(latest).cast(order_type))).withColumn("rules", contract.broken_rules())
    part = f"run={run}"
    accepted = target.append(
        batch.where(F.size("rules") == 0).sortWithinPartitions(order_column), partition_path=part
    )
    refused = quarantine.append(batch.where(F.size("rules") > 0), partition_path=part)
    progress.append(
        source.sparkSession.createDataFrame(
            [(run, None if latest is None else str(latest), accepted.rows + refused.rows)], PROGRESS_SCHEMA
        ),
        partition_path=part,
    )
    return AppendReport(accepted.rows, refused.rows)
