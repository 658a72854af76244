"""Data-quality checks that stand in for database constraints.

* ``row_violations``: one row per (row, broken rule); a narrow transformation, no shuffle.
* ``key_violations``: keys held by more than one row; a partially aggregated count.
* ``orphan_references``: fact rows naming an entity that does not exist; the missing keys are
  found among distinct fact keys, then their rows are picked with a checked broadcast or,
  beyond its bound, a salted semi-join.
* ``exact_duplicates``: rows recorded more than once; a count over all columns (nulls equal).
* ``dedup_by_key``: one row per key when rows sharing a key are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.contracts import Contract
from quarry.operators.joins import filter_join


def row_violations(df: DataFrame, contract: Contract, rules: tuple[str, ...] | None = None) -> DataFrame:
    """Each row once per rule of ``contract`` it breaks, with a ``rule`` column.

    ``rules`` restricts the report to the named rules. Repeated rows repeat; valid rows are
    absent.
    """
    broken = contract.broken_rules()
    if rules is not None:
        allowed = F.array(*[F.lit(r) for r in rules])
        broken = F.filter(broken, lambda r: F.array_contains(allowed, r))
    return df.select(*df.columns, F.explode(broken).alias("rule"))


def key_violations(df: DataFrame, key: tuple[str, ...], existing: DataFrame | None = None) -> DataFrame:
    """Keys held by more than one row (of ``df`` plus the keys of ``existing``), with ``copies``."""
    keys = df.select(*key)
    if existing is not None:
        keys = keys.unionByName(existing.select(*key))
    return keys.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphan_references(
    facts: DataFrame, references: list[tuple[str, str, DataFrame, str]]
) -> DataFrame:
    """Fact rows whose reference is missing, once per missing reference.

    ``references`` lists (label, fact column, dimension, dimension key column). A reference is
    missing when no dimension row has that key, whatever that row's validity.
    """
    parts = []
    for label, fact_col, dim, dim_col in references:
        # Find the missing keys on distinct values first (a hot key costs one row per task),
        # then pick their fact rows (broadcast if the missing set is small, else salted).
        fact_keys = facts.select(fact_col).distinct()
        dim_keys = dim.select(F.col(dim_col).alias(fact_col))
        missing = fact_keys.join(dim_keys, fact_col, "left_anti")
        parts.append(
            filter_join(facts, missing, [fact_col]).select(
                *facts.columns, F.lit(label).alias("missing")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``; nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def dedup_by_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key; rows sharing a key must be copies, so which one is kept is irrelevant."""
    return df.dropDuplicates(list(key))
