"""Keyword canonicalisation as native column expressions.

A rule set is an ordered list of (priority, keyword, canonical). A value's canonical name is the
canonical of the lowest-priority rule whose keyword occurs in the value as a literal substring,
compared after full Unicode upper-casing of both (so ``ß`` meets ``SS``): no trimming, no word
boundaries, punctuation counts, and an empty keyword matches everything. Without a match the
value is kept as it is; the result is never matched again; null stays null.

The rules of one set travel to the executors as a single scalar value (an array of structs,
sorted by priority, keywords upper-cased once), so matching is a JVM-side ``filter`` over that
array inside whole-stage code generation: no Python worker, no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rules_of_set(rules: DataFrame, rule_set: str) -> DataFrame:
    """The rules of one set, one row per priority (copies of a rule collapse)."""
    return (
        rules.where(F.col("rule_set") == F.lit(rule_set))
        .select("priority", "keyword", "canonical")
        .dropDuplicates(["priority"])
    )


def rule_array(rules: DataFrame, rule_set: str) -> Column:
    """A one-row scalar column: the set's rules sorted by priority, keywords upper-cased."""
    return rules_of_set(rules, rule_set).agg(
        F.array_sort(
            F.collect_list(
                F.struct("priority", "keyword", F.upper("keyword").alias("kw"), "canonical")
            )
        )
    ).scalar()


RULES_COLUMN = "_rules"


def with_rules(df: DataFrame, rules: Column) -> DataFrame:
    """Attach the scalar rule array as a column, so that lambdas can read it."""
    return df.withColumn(RULES_COLUMN, rules)


def matching_rules(value: Column, rules: Column | None = None) -> Column:
    """The rules whose keyword occurs in ``value``, in priority order (empty for null).

    ``rules`` defaults to the column attached by ``with_rules``.
    """
    rules = F.col(RULES_COLUMN) if rules is None else rules
    upper_value = F.upper(value)
    return F.filter(rules, lambda r: F.coalesce(upper_value.contains(r["kw"]), F.lit(False)))


def canonical(value: Column, matched: Column) -> Column:
    """The winning rule's canonical, or the value itself when no rule matched."""
    return F.coalesce(F.get(matched, 0)["canonical"], value)


def first_match(value: Column, rules: Column | None = None) -> Column:
    """The canonical of the first rule whose keyword occurs in ``value`` (null if none).

    One pass over the rules that upper-cases the value once and stops testing after the first
    hit; ``matching_rules`` is the variant that returns every match.
    """
    rules = F.col(RULES_COLUMN) if rules is None else rules
    start = F.struct(
        F.upper(value).alias("u"),
        F.lit(None).cast("int").alias("p"),
        F.lit(None).cast("string").alias("c"),
    )

    def step(acc: Column, r: Column) -> Column:
        hit = acc["p"].isNull() & acc["u"].contains(r["kw"])
        return F.when(hit, F.struct(acc["u"].alias("u"), r["priority"].alias("p"), r["canonical"].alias("c"))).otherwise(acc)

    return F.aggregate(rules, start, step, lambda acc: acc["c"])


def canonicalize(df: DataFrame, column: str, rules: Column, out: str = "canonical_title") -> DataFrame:
    """Add ``out``, the canonical form of ``column`` under ``rules`` (from ``rule_array``)."""
    result = F.coalesce(first_match(F.col(column)), F.col(column))
    return with_rules(df, rules).withColumn(out, result).drop(RULES_COLUMN)
