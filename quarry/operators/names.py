"""Name clean-up: canonicalise messy titles with ordered keyword rules, merge and audit them.

Reports that only need one answer per distinct title (rule statistics, unmatched titles,
conflicts) first count rows per distinct title, so each title is matched once however often it
repeats, and the per-title counts are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.canonical import (
    RULES_COLUMN,
    canonicalize,
    matching_rules,
    rule_array,
    rules_of_set,
    with_rules,
)
from quarry.operators.approx import distinct_per_key


def canonicalize_titles(titles: DataFrame, rules: Column, column: str = "account_title") -> DataFrame:
    """Every row with ``canonical_title``; row count and order of columns are kept."""
    return canonicalize(titles, column, rules, "canonical_title")


def _title_counts(titles: DataFrame, column: str = "account_title") -> DataFrame:
    return (
        titles.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("records"))
    )


def merge_records(titles: DataFrame, rules: Column) -> DataFrame:
    """One record per canonical name: rows, distinct record ids and the sorted distinct titles.

    Rows with a null title are left out. Titles and record ids are aggregated apart: together,
    Spark would group by record first and carry a set of titles for each.
    """
    canon = canonicalize_titles(titles.where(F.col("account_title").isNotNull()), rules)
    records = canon.groupBy("canonical_title").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("record_id").alias("distinct_records"),
    )
    spellings = (
        canonicalize_titles(_title_counts(titles), rules)
        .groupBy("canonical_title")
        .agg(F.array_sort(F.collect_list("account_title")).alias("titles"))
    )
    return records.join(spellings, "canonical_title")


def rule_hit_counts(titles: DataFrame, rules: DataFrame, rule_sets: tuple[str, ...]) -> DataFrame:
    """For every rule of each set (applied alone), how many rows it decides; 0 for dead rules."""
    per_title = _title_counts(titles)
    parts = []
    for rule_set in rule_sets:
        arr = rule_array(rules, rule_set)
        wins = (
            with_rules(per_title, arr)
            .select(
                F.get(matching_rules(F.col("account_title")), 0)["priority"].alias("priority"),
                "records",
            )
            .where(F.col("priority").isNotNull())
            .groupBy("priority")
            .agg(F.sum("records").alias("wins"))
        )
        parts.append(
            rules_of_set(rules, rule_set)
            .join(wins, "priority", "left")
            .select(
                F.lit(rule_set).alias("rule_set"),
                "priority",
                "keyword",
                "canonical",
                F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_titles(titles: DataFrame, rules: Column) -> DataFrame:
    """Distinct non-null titles that no rule matches, with their row counts."""
    per_title = _title_counts(titles)
    return with_rules(per_title, rules).where(F.size(matching_rules(F.col("account_title"))) == 0).select(
        "account_title", "records"
    )


def rule_conflicts(titles: DataFrame, rules: Column) -> DataFrame:
    """Distinct titles matched by rules with at least two different canonical names."""
    per_title = with_rules(_title_counts(titles), rules).withColumn(
        "m", matching_rules(F.col("account_title"))
    ).drop(RULES_COLUMN)
    names = F.array_distinct(F.transform("m", lambda r: r["canonical"]))
    winner = F.get(F.col("m"), 0)["canonical"]
    return per_title.where(F.size(names) >= 2).select(
        "account_title",
        winner.alias("canonical_title"),
        F.array_sort(F.array_remove(names, winner)).alias("also_matched"),
        "records",
    )


def label_agreement(titles: DataFrame, rules: Column) -> DataFrame:
    """Per steward-verified name: labelled rows, rows whose canonical equals it, and the ratio."""
    labelled = canonicalize_titles(titles.where(F.col("verified_canonical").isNotNull()), rules)
    agree = F.coalesce(F.col("canonical_title") == F.col("verified_canonical"), F.lit(False))
    return (
        labelled.groupBy("verified_canonical")
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count(F.when(agree, 1)).alias("agreeing"),
        )
        .select(
            "verified_canonical",
            "labelled",
            "agreeing",
            (F.col("agreeing").cast("double") / F.col("labelled").cast("double")).alias("accuracy"),
        )
    )


def canonical_by_source(titles: DataFrame, rules: Column) -> DataFrame:
    """Rows per (canonical name, source system); null titles left out."""
    canon = canonicalize_titles(titles.where(F.col("account_title").isNotNull()), rules)
    return canon.groupBy("canonical_title", "source_system").agg(F.count(F.lit(1)).alias("records"))


def distinct_titles_approx(titles: DataFrame, rules: Column) -> DataFrame:
    """Estimated number of distinct raw titles per canonical name."""
    canon = canonicalize_titles(titles.where(F.col("account_title").isNotNull()), rules)
    return distinct_per_key(canon, "canonical_title", "account_title", "distinct_titles")


def shadowed_rules(titles: DataFrame, rules: DataFrame, rule_set: str) -> DataFrame:
    """Rules that match some titles but decide none, because an earlier rule always wins.

    Such rules can be removed or moved up without changing any other rule's wins. Matching runs
    once per distinct title; counts are rows (repeats included).
    """
    per_title = with_rules(_title_counts(titles), rule_array(rules, rule_set))
    # Position 0 of a title's matching rules is the winner, so one pass gives both counts.
    matched = per_title.select(
        F.posexplode(F.transform(matching_rules(F.col("account_title")), lambda r: r["priority"])).alias(
            "pos", "priority"
        ),
        "records",
    )
    stats = matched.groupBy("priority").agg(
        F.sum("records").alias("matches"),
        F.sum(F.when(F.col("pos") == 0, F.col("records")).otherwise(0)).alias("wins"),
    )
    return (
        rules_of_set(rules, rule_set)
        .join(stats, "priority")
        .where(F.col("wins") == 0)
        .select(
            F.lit(rule_set).alias("rule_set"),
            "priority",
            "keyword",
            "canonical",
            F.col("matches").cast("long").alias("matches"),
        )
    )
