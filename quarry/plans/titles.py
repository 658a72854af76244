"""Account-title reports: canonical names by keyword rules, merged records and rule audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.canonical import rule_array
from quarry.operators import companies, learn, manyrules, names
from quarry.session import new_work_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import ACCOUNT_TITLES, TITLE_RULES, read_table

DEFAULT_RULE_SET = "default"
REGIONAL_RULE_SET = "regional"


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_TITLES)


def _rules(spark: SparkSession, data_dir: str, rule_set: str):
    return rule_array(read_table(spark, data_dir, TITLE_RULES), rule_set)


def canonicalize_with_rule_set(spark: SparkSession, data_dir: str, rule_set: str) -> DataFrame:
    """Every account record with its title canonicalised by one rule set."""
    out = names.canonicalize_titles(_titles(spark, data_dir), _rules(spark, data_dir, rule_set))
    return out.select("record_id", "account_title", "canonical_title")


def title_canonicalize_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account record with its title canonicalised by the default rules."""
    return canonicalize_with_rule_set(spark, data_dir, DEFAULT_RULE_SET)


def title_canonicalize_by_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account record canonicalised by the regional rules alone."""
    return canonicalize_with_rule_set(spark, data_dir, REGIONAL_RULE_SET)


def _rules_sql(rule_set: str) -> str:
    return f"""
r AS (SELECT priority, upper(replace(keyword, 'ß', 'SS')) AS kw, canonical
      FROM (SELECT DISTINCT rule_set, priority, keyword, canonical FROM title_rules)
      WHERE rule_set = '{rule_set}'),
t AS (SELECT *, upper(replace(account_title, 'ß', 'SS')) AS ut FROM account_titles),
c AS (SELECT t.*, coalesce((SELECT arg_min(r.canonical, r.priority) FROM r
                            WHERE contains(t.ut, r.kw)), t.account_title) AS canonical_title
      FROM t)"""


TITLE_CANONICALIZE_DEFAULT_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)}
SELECT record_id, account_title, canonical_title FROM c
"""

TITLE_CANONICALIZE_BY_RULE_SET_SQL = f"""
WITH {_rules_sql(REGIONAL_RULE_SET)}
SELECT record_id, account_title, canonical_title FROM c
"""


def account_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per canonical company, written as a table and read back."""
    merged = names.merge_records(_titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET))
    return write_table(merged, f"{new_work_dir(spark, 'account-merge')}/merged")


ACCOUNT_RECORD_MERGE_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)}
SELECT canonical_title, count(*) AS record_count, count(DISTINCT record_id) AS distinct_records,
       list_sort(list(DISTINCT account_title)) AS titles
FROM c WHERE account_title IS NOT NULL GROUP BY canonical_title
"""


def title_rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows decided by every rule of both rule sets, each set applied alone."""
    return names.rule_hit_counts(
        _titles(spark, data_dir),
        read_table(spark, data_dir, TITLE_RULES),
        (DEFAULT_RULE_SET, REGIONAL_RULE_SET),
    )


TITLE_RULE_HIT_COUNTS_SQL = """
WITH rr AS (SELECT DISTINCT rule_set, priority, keyword, canonical FROM title_rules),
t AS (SELECT upper(replace(account_title, 'ß', 'SS')) AS ut FROM account_titles),
w AS (SELECT s.rule_set,
             (SELECT min(priority) FROM rr
              WHERE rr.rule_set = s.rule_set
                AND contains(t.ut, upper(replace(rr.keyword, 'ß', 'SS')))) AS priority
      FROM t, (SELECT DISTINCT rule_set FROM rr) s)
SELECT rr.rule_set, rr.priority, rr.keyword, rr.canonical,
       (SELECT count(*) FROM w WHERE w.rule_set = rr.rule_set AND w.priority = rr.priority) AS wins
FROM rr
"""


def title_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles no default rule matches, with their row counts."""
    return names.unmatched_titles(_titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET))


TITLE_UNMATCHED_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)}
SELECT account_title, count(*) AS records FROM t
WHERE account_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE contains(t.ut, r.kw))
GROUP BY account_title
"""


def title_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles matched by default rules with different canonical names: winner and losers."""
    return names.rule_conflicts(_titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET))


TITLE_RULE_CONFLICTS_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)},
g AS (SELECT account_title, any_value(ut) AS ut, count(*) AS records FROM t
      WHERE account_title IS NOT NULL GROUP BY account_title),
m AS (SELECT g.*, (SELECT arg_min(canonical, priority) FROM r WHERE contains(g.ut, r.kw)) AS win,
             (SELECT list_sort(list(DISTINCT canonical)) FROM r WHERE contains(g.ut, r.kw)) AS names
      FROM g)
SELECT account_title, win AS canonical_title, list_filter(names, lambda x: x <> win) AS also_matched,
       records
FROM m WHERE len(names) >= 2
"""


def title_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of default-rule canonical names with steward-verified names."""
    return names.label_agreement(_titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET))


TITLE_LABEL_AGREEMENT_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)}
SELECT verified_canonical, count(*) AS labelled,
       count(*) FILTER (WHERE canonical_title = verified_canonical) AS agreeing,
       CAST(count(*) FILTER (WHERE canonical_title = verified_canonical) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS accuracy
FROM c WHERE verified_canonical IS NOT NULL GROUP BY verified_canonical
"""


def account_canonical_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account records per canonical company and source system."""
    return names.canonical_by_source(_titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET))


ACCOUNT_CANONICAL_BY_SOURCE_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)}
SELECT canonical_title, source_system, count(*) AS records
FROM c WHERE account_title IS NOT NULL GROUP BY canonical_title, source_system
"""


def account_distinct_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw titles per canonical company."""
    return names.distinct_titles_approx(
        _titles(spark, data_dir), _rules(spark, data_dir, DEFAULT_RULE_SET)
    )


CLASSIFIER_CUTOFF = "2023-01-01"


def title_canonical_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names predicted from titles by a model trained on older steward-verified records.

    Training: labelled records created before 2023; scored: labelled records from 2023 on.
    """
    titles = _titles(spark, data_dir).where(F.col("verified_canonical").isNotNull())
    cutoff = F.lit(CLASSIFIER_CUTOFF).cast("timestamp_ntz")
    train = titles.where(F.col("created_at") < cutoff).select("account_title", "verified_canonical")
    score = titles.where(F.col("created_at") >= cutoff).select(
        "record_id", "account_title", "verified_canonical"
    )
    return learn.title_classifier(train, score)


def title_rule_shadowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rules that match titles but never win, with how many rows they match."""
    return names.shadowed_rules(
        _titles(spark, data_dir), read_table(spark, data_dir, TITLE_RULES), DEFAULT_RULE_SET
    )


TITLE_RULE_SHADOWED_SQL = f"""
WITH {_rules_sql(DEFAULT_RULE_SET)},
g AS (SELECT ut, count(*) AS records FROM t WHERE account_title IS NOT NULL GROUP BY ut),
m AS (SELECT r.priority, g.records,
             (SELECT min(r2.priority) FROM r r2 WHERE contains(g.ut, r2.kw)) AS winner
      FROM g JOIN r ON contains(g.ut, r.kw)),
s AS (SELECT priority, sum(records) AS matches,
             sum(CASE WHEN priority = winner THEN records ELSE 0 END) AS wins
      FROM m GROUP BY priority)
SELECT 'default' AS rule_set, rr.priority, rr.keyword, rr.canonical, CAST(s.matches AS BIGINT) AS matches
FROM s JOIN (SELECT DISTINCT priority, keyword, canonical FROM title_rules WHERE rule_set = 'default') rr
  USING (priority)
WHERE s.wins = 0
"""


def account_duplicate_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account record with the group of its company, found from the titles alone."""
    titles = _titles(spark, data_dir).select("record_id", "account_title")
    return companies.group_companies(titles)


def title_canonicalize_from_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unverified account records, canonicalised by rules made from all steward-verified titles."""
    titles = _titles(spark, data_dir)
    unverified = titles.where("verified_canonical is null").select("record_id", "account_title")
    return manyrules.canonicalize_by_many(unverified, manyrules.rules_from_labels(titles), ["size"])


TITLE_CANONICALIZE_FROM_VERIFIED_SQL = """
WITH t AS (SELECT *, upper(replace(account_title, 'ß', 'SS')) AS ut FROM account_titles),
v AS (SELECT trim(ut, ' ') AS kw, verified_canonical AS canonical, count(DISTINCT record_id) AS votes
      FROM t WHERE ut IS NOT NULL AND verified_canonical IS NOT NULL AND trim(ut, ' ') <> '' GROUP BY 1, 2),
r AS (SELECT kw, first(canonical ORDER BY votes DESC, canonical) AS canonical FROM v GROUP BY 1),
m AS (SELECT ut, first(canonical ORDER BY length(kw) DESC, kw) AS canonical
      FROM (SELECT DISTINCT ut FROM t WHERE verified_canonical IS NULL) JOIN r ON contains(ut, kw) GROUP BY 1)
SELECT record_id, account_title, coalesce(canonical, account_title) AS canonical_title
FROM t LEFT JOIN m USING (ut) WHERE verified_canonical IS NULL
"""
