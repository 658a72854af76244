"""Data-quality and title reports against their SQL statements."""

import pytest

from quarry.plans import quality, titles

from tabletools import assert_same_rows, data_dir, run_duckdb

REPORTS = [
    (quality.customer_row_violations, quality.CUSTOMER_ROW_VIOLATIONS_SQL),
    (quality.customer_key_violations, quality.CUSTOMER_KEY_VIOLATIONS_SQL),
    (quality.city_row_violations, quality.CITY_ROW_VIOLATIONS_SQL),
    (quality.city_key_violations, quality.CITY_KEY_VIOLATIONS_SQL),
    (quality.visit_row_violations, quality.VISIT_ROW_VIOLATIONS_SQL),
    (quality.visit_orphan_references, quality.VISIT_ORPHAN_REFERENCES_SQL),
    (quality.visit_exact_duplicates, quality.VISIT_EXACT_DUPLICATES_SQL),
    (quality.account_record_dedup, quality.ACCOUNT_RECORD_DEDUP_SQL),
    (titles.title_canonicalize_default, titles.TITLE_CANONICALIZE_DEFAULT_SQL),
    (titles.title_canonicalize_by_rule_set, titles.TITLE_CANONICALIZE_BY_RULE_SET_SQL),
    (titles.account_record_merge, titles.ACCOUNT_RECORD_MERGE_SQL),
    (titles.title_rule_hit_counts, titles.TITLE_RULE_HIT_COUNTS_SQL),
    (titles.title_unmatched, titles.TITLE_UNMATCHED_SQL),
    (titles.title_rule_conflicts, titles.TITLE_RULE_CONFLICTS_SQL),
    (titles.title_label_agreement, titles.TITLE_LABEL_AGREEMENT_SQL),
    (titles.account_canonical_by_source, titles.ACCOUNT_CANONICAL_BY_SOURCE_SQL),
    (titles.title_rule_shadowed, titles.TITLE_RULE_SHADOWED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_duckdb(sql, d))
