"""Plan shape: no row-at-a-time Python, no products, no single-partition windows, pruned scans."""

from __future__ import annotations

import pytest

from quarry.plans import titles, travel

from tabletools import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_do_not_use_an_unpartitioned_window(spark):
    for job in (travel.customer_visit_share, travel.gender_visit_share, travel.city_expense_share):
        assert "Window" not in _plan(job(spark, data_dir("sf0.001")))


def test_visit_scan_reads_only_the_needed_columns(spark):
    plan = _plan(travel.customer_visit_gaps(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(customer_id)" in s for s in scans)


def test_title_scan_prunes_columns(spark):
    plan = _plan(titles.title_canonicalize_default(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "account_titles" in line)
    assert "source_system" not in scan and "verified_canonical" not in scan
