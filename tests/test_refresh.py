"""The refresh of the stored travel reports."""

from __future__ import annotations

from tabletools import assert_same_rows, run_duckdb

from quarry.plans import refresh, travel


def test_a_later_refresh_replaces_the_reports(spark, tmp_path, sf0001, odd):
    for data in (sf0001, odd, odd):
        assert_same_rows(refresh.refresh_reports(spark, data, str(tmp_path)), run_duckdb(refresh.TRAVEL_REPORT_REFRESH_SQL, data))
    stored = refresh.stored_report(spark, str(tmp_path), "repeat_visitors")
    assert_same_rows(stored, run_duckdb(travel.REPEAT_VISITORS_SQL, odd))
