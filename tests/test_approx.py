"""Sketch estimates checked against exact answers computed in DuckDB over the same tables."""

import pytest

from quarry.plans import titles, travel

from tabletools import data_dir, run_duckdb

VALID_VISITS = """
(SELECT * FROM travel_visits WHERE customer_id IS NOT NULL AND city_id_visited IS NOT NULL
   AND date_visited IS NOT NULL AND logged_at IS NOT NULL)
"""


def _within(estimates: dict, exact: dict, rel: float, share: float):
    assert set(estimates) == set(exact)
    ok = sum(1 for k, v in exact.items() if abs(estimates[k] - v) <= rel * v)
    assert ok >= share * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_per_city(spark, folder):
    d = data_dir(folder)
    est = {r[0]: r[1] for r in travel.city_distinct_visitors_approx(spark, d).collect()}
    exact = dict(run_duckdb(f"SELECT city_id_visited, count(DISTINCT customer_id) FROM {VALID_VISITS} GROUP BY 1", d))
    _within(est, exact, 0.05, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cities_per_customer(spark, folder):
    d = data_dir(folder)
    est = {r[0]: r[1] for r in travel.customer_distinct_cities_approx(spark, d).collect()}
    exact = dict(run_duckdb(f"SELECT customer_id, count(DISTINCT city_id_visited) FROM {VALID_VISITS} GROUP BY 1", d))
    _within(est, exact, 0.05, 0.95)


def test_distinct_titles_per_company(spark):
    d = data_dir("sf0.01")
    est = {r[0]: r[1] for r in titles.account_distinct_titles_approx(spark, d).collect()}
    exact = {r[0]: len(r[3]) for r in run_duckdb(titles.ACCOUNT_RECORD_MERGE_SQL, d)}
    _within(est, exact, 0.05, 0.95)


def test_top_cities(spark):
    d = data_dir("sf0.01")
    got = {r[0]: r[1] for r in travel.top_cities_approx(spark, d).collect()}
    counts = dict(run_duckdb(f"SELECT city_id_visited, count(*) FROM {VALID_VISITS} GROUP BY 1", d))
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for k, v in counts.items():
        if v > twentieth + 0.002 * total:
            assert k in got


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    exact_rank = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - exact_rank) <= 0.01 * n + 1 for r in ranks)


def test_customer_expense_quantiles(spark):
    d = data_dir("sf0.01")
    row = travel.customer_expense_quantiles_approx(spark, d).first()
    totals = [r[1] for r in run_duckdb(
        f"SELECT v.customer_id, sum(ci.expense) FROM {VALID_VISITS} v JOIN travel_cities ci "
        "ON ci.city_id = v.city_id_visited AND length(rtrim(ci.city_name, ' ')) <= 200 GROUP BY 1", d)]
    for q, value in zip((0.5, 0.9, 0.99), row):
        assert _rank_ok(value, totals, q)
