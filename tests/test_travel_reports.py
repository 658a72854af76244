"""Travel reports against their SQL statements, on generated tables and on the odd-rows copy."""

import re

import pytest

from quarry.operators import travel as operators
from quarry.plans import travel as plans
from quarry.sources.tables import TravelTables

from tabletools import assert_same_rows, run_duckdb

REPORTS = [
    (plans.city_visit_frequency, plans.CITY_VISIT_FREQUENCY_SQL),
    (plans.city_visit_frequency_by_year, plans.CITY_VISIT_FREQUENCY_BY_YEAR_SQL),
    (plans.repeat_visitors, plans.REPEAT_VISITORS_SQL),
    (plans.repeat_visitors_distinct_cities, plans.REPEAT_VISITORS_DISTINCT_CITIES_SQL),
    (plans.city_gender_breakdown, plans.CITY_GENDER_BREAKDOWN_SQL),
    (plans.cities_not_visited_by_all, plans.CITIES_NOT_VISITED_BY_ALL_SQL),
    (plans.cities_visited_by_all, plans.CITIES_VISITED_BY_ALL_SQL),
    (plans.customer_city_missing_pairs, plans.CUSTOMER_CITY_MISSING_PAIRS_SQL),
    (plans.cities_never_visited, plans.CITIES_NEVER_VISITED_SQL),
    (plans.customers_without_visits, plans.CUSTOMERS_WITHOUT_VISITS_SQL),
    (plans.customer_visit_share, plans.CUSTOMER_VISIT_SHARE_SQL),
    (plans.gender_visit_share, plans.GENDER_VISIT_SHARE_SQL),
    (plans.city_expense_share, plans.CITY_EXPENSE_SHARE_SQL),
    (plans.customer_total_expense, plans.CUSTOMER_TOTAL_EXPENSE_SQL),
    (plans.customer_yearly_expense, plans.CUSTOMER_YEARLY_EXPENSE_SQL),
    (plans.repeat_visitor_total_expense, plans.REPEAT_VISITOR_TOTAL_EXPENSE_SQL),
    (plans.customer_first_visit, plans.CUSTOMER_FIRST_VISIT_SQL),
    (plans.customer_last_visit, plans.CUSTOMER_LAST_VISIT_SQL),
    (plans.first_visit_city_counts, plans.FIRST_VISIT_CITY_COUNTS_SQL),
    (plans.city_top_visitors, plans.CITY_TOP_VISITORS_SQL),
    (plans.visit_late_arrivals, plans.VISIT_LATE_ARRIVALS_SQL),
    (plans.city_pair_co_visitors, plans.CITY_PAIR_CO_VISITORS_SQL),
    (plans.city_pair_co_visitors_top, plans.CITY_PAIR_CO_VISITORS_TOP_SQL),
    (plans.customer_visit_gaps, plans.CUSTOMER_VISIT_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql(spark, job, sql, folder):
    from tabletools import data_dir

    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_duckdb(sql, d))


def test_co_visitors_with_small_blocks_and_a_hot_customer(spark, monkeypatch):
    """Customers cut into many blocks and flushes of the running counts change nothing."""
    from quarry.operators import covisit

    monkeypatch.setattr(covisit, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(covisit, "PAIRS_AT_ONCE", 50)
    # Customer 1 visits every city (twice each); the others visit a few.
    rows = [(1, c) for c in range(10) for _ in range(2)] + [(2, 1), (2, 3), (3, 3), (3, 1), (3, 9), (4, 5)]
    visits = spark.createDataFrame(rows, "customer_id bigint, city_id_visited bigint")
    cities = spark.createDataFrame([(c,) for c in range(10)], "city_id bigint")
    got = {(r.city_a, r.city_b): r.customers for r in covisit.city_pair_co_visitors(visits, cities).collect()}
    sets = {}
    for cu, ci in rows:
        sets.setdefault(ci, set()).add(cu)
    want = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and sets[a] & sets[b]}
    assert got == want


def test_missing_pairs_in_blocks_equals_one_block(spark, sf0001):
    """Cutting the city list into hash blocks gives the same pairs as one list."""
    from quarry.functions.validity import valid_cities, valid_customers, valid_visits
    from quarry.operators import travel

    v = valid_visits(spark.read.parquet(f"{sf0001}/travel_visits.parquet"))
    cu = valid_customers(spark.read.parquet(f"{sf0001}/travel_customers.parquet"))
    ci = valid_cities(spark.read.parquet(f"{sf0001}/travel_cities.parquet"))
    whole = travel.missing_pairs(v, cu, ci).collect()
    blocked = travel.missing_pairs(v, cu, ci, block_cities=300).collect()
    assert sorted(whole) == sorted(blocked)
    assert len(whole) > 0


def _plan(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [operators.incomplete_coverage, operators.complete_coverage])
def test_coverage_meets_customers_with_distinct_visits(spark, sf0001, job):
    """A customer with very many visits brings one row per city to the join, not one per visit."""
    t = TravelTables(spark, sf0001)
    plan = _plan(job(t.visits, t.customers, t.cities))
    below_join = plan[re.search(r"Join \w+, \(customer_id", plan).end():].splitlines()[1]
    assert "Aggregate [customer_id" in below_join and "city_id" in below_join


def test_yearly_expense_groups_once(spark, sf0001):
    """Visits are grouped by customer and year alone, so no task holds a second, larger table of groups."""
    t = TravelTables(spark, sf0001)
    assert _plan(operators.customer_yearly_expense(t.visits, t.cities)).count("Aggregate [") == 1


def test_coverage_settles_rarely_visited_cities_by_their_number_of_visits(spark):
    """Only a city with at least as many visits as there are customers has its visitors told apart."""
    customers = spark.createDataFrame([(c, "n", "M", 30) for c in (1, 2, 3)], "customer_id bigint, customer_name string, gender string, age int")
    cities = spark.createDataFrame([(c, f"city {c}", c) for c in (10, 11, 12, 13)], "city_id bigint, city_name string, expense bigint")
    # City 10 has too few visits, 11 enough of them by one customer, 12 is visited by everybody.
    seen = [(1, 10), (2, 10), *[(1, 11)] * 5, (1, 12), (2, 12), (3, 12)]
    visits = spark.createDataFrame(seen, "customer_id bigint, city_id_visited bigint")
    per_city, _ = operators._coverage(visits, customers, cities)
    assert {r.city_id: r.covered for r in per_city.collect()} == {10: 0, 11: 1, 12: 3, 13: 0}
    assert [r.city_id for r in operators.complete_coverage(visits, customers, cities).collect()] == [12]
    assert [r.expense for r in operators.incomplete_coverage(visits, customers, cities).collect()] == [10, 11, 13]


def test_stored_reports_hold_no_visits_in_memory(spark, sf0001):
    """Neither pairs of customer and city nor ranked visits, of which there are as many as visits, fill a task."""
    t = TravelTables(spark, sf0001)
    assert "Aggregate [customer_id" not in _plan(operators.attribute_breakdown(t.visits, t.customers, t.cities))
    assert "Window" not in _plan(operators.edge_events(t.visits, t.customers, t.cities))
