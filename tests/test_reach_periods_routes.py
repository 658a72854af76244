"""Reach plans, visitors by period, routes and the named database against plain Python."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from quarry.functions.validity import valid_visits
from quarry.operators.reach import reach_plan
from quarry.operators.routes import frequent_routes
from quarry.plans import appends, database, travel
from quarry.session import checkpoint_root
from quarry.sources.tables import TravelTables


@pytest.mark.parametrize("looked_at", [1, 3, 12])
def test_reach_plan_equals_plain_greedy_choice(spark, looked_at):
    r = random.Random(looked_at)
    visits = [(c, min(r.randint(1, 15), r.randint(1, 40))) for c in range(120) for _ in range(r.randint(1, 4))]
    left, expected, total = defaultdict(set), [], len({c for c, _ in visits})
    for customer, city in visits:
        left[city].add(customer)
    reached: set[int] = set()
    while len(reached) < total:
        city = min(left, key=lambda i: (-len(left[i] - reached), i))
        new = len(left[city] - reached)
        reached |= left[city]
        expected.append((len(expected) + 1, city, new, 100.0 * len(reached) / total))
    found = reach_plan(spark.createDataFrame(visits, "customer_id bigint, city_id bigint"), looked_at=looked_at)
    assert sorted(map(tuple, found.collect())) == expected
    assert reach_plan(spark.createDataFrame([], "customer_id bigint, city_id bigint")).count() == 0


def test_reach_plan_needs_few_passes_where_customers_have_few_cities(spark):
    reach_plan(spark.range(300).selectExpr("id as customer_id", "id % 150 as city_id"))
    folder = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/reach-*"), key=os.path.getmtime)
    assert len(os.listdir(folder)) <= 6


def test_routes_equal_trying_all(spark):
    r = random.Random(5)
    visits = [(c, r.randint(1, 4), date(2024, 1, 1) + timedelta(days=r.randint(0, 5))) for c in range(40) for _ in range(r.randint(1, 6))]
    days = defaultdict(lambda: defaultdict(set))
    for customer, city, day in visits:
        days[customer][day].add(city)
    expected = {}
    for size in range(2, 7):
        for route in product(range(1, 5), repeat=size):
            count = 0
            for seen in days.values():
                at = 0
                for day in sorted(seen):
                    at += at < size and route[at] in seen[day]
                count += at == size
            if count >= 0.1 * len(days):
                expected[route] = count
    found = frequent_routes(spark.createDataFrame(visits * 2, "customer_id bigint, city_id_visited bigint, date_visited date"), 0.1)
    assert {tuple(row.route): row.customers for row in found.collect()} == expected and len(expected) > 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visitors_by_period(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    visits = valid_visits(TravelTables(spark, data_dir).visits).select("city_id_visited", "date_visited", "customer_id").distinct().collect()
    exact = Counter()
    for first, last in travel.REPORT_PERIODS:
        exact.update((first, last, city) for city, _ in {(v.city_id_visited, v.customer_id) for v in visits if first <= v.date_visited <= last})
    found = {tuple(row)[:3]: row.visitors for row in travel.city_visitors_by_period_approx(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    for period in travel.REPORT_PERIODS:
        near = [abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact if key[:2] == period]
        assert sum(near) >= 0.95 * len(near)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_named_database(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    runs = [sorted(map(tuple, database.travel_database_build(spark, data_dir).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and [row[0] for row in runs[0]] == ["city", "customer", "visits"]
    assert Counter(spark.table("travel.city").collect()) == Counter(appends.city_keyed_append(spark, data_dir).collect())
    tables, (city, customer, visits) = TravelTables(spark, data_dir), runs[0]
    assert visits[1] == tables.visits.count() == visits[2] + visits[3] and visits[3] > 0
    for (name, read, stored, refused), source in ((city, tables.cities), (customer, tables.customers)):
        kept = {tuple(row) for row in spark.table(f"travel.{name}").collect()}
        copies = Counter(map(tuple, source.select(*spark.table(f"travel.{name}").columns).collect()))
        assert stored == len(kept) and read == sum(copies.values()) and refused == sum(n for row, n in copies.items() if row not in kept)
