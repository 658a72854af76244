"""Hand-derived answers on a tiny travel data set and on company titles, each built for one rule.

All rows and names are made up for these tests. The travel set has namesake cities and customers, a
city everyone visited, a tie on the first date, a repeated visit, an unknown city (99) and unknown
customers (7, 8, 9).
"""

from __future__ import annotations

from datetime import date

import pytest

from quarry.contracts import CITY, CUSTOMER
from quarry.functions.canonical import rule_array
from quarry.operators import names, travel
from pyspark.sql.types import DateType, LongType, StructField, StructType

VISITS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("city_id_visited", LongType()),
        StructField("date_visited", DateType()),
    ]
)

EDGE = {
    "cities": [(1, "Alba", 100), (2, "Brno", 50), (3, "Brno", 50), (4, "Cork", 70), (5, "Doha", 10)],
    "customers": [(1, "Ash", "M", 30), (2, "Bo", "F", 41), (3, "Ash", "F", 22)],
    "visits": [(1, 1, date(2020, 1, 1)), (1, 2, date(2020, 1, 1)), (1, 3, date(2020, 2, 1)),
               (2, 1, date(2020, 3, 1)), (2, 1, date(2020, 3, 1)),
               (3, 99, date(2019, 1, 1)), (3, 1, date(2020, 4, 1)),
               (7, 4, date(2020, 5, 1)), (8, 4, date(2020, 5, 1)), (9, 4, date(2020, 5, 1))],
}

EXPECTED = {
    "edge": {
        "frequency": [(1, "Alba", 4), (4, "Cork", 3), (2, "Brno", 1), (3, "Brno", 1)],
        "repeat": [(1, "Ash", 3), (2, "Bo", 2), (3, "Ash", 2)],
        "repeat_distinct": [(1, "Ash", 3), (3, "Ash", 2)],
        "breakdown": [("Alba", "M", 1), ("Alba", "F", 3), ("Brno", "M", 2)],
        "incomplete": [("Doha", 10), ("Brno", 50), ("Cork", 70)],
        "share": [("Ash", 30.0), ("Bo", 20.0), ("Ash", 20.0)],
        "cost": [("Ash", 100), ("Ash", 200), ("Bo", 200)],
        "first": [(1, "Ash", "M", 30, "Alba", date(2020, 1, 1)), (1, "Ash", "M", 30, "Brno", date(2020, 1, 1)),
                  (2, "Bo", "F", 41, "Alba", date(2020, 3, 1)), (2, "Bo", "F", 41, "Alba", date(2020, 3, 1))],
    },
}


def _frames(spark, data):
    return (
        spark.createDataFrame(data["visits"], VISITS),
        spark.createDataFrame(data["customers"], CUSTOMER.schema),
        spark.createDataFrame(data["cities"], CITY.schema),
    )


@pytest.mark.parametrize("name,data", [("edge", EDGE)])
def test_reports_give_the_derived_answers(spark, name, data):
    v, cu, ci = _frames(spark, data)
    want = EXPECTED[name]
    def rows(df):
        return [tuple(r) for r in df.collect()]

    freq = rows(travel.city_visit_frequency(v, ci))
    assert sorted(freq) == sorted(want["frequency"])
    assert [r[2] for r in freq] == sorted((r[2] for r in freq), reverse=True)
    assert sorted(rows(travel.repeat_entities(v, cu))) == sorted(want["repeat"])
    assert sorted(rows(travel.repeat_entities(v, cu, distinct_cities=True))) == sorted(want["repeat_distinct"])
    assert rows(travel.attribute_breakdown(v, cu, ci)) == want["breakdown"]
    incomplete = rows(travel.incomplete_coverage(v, cu, ci))
    assert sorted(incomplete) == sorted(want["incomplete"])
    assert [r[1] for r in incomplete] == sorted(r[1] for r in incomplete)
    assert sorted(rows(travel.share_of_total(v, cu))) == sorted(want["share"])
    cost = rows(travel.total_cost(v, cu, ci))
    assert sorted(cost) == sorted(want["cost"]) and [r[1] for r in cost] == sorted(r[1] for r in cost)
    assert sorted(rows(travel.edge_events(v, cu, ci))) == sorted(want["first"])


def test_no_customers_means_no_incomplete_cities(spark):
    v, cu, ci = _frames(spark, EDGE)
    assert travel.incomplete_coverage(v, cu.limit(0), ci).count() == 0
    assert travel.complete_coverage(v, cu.limit(0), ci).count() == ci.count()


RULES = [
    ("bakers", 0, "harbour bakery", "Harbour Bakery Co"),
    ("bakers", 1, "bakery", "Other Bakeries"),
    ("bakers", 2, "Nordlicht (Kiel)", "Nordlicht"),
    ("merged", 0, "bakery", "Bread Makers"),
    ("edge", 0, "old", "Legacy"),
    ("edge", 1, "STRASSE", "Street"),
    ("edge", 2, "a", "b"),
    ("edge", 3, "b", "c"),
    ("empty", 0, "", "X"),
]
RULE_SCHEMA = "rule_set string, priority int, keyword string, canonical string"


def _canonical(spark, titles, rule_set):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "record_id bigint, account_title string")
    rules = rule_array(spark.createDataFrame(RULES, RULE_SCHEMA), rule_set)
    out = names.canonicalize_titles(df, rules).orderBy("record_id").collect()
    return [r.canonical_title for r in out]


def test_first_rule_whose_keyword_occurs_decides(spark):
    titles = ["Pier 4, HARBOUR BAKERY", "Bakery opposite Harbour Bakery", "Corner bakery", "nordlicht (kiel) 7", "Nordlicht Kiel", None]
    assert _canonical(spark, titles, "bakers") == ["Harbour Bakery Co", "Harbour Bakery Co", "Other Bakeries", "Nordlicht", "Nordlicht Kiel", None]


def test_own_rules_replace_the_others(spark):
    assert _canonical(spark, ["Harbour Bakery", "Nordlicht (Kiel)"], "merged") == ["Bread Makers", "Nordlicht (Kiel)"]


def test_title_edge_cases(spark):
    assert _canonical(spark, ["cold bolt", "Hauptstraße AG", "a"], "edge") == ["Legacy", "Street", "b"]
    assert _canonical(spark, ["anything", ""], "empty") == ["X", "X"]
    assert _canonical(spark, ["anything"], "no such set") == ["anything"]
