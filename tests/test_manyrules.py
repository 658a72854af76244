"""Large rule sets give the same winners as testing each rule."""

from __future__ import annotations

import glob
import os
import random
import time
from collections import Counter

import pytest

from quarry.operators.manyrules import canonicalize_by_many
from quarry.plans import titles
from quarry.session import checkpoint_root

from tabletools import assert_same_rows, run_duckdb


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rules_from_verified_titles(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = titles.title_canonicalize_from_verified(spark, data_dir)
    assert rows.columns == ["record_id", "account_title", "canonical_title"]
    assert_same_rows(rows, run_duckdb(titles.TITLE_CANONICALIZE_FROM_VERIFIED_SQL, data_dir))


@pytest.mark.parametrize("with_empty", [False, True])
def test_winners_equal_testing_each_rule(spark, with_empty):
    r = random.Random(1)
    def text(least, most):
        return "".join(r.choices("abß É.", k=r.randint(least, most)))

    rules = [(r.randint(0, 30), text(1, 6), f"c{k}") for k in range(80)] + ([(99, "", "any")] if with_empty else [])
    rows = [(text(0, 12), k) for k in range(400)] + [(None, 0), ("", 1)]
    found = canonicalize_by_many(spark.createDataFrame(rows, "account_title string, word int"), spark.createDataFrame(rules, "priority int, keyword string, canonical string"), ["priority"])

    def winner(title):
        hits = [rule for rule in rules if rule[1].upper() in title.upper()]
        return min(hits, key=lambda rule: (rule[0], rule[1].encode(), rule[2]))[2] if hits else title

    assert Counter(map(tuple, found.collect())) == Counter((t, k, None if t is None else winner(t)) for t, k in rows)


def test_a_hundred_thousand_rules(spark):
    rules = spark.range(100_000).selectExpr("cast(id as int) as priority", "concat('Firm ', hex(xxhash64(id))) as keyword", "concat('c', id) as canonical")
    rows = spark.range(0, 100_000, 50).selectExpr("concat('Ship to firm ', lower(hex(xxhash64(id))), ' branch') as account_title", "concat('c', id) as expected")
    start = time.perf_counter()
    found = canonicalize_by_many(rows, rules, ["priority"])
    assert found.where("canonical_title = expected").count() == 2000
    assert time.perf_counter() - start < 120


def test_runs_of_keywords_are_spread_over_tasks(spark):
    """The keywords meet the counts of the titles' runs in many tasks, however small both are before."""
    rules = spark.range(5_000).selectExpr("cast(id as int) as priority", "concat('Firm ', id) as keyword", "concat('c', id) as canonical")
    rows = spark.range(50).selectExpr("concat('Firm ', id) as account_title")
    canonicalize_by_many(rows, rules, ["priority"])
    listed = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/many-rules-*/listed-3"), key=os.path.getmtime)
    assert len(glob.glob(f"{listed}/part-*")) > 1
