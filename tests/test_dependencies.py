"""Keys and column dependencies against a search of every column set."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from quarry.operators.csvrecords import accepted_records
from quarry.operators.dependencies import column_dependencies
from quarry.plans import accounts
from quarry.sources.tables import CLIENT_CSV_LINES, read_table


def _every_dependency(rows, columns):
    """Minimal keys and dependencies, by testing all sets from small to large on plain tuples."""
    rows, found = list(set(rows)), set()
    for target in [None, *range(len(columns))]:
        minimal = []
        for size in range(len(columns) + 1):
            for chosen in combinations([i for i in range(len(columns)) if i != target], size):
                if any(set(m) <= set(chosen) for m in minimal):
                    continue
                seen = {}
                values = [(tuple(r[i] for i in chosen), r if target is None else r[target]) for r in rows]
                if all(seen.setdefault(key, value) == value for key, value in values):
                    minimal.append(chosen)
        found |= {(tuple(columns[i] for i in m), None if target is None else columns[target]) for m in minimal}
    return found


def _found(df):
    rows = [(tuple(r.columns), r.determines) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", range(3))
def test_equals_testing_every_column_set(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        a, b, c = rng.randrange(12), rng.choice(["x", "y", None]), rng.choice([0.5, None, 2.0])
        rows.append((a, b, c, None if b is None else b + str(a % 3), a % 4, "always"))
    rows += rows[:5]
    names = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(rows, "a long, b string, c double, d string, e long, f string")
    assert _found(column_dependencies(df)) == _every_dependency(rows, names)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, None), (1, None)]])
def test_at_most_one_distinct_row_needs_no_column(spark, rows):
    df = spark.createDataFrame(rows, "a long, b string")
    assert _found(column_dependencies(df)) == {((), None), ((), "a"), ((), "b")}


def test_dependencies_of_account_exports(spark, sf0001):
    lines = read_table(spark, sf0001, CLIENT_CSV_LINES)
    names = [f.name for f in accounts.ACCOUNT_FIELDS]
    rows = [tuple(r) for r in accepted_records(lines, accounts.ACCOUNT_FIELDS).select(*names).collect()]
    assert _found(accounts.client_account_dependencies(spark, sf0001)) == _every_dependency(rows, names)


def test_only_all_columns_together_are_a_key(spark):
    rows = [(a, b) for a in (1, None) for b in ("x", "y")]
    df = spark.createDataFrame(rows, "a long, b string")
    assert _found(column_dependencies(df)) == {(("a", "b"), None)}
