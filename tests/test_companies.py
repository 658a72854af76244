"""Companies found from titles alone, measured on records with steward-verified names."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators.companies import group_companies
from quarry.plans.titles import account_duplicate_grouping
from quarry.sources.tables import ACCOUNT_TITLES, read_table


def pairs(counts: Counter) -> int:
    return sum(n * (n - 1) // 2 for n in counts.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_agree_with_verified_names(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    titles = read_table(spark, data_dir, ACCOUNT_TITLES)
    names = {r.record_id: r.verified_canonical for r in titles.where("account_title is not null and verified_canonical is not null").collect()}
    rows = account_duplicate_grouping(spark, data_dir).collect()
    assert Counter((r.record_id, r.account_title) for r in rows) == Counter((r.record_id, r.account_title) for r in titles.collect())
    assert all((r.company_group is None) == (r.account_title is None) for r in rows)
    groups = {r.record_id: r.company_group for r in rows if r.record_id in names}
    right = pairs(Counter((groups[i], names[i]) for i in names))
    assert right >= 0.95 * pairs(Counter(groups.values()))
    assert right >= 0.90 * pairs(Counter(names.values()))


def test_spellings_shortened_names_and_namesakes(spark):
    """Company names made up for the test."""
    places = ["Aville", "Btown", "Cburg", "Dport", "Eham", "Fwick"]
    titles = [f"{name}{tail}" for name in ("Zorvex Marine", "Zorvex Optics", "Quibble Foods") for tail in ["", "", " - Central Office", ", Inc.", *(f" {p} Branch" for p in places)]]
    titles += [f"Quibble Foods (use Qbl Fd, LLC acct {k})" for k in range(5)] + ["Qbl Fd, LLC", "QUIBBLE FOODS ", "QuibbleFoods", "Quíbble foods"]
    titles += [None, "", " ", "???", "Inc.", "inc", "Inc", "Unrelated Straße", "UNRELATED STRASSE"]
    rows = spark.createDataFrame([(t, "x") for t in titles], "account_title string, title string")
    found = group_companies(rows)
    assert found.columns == ["account_title", "title", "company_group"]
    groups = {}
    for row in found.collect():
        groups.setdefault(row.company_group, set()).add(row.account_title)
    by_title = {t: g for g, members in groups.items() for t in members}
    assert groups[None] == {None}
    assert by_title["Zorvex Marine"] != by_title["Zorvex Optics"]
    for name in ("Zorvex Marine", "Quibble Foods"):
        assert {t for t in titles if t and t.startswith(name)} <= groups[by_title[name]]
    assert {"Qbl Fd, LLC", "QUIBBLE FOODS ", "QuibbleFoods", "Quíbble foods"} <= groups[by_title["Quibble Foods"]]
    assert by_title[""] == by_title[" "] != by_title["???"]
    assert groups[by_title["Inc."]] == {"Inc.", "inc", "Inc"}
    assert by_title["Unrelated Straße"] == by_title["UNRELATED STRASSE"]


def test_no_titles_give_no_groups(spark):
    assert group_companies(spark.createDataFrame([], "account_title string")).count() == 0
