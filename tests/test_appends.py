"""Keyed and incremental appends: stored rows, quarantine, reruns and restarts."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.contracts import CITY, CUSTOMER, VISIT, Contract
from quarry.operators import keyed
from quarry.plans import appends
from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable

from tabletools import assert_same_rows, data_dir, normalize, run_duckdb


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (appends.customer_keyed_append, appends.CUSTOMER_KEYED_APPEND_SQL),
        (appends.city_keyed_append, appends.CITY_KEYED_APPEND_SQL),
        (appends.visit_incremental_append, appends.VISIT_INCREMENTAL_APPEND_SQL),
    ],
    ids=["customer", "city", "visit"],
)
def test_loaded_rows_match_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_duckdb(sql, d))


def test_keyed_append_refuses_and_reruns_add_nothing(spark):
    # Made-up customers: one valid, one exact repeat, one key clash, one bad gender, one long name.
    rows = [
        (1, "Ash", "M", 30), (1, "Ash", "M", 30),
        (2, "Bo", "F", 41), (2, "Bo", "M", 41),
        (3, "Cy", "m", 22), (4, "x" * 201, "F", 50), (5, "Di  ", "F", 60),
    ]
    batch = spark.createDataFrame(rows, CUSTOMER.schema)
    target, quarantine = appends.keyed_tables(spark, new_work_dir(spark, "keyed-test"), CUSTOMER)
    first = keyed.keyed_append(batch, CUSTOMER, target, quarantine)
    assert sorted(r.customer_id for r in target.read().collect()) == [1, 5]
    assert first.accepted == 2
    rules = {(r.customer_id, tuple(r.rules)) for r in quarantine.read().collect()}
    assert rules == {(2, ("duplicate_key",)), (3, ("gender_domain",)), (4, ("long_customer_name",))}
    again = keyed.keyed_append(batch, CUSTOMER, target, quarantine)
    assert again.accepted == 0
    assert target.read().count() == 2


def test_incremental_append_resumes_without_repeats(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/travel_visits.parquet")
    target, quarantine, progress = appends.visit_tables(spark, new_work_dir(spark, "visit-inc-test"))
    lo, hi = source.agg(F.min("logged_at"), F.max("logged_at")).first()
    cutoff = lo + (hi - lo) / 2
    early = source.where(F.col("logged_at") <= F.lit(cutoff))
    keyed.incremental_append(early, VISIT, "logged_at", target, quarantine, progress)
    # A later run stopped after writing its rows but before recording progress:
    target.append(source.limit(7), partition_path="run=1")
    keyed.incremental_append(source, VISIT, "logged_at", target, quarantine, progress)
    keyed.incremental_append(source, VISIT, "logged_at", target, quarantine, progress)
    expected = source.where(VISIT.is_valid()).collect()
    assert normalize(target.read().collect()) == normalize(expected)
    assert quarantine.read().count() == source.count() - len(expected)


def test_late_rows_at_the_last_mark_and_exact_repeats_are_stored_once(spark):
    # Made-up rows with a numeric order column, a null in it, and a mark that grows from 9 to 10.
    schema = StructType([StructField("item", StringType()), StructField("place", LongType())])
    contract = Contract("items", schema, not_null=("item",))
    root = new_work_dir(spark, "late-test")
    target = DeclaredTable(spark, f"{root}/target", schema)
    quarantine = DeclaredTable(spark, f"{root}/refused", StructType([*schema.fields, StructField("rules", ArrayType(StringType()))]))
    progress = DeclaredTable(spark, f"{root}/progress", keyed.PROGRESS_SCHEMA)
    rows = [("a", 8), ("b", 9), ("b", 9), ("n", None)]
    for new in ([], [("c", 9), ("b", 9)], [("d", 10), (None, 10)], [("e", 10)], []):
        rows = rows + new
        keyed.incremental_append(spark.createDataFrame(rows, schema), contract, "place", target, quarantine, progress)
    assert normalize(target.read().collect()) == normalize([r for r in rows if r[0] is not None])
    assert quarantine.read().count() == 1


def test_a_table_opens_only_with_the_constraints_it_was_declared_with(spark):
    path = f"{new_work_dir(spark, 'declared-test')}/visits"
    DeclaredTable(spark, path, VISIT.schema, VISIT).declare()
    DeclaredTable(spark, path, VISIT.schema, VISIT).declare()
    with pytest.raises(ValueError, match="declared with other"):
        DeclaredTable(spark, path, VISIT.schema, replace(VISIT, not_null=("customer_id",))).declare()
    with pytest.raises(ValueError, match="declared with other"):
        DeclaredTable(spark, path, VISIT.schema).declare()


def test_a_rerun_of_a_keyed_append_adds_and_refuses_nothing(spark):
    # Made-up cities: two good ones, one id with two names, and one without a name.
    rows = [(1, "A", 5), (2, "B", 6), (3, "C", 7), (3, "D", 7), (4, None, 8)]
    batch = spark.createDataFrame(rows, CITY.schema)
    root = new_work_dir(spark, "rerun-test")
    target, quarantine = appends.keyed_tables(spark, root, CITY)
    first = keyed.keyed_append(batch, CITY, target, quarantine)
    again = keyed.keyed_append(batch, CITY, target, quarantine)
    assert (first.accepted, first.refused, again.accepted, again.refused) == (2, 3, 0, 0)
    changed = keyed.keyed_append(spark.createDataFrame([(1, "Z", 5)], CITY.schema), CITY, target, quarantine)
    assert (changed.accepted, changed.refused) == (0, 1)
