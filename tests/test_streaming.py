"""Streaming jobs on small landed files: late records, ties, replays and restarts."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quarry.contracts import CITY, CUSTOMER, VISIT
from quarry.session import new_work_dir
from quarry.streaming import visits as streams
from quarry.streaming.changelog import Changelog
from pyspark.sql.types import LongType, StructField, StructType


def _land(spark, landing: str, name: str, rows) -> None:
    spark.createDataFrame(rows, VISIT.schema).coalesce(1).write.parquet(f"{landing}/{name}")


def _visit(customer, city, day, logged):
    return (customer, city, day, logged)


def test_first_visit_stream_follows_late_and_tied_records(spark):
    # Customers, cities and visits below are made up for the test.
    work = new_work_dir(spark, "stream-first-test")
    landing = f"{work}/landing"
    customers = spark.createDataFrame([(1, "Ash", "M", 30), (2, "Bo", "F", 41)], CUSTOMER.schema)
    cities = spark.createDataFrame([(10, "Alba", 100), (11, "Brno", 50), (12, "Cork", 70)], CITY.schema)
    job = streams.FirstVisitStream(spark, landing, f"{work}/job", files_per_batch=1)

    _land(spark, landing, "a", [_visit(1, 10, date(2020, 5, 1), datetime(2020, 5, 2)),
                                _visit(2, 11, date(2020, 6, 1), datetime(2020, 6, 2))])
    job.run()
    first = {(r.customer_id, r.city_name, r.first_visited) for r in job.result(customers, cities).collect()}
    assert first == {(1, "Alba", date(2020, 5, 1)), (2, "Brno", date(2020, 6, 1))}

    # A record logged late with an earlier date replaces customer 1's answer; customer 2 gets a
    # tie on its first date (twice, as a double submission) and a later visit that changes nothing.
    _land(spark, landing, "b", [_visit(1, 12, date(2020, 4, 1), datetime(2021, 1, 1)),
                                _visit(2, 12, date(2020, 6, 1), datetime(2021, 1, 1)),
                                _visit(2, 12, date(2020, 6, 1), datetime(2021, 1, 1)),
                                _visit(2, 10, date(2020, 7, 1), datetime(2021, 1, 1))])
    job.run()
    rows = sorted((r.customer_id, r.city_name, r.first_visited) for r in job.result(customers, cities).collect())
    assert rows == [(1, "Cork", date(2020, 4, 1)), (2, "Brno", date(2020, 6, 1)),
                    (2, "Cork", date(2020, 6, 1)), (2, "Cork", date(2020, 6, 1))]

    # Restarting with nothing new changes nothing.
    job.run()
    again = sorted((r.customer_id, r.city_name, r.first_visited) for r in job.result(customers, cities).collect())
    assert again == rows


def test_counts_survive_restart_without_double_counting(spark):
    work = new_work_dir(spark, "stream-count-test")
    landing = f"{work}/landing"
    job = streams.CustomerVisitCountStream(spark, landing, f"{work}/job", files_per_batch=1)
    day, logged = date(2020, 1, 1), datetime(2020, 1, 2)
    _land(spark, landing, "a", [_visit(1, 10, day, logged), _visit(1, 10, day, logged)])
    job.run()
    _land(spark, landing, "b", [_visit(1, 11, day, logged), _visit(2, 11, None, logged)])
    job.run()
    job.run()
    assert {(r.customer_id, r.n) for r in job.log.current().collect()} == {(1, 3)}


def test_changelog_replay_replaces_a_batch(spark):
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    log = Changelog(spark, f"{new_work_dir(spark, 'changelog-test')}/log", schema, ("k",))
    log.write(spark.createDataFrame([(1, 5), (2, 7)], schema), 0)
    log.write(spark.createDataFrame([(1, 6)], schema), 1)
    log.write(spark.createDataFrame([(1, 9)], schema), 1)  # replay of batch 1 with other output
    assert sorted(tuple(r) for r in log.current().collect()) == [(1, 9), (2, 7)]


def test_changelog_snapshots_give_the_same_current_rows(spark):
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    base = new_work_dir(spark, "changelog-snapshots")
    plain = Changelog(spark, f"{base}/plain", schema, ("k",), compact_every=0)
    compacted = Changelog(spark, f"{base}/compacted", schema, ("k",), compact_every=2)
    for batch in range(7):
        rows = [(k, batch * 10 + k) for k in range(batch % 3, 6, 2)]
        for log in (plain, compacted):
            log.write(spark.createDataFrame(rows, schema), batch)
    compacted.write(spark.createDataFrame([(1, 99)], schema), 6)  # replay of the last batch
    plain.write(spark.createDataFrame([(1, 99)], schema), 6)
    assert sorted(map(tuple, compacted.current().collect())) == sorted(map(tuple, plain.current().collect()))


def test_a_snapshot_that_cannot_be_read_is_an_error(spark):
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    folder = f"{new_work_dir(spark, 'unreadable-test')}/log"
    log = Changelog(spark, folder, schema, ("k",), compact_every=1)
    for batch in range(2):
        log.write(spark.createDataFrame([(batch, batch)], schema), batch)
    # A text file under a Parquet name, to stand for a damaged snapshot.
    with open(f"{folder.removeprefix('file:')}/_snapshot/upto=1/part-damaged.parquet", "w") as f:
        f.write("not Parquet")
    with pytest.raises(Exception, match="damaged"):
        log.current().collect()


def test_city_gender_stream_adds_up_batches_without_state(spark):
    # Customers, cities and visits below are made up for the test.
    work = new_work_dir(spark, "stream-gender-test")
    landing = f"{work}/landing"
    customers = spark.createDataFrame([(1, "Ash", "M", 30), (2, "Bo", "F", 41)], CUSTOMER.schema)
    cities = spark.createDataFrame([(10, "Alba", 100), (11, "Alba", 50)], CITY.schema)
    job = streams.CityGenderStream(spark, landing, f"{work}/job", files_per_batch=1)
    job.log.compact_every = 2
    day, logged = date(2020, 1, 1), datetime(2020, 1, 2)
    for k in range(6):
        _land(spark, landing, f"f{k}", [_visit(1, 10, day, logged), _visit(1, 11, day, logged), _visit(2, 10 + k % 2, day, logged)])
        if k % 2:
            job.run()
    assert sorted(map(tuple, job.result(customers, cities).collect())) == [("Alba", "F", 6), ("Alba", "M", 12)]
    assert not job.log._matching(f"{work}/job/checkpoint/state/*")
