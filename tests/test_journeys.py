"""Journeys of visits that land over several runs; all visits are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from quarry.contracts import VISIT
from quarry.session import new_work_dir
from quarry.streaming.journeys import JourneyStream, join_spans

START = date(2021, 1, 1)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, VISIT.schema).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def _visit(customer, city, day, recorded):
    """A visit on a day, recorded at noon of another; both count from the start."""
    return (customer, city, START + timedelta(day), datetime.combine(START + timedelta(recorded), datetime.min.time()) + timedelta(hours=12))


def _expected(visits):
    """Journeys and the number of late visits, one customer's days after the other."""
    on_time = [v for v in visits if None not in v and (v[3].date() - v[2]).days <= 30]
    journeys = []
    for customer, city, day, _ in sorted(on_time, key=lambda v: (v[0], v[2])):
        last = journeys[-1] if journeys else None
        if not last or last[0] != customer or (day - last[2]).days > 7:
            journeys.append(last := [customer, day, day, 0, set()])
        last[2], last[3] = day, last[3] + 1
        last[4].add(city)
    return sorted((*j[:4], len(j[4])) for j in journeys), sum(None not in v for v in visits) - len(on_time)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_journey_is_written_once_when_no_visit_can_join_it(spark):
    work = new_work_dir(spark, "journeys-test")
    job = JourneyStream(spark, f"{work}/landing", f"{work}/job")
    first = [_visit(1, 10, 0, 0), _visit(1, 11, 7, 7), _visit(2, 10, 0, 8)]
    _land(spark, work, "a", first)
    job.run()
    assert _rows(job.result()) == []
    # Day 37 can still bring a visit of day 7, which would join customer 2's journey of day 0.
    _land(spark, work, "b", [_visit(2, 12, 7, 37)])
    job.run()
    assert _rows(job.result()) == []
    # On day 45 no visit before day 15 can come any more; both journeys ended on day 7.
    _land(spark, work, "c", [_visit(1, 10, 14, 45), _visit(1, 10, 45, 45)])
    job.run()
    day = lambda n: START + timedelta(n)
    closed = [(1, day(0), day(7), 2, 2), (2, day(0), day(7), 2, 2)]
    assert _rows(job.result()) == closed
    assert job.late.read().count() == 1
    job.run()
    assert _rows(job.result()) == closed
    job.finish()
    assert _rows(job.result()) == sorted([*closed, (1, day(45), day(45), 1, 1)])
    # Visits after the end take up the journeys that were open.
    _land(spark, work, "d", [_visit(1, 11, 50, 50)])
    job.run()
    assert _rows(job.result()) == closed
    job.finish()
    assert _rows(job.result()) == sorted([*closed, (1, day(45), day(50), 2, 2)])


@pytest.mark.parametrize("per_batch", [1, 3])
def test_any_batches_give_the_journeys_of_all_visits(spark, per_batch):
    rng = random.Random(per_batch)
    visits = []
    for recorded in sorted(rng.randrange(300) for _ in range(250)):
        visits.append(_visit(rng.randrange(4), rng.randrange(5), recorded - rng.choice([0, 0, 1, 5, 30, 31, 60, -3]), recorded))
    visits = visits[:100] + [visits[99], (1, None, *visits[99][2:])] + visits[100:]
    work = new_work_dir(spark, "journeys-random-test")
    job = JourneyStream(spark, f"{work}/landing", f"{work}/job", per_batch)
    for part in range(6):
        _land(spark, work, f"{part}", visits[part * 42 : (part + 1) * 42])
        if part in (2, 5):
            job = JourneyStream(spark, f"{work}/landing", f"{work}/job", per_batch)
            job.run()
    batch = job.parts.all_rows().agg({"batch": "max"}).first()[0]
    before = _rows(job.result())
    landed = spark.createDataFrame(visits[(6 - per_batch) * 42 :], VISIT.schema).dropna()
    job.write(landed, batch)  # a repeated micro-batch replaces its own output
    assert _rows(job.result()) == before
    job.finish()
    journeys, late = _expected(visits)
    assert _rows(job.result()) == journeys
    assert job.late.read().count() == late


def test_no_visits_give_no_journeys(spark):
    work = new_work_dir(spark, "journeys-empty-test")
    job = JourneyStream(spark, f"{work}/landing", f"{work}/job")
    _land(spark, work, "a", [])
    job.run()
    job.finish()
    assert _rows(job.result()) == []


def test_parts_of_journeys_merge_without_a_join(spark):
    day = lambda n: START + timedelta(n)
    rows = [(1, day(0), day(9), 10, 2), (1, day(3), day(3), 11, 1), (1, day(16), day(16), 10, 1), (1, day(24), day(24), 10, 1), (2, day(1), day(1), 10, 1)]
    parts = spark.createDataFrame(rows, "customer_id bigint, journey_start date, journey_end date, city_id_visited bigint, visits bigint")
    merged = join_spans(parts)
    assert "Join" not in merged._jdf.queryExecution().optimizedPlan().toString()
    first = (1, day(0), day(16))
    assert _rows(merged) == [(*first, 10, 3), (*first, 11, 1), (1, day(24), day(24), 10, 1), (2, day(1), day(1), 10, 1)]
