"""Keyed files: the right keys are refused, and files that can't hold a key are not read."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from quarry.operators.csvrecords import accepted_records
from quarry.operators.keyedfiles import KeyedFiles, append_deliveries
from quarry.plans import accounts
from quarry.sources.tables import CLIENT_CSV_LINES, read_table

ROWS = StructType().add("id", LongType()).add("name", StringType())
DAYS = StructType().add("day", IntegerType())


def test_only_files_that_may_hold_a_key_are_read(spark, tmp_path):
    table = KeyedFiles(spark, str(tmp_path), ROWS, ["id"], DAYS, cells_in_file=1).create()
    assert table.files_to_read(spark.range(3)) == [] and table.read().count() == 0
    for day in range(3):
        rows = spark.range(day * 100_000, day * 100_000 + 30_000).selectExpr("id", "'x' as name")
        table.append(rows, rows.limit(0).selectExpr("*", "'' as reason"), spark.createDataFrame([(day,)], DAYS))
    files = len(list(tmp_path.glob("rows/run=*/file=*")))
    assert files == 30
    keys = spark.createDataFrame([(5,), (100_007,), (50_000,), (-1,)], "id bigint")
    read = table.files_to_read(keys)
    assert {run for run, _ in read} >= {0, 1} and len(read) <= 4
    assert sorted(r.id for r in table.stored_keys(keys).collect()) == [5, 100_007]
    every = spark.range(0, 300_000, 7)
    assert table.stored_keys(every).count() == sum(1 for k in range(0, 300_000, 7) if k % 100_000 < 30_000)


def test_deliveries_in_order_with_refusals(spark, tmp_path):
    table = KeyedFiles(spark, str(tmp_path), StructType([*ROWS.fields, *DAYS.fields]), ["id"], DAYS).create()
    rows = [(1, "a", 1), (1, "a", 1), (2, "b", 1), (2, "c", 1), (None, "n", 1), (1, "z", 2), (2, "d", 2), (3, None, 2), (3, "e", 3), (4, "f", 3)]
    records = spark.createDataFrame(rows, "id bigint, name string, day int")
    days = spark.createDataFrame([(d,) for d in (1, 2, 3, 4)], DAYS)
    for _ in range(2):
        append_deliveries(records.where("day < 3"), days.where("day < 3"), table, ["day"])
    # What a stopped run left behind doesn't count.
    spark.createDataFrame([(4, "lost", 3)], records.schema).write.parquet(f"{tmp_path}/rows/run=1/file=0")
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 1), (2, "d", 2), (3, None, 2)]
    append_deliveries(records, days, table, ["day"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 1), (2, "d", 2), (3, None, 2), (4, "f", 3)]
    reasons = Counter((r.id, r.name, r.reason) for r in table.refused().collect())
    assert reasons == Counter([(2, "b", "conflict"), (2, "c", "conflict"), (None, "n", "no_key"), (1, "z", "key_exists"), (3, "e", "key_exists")])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_accounts_equal_a_plain_loop(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    exports = defaultdict(set)
    for row in accepted_records(read_table(spark, data_dir, CLIENT_CSV_LINES), accounts.ACCOUNT_FIELDS).collect():
        exports[row.arrived_at, row.file_name].add(tuple(row)[:8])
    expected: dict[int, tuple] = {}
    for (arrived, _), rows in sorted(exports.items()):
        count = Counter(row[0] for row in rows)
        expected |= {row[0]: (*row, arrived) for row in rows if row[0] is not None and count[row[0]] == 1 and row[0] not in expected}
    found = accounts.client_account_keyed_append(spark, data_dir).collect()
    assert Counter(map(tuple, found)) == Counter(expected.values()) and isinstance(found[0].arrived_at, datetime.datetime)
