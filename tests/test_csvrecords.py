"""Records over several lines against a plain parser that reads one character after another."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from quarry.functions.csvfields import FieldSpec
from quarry.operators.csvrecords import accepted_records, assemble_records
from quarry.plans.accounts import ACCOUNT_FIELDS
from quarry.sources.csvfiles import read_csv_lines
from quarry.sources.tables import CLIENT_CSV_LINES, read_table

DAY = datetime.datetime(2024, 1, 1)
SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no int, line string"


def parse_csv(text: str) -> list[list[str | None]] | None:
    """All records, the header included, or None for wrong quoting. An unquoted empty field is None."""
    records, record, at = [], [], 0
    while True:
        if text[at : at + 1] == '"':
            value, at = "", at + 1
            while True:
                end = text.find('"', at)
                if end < 0:
                    return None
                value, at = value + text[at:end], end + 1
                if text[at : at + 1] != '"':
                    break
                value, at = value + '"', at + 1
        else:
            end = at
            while end < len(text) and text[end] not in ",\n":
                end += 1
            if '"' in text[at:end]:
                return None
            value, at = text[at:end] or None, end
        record.append(value)
        if at == len(text) or text[at] == "\n":
            records.append(record)
            record = []
            if at == len(text):
                return records
        elif text[at] != ",":
            return None
        at += 1


def deliveries_by_hand(lines) -> dict:
    files = defaultdict(list)
    for row in sorted(lines, key=lambda row: row[2]):
        files[row[0], row[1]].append(row[3])
    return {key: parse_csv("\n".join(parts)) for key, parts in files.items()}


@pytest.mark.parametrize("block_lines", [1, 3, 100_000])
def test_records_equal_a_plain_parser(spark, block_lines):
    r = random.Random(block_lines)
    pieces = ["a", '"b"', '"x\ny"', '"1,\n\n""2"""', '""', "", '"\r"', "é", '"\n"']
    rows = []
    for k in range(60):
        text = "h1,h2\n" + "\n".join(",".join(r.choices(pieces, k=2)) for _ in range(r.randint(1, 9))) + ("" if k % 7 else '\nz,"open')
        rows += [(f"f{k}", DAY, i + 1, line) for i, line in enumerate(text.split("\n"))]
    expected = deliveries_by_hand(rows)
    records, broken = assemble_records(spark.createDataFrame(rows, SCHEMA), block_lines)
    assert {(b.file_name, b.arrived_at) for b in broken.collect()} == {key for key, found in expected.items() if found is None}
    found = defaultdict(list)
    for row in sorted(records.collect(), key=lambda row: row.line_no):
        found[row.file_name, row.arrived_at] += parse_csv(row.record)
    assert found == {key: records for key, records in expected.items() if records is not None}


def test_bad_records_refuse_their_delivery(spark):
    files = {
        "good": 'n,t\n1,"a\r"\n 2 ,\n3,""', "header only": "n,t", "empty record": "n,t\n1,a\n\n2,b", "fields": "n,t\n1,a,b", "value": "n,t\n1.5,a",
        "break after a number": 'n,t\n"1\n2",a', "open quote": 'n,t\n1,"a', "quote inside": 'n,t\n1,a"b"', "text after quote": 'n,t\n1,"a"b', "too large": "n,t\n9223372036854775808,a",
    }
    rows = [(name, DAY, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    found = accepted_records(spark.createDataFrame(rows, SCHEMA), [FieldSpec("n", "long"), FieldSpec("t", "text")])
    assert sorted((r.file_name, r.n, r.t) for r in found.collect()) == [("good", 1, "a\r"), ("good", 2, None), ("good", 3, "")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_exports(spark, folder, request):
    lines = read_table(spark, request.getfixturevalue(folder), CLIENT_CSV_LINES)
    expected = Counter()
    for (name, arrived), records in deliveries_by_hand(lines.select("file_name", "arrived_at", "line_no", "line").collect()).items():
        try:
            date = datetime.date.fromisoformat
            rows = [(int(r[0]), int(r[1]), r[2], r[3], r[4], r[5] and date(r[5]), r[6] and float(r[6]), r[7], name, arrived) for r in records[1:] if len(r) == 8 or [][0]]
        except (TypeError, ValueError, IndexError):
            continue
        expected.update(rows)
    found = Counter(map(tuple, accepted_records(lines, ACCOUNT_FIELDS).collect()))
    assert found == expected and len({row[-2:] for row in found}) >= 3


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    text = "n,t\n" + "".join(f'{k},"note {k}\n\nmore ""{k}"" ,\r"\n' if k % 3 else f"{k},plain\n" for k in range(20_000))
    (tmp_path / "large.csv").write_text(text, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        found = accepted_records(read_csv_lines(spark, str(tmp_path), "\n"), [FieldSpec("n", "long"), FieldSpec("t", "text")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.n, r.t) for r in found) == [(k, f'note {k}\n\nmore "{k}" ,\r' if k % 3 else "plain") for k in range(20_000)]
