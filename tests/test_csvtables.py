"""Loads of CSV files of any table. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql.types import StructType

from quarry.operators.csvtables import load_csv_table
from quarry.sources.sinks import DeclaredTable

COLUMNS = StructType().add("id", "long").add("note", "string").add("day", "date").add("amount", "double")


def load(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    target = DeclaredTable(spark, f"{tmp_path}-target", COLUMNS)
    report = load_csv_table(spark, str(tmp_path), COLUMNS, ["id", "note"], target)
    rows = {row.id: row for row in target.read().collect()}
    assert report.rows == len(rows)
    return rows


def test_text_is_kept_exactly(spark, tmp_path):
    notes = {1: "a, b", 2: 'say "so"', 3: "two\nlines\r\nand\rmore", 4: "  outer  ", 5: "", 6: "été 😀 \\", 7: "x" * 300_000, 8: '"', 9: "\n"}
    lines = [f'{k},"{v.replace(chr(34), chr(34) * 2)}",2020-01-02,1.5' for k, v in notes.items()]
    rows = load(spark, tmp_path, {"a.csv": "\n".join(["other,names,than,declared", *lines, "10,,,", "11, plain ,,"]) + "\n"})
    assert {k: row.note for k, row in rows.items()} == notes | {10: None, 11: " plain "}
    assert all(row.day is None and row.amount is None for row in rows.values())


def test_a_malformed_record_refuses_its_whole_file(spark, tmp_path):
    head, good = "id,note,day,amount\n", "{},ok,2020-01-02,1\n"
    rows = load(
        spark,
        tmp_path,
        {
            "good.csv": head + good.format(1) + good.format(2),
            "type.csv": head + good.format(3) + "x,bad,2020-01-02,1\n",
            "unkept.csv": head + good.format(4) + "5,bad,2020-01-02,much\n",
            "short.csv": head + good.format(6) + "7,bad,2020-01-02\n",
            "long.csv": head + good.format(8) + "9,bad,2020-01-02,1,2\n",
            "empty.csv": head,
        },
    )
    assert set(rows) == {1, 2}
