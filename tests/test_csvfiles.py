"""CSV files read from a folder become the same raw lines as the landing table, numbered exactly."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from quarry.session import new_work_dir
from quarry.sources.csvfiles import read_csv_lines

from tabletools import data_dir, normalize
from tripcheck import deliveries


def _write_deliveries(folder: str) -> dict:
    """Writes every delivery of the small landing table as one CSV file; returns its lines."""
    table = pq.read_table(f"{data_dir('sf0.001')}/taxi_csv_lines.parquet").to_pylist()
    dels = deliveries([(r["file_name"], r["arrived_at"], r["line_no"], r["line"]) for r in table])
    expected = {}
    for i, ((name, _), lines) in enumerate(sorted(dels.items())):
        path = os.path.join(folder, f"delivery{i:03d}", os.path.basename(name))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("\n".join(line for _, line in sorted(lines)) + "\n")
        expected[path] = sorted(lines)
    return expected


def test_files_read_as_numbered_lines_across_many_splits(spark):
    folder = new_work_dir(spark, "csv-files").removeprefix("file:")
    expected = _write_deliveries(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_csv_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(r.file_name.removeprefix("file:"), []).append((r.line_no, r.line))
    assert {k: sorted(v) for k, v in got.items()} == expected
