"""Table access and row comparison for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "travel_visits",
    "travel_customers",
    "travel_cities",
    "account_titles",
    "title_rules",
    "taxi_csv_lines",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_duckdb(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "is_finite"):  # Decimal
        return _norm(float(value)) if value != int(value) else int(value)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows):
    """The DataFrame's rows equal ``expected_rows`` as a multiset (floats to 9 places)."""
    got = [tuple(r) for r in df.collect()]
    assert normalize(got) == normalize(expected_rows)
    return got
