"""A plain-Python reading of taxi CSV lines, used to check the Spark parser row by row."""

from __future__ import annotations

import math
import re
from datetime import datetime

FIELDS = [
    ("vendorid", "int"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("ratecodeid", "int"),
    ("store_and_fwd_flag", "flag"), ("pulocationid", "int"), ("dolocationid", "int"),
    ("payment_type", "int"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"),
]
LOADED = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "total_amount"}


def split(line: str):
    """Fields as (quoted, text) pairs, scanning character by character; None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append((True, "".join(buf)))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            tok = line[i:] if j < 0 else line[i:j]
            if '"' in tok:
                return None
            fields.append((False, tok))
            if j < 0:
                return fields
            i = j + 1


def value_of(text, kind):
    """(ok, value) for a field's text."""
    if text is None:
        return True, None
    if kind == "flag":
        return len(text) <= 1, text
    if kind == "int":
        if not re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", text):
            return False, None
        v = int(text.strip())
        return -(2**31) <= v <= 2**31 - 1, v
    if kind == "double":
        t = text.strip()
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]", t):
            return False, None
        v = float(t)
        return not math.isinf(v), v
    if kind == "timestamp":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return False, None
        try:
            return True, datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    raise ValueError(kind)


def check_line(line: str, check_distance: bool):
    """(problem, field, values) of one data line."""
    if line == "":
        return "empty_line", None, None
    parts = split(line)
    if parts is None or len(parts) != len(FIELDS):
        return "field_count", None, None
    values = {}
    for (quoted, text), (name, kind) in zip(parts, FIELDS):
        text = text if (quoted or text != "") else None
        ok, v = value_of(text, kind)
        if ok and check_distance and name == "trip_distance" and v is not None:
            ok = not math.isnan(v) and -(2**31) <= round(v) <= 2**31 - 1
        if not ok:
            return "bad_field", name, None
        values[name] = v
    return None, None, values


def target_row(values):
    row = []
    for name, kind in FIELDS:
        if name not in LOADED:
            row.append(None)
        elif name == "trip_distance":
            v = values[name]
            row.append(None if v is None else int(round(v)))
        else:
            row.append(values[name])
    return tuple(row)


def deliveries(lines):
    """{(file_name, arrived_at): [(line_no, line), ...]} from (file_name, arrived_at, line_no, line)."""
    out = {}
    for f, a, n, l in lines:
        out.setdefault((f, a), []).append((n, l))
    return out
