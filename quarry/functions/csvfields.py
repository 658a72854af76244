"""Parse one CSV line per row into typed fields with native column expressions.

A line is split on commas with double-quote quoting: a quoted field may hold commas and doubled
quotes. An unquoted empty field is null; a quoted empty field is the empty string. Each field
is then checked against its declared kind, so a line reports the first field that is wrong:

* ``int``, ``long``: optional surrounding spaces, an optional sign and digits; no fraction
* ``double``:    decimal text with optional exponent, or NaN
* ``timestamp``: exactly ``YYYY-MM-DD HH:MM:SS`` on a real calendar date and time
* ``date``:      exactly ``YYYY-MM-DD`` on a real calendar date
* ``flag``:      at most one character
* ``text``:      any text
* ``int_distance``: a double that is not NaN and rounds (half to even) into the int range

Everything is regular-expression and cast work inside the JVM, so a whole file split is
parsed in one code-generated stage with no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

# Possessive repeats never step back, so a long quoted field can't exhaust the stack.
FIELD_RE = r'("(?:[^"]|"")*+"|[^,"]*+)'
# \z is the end of the text; $ would also match before a line break at its end.
LINE_RE = rf"^{FIELD_RE}(?:,{FIELD_RE})*+\z"
INT_RE = r"^\s*[+-]?[0-9]+\s*\z"
DOUBLE_RE = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])\s*\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

KIND_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "long": LongType(),
    "int_distance": DoubleType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "date": DateType(),
    "flag": StringType(),
    "text": StringType(),
}


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str

    @property
    def data_type(self) -> DataType:
        return KIND_TYPES[self.kind]


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a line, or null when the quoting is malformed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit("," + FIELD_RE), 1)
    return F.when(line.rlike(LINE_RE), tokens)


def field_texts(line: Column) -> Column:
    """The text of every field of a line (quotes undone, unquoted empty fields null), or null
    when the quoting is malformed. Lines without a quote character, the usual case, take a
    plain comma split; only lines with quotes pay for the quote-aware expression."""
    quoted = F.transform(split_fields(line), unquote)
    plain = F.transform(F.split(line, ",", -1), lambda t: F.nullif(t, F.lit("")))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def unquote(token: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an unquoted empty field is null."""
    quoted = token.startswith('"')
    inner = F.replace(F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(quoted, inner)
        .when(token == "", F.lit(None).cast("string"))
        .otherwise(token)
    )


def parse_value(text: Column, kind: str) -> Column:
    """The typed value of a field's text that passed ``is_bad_text`` (null for null text)."""
    if kind in ("int", "long", "double"):
        return F.trim(text).try_cast(KIND_TYPES[kind])
    if kind in ("date", "timestamp"):
        return text.try_cast(KIND_TYPES[kind])
    if kind in ("flag", "text"):
        return text
    raise ValueError(f"unknown field kind {kind!r}")


def is_bad_text(text: Column, kind: Column) -> Column:
    """True when a non-null field text is not a valid value of its kind (a string column).

    Written over a kind column so that one lambda checks every field of a line: the code stays
    small however many fields a line has.
    """
    as_double = F.trim(text).try_cast("double")
    bad_int = ~text.rlike(INT_RE) | F.trim(text).try_cast("int").isNull()
    bad_long = ~text.rlike(INT_RE) | F.trim(text).try_cast("bigint").isNull()
    bad_double = ~text.rlike(DOUBLE_RE) | (
        ~F.isnan(as_double) & (F.abs(as_double) == float("inf"))
    )
    bad_timestamp = ~text.rlike(TIMESTAMP_RE) | text.try_cast("timestamp_ntz").isNull()
    bad_date = ~text.rlike(DATE_RE) | text.try_cast("date").isNull()
    bad_flag = F.length(text) > 1
    rounded = F.bround(as_double, 0)
    bad_int_distance = bad_double | F.isnan(as_double) | (rounded < -(2**31)) | (rounded > 2**31 - 1)
    check = (
        F.when(kind == "int", bad_int)
        .when(kind == "double", bad_double)
        .when(kind == "timestamp", bad_timestamp)
        .when(kind == "flag", bad_flag)
        .when(kind == "int_distance", bad_int_distance)
        .when(kind == "text", F.lit(False))
        .when(kind == "long", bad_long)
        .when(kind == "date", bad_date)
        .otherwise(F.lit(True))
    )
    return text.isNotNull() & check
