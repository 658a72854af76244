"""Client account exports: CSV files with line breaks in quoted notes, loaded into typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quarry.functions.canonical import canonicalize, rule_array
from quarry.functions.csvfields import FieldSpec
from quarry.operators import csvrecords
from quarry.operators.dependencies import column_dependencies
from quarry.operators.keyedfiles import KeyedFiles, append_deliveries
from quarry.plans.titles import DEFAULT_RULE_SET
from quarry.session import new_work_dir
from quarry.sources.csvfiles import read_csv_lines
from quarry.sources.sinks import DeclaredTable
from quarry.sources.tables import CLIENT_CSV_LINES, TITLE_RULES, read_table

log = logging.getLogger(__name__)

ACCOUNT_FIELDS = (
    FieldSpec("account_no", "long"),
    FieldSpec("branch_no", "long"),
    FieldSpec("company_title", "text"),
    FieldSpec("country_code", "text"),
    FieldSpec("currency", "text"),
    FieldSpec("opened_on", "date"),
    FieldSpec("credit_limit", "double"),
    FieldSpec("note", "text"),
)
ACCOUNT_COLUMNS = [StructField(f.name, f.data_type) for f in ACCOUNT_FIELDS]


def import_accounts(spark: SparkSession, csv_dir: str, data_dir: str, target_dir: str) -> DataFrame:
    """Load the account exports under ``csv_dir`` into a declared table, with canonical company titles.

    The default rules of ``data_dir`` canonicalise the titles. A file with a bad record loads nothing.
    """
    rules = rule_array(read_table(spark, data_dir, TITLE_RULES), DEFAULT_RULE_SET)
    target = DeclaredTable(spark, target_dir, StructType([*ACCOUNT_COLUMNS, StructField("canonical_title", StringType())]))
    lines = read_csv_lines(spark, csv_dir, line_separator="\n")
    report = csvrecords.load_records(lines, ACCOUNT_FIELDS, target, lambda rows: canonicalize(rows, "company_title", rules))
    log.info("account import: %d rows in %.1f s", report.rows, report.seconds)
    return target.read()


def account_table(spark: SparkSession, path: str) -> KeyedFiles:
    """The table of accounts keyed by account number, each with the time of the export that brought it."""
    arrived, name = StructField("arrived_at", TimestampNTZType()), StructField("file_name", StringType())
    return KeyedFiles(spark, path, StructType([*ACCOUNT_COLUMNS, arrived]), ["account_no"], StructType([arrived, name])).create()


def append_exports(lines: DataFrame, table: KeyedFiles) -> None:
    """Append the exports that the table's ledger doesn't list yet, in the order in which they arrived."""
    order = ["arrived_at", "file_name"]
    append_deliveries(csvrecords.accepted_records(lines, ACCOUNT_FIELDS), lines.select(*order), table, order)


def client_account_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exports of all but the last day of arrival, then the others; return the stored accounts."""
    lines = read_table(spark, data_dir, CLIENT_CSV_LINES)
    table = account_table(spark, new_work_dir(spark, "accounts-keyed"))
    last_day = lines.agg(F.max(F.to_date("arrived_at"))).scalar()
    append_exports(lines.where(F.to_date("arrived_at") < last_day), table)
    append_exports(lines, table)
    return table.read()


def client_account_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and column dependencies of the accepted account records, to declare their table by."""
    records = csvrecords.accepted_records(read_table(spark, data_dir, CLIENT_CSV_LINES), ACCOUNT_FIELDS)
    return column_dependencies(records.select(*(f.name for f in ACCOUNT_FIELDS)))
