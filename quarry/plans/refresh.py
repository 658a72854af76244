"""Refresh of the stored travel reports.

Every run writes all reports to new folders and then records itself. That record is the commit point:
readers get the reports of the last recorded run, so a stopped run changes nothing and no reader
loses the files under it. Folders of earlier runs can be deleted once nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.plans import travel
from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable

# Each report with the SQL statement of its rows.
REPORTS = {
    "city_visit_frequency": (travel.city_visit_frequency, travel.CITY_VISIT_FREQUENCY_SQL),
    "repeat_visitors": (travel.repeat_visitors, travel.REPEAT_VISITORS_SQL),
    "city_gender_breakdown": (travel.city_gender_breakdown, travel.CITY_GENDER_BREAKDOWN_SQL),
    "cities_not_visited_by_all": (travel.cities_not_visited_by_all, travel.CITIES_NOT_VISITED_BY_ALL_SQL),
    "customer_visit_share": (travel.customer_visit_share, travel.CUSTOMER_VISIT_SHARE_SQL),
    "customer_total_expense": (travel.customer_total_expense, travel.CUSTOMER_TOTAL_EXPENSE_SQL),
    "customer_first_visit": (travel.customer_first_visit, travel.CUSTOMER_FIRST_VISIT_SQL),
}
RUN_SCHEMA = StructType().add("run", "long").add("folder", "string").add("report", "string").add("rows", "long")


def _last_run(spark: SparkSession, folder: str) -> DataFrame:
    runs = DeclaredTable(spark, f"{folder}/runs", RUN_SCHEMA).declare().read()
    return runs.where(F.col("run") == runs.agg(F.max("run")).scalar())


def refresh_reports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Rebuild all reports from the tables of ``data_dir``; returns ``report`` and ``rows`` of the run.

    Runs on one folder must not overlap.
    """
    last = _last_run(spark, folder).first()
    run, place, stored = (last.run + 1 if last else 0), uuid.uuid4().hex, []
    for name, (report, _) in REPORTS.items():
        report(spark, data_dir).write.parquet(f"{folder}/{place}/{name}")
        stored.append((run, place, name, spark.read.parquet(f"{folder}/{place}/{name}").count()))
    DeclaredTable(spark, f"{folder}/runs", RUN_SCHEMA).append(spark.createDataFrame(stored, RUN_SCHEMA).coalesce(1))
    return _last_run(spark, folder).select("report", "rows")


def stored_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report as the last complete refresh stored it."""
    place = _last_run(spark, folder).where(F.col("report") == name).first().folder
    return spark.read.parquet(f"{folder}/{place}/{name}")


def travel_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all travel reports in a new folder and return how many rows each has."""
    return refresh_reports(spark, data_dir, new_work_dir(spark, "travel-reports"))


TRAVEL_REPORT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql.strip().rstrip(';')})" for name, (_, sql) in REPORTS.items()
)
