"""Constraint-checked loads into keyed and append-only tables.

Each job declares its tables in a fresh folder under the session's shared checkpoint folder,
loads the source once and returns the target table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.contracts import CITY, CUSTOMER, VISIT, Contract
from quarry.operators import keyed
from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable
from quarry.sources.tables import TravelTables


def keyed_tables(spark: SparkSession, work_dir: str, contract: Contract) -> tuple[DeclaredTable, DeclaredTable]:
    """The keyed target and its quarantine, declared under ``work_dir``."""
    target = DeclaredTable(spark, f"{work_dir}/{contract.name}", contract.schema, contract).declare()
    quarantine = DeclaredTable(
        spark, f"{work_dir}/{contract.name}_quarantine", keyed.quarantine_schema(contract)
    ).declare()
    return target, quarantine


def customer_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers into a table keyed by customer id; return the stored rows."""
    target, quarantine = keyed_tables(spark, new_work_dir(spark, "customer-keyed"), CUSTOMER)
    keyed.keyed_append(TravelTables(spark, data_dir).customers, CUSTOMER, target, quarantine)
    return target.read()


CUSTOMER_KEYED_APPEND_SQL = """
WITH d AS (SELECT DISTINCT customer_id, customer_name, gender, age FROM travel_customers
           WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND gender IS NOT NULL
             AND age IS NOT NULL AND length(rtrim(customer_name, ' ')) <= 200
             AND gender IN ('M', 'F'))
SELECT * FROM d
WHERE customer_id IN (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1)
"""


def city_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cities into a table keyed by city id; return the stored rows."""
    target, quarantine = keyed_tables(spark, new_work_dir(spark, "city-keyed"), CITY)
    keyed.keyed_append(TravelTables(spark, data_dir).cities, CITY, target, quarantine)
    return target.read()


CITY_KEYED_APPEND_SQL = """
WITH d AS (SELECT DISTINCT city_id, city_name, expense FROM travel_cities
           WHERE city_id IS NOT NULL AND city_name IS NOT NULL AND expense IS NOT NULL
             AND length(rtrim(city_name, ' ')) <= 200)
SELECT * FROM d WHERE city_id IN (SELECT city_id FROM d GROUP BY city_id HAVING count(*) = 1)
"""


def visit_tables(spark: SparkSession, work_dir: str) -> tuple[DeclaredTable, DeclaredTable, DeclaredTable]:
    """Visit table, its quarantine and its progress log under ``work_dir``."""
    return (
        DeclaredTable(spark, f"{work_dir}/visits", VISIT.schema, VISIT),
        DeclaredTable(spark, f"{work_dir}/visits_quarantine", keyed.quarantine_schema(VISIT)),
        DeclaredTable(spark, f"{work_dir}/visits_progress", keyed.PROGRESS_SCHEMA),
    )


def visit_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recorded visits in logged order with progress tracking; return the visit table."""
    target, quarantine, progress = visit_tables(spark, new_work_dir(spark, "visit-append"))
    source = TravelTables(spark, data_dir).visits
    keyed.incremental_append(source, VISIT, "logged_at", target, quarantine, progress)
    return target.read()


VISIT_INCREMENTAL_APPEND_SQL = """
SELECT customer_id, city_id_visited, date_visited, logged_at FROM travel_visits
WHERE customer_id IS NOT NULL AND city_id_visited IS NOT NULL AND date_visited IS NOT NULL
  AND logged_at IS NOT NULL
"""
