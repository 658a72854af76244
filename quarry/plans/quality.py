"""Data-quality reports over the travel tables and the account master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.contracts import CITY, CUSTOMER, VISIT
from quarry.functions.validity import valid_visits
from quarry.operators import quality
from quarry.sources.tables import ACCOUNT_TITLES, TravelTables, read_table

CUSTOMER_RULES = ("null_customer_name", "null_gender", "null_age", "long_customer_name", "gender_domain")
CITY_RULES = ("null_city_name", "null_expense", "long_city_name")
VISIT_RULES = ("null_customer_id", "null_city_id_visited", "null_date_visited")


def customer_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with each row constraint they break."""
    return quality.row_violations(TravelTables(spark, data_dir).customers, CUSTOMER, CUSTOMER_RULES)


CUSTOMER_ROW_VIOLATIONS_SQL = """
SELECT customer_id, customer_name, gender, age, rule FROM (
  SELECT *, 'null_customer_name' AS rule FROM travel_customers WHERE customer_name IS NULL
  UNION ALL SELECT *, 'null_gender' FROM travel_customers WHERE gender IS NULL
  UNION ALL SELECT *, 'null_age' FROM travel_customers WHERE age IS NULL
  UNION ALL SELECT *, 'long_customer_name' FROM travel_customers
            WHERE length(rtrim(customer_name, ' ')) > 200
  UNION ALL SELECT *, 'gender_domain' FROM travel_customers
            WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F'))
"""


def customer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids held by more than one row."""
    return quality.key_violations(TravelTables(spark, data_dir).customers, CUSTOMER.key)


CUSTOMER_KEY_VIOLATIONS_SQL = """
SELECT customer_id, count(*) AS copies FROM travel_customers GROUP BY customer_id HAVING count(*) > 1
"""


def city_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows with each row constraint they break."""
    return quality.row_violations(TravelTables(spark, data_dir).cities, CITY, CITY_RULES)


CITY_ROW_VIOLATIONS_SQL = """
SELECT city_id, city_name, expense, rule FROM (
  SELECT *, 'null_city_name' AS rule FROM travel_cities WHERE city_name IS NULL
  UNION ALL SELECT *, 'null_expense' FROM travel_cities WHERE expense IS NULL
  UNION ALL SELECT *, 'long_city_name' FROM travel_cities WHERE length(rtrim(city_name, ' ')) > 200)
"""


def city_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """City ids held by more than one row."""
    return quality.key_violations(TravelTables(spark, data_dir).cities, CITY.key)


CITY_KEY_VIOLATIONS_SQL = """
SELECT city_id, count(*) AS copies FROM travel_cities GROUP BY city_id HAVING count(*) > 1
"""


def visit_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows with each forbidden null they hold."""
    return quality.row_violations(TravelTables(spark, data_dir).visits, VISIT, VISIT_RULES)


VISIT_ROW_VIOLATIONS_SQL = """
SELECT customer_id, city_id_visited, date_visited, logged_at, rule FROM (
  SELECT *, 'null_customer_id' AS rule FROM travel_visits WHERE customer_id IS NULL
  UNION ALL SELECT *, 'null_city_id_visited' FROM travel_visits WHERE city_id_visited IS NULL
  UNION ALL SELECT *, 'null_date_visited' FROM travel_visits WHERE date_visited IS NULL)
"""


def visit_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid visits naming a customer or a city that has no row at all."""
    t = TravelTables(spark, data_dir)
    return quality.orphan_references(
        valid_visits(t.visits),
        [
            ("customer", "customer_id", t.customers, "customer_id"),
            ("city", "city_id_visited", t.cities, "city_id"),
        ],
    )


VISIT_ORPHAN_REFERENCES_SQL = """
WITH v AS (SELECT * FROM travel_visits
           WHERE customer_id IS NOT NULL AND city_id_visited IS NOT NULL
             AND date_visited IS NOT NULL AND logged_at IS NOT NULL)
SELECT customer_id, city_id_visited, date_visited, logged_at, 'customer' AS missing FROM v
WHERE customer_id NOT IN (SELECT customer_id FROM travel_customers)
UNION ALL
SELECT customer_id, city_id_visited, date_visited, logged_at, 'city' FROM v
WHERE city_id_visited NOT IN (SELECT city_id FROM travel_cities)
"""


def visit_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows recorded more than once, with how many times."""
    return quality.exact_duplicates(
        TravelTables(spark, data_dir).visits.select(
            "customer_id", "city_id_visited", "date_visited", "logged_at"
        )
    )


VISIT_EXACT_DUPLICATES_SQL = """
SELECT customer_id, city_id_visited, date_visited, logged_at, count(*) AS copies
FROM travel_visits GROUP BY ALL HAVING count(*) > 1
"""


def account_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account records with each record id once."""
    titles = read_table(spark, data_dir, ACCOUNT_TITLES)
    return quality.dedup_by_key(titles, ("record_id",)).select(
        "record_id", "account_title", "source_system", "created_at", "verified_canonical"
    )


ACCOUNT_RECORD_DEDUP_SQL = """
SELECT DISTINCT record_id, account_title, source_system, created_at, verified_canonical
FROM account_titles
"""
