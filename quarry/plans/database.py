"""The travel database: three tables that later jobs read by name, filled under their constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.contracts import CITY, CUSTOMER, VISIT, Contract
from quarry.operators import keyed
from quarry.plans.appends import keyed_tables, visit_tables
from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable
from quarry.sources.tables import TravelTables

DATABASE = "travel"


def name_table(table: DeclaredTable, name: str) -> None:
    """Make a declared table readable as ``name``, in place of what had the name before; its files stay."""
    spark = table.spark
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, table.path, "parquet", table.schema)


def refused_rows(rows: DataFrame, contract: Contract) -> int:
    """Rows that break a row rule, or share their key with a different valid row."""
    checked = rows.select(*contract.columns, (F.size(contract.broken_rules()) > 0).alias("broken"))
    copies = checked.groupBy(*contract.columns, "broken").agg(F.count("*").alias("copies"))
    rivals = F.count("*").over(Window.partitionBy("broken", *contract.key)) if contract.key else F.lit(1)
    return copies.select("copies", "broken", rivals.alias("rivals")).where("broken or rivals > 1").agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]


def travel_database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare and fill travel.city, travel.customer and travel.visits; return what was read, stored and refused.

    A further run fills new folders and moves the names to them.
    """
    work, sources = new_work_dir(spark, "travel-database"), TravelTables(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    report = []
    for name, source, contract in (("city", sources.cities, CITY), ("customer", sources.customers, CUSTOMER), ("visits", sources.visits, VISIT)):
        if contract.key:
            target, quarantine = keyed_tables(spark, work, contract)
            keyed.keyed_append(source, contract, target, quarantine)
        else:
            target, quarantine, progress = visit_tables(spark, work)
            keyed.incremental_append(source, contract, "logged_at", target, quarantine, progress)
        name_table(target, f"{DATABASE}.{name}")
        report.append((name, source.count(), spark.table(f"{DATABASE}.{name}").count(), refused_rows(source, contract)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_stored bigint, rows_refused bigint")
