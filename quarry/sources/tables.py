"""Named Parquet tables in a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are lazy: Catalyst prunes
columns and pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISITS = "travel_visits"
CUSTOMERS = "travel_customers"
CITIES = "travel_cities"
ACCOUNT_TITLES = "account_titles"
TITLE_RULES = "title_rules"
TAXI_CSV_LINES = "taxi_csv_lines"
CLIENT_CSV_LINES = "client_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class TravelTables:
    """The three travel tables of one data folder: visits (fact), customers and cities."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def visits(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, VISITS)

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CUSTOMERS)

    @property
    def cities(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CITIES)
