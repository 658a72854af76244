"""Visit reports kept current by Structured Streaming as visit records land.

The source is a folder of Parquet files of visit rows, read in arrival order. Late rows (a visit
recorded long after it happened) still count: none of these reports drops state by watermark,
because each key's state is one small row (a count, a sum, or a customer's first date) and the
key space is bounded by customers, cities and months rather than by the number of visits.

Every job keeps its progress in its own checkpoint folder, so a stopped job resumes where it
stopped; each micro-batch's updated rows go to a ``Changelog`` folder for that batch, replaced
if the batch is replayed, so the output never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from quarry.contracts import VISIT
from quarry.functions.validity import valid_cities, valid_customers, valid_visits
from quarry.operators.joins import salted_inner_join
from quarry.operators.travel import breakdown_of_counts, percent_of
from quarry.streaming.changelog import Changelog, Tally, run_available


def visit_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Valid visit rows of the landing folder as a stream, ``files_per_batch`` files at a time.

    Files are taken oldest first from the folder and any sub-folders.
    """
    raw = (
        spark.readStream.schema(VISIT.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return valid_visits(raw)


def _earliest(visits: DataFrame) -> DataFrame:
    """The rows of each customer's earliest date."""
    by_date = Window.partitionBy("customer_id").orderBy("first_visited")
    return visits.withColumn("date_rank", F.rank().over(by_date)).where("date_rank = 1").drop("date_rank")


class _VisitJob:
    """A streaming report rooted at ``work_dir`` (checkpoint and change log live there)."""

    output_schema: StructType
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1):
        self.spark = spark
        self.landing = landing
        self.work_dir = work_dir
        self.files_per_batch = files_per_batch
        self.log = Changelog(spark, f"{work_dir}/changes", self.output_schema, self.key)

    def updates(self, visits: DataFrame) -> DataFrame:
        raise NotImplementedError

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's updated rows."""
        self.log.write(batch, batch_id)

    def run(self) -> None:
        """Process every file that has landed so far, then stop."""
        stream = self.updates(visit_stream(self.spark, self.landing, self.files_per_batch))
        run_available(stream, self.write, f"{self.work_dir}/checkpoint")


class CityFrequencyStream(_VisitJob):
    """Visit counts per city id."""

    output_schema = StructType([StructField("city_id_visited", LongType()), StructField("frequency", LongType())])
    key = ("city_id_visited",)

    def updates(self, visits: DataFrame) -> DataFrame:
        return visits.groupBy("city_id_visited").agg(F.count(F.lit(1)).alias("frequency"))

    def result(self, cities: DataFrame) -> DataFrame:
        """Current counts with city names, most visited first."""
        names = valid_cities(cities).select(F.col("city_id").alias("city_id_visited"), "city_name")
        return (
            self.log.current()
            .join(names, "city_id_visited")
            .select("city_id_visited", "city_name", "frequency")
            .orderBy(F.desc("frequency"))
        )


class MonthlyCityCountStream(_VisitJob):
    """Visit counts per (first day of the visit month, city id); late rows amend old months."""

    output_schema = StructType(
        [
            StructField("visit_month", DateType()),
            StructField("city_id_visited", LongType()),
            StructField("visits", LongType()),
        ]
    )
    key = ("visit_month", "city_id_visited")

    def updates(self, visits: DataFrame) -> DataFrame:
        return visits.groupBy(
            F.trunc("date_visited", "month").alias("visit_month"), "city_id_visited"
        ).agg(F.count(F.lit(1)).alias("visits"))

    def result(self) -> DataFrame:
        return self.log.current()


class CustomerExpenseStream(_VisitJob):
    """Total city expense per customer id, joining each arriving visit to the city rows."""

    output_schema = StructType(
        [StructField("customer_id", LongType()), StructField("total_expenditure", LongType())]
    )
    key = ("customer_id",)

    def __init__(self, spark: SparkSession, landing: str, work_dir: str, cities: DataFrame, files_per_batch: int = 1):
        self.cities = cities
        super().__init__(spark, landing, work_dir, files_per_batch)

    def updates(self, visits: DataFrame) -> DataFrame:
        expense = valid_cities(self.cities).select(F.col("city_id").alias("city_id_visited"), "expense")
        # Adaptive execution does not run inside a stream, so a hot city is salted explicitly.
        return (
            salted_inner_join(visits, expense, ["city_id_visited"])
            .groupBy("customer_id")
            .agg(F.sum("expense").alias("total_expenditure"))
        )

    def result(self, customers: DataFrame) -> DataFrame:
        names = valid_customers(customers).select("customer_id", "customer_name")
        return (
            self.log.current()
            .join(names, "customer_id")
            .select("customer_name", "total_expenditure")
            .orderBy("total_expenditure")
        )


class CustomerVisitCountStream(_VisitJob):
    """Visit counts per customer id: the basis of repeat visitors and visit shares."""

    output_schema = StructType([StructField("customer_id", LongType()), StructField("n", LongType())])
    key = ("customer_id",)

    def updates(self, visits: DataFrame) -> DataFrame:
        return visits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))

    def repeat_visitors(self, customers: DataFrame) -> DataFrame:
        """Customers with more than one visit, highest count first."""
        names = valid_customers(customers).select("customer_id", "customer_name")
        return (
            self.log.current()
            .where(F.col("n") > 1)
            .join(names, "customer_id")
            .select("customer_id", "customer_name", F.col("n").alias("cities_explored_count"))
            .orderBy(F.desc("cities_explored_count"))
        )

    def visit_share(self, customers: DataFrame) -> DataFrame:
        """Each customer's current share of all visits (every visit changes the total)."""
        counts = self.log.current()
        total = counts.agg(F.sum("n")).scalar()
        names = valid_customers(customers).select("customer_id", "customer_name")
        return counts.join(names, "customer_id").select(
            "customer_name", percent_of(F.col("n"), total).alias("visit_percent")
        )


class FirstVisitStream(_VisitJob):
    """Each customer's earliest visit date and the cities of the visits on it.

    The change log is the state. Every micro-batch is cut down to each customer's earliest visits
    in Spark, which are then compared with what the log held for those customers before the
    batch. A late visit with an earlier date replaces the answer; one with an equal date adds a row.
    """

    output_schema = StructType(
        [
            StructField("customer_id", LongType()),
            StructField("city_id_visited", LongType()),
            StructField("first_visited", DateType()),
        ]
    )
    key = ("customer_id",)

    def updates(self, visits: DataFrame) -> DataFrame:
        return visits.select("customer_id", "city_id_visited", F.col("date_visited").alias("first_visited"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Record the answers of the customers whose answer the batch changes."""
        arrived = _earliest(batch).withColumn("arrived", F.lit(True))
        known = (
            self.log.before(batch_id)
            .join(batch.select("customer_id").distinct(), "customer_id", "left_semi")
            .withColumn("arrived", F.lit(False))
        )
        answers = _earliest(arrived.unionByName(known))
        changed = F.max("arrived").over(Window.partitionBy("customer_id"))
        self.log.write(answers.withColumn("changed", changed).where("changed"), batch_id)

    def result(self, customers: DataFrame, cities: DataFrame) -> DataFrame:
        names = valid_cities(cities).select(F.col("city_id").alias("city_id_visited"), "city_name")
        people = valid_customers(customers).select("customer_id", "customer_name", "gender", "age")
        return (
            self.log.current()
            .join(names, "city_id_visited")
            .join(people, "customer_id")
            .select("customer_id", "customer_name", "gender", "age", "city_name", "first_visited")
        )


class CityGenderStream(_VisitJob):
    """Visit counts per customer and city, from which visits per city name and gender follow.

    Names and genders join only when the report is read, so later corrections of customers and
    cities count too. There are nearly as many pairs of customer and city as visits, too many to keep
    as the stream's state, so each micro-batch is counted by itself and added to a tally.
    """

    output_schema = StructType(
        [
            StructField("customer_id", LongType()),
            StructField("city_id_visited", LongType()),
            StructField("n", LongType()),
        ]
    )
    key = ("customer_id", "city_id_visited")

    def __init__(self, spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1):
        super().__init__(spark, landing, work_dir, files_per_batch)
        self.log = Tally(spark, f"{work_dir}/tally", self.output_schema, self.key)

    def updates(self, visits: DataFrame) -> DataFrame:
        return visits.select("customer_id", "city_id_visited")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Record how many visits of each customer and city a micro-batch brings."""
        self.log.write(batch.groupBy(*self.key).agg(F.count(F.lit(1)).alias("n")), batch_id)

    def result(self, customers: DataFrame, cities: DataFrame) -> DataFrame:
        return breakdown_of_counts(self.log.current(), valid_customers(customers), valid_cities(cities))
