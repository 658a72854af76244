"""Journeys: runs of visits of one customer, written once each when no later visit can join them.

Visits land in the order in which they were recorded. A visit recorded too long after it happened is
late: it goes to quarantine and joins no journey. So the newest record tells which dates can still
come, and journeys that ended well before them are closed. Only open journeys are kept between
micro-batches, which bounds the state by recent visits and not by the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from quarry.contracts import VISIT
from quarry.streaming.changelog import BATCH, BatchAppend, run_available
from quarry.streaming.visits import visit_stream

LATE_DAYS = 30
GAP_DAYS = 7

_SPAN = ["customer_id", "journey_start", "journey_end"]
_SPAN_FIELDS = [StructField("customer_id", LongType()), StructField("journey_start", DateType()), StructField("journey_end", DateType())]
JOURNEY = StructType([*_SPAN_FIELDS, StructField("visits", LongType()), StructField("cities", LongType())])
# An open journey has a row for each city; a closed one keeps a single row. Both carry the totals of the journey.
_CITY_PART = StructType(
    [
        *_SPAN_FIELDS,
        StructField("city_id_visited", LongType()),
        StructField("visits", LongType()),
        StructField("closed", BooleanType()),
        StructField("all_visits", LongType()),
        StructField("cities", LongType()),
    ]
)


def is_late(late_days: int = LATE_DAYS) -> Column:
    """Whether a visit was recorded more than ``late_days`` days after it happened."""
    return F.date_diff(F.to_date("logged_at"), "date_visited") > late_days


def join_spans(parts: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Merge parts of journeys that are at most ``gap_days`` days apart; one row per journey and city.

    ``parts`` has a customer, the first and last day of a part, a city and a number of visits. Only the
    first step moves rows between tasks: all that follows happens among the parts of one customer.
    """
    by_start = Window.partitionBy("customer_id").orderBy("journey_start", "journey_end")
    end_before = F.max("journey_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = end_before.isNull() | (F.date_diff("journey_start", end_before) > gap_days)
    # Starts rise, so the last start at which a journey began is the one of the journey at hand.
    first_day = F.max(F.when(F.col("begins"), F.col("journey_start"))).over(by_start)
    cities = (
        parts.withColumn("begins", begins)
        .withColumn("first_day", first_day)
        .groupBy("customer_id", F.col("first_day").alias("journey_start"), "city_id_visited")
        .agg(F.max("journey_end").alias("city_end"), F.sum("visits").alias("visits"))
    )
    last_day = F.max("city_end").over(Window.partitionBy("customer_id", "journey_start"))
    return cities.select("customer_id", "journey_start", last_day.alias("journey_end"), "city_id_visited", "visits")


def with_totals(parts: DataFrame) -> DataFrame:
    """Add each journey's visits and number of cities to its rows, and mark the row of its first city."""
    journey = Window.partitionBy("customer_id", "journey_start")
    return parts.select(
        "*",
        F.sum("visits").over(journey).alias("all_visits"),
        F.count("city_id_visited").over(journey).alias("cities"),
        (F.col("city_id_visited") == F.min("city_id_visited").over(journey)).alias("first_city"),
    )


def _whole(parts: DataFrame) -> DataFrame:
    return parts.select(*_SPAN, F.col("all_visits").alias("visits"), "cities")


class JourneyStream:
    """Journeys of the visits that land in a folder, in the order of ``logged_at``.

    ``work_dir`` holds the progress, the journeys, the late visits, and per micro-batch the journeys
    it found open. Every micro-batch starts from what the one before it left open and replaces its own
    output when it is repeated, so a restart neither repeats nor skips a visit.
    """

    def __init__(self, spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1, late_days: int = LATE_DAYS, gap_days: int = GAP_DAYS):
        self.spark = spark
        self.landing = landing
        self.work_dir = work_dir
        self.files_per_batch = files_per_batch
        self.late_days = late_days
        self.gap_days = gap_days
        self.journeys = BatchAppend(spark, f"{work_dir}/journeys", JOURNEY)
        self.late = BatchAppend(spark, f"{work_dir}/late", VISIT.schema)
        self.parts = BatchAppend(spark, f"{work_dir}/parts", _CITY_PART)

    def _open_after(self, batch_id: int) -> DataFrame:
        return self.parts.all_rows().where((F.col(BATCH) == batch_id) & ~F.col("closed")).select(*_SPAN, "city_id_visited", "visits")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch's visits to the open journeys, and write those that are now closed."""
        late = is_late(self.late_days)
        seen = Observation()
        self.late.write(batch.observe(seen, F.max(F.to_date("logged_at")).alias("newest")).where(late), batch_id)
        day = F.col("date_visited")
        arrived = (
            batch.where(~late)
            .groupBy("customer_id", day.alias("journey_start"), day.alias("journey_end"), "city_id_visited")
            .agg(F.count("*").alias("visits"))
        )
        closed = F.date_diff(F.lit(seen.get["newest"]).cast("date"), "journey_end") > self.late_days + self.gap_days
        joined = join_spans(arrived.unionByName(self._open_after(batch_id - 1)), self.gap_days)
        marked = with_totals(joined).withColumn("closed", F.coalesce(closed, F.lit(False)))
        self.parts.write(marked.where(~F.col("closed") | F.col("first_city")), batch_id)
        self.journeys.write(_whole(self.parts.all_rows().where((F.col(BATCH) == batch_id) & F.col("closed"))), batch_id)

    def run(self) -> None:
        """Process every file that has landed so far, then stop."""
        run_available(visit_stream(self.spark, self.landing, self.files_per_batch), self.write, f"{self.work_dir}/checkpoint", "append")

    def finish(self) -> None:
        """Close the journeys that are still open, as no more visits will come.

        They are written in the place of the next micro-batch. If visits do land later, that batch
        replaces them and goes on from the open journeys.
        """
        last = self.parts.all_rows().agg(F.max(BATCH)).first()[0]
        if last is not None:
            self.journeys.write(_whole(with_totals(self._open_after(last)).where("first_city")), last + 1)

    def result(self) -> DataFrame:
        """The journeys closed so far."""
        return self.journeys.read()
