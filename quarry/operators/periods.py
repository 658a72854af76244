"""Distinct visitors of any period, merged from summaries that are stored for every day and month.

A summary is a HyperLogLog sketch of the customers. Sketches of single days can be merged without counting a
customer twice. A period takes its whole months from the monthly sketches and only the rest from daily ones.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.approx import DISTINCT_LOG_REGISTERS


def store_summaries(visits: DataFrame, folder: str, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Write a sketch of the visitors of every city and day, and of every city and month; returns them."""
    spark, day = visits.sparkSession, F.col("date_visited")
    daily = visits.groupBy("city_id_visited", day.alias("first_day"), day.alias("last_day")).agg(F.hll_sketch_agg(F.xxhash64("customer_id"), log_registers).alias("visitors"))
    daily.write.parquet(f"{folder}/span=day")
    month = F.trunc("first_day", "month")
    stored = spark.read.parquet(f"{folder}/span=day")
    monthly = stored.groupBy("city_id_visited", month.alias("first_day"), F.last_day(month).alias("last_day")).agg(F.hll_union_agg("visitors").alias("visitors"))
    monthly.write.parquet(f"{folder}/span=month")
    return spark.read.parquet(folder)


def visitors_of_periods(summaries: DataFrame, periods: Sequence[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Estimated visitors for each period, first and last day included, and each city visited in it."""
    if not periods:
        return summaries.limit(0).select("first_day", "last_day", "city_id_visited", F.lit(0).cast("bigint").alias("visitors"))
    asked = F.array(*(F.struct(F.lit(first).alias("first"), F.lit(last).alias("last")) for first, last in periods))
    month = F.trunc("first_day", "month")

    def uses(period):
        inside = (F.col("first_day") >= period["first"]) & (F.col("last_day") <= period["last"])
        whole_month = (month >= period["first"]) & (F.last_day(month) <= period["last"])
        return inside & ((F.col("span") == "month") | ~whole_month)

    parts = summaries.select("city_id_visited", "visitors", F.explode(F.filter(asked, uses)).alias("period"))
    merged = parts.groupBy("period", "city_id_visited").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
    return merged.select(F.col("period.first").alias("first_day"), F.col("period.last").alias("last_day"), "city_id_visited", "visitors")
