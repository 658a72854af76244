"""Reports stay exact when one customer and one city each hold a third of all visits.

Broadcasts are switched off and the skew thresholds lowered, so joins run as shuffled joins
whose hot partitions adaptive execution splits.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import quality, refresh, travel
from quarry.session import new_work_dir

from tabletools import assert_same_rows, run_duckdb

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up travel tables: customer 1 and city 5 each hold a third of the visits."""
    folder = new_work_dir(spark, "skewed-tables")
    n = 30_000
    ids = spark.range(n)
    visits = ids.select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 400 + 2).alias("customer_id"),
        F.when(F.col("id") % 3 == 1, F.lit(5)).otherwise(F.col("id") % 37 + 1).alias("city_id_visited"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 700).cast("int")).alias("date_visited"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") * 60).cast("timestamp_ntz").alias("logged_at"),
    )
    customers = spark.range(1, 420).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("Customer "), (F.col("id") % 50).cast("string")).alias("customer_name"),
        F.when(F.col("id") % 2 == 0, "M").otherwise("F").alias("gender"),
        (F.col("id") % 60 + 18).cast("int").alias("age"),
    )
    cities = spark.range(1, 36).select(
        F.col("id").alias("city_id"),
        F.concat(F.lit("City "), (F.col("id") % 30).cast("string")).alias("city_name"),
        (F.col("id") * 10).alias("expense"),
    )
    visits.write.parquet(f"{folder}/travel_visits.parquet")
    customers.write.parquet(f"{folder}/travel_customers.parquet")
    cities.write.parquet(f"{folder}/travel_cities.parquet")
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield folder.removeprefix("file:")
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (travel.city_visit_frequency, travel.CITY_VISIT_FREQUENCY_SQL),
    (travel.repeat_visitors, travel.REPEAT_VISITORS_SQL),
    (travel.city_gender_breakdown, travel.CITY_GENDER_BREAKDOWN_SQL),
    (travel.cities_not_visited_by_all, travel.CITIES_NOT_VISITED_BY_ALL_SQL),
    (travel.cities_visited_by_all, travel.CITIES_VISITED_BY_ALL_SQL),
    (travel.customer_visit_share, travel.CUSTOMER_VISIT_SHARE_SQL),
    (travel.customer_total_expense, travel.CUSTOMER_TOTAL_EXPENSE_SQL),
    (travel.customer_first_visit, travel.CUSTOMER_FIRST_VISIT_SQL),
    (travel.customer_last_visit, travel.CUSTOMER_LAST_VISIT_SQL),
    (travel.city_top_visitors, travel.CITY_TOP_VISITORS_SQL),
    (travel.city_pair_co_visitors, travel.CITY_PAIR_CO_VISITORS_SQL),
    (travel.customer_visit_gaps, travel.CUSTOMER_VISIT_GAPS_SQL),
    (refresh.travel_report_refresh, refresh.TRAVEL_REPORT_REFRESH_SQL),
    (quality.visit_orphan_references, quality.VISIT_ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_hot_keys_give_exact_answers(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), run_duckdb(sql, skewed))
