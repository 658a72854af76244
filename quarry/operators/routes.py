"""Routes that many customers follow: cities visited one after another on different days."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 1_000_000


def frequent_routes(visits: DataFrame, least_share: float = 0.02, city: str = "city_id_visited") -> DataFrame:
    """Every route of two cities or more that ``least_share`` of all customers follow, with their number.

    Other visits may lie between those of a route. Visits on one day don't follow one another, and a city may
    recur. Sequences are mined by prefix projection: what follows a frequent prefix is searched apart from the
    rest, so the search is spread over tasks.
    """
    days = visits.select("customer_id", "date_visited", city).distinct().groupBy("customer_id", "date_visited").agg(F.collect_set(city).alias("cities"))
    trips = F.transform(F.array_sort(F.collect_list(F.struct("date_visited", "cities"))), lambda day: day["cities"])
    sequences = days.groupBy("customer_id").agg(trips.alias("sequence")).select("sequence").persist()
    total = sequences.count()
    if not total:
        return visits.limit(0).select(F.array(city).alias("route"), F.lit(0).cast("bigint").alias("customers"))
    # A little below the share, so that rounding can't lose a route; the exact test follows.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=LONGEST, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences)
    alone = F.forall("sequence", lambda day: F.size(day) == 1) & (F.size("sequence") >= 2) & (F.col("freq") >= least_share * total)
    return found.where(alone).select(F.flatten("sequence").alias("route"), F.col("freq").alias("customers"))
