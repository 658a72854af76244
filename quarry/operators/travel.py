"""Fact/dimension analytics over visits (fact), customers (entity) and cities (item).

Every operator takes DataFrames that hold only valid rows (see ``quarry.functions.validity``)
with these columns:

* visits:    customer_id, city_id_visited, date_visited (and logged_at)
* customers: customer_id, customer_name, gender, age   (ids may repeat; each row joins on its own)
* cities:    city_id, city_name, expense                (ids may repeat; each row joins on its own)

Design rules, chosen for very large, skewed fact tables:

* Aggregate the fact table before joining it to a dimension. Spark's partial (map-side)
  aggregation makes a hot key (one account may hold a third of all visits) cost one row per
  task before the shuffle, and the join then sees one row per key instead of one per visit.
  Pairs of customer and city are the exception: there are nearly as many as visits, so grouping
  by them fills a task's memory and saves little (see ``customer_spend``).
* Dimensions are joined without broadcast hints: adaptive execution broadcasts a side only
  when its measured size is below the threshold and otherwise splits skewed partitions.
* Grand totals are one-row scalar subqueries, never an unpartitioned window.
* No operator builds an entity-by-item product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.contracts import GENDERS
from quarry.operators.joins import filter_join


def _rows() -> Column:
    return F.count(F.lit(1))


def _city_names(cities: DataFrame, id_name: str = "city_id_visited") -> DataFrame:
    return cities.select(F.col("city_id").alias(id_name), "city_name")


def _city_expense(cities: DataFrame, id_name: str = "city_id_visited") -> DataFrame:
    return cities.select(F.col("city_id").alias(id_name), "expense")


def percent_of(part: Column, whole: Column) -> Column:
    """part as a percentage of whole, in double precision, computed as (part * 100) / whole."""
    return part.cast("double") * 100.0 / whole.cast("double")


def _gender_order(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(g) for g in GENDERS]), c)


# --------------------------------------------------------------------------- frequencies


def city_visit_frequency(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Visits per city, most visited first; unvisited cities and unknown ids are absent."""
    counts = visits.groupBy("city_id_visited").agg(_rows().alias("frequency"))
    return (
        counts.join(_city_names(cities), "city_id_visited")
        .select("city_id_visited", "city_name", "frequency")
        .orderBy(F.desc("frequency"))
    )


def city_visit_frequency_by_year(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Visits per calendar year and city; ids without a city row drop out; no zero rows."""
    counts = visits.groupBy(
        F.year("date_visited").alias("visit_year"), "city_id_visited"
    ).agg(_rows().alias("frequency"))
    return counts.join(_city_names(cities), "city_id_visited").select(
        "visit_year", F.col("city_id_visited").alias("city_id"), "city_name", "frequency"
    )


def _visit_counts_by_customer(visits: DataFrame, distinct_cities: bool) -> DataFrame:
    measure = F.count_distinct("city_id_visited") if distinct_cities else _rows()
    return visits.groupBy("customer_id").agg(measure.alias("cities_explored_count"))


def repeat_entities(
    visits: DataFrame,
    customers: DataFrame,
    more_than: int = 1,
    distinct_cities: bool = False,
    sort: bool = True,
) -> DataFrame:
    """Customers with more than ``more_than`` visits (or distinct cities), highest first.

    By default every visit counts, including repeat visits and visits to unknown cities;
    ``distinct_cities=True`` counts distinct city ids instead.
    """
    counts = _visit_counts_by_customer(visits, distinct_cities).where(
        F.col("cities_explored_count") > more_than
    )
    out = counts.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "cities_explored_count"
    )
    return out.orderBy(F.desc("cities_explored_count")) if sort else out


def attribute_breakdown(visits: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Visits per city name and customer gender, sorted by name (binary order), then M before F.

    Each (visit, customer row, city row) triple counts once; namesake cities merge; no zero rows.
    Visits meet the customers one by one and are counted per city and gender from then on.
    """
    each = visits.select("customer_id", "city_id_visited", F.lit(1).cast("long").alias("n"))
    return breakdown_of_counts(each, customers, cities)


def breakdown_of_counts(pairs: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """``attribute_breakdown`` from numbers of visits ``n`` of customers to cities.

    A hash join holds only customers in memory, where a sort would hold the visits.
    """
    by_gender = (
        pairs.join(customers.select("customer_id", "gender").hint("shuffle_hash"), "customer_id")
        .groupBy("city_id_visited", "gender")
        .agg(F.sum("n").alias("n"))
    )
    by_name = (
        by_gender.join(_city_names(cities), "city_id_visited")
        .groupBy("city_name", "gender")
        .agg(F.sum("n").cast("long").alias("count"))
    )
    return by_name.orderBy("city_name", _gender_order(F.col("gender")))


# --------------------------------------------------------------------------- coverage


def _coverage(visits: DataFrame, customers: DataFrame, cities: DataFrame) -> tuple[DataFrame, Column]:
    """City rows with ``covered``, and a one-row scalar with the number of distinct customer ids.

    Relational division without a product: a city is covered by everybody exactly when its
    count of distinct visiting customers equals the number of customers. A city with fewer visits
    than there are customers can't be, so its ``covered`` is 0 and its visits go no further. The
    others are made distinct before they meet the customers, so that a hot customer brings one row
    per city to that join. (Spark would move a semi-join below the distinct, so this is an inner
    join of different ids.)
    """
    entity_ids = customers.select("customer_id").distinct()
    n_entities = entity_ids.agg(_rows()).scalar()
    busy = visits.groupBy("city_id_visited").agg(_rows().alias("n")).where(F.col("n") >= n_entities)
    covered = (
        filter_join(visits, busy, ["city_id_visited"])
        .select("customer_id", F.col("city_id_visited").alias("city_id"))
        .distinct()
        .join(entity_ids, "customer_id")
        .groupBy("city_id")
        .agg(_rows().alias("covered"))
    )
    per_city = cities.join(covered, "city_id", "left").withColumn(
        "covered", F.coalesce("covered", F.lit(0))
    )
    return per_city, n_entities


def incomplete_coverage(visits: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (city_name, expense) of cities some customer has never visited, cheapest first.

    Visits by ids without a customer row cover nothing; unvisited cities are included; with no
    customers the result is empty.
    """
    per_city, n_entities = _coverage(visits, customers, cities)
    return (
        per_city.where(F.col("covered") < n_entities)
        .select("city_name", "expense")
        .distinct()
        .orderBy("expense")
    )


def complete_coverage(visits: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """City rows that every customer id has visited; with no customers every city qualifies."""
    per_city, n_entities = _coverage(visits, customers, cities)
    return per_city.where(F.col("covered") >= n_entities).select("city_id", "city_name", "expense")


def missing_pairs(
    visits: DataFrame, customers: DataFrame, cities: DataFrame, block_cities: int = 1_000
) -> DataFrame:
    """Every (customer_id, city_id) pair of distinct valid ids that has no visit.

    The answer is a complement, so its size is customers x cities minus the visited pairs. City
    ids are dealt into blocks of about ``block_cities`` by hash. Each customer gets one row per
    block, which meets the block's id list and loses the cities the customer visited. Lists stay
    the size of a block, and visits are grouped once, however many cities there are.
    """
    city_ids = cities.select("city_id").distinct()
    blocks = city_ids.agg(F.greatest(F.ceil(_rows() / block_cities), F.lit(1)).alias("n")).scalar()

    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64("city_id"), blocks))

    block_ids = numbered(city_ids).groupBy("block").agg(F.collect_list("city_id").alias("ids"))
    seen = (
        numbered(visits.select("customer_id", F.col("city_id_visited").alias("city_id")).distinct())
        .join(city_ids, "city_id", "left_semi")
        .groupBy("customer_id", "block")
        .agg(F.collect_list("city_id").alias("seen"))
    )
    # The rows are few and short before the last step makes the pairs, so adaptive execution would
    # put them into too few tasks; a fixed number of partitions keeps them spread.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        customers.select("customer_id")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .join(seen, ["customer_id", "block"], "left")
        .repartition(tasks, "customer_id", "block")
        .join(block_ids, "block")
        .select(
            "customer_id",
            F.explode(
                F.array_except("ids", F.coalesce("seen", F.array().cast("array<bigint>")))
            ).alias("city_id"),
        )
    )


def cities_never_visited(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """City rows whose id no visit names; repeated city rows repeat."""
    visited = visits.select(F.col("city_id_visited").alias("city_id")).distinct()
    return cities.join(visited, "city_id", "left_anti").select("city_id", "city_name", "expense")


def customers_without_visits(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer rows whose id no visit names; repeated rows repeat."""
    visitors = visits.select("customer_id").distinct()
    return customers.join(visitors, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "gender", "age"
    )


# --------------------------------------------------------------------------- shares and costs


def share_of_total(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's visits as a percentage of all visits (unordered).

    The total includes visits of ids without a customer row, so shares may sum below 100.
    """
    counts = visits.groupBy("customer_id").agg(_rows().alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_name", percent_of(F.col("n"), total).alias("visit_percent")
    )


def gender_visit_share(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Visits and percentage of all (visit, customer row) pairs for each gender present."""
    counts = visits.groupBy("customer_id").agg(_rows().alias("n"))
    by_gender = (
        counts.join(customers.select("customer_id", "gender"), "customer_id")
        .groupBy("gender")
        .agg(F.sum("n").cast("long").alias("visits"))
    )
    total = by_gender.agg(F.sum("visits")).scalar()
    return by_gender.select("gender", "visits", percent_of(F.col("visits"), total).alias("visit_percent"))


def city_expense_share(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city row: total spend of its visits and its percentage of all spend."""
    counts = visits.groupBy("city_id_visited").agg(_rows().alias("n"))
    per_city = counts.join(
        cities.select(F.col("city_id").alias("city_id_visited"), "city_name", "expense"),
        "city_id_visited",
    ).select(
        F.col("city_id_visited").alias("city_id"),
        "city_name",
        (F.col("n") * F.col("expense")).alias("spend"),
    )
    total = per_city.agg(F.sum("spend")).scalar()
    return per_city.select(
        "city_id", "city_name", "spend", percent_of(F.col("spend"), total).alias("spend_percent")
    )


def customer_spend(visits: DataFrame, cities: DataFrame, by: tuple[str | Column, ...] = ()) -> DataFrame:
    """Sum of city expense over visits per customer id (and optional extra grouping columns).

    Visits to unknown cities add nothing, repeat visits add again, and a repeated city row adds
    its own expense. Visits meet the city rows before any grouping: most customers rarely see a city
    twice, so one row per customer and city would hardly be fewer, and take a task's memory twice.
    """
    return (
        visits.join(_city_expense(cities), "city_id_visited")
        .groupBy("customer_id", *by)
        .agg(F.sum("expense").alias("total_expenditure"))
    )


def total_cost(visits: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Total city expense of each customer's visits, smallest first."""
    spend = customer_spend(visits, cities)
    return (
        spend.join(customers.select("customer_id", "customer_name"), "customer_id")
        .select("customer_name", "total_expenditure")
        .orderBy("total_expenditure")
    )


def customer_yearly_expense(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Total city expense per customer id and calendar year; ids need no customer row."""
    return customer_spend(visits, cities, by=(F.year("date_visited").alias("visit_year"),)).select(
        "customer_id", "visit_year", "total_expenditure"
    )


def repeat_visitor_total_expense(
    visits: DataFrame, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Customers with more than one visit, with their visit count and total spend (0 if none)."""
    repeat = repeat_entities(visits, customers, sort=False)
    spend = customer_spend(visits, cities)
    return repeat.join(spend, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.col("cities_explored_count").alias("visits"),
        F.coalesce("total_expenditure", F.lit(0).cast("long")).alias("total_expenditure"),
    )


# --------------------------------------------------------------------------- first and last events


def edge_events(
    visits: DataFrame, customers: DataFrame, cities: DataFrame, latest: bool = False
) -> DataFrame:
    """Each customer's earliest (or latest) visit date with every visit on that date.

    The edge date is taken over all of the customer's visits, unknown cities included, before
    the city join; ties and repeated rows are all kept. Visits find their customer's edge date by
    a hash join, which holds one date per customer in memory and not the visits, as ranking them would.
    """
    name = "last_visited" if latest else "first_visited"
    edge = F.max("date_visited") if latest else F.min("date_visited")
    edges = visits.groupBy("customer_id").agg(edge.alias("date_visited"))
    hits = visits.select("customer_id", "city_id_visited", "date_visited").join(
        edges.hint("shuffle_hash"), ["customer_id", "date_visited"], "left_semi"
    )
    return (
        hits.join(_city_names(cities), "city_id_visited")
        .join(customers.select("customer_id", "customer_name", "gender", "age"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "gender",
            "age",
            "city_name",
            F.col("date_visited").alias(name),
        )
    )


def first_visit_city_counts(first_rows: DataFrame) -> DataFrame:
    """How many distinct customers made their first visit to each city name."""
    return first_rows.groupBy("city_name").agg(F.count_distinct("customer_id").alias("customers"))


# --------------------------------------------------------------------------- rankings and lateness


def city_top_visitors(visits: DataFrame, known_city_ids: DataFrame, top: int = 3) -> DataFrame:
    """Per city, the customers with the most visits, ties kept (rank at most ``top``).

    ``visit_rank`` is 1 plus the number of customers with more visits to that city. Counting
    comes first, so each window partition holds one row per (city, customer); the rank filter
    lets Spark cut every partition to its top rows before the window's shuffle.
    """
    counts = visits.groupBy(F.col("city_id_visited").alias("city_id"), "customer_id").agg(
        _rows().alias("visits")
    )
    w = Window.partitionBy("city_id").orderBy(F.desc("visits"))
    ranked = counts.withColumn("visit_rank", F.rank().over(w)).where(F.col("visit_rank") <= top)
    # Ranks are per city, so unknown cities can be dropped after ranking, on the small result.
    return ranked.join(known_city_ids.select("city_id").distinct(), "city_id", "left_semi").select(
        "city_id", "customer_id", "visits", F.col("visit_rank").cast("int")
    )


def late_arrivals(visits: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Visits recorded more than ``threshold_days`` after the visit day, with the delay in days."""
    days_late = F.datediff(F.to_date("logged_at"), F.col("date_visited"))
    return visits.select(
        "customer_id", "city_id_visited", "date_visited", "logged_at", days_late.alias("days_late")
    ).where(F.col("days_late") > threshold_days)


def longest_visit_gaps(visits: DataFrame) -> DataFrame:
    """Per customer id: the longest gap in days between consecutive distinct visit dates.

    Visits are first reduced to distinct (customer, date) pairs, so the window over one
    customer's dates holds at most one row per calendar day however many visits the customer
    has. Customers with a single visit date have no gap and are absent.
    """
    days = visits.select("customer_id", "date_visited").distinct()
    w = Window.partitionBy("customer_id").orderBy("date_visited")
    gaps = days.select(
        "customer_id",
        F.lag("date_visited").over(w).alias("previous"),
        "date_visited",
    ).where(F.col("previous").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.max(F.datediff("date_visited", "previous")).alias("longest_gap_days"),
        F.count(F.lit(1)).alias("gaps"),
    )
