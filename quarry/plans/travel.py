"""Travel reports: each job reads the travel tables of a data folder and returns one DataFrame.

Every job keeps only the rows the source's constraints would have accepted (visits without
nulls; customers with name, gender in M/F and age; cities with a name of at most 200
characters). Repeated ids are kept and join on their own. The ``*_SQL`` constants state each
report's answer in plain SQL over the same tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.validity import valid_cities, valid_customers, valid_visits
from quarry.operators import approx, covisit, travel
from quarry.operators.joins import filter_join
from quarry.operators.periods import store_summaries, visitors_of_periods
from quarry.operators.reach import reach_plan
from quarry.operators.routes import frequent_routes
from quarry.session import new_work_dir
from quarry.sources.tables import TravelTables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = TravelTables(spark, data_dir)
    return valid_visits(t.visits), valid_customers(t.customers), valid_cities(t.cities)


# Shared SQL: the valid rows of each travel table.
VALID_ROWS_SQL = """
v AS (SELECT * FROM travel_visits
      WHERE customer_id IS NOT NULL AND city_id_visited IS NOT NULL
        AND date_visited IS NOT NULL AND logged_at IS NOT NULL),
cu AS (SELECT * FROM travel_customers
       WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND gender IS NOT NULL
         AND age IS NOT NULL AND length(rtrim(customer_name, ' ')) <= 200
         AND gender IN ('M', 'F')),
ci AS (SELECT * FROM travel_cities
       WHERE city_id IS NOT NULL AND city_name IS NOT NULL AND expense IS NOT NULL
         AND length(rtrim(city_name, ' ')) <= 200)
"""


def city_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per city, most visited first."""
    v, _, ci = _inputs(spark, data_dir)
    return travel.city_visit_frequency(v, ci)


CITY_VISIT_FREQUENCY_SQL = f"""
WITH {VALID_ROWS_SQL},
f AS (SELECT city_id_visited, count(*) AS frequency FROM v GROUP BY city_id_visited)
SELECT f.city_id_visited, ci.city_name, f.frequency
FROM f JOIN ci ON ci.city_id = f.city_id_visited
ORDER BY f.frequency DESC
"""


def city_visit_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per city and calendar year."""
    v, _, ci = _inputs(spark, data_dir)
    return travel.city_visit_frequency_by_year(v, ci)


CITY_VISIT_FREQUENCY_BY_YEAR_SQL = f"""
WITH {VALID_ROWS_SQL},
f AS (SELECT CAST(year(date_visited) AS INTEGER) AS visit_year, city_id_visited,
             count(*) AS frequency
      FROM v GROUP BY 1, 2)
SELECT f.visit_year, ci.city_id, ci.city_name, f.frequency
FROM f JOIN ci ON ci.city_id = f.city_id_visited
"""


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one visit and their visit count, highest first."""
    v, cu, _ = _inputs(spark, data_dir)
    return travel.repeat_entities(v, cu)


REPEAT_VISITORS_SQL = f"""
WITH {VALID_ROWS_SQL},
n AS (SELECT customer_id, count(*) AS cities_explored_count FROM v GROUP BY customer_id
      HAVING count(*) > 1)
SELECT n.customer_id, cu.customer_name, n.cities_explored_count
FROM n JOIN cu ON cu.customer_id = n.customer_id
ORDER BY n.cities_explored_count DESC
"""


def repeat_visitors_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who visited more than one distinct city, highest first."""
    v, cu, _ = _inputs(spark, data_dir)
    return travel.repeat_entities(v, cu, distinct_cities=True)


REPEAT_VISITORS_DISTINCT_CITIES_SQL = f"""
WITH {VALID_ROWS_SQL},
n AS (SELECT customer_id, count(DISTINCT city_id_visited) AS cities_explored_count
      FROM v GROUP BY customer_id HAVING count(DISTINCT city_id_visited) > 1)
SELECT n.customer_id, cu.customer_name, n.cities_explored_count
FROM n JOIN cu ON cu.customer_id = n.customer_id
ORDER BY n.cities_explored_count DESC
"""


def city_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per city name and gender, by name then M before F."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.attribute_breakdown(v, cu, ci)


CITY_GENDER_BREAKDOWN_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT ci.city_name, cu.gender, count(*) AS count
FROM v JOIN cu ON cu.customer_id = v.customer_id JOIN ci ON ci.city_id = v.city_id_visited
GROUP BY ci.city_name, cu.gender
ORDER BY ci.city_name, CASE cu.gender WHEN 'M' THEN 0 ELSE 1 END
"""


def cities_not_visited_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and budgets of cities at least one customer never visited, cheapest first."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.incomplete_coverage(v, cu, ci)


CITIES_NOT_VISITED_BY_ALL_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT DISTINCT ci.city_name, ci.expense
FROM ci, (SELECT DISTINCT customer_id FROM cu) c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.customer_id = c.customer_id
                                    AND v.city_id_visited = ci.city_id)
ORDER BY ci.expense
"""


def cities_visited_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows that every customer has visited."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.complete_coverage(v, cu, ci)


CITIES_VISITED_BY_ALL_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT ci.city_id, ci.city_name, ci.expense FROM ci
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT customer_id FROM cu) c
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.customer_id = c.customer_id
                                      AND v.city_id_visited = ci.city_id))
"""


def customer_city_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (customer, city) pair of valid ids without a visit."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.missing_pairs(v, cu, ci)


CUSTOMER_CITY_MISSING_PAIRS_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT c.customer_id, i.city_id
FROM (SELECT DISTINCT customer_id FROM cu) c, (SELECT DISTINCT city_id FROM ci) i
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.customer_id = c.customer_id
                                    AND v.city_id_visited = i.city_id)
"""


def cities_never_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows that no visit reaches."""
    v, _, ci = _inputs(spark, data_dir)
    return travel.cities_never_visited(v, ci)


CITIES_NEVER_VISITED_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT city_id, city_name, expense FROM ci
WHERE city_id NOT IN (SELECT city_id_visited FROM v)
"""


def customers_without_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with no recorded visit."""
    v, cu, _ = _inputs(spark, data_dir)
    return travel.customers_without_visits(v, cu)


CUSTOMERS_WITHOUT_VISITS_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT customer_id, customer_name, gender, age FROM cu
WHERE customer_id NOT IN (SELECT customer_id FROM v)
"""


def customer_visit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's visits as a percentage of all visits."""
    v, cu, _ = _inputs(spark, data_dir)
    return travel.share_of_total(v, cu)


CUSTOMER_VISIT_SHARE_SQL = f"""
WITH {VALID_ROWS_SQL},
n AS (SELECT customer_id, count(*) AS n FROM v GROUP BY customer_id),
t AS (SELECT count(*) AS total FROM v)
SELECT cu.customer_name, CAST(n.n AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) AS visit_percent
FROM n JOIN cu ON cu.customer_id = n.customer_id, t
"""


def gender_visit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and percentage of visits per gender."""
    v, cu, _ = _inputs(spark, data_dir)
    return travel.gender_visit_share(v, cu)


GENDER_VISIT_SHARE_SQL = f"""
WITH {VALID_ROWS_SQL},
g AS (SELECT cu.gender, count(*) AS visits FROM v JOIN cu ON cu.customer_id = v.customer_id
      GROUP BY cu.gender)
SELECT gender, visits,
       CAST(visits AS DOUBLE) * 100.0 / CAST(sum(visits) OVER () AS DOUBLE) AS visit_percent
FROM g
"""


def city_expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city row's total visit spend and its percentage of all spend."""
    v, _, ci = _inputs(spark, data_dir)
    return travel.city_expense_share(v, ci)


CITY_EXPENSE_SHARE_SQL = f"""
WITH {VALID_ROWS_SQL},
cr AS (SELECT *, row_number() OVER () AS city_row FROM ci),
s AS (SELECT cr.city_id, cr.city_name, CAST(sum(cr.expense) AS BIGINT) AS spend
      FROM v JOIN cr ON cr.city_id = v.city_id_visited
      GROUP BY cr.city_row, cr.city_id, cr.city_name)
SELECT city_id, city_name, spend,
       CAST(spend AS DOUBLE) * 100.0 / CAST(sum(spend) OVER () AS DOUBLE) AS spend_percent
FROM s
"""


def customer_total_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total city budgets of each customer's visits, smallest first."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.total_cost(v, cu, ci)


CUSTOMER_TOTAL_EXPENSE_SQL = f"""
WITH {VALID_ROWS_SQL},
s AS (SELECT v.customer_id, CAST(sum(ci.expense) AS BIGINT) AS total_expenditure
      FROM v JOIN ci ON ci.city_id = v.city_id_visited GROUP BY v.customer_id)
SELECT cu.customer_name, s.total_expenditure
FROM s JOIN cu ON cu.customer_id = s.customer_id
ORDER BY s.total_expenditure
"""


def customer_yearly_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total city budgets per customer id and calendar year."""
    v, _, ci = _inputs(spark, data_dir)
    return travel.customer_yearly_expense(v, ci)


CUSTOMER_YEARLY_EXPENSE_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT v.customer_id, CAST(year(v.date_visited) AS INTEGER) AS visit_year,
       CAST(sum(ci.expense) AS BIGINT) AS total_expenditure
FROM v JOIN ci ON ci.city_id = v.city_id_visited
GROUP BY 1, 2
"""


def repeat_visitor_total_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat visitors with their visit count and total spend."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.repeat_visitor_total_expense(v, cu, ci)


REPEAT_VISITOR_TOTAL_EXPENSE_SQL = f"""
WITH {VALID_ROWS_SQL},
n AS (SELECT customer_id, count(*) AS visits FROM v GROUP BY customer_id HAVING count(*) > 1),
s AS (SELECT v.customer_id, CAST(sum(ci.expense) AS BIGINT) AS total_expenditure
      FROM v JOIN ci ON ci.city_id = v.city_id_visited GROUP BY v.customer_id)
SELECT n.customer_id, cu.customer_name, n.visits,
       coalesce(s.total_expenditure, 0) AS total_expenditure
FROM n JOIN cu ON cu.customer_id = n.customer_id LEFT JOIN s ON s.customer_id = n.customer_id
"""


def customer_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with the city or cities of their earliest visit and its date."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.edge_events(v, cu, ci)


CUSTOMER_FIRST_VISIT_SQL = f"""
WITH {VALID_ROWS_SQL},
m AS (SELECT customer_id, min(date_visited) AS d FROM v GROUP BY customer_id)
SELECT cu.customer_id, cu.customer_name, cu.gender, cu.age, ci.city_name,
       v.date_visited AS first_visited
FROM v JOIN m ON m.customer_id = v.customer_id AND m.d = v.date_visited
JOIN ci ON ci.city_id = v.city_id_visited
JOIN cu ON cu.customer_id = v.customer_id
"""


def customer_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with the city or cities of their latest visit and its date."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.edge_events(v, cu, ci, latest=True)


CUSTOMER_LAST_VISIT_SQL = f"""
WITH {VALID_ROWS_SQL},
m AS (SELECT customer_id, max(date_visited) AS d FROM v GROUP BY customer_id)
SELECT cu.customer_id, cu.customer_name, cu.gender, cu.age, ci.city_name,
       v.date_visited AS last_visited
FROM v JOIN m ON m.customer_id = v.customer_id AND m.d = v.date_visited
JOIN ci ON ci.city_id = v.city_id_visited
JOIN cu ON cu.customer_id = v.customer_id
"""


def first_visit_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city name, how many customers made their first visit there."""
    v, cu, ci = _inputs(spark, data_dir)
    return travel.first_visit_city_counts(travel.edge_events(v, cu, ci))


FIRST_VISIT_CITY_COUNTS_SQL = f"""
WITH f AS ({CUSTOMER_FIRST_VISIT_SQL})
SELECT city_name, count(DISTINCT customer_id) AS customers FROM f GROUP BY city_name
"""


def city_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the customers who visited it most often (rank 3 or better, ties kept)."""
    t = TravelTables(spark, data_dir)
    return travel.city_top_visitors(valid_visits(t.visits), t.cities)


CITY_TOP_VISITORS_SQL = f"""
WITH {VALID_ROWS_SQL},
n AS (SELECT city_id_visited AS city_id, customer_id, count(*) AS visits FROM v
      WHERE city_id_visited IN (SELECT city_id FROM travel_cities)
      GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY city_id ORDER BY visits DESC) AS INTEGER)
                AS visit_rank FROM n)
SELECT city_id, customer_id, visits, visit_rank FROM r WHERE visit_rank <= 3
"""


def visit_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits recorded more than 30 days after they happened."""
    v, _, _ = _inputs(spark, data_dir)
    return travel.late_arrivals(v, threshold_days=30)


VISIT_LATE_ARRIVALS_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT customer_id, city_id_visited, date_visited, logged_at,
       CAST(date_diff('day', date_visited, CAST(logged_at AS DATE)) AS INTEGER) AS days_late
FROM v WHERE date_diff('day', date_visited, CAST(logged_at AS DATE)) > 30
"""


def city_distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customers per visited city id."""
    v, _, _ = _inputs(spark, data_dir)
    return approx.distinct_per_key(v, "city_id_visited", "customer_id", "visitors")


def customer_distinct_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cities per visiting customer id."""
    v, _, _ = _inputs(spark, data_dir)
    return approx.distinct_per_key(v, "customer_id", "city_id_visited", "cities")


def customer_expense_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of total spend per customer."""
    v, _, ci = _inputs(spark, data_dir)
    totals = travel.customer_spend(v, ci)
    return approx.quantiles(totals, "total_expenditure", (0.5, 0.9, 0.99), "bigint")


def top_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most visited city ids and their visit counts."""
    v, _, _ = _inputs(spark, data_dir)
    return approx.top_k(v, "city_id_visited", 20, "visits")


def city_pair_co_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of known cities, how many distinct customers visited both."""
    t = TravelTables(spark, data_dir)
    return covisit.city_pair_co_visitors(valid_visits(t.visits), t.cities)


CITY_PAIR_CO_VISITORS_SQL = f"""
WITH {VALID_ROWS_SQL},
p AS (SELECT DISTINCT customer_id, city_id_visited AS c FROM v
      WHERE city_id_visited IN (SELECT city_id FROM travel_cities))
SELECT a.c AS city_a, b.c AS city_b, count(*) AS customers
FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.c < b.c
GROUP BY 1, 2
"""


def city_pair_co_visitors_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city, the partner cities sharing the most customers with it, ranked with ties."""
    return covisit.top_partners(city_pair_co_visitors(spark, data_dir))


CITY_PAIR_CO_VISITORS_TOP_SQL = f"""
WITH pairs AS ({CITY_PAIR_CO_VISITORS_SQL}),
both_ways AS (SELECT city_a AS city_id, city_b AS partner_city_id, customers FROM pairs
              UNION ALL SELECT city_b, city_a, customers FROM pairs)
SELECT *, rank() OVER (PARTITION BY city_id ORDER BY customers DESC) AS partner_rank
FROM both_ways QUALIFY partner_rank <= 3
"""


def customer_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visiting customer id, the longest gap in days between visit dates."""
    v, _, _ = _inputs(spark, data_dir)
    return travel.longest_visit_gaps(v)


CUSTOMER_VISIT_GAPS_SQL = f"""
WITH {VALID_ROWS_SQL},
d AS (SELECT DISTINCT customer_id, date_visited FROM v),
g AS (SELECT customer_id, date_visited - lag(date_visited) OVER (PARTITION BY customer_id ORDER BY date_visited) AS gap
      FROM d)
SELECT customer_id, CAST(max(gap) AS INTEGER) AS longest_gap_days, count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY customer_id
"""


def _visits_to_known_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TravelTables(spark, data_dir)
    return filter_join(valid_visits(t.visits), t.cities.select(F.col("city_id").alias("city_id_visited")), ["city_id_visited"])


def city_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities for service desks, each next one reaching the most customers not reached yet."""
    visits = _visits_to_known_cities(spark, data_dir)
    return reach_plan(visits.select("customer_id", F.col("city_id_visited").alias("city_id")))


def frequent_city_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of two cities or more that at least 2% of the travelling customers follow."""
    return frequent_routes(_visits_to_known_cities(spark, data_dir))


REPORT_PERIODS = ((date(2017, 12, 30), date(2022, 1, 2)), (date(2019, 2, 10), date(2019, 5, 23)), (date(2023, 7, 1), date(2023, 7, 1)))


def city_visitors_by_period_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors of each city in three periods, from stored summaries of days and months."""
    summaries = store_summaries(valid_visits(TravelTables(spark, data_dir).visits), new_work_dir(spark, "visitor-summaries"))
    return visitors_of_periods(summaries, REPORT_PERIODS)
