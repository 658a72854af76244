"""A short list of items that together reach every customer, found greedily on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

LOOKED_AT = 12


def reach_plan(visits: DataFrame, customer: str = "customer_id", item: str = "city_id", looked_at: int = LOOKED_AT) -> DataFrame:
    """Choose items one at a time, always the one that reaches most customers whom no chosen item reaches yet.

    Ties go to the smallest item. Returns step (from 1), the item, new_customers and reached_percent; it ends when
    every customer of ``visits`` is reached. Repeated visits add nothing.

    Each pass counts what every item still reaches and looks closely at the leading ones: of the customers left,
    only the number behind each combination of these items comes to the driver, at most two to the power of
    ``looked_at`` rows. What an item still reaches can only shrink, so the leading ones are chosen in order
    until one of the others might come first. Where the combinations are few, later passes look at more items
    for the same number of rows, so that fewer passes read the customers.
    """
    most, width = 2**looked_at, looked_at
    spark, folder = visits.sparkSession, new_work_dir(visits.sparkSession, "reach")
    kind = visits.schema[item].dataType
    by_customer = visits.groupBy(customer).agg(F.array_sort(F.collect_set(item)).alias("items"))
    left, steps = by_customer.groupBy("items").agg(F.count("*").alias("customers")), []
    while True:
        left.write.parquet(f"{folder}/{len(steps)}")
        left = spark.read.parquet(f"{folder}/{len(steps)}")
        reached = left.select(F.explode("items").alias("item"), "customers").groupBy("item").agg(F.sum("customers").alias("customers"))
        leading = reached.orderBy(F.desc("customers"), "item").limit(width + 1).collect()
        if not leading:
            break
        while True:
            near, other = [r["item"] for r in leading[:width]], leading[width:]
            held = F.filter("items", lambda i: i.isin(near))
            found = left.groupBy(held.alias("held")).agg(F.sum("customers").alias("customers")).limit(most + 1).collect()
            if len(found) <= most:
                break
            width = max(looked_at, width // 2)
        if len(found) <= most // 4:
            width = min(2 * width, most)
        groups = [(set(r.held), r.customers) for r in found]
        gains = {i: sum(n for items, n in groups if i in items) for i in near}
        chosen: list = []
        while True:
            best = min(near, key=lambda i: (-gains[i], i))
            if not gains[best] or (other and (-gains[best], best) > (-other[0].customers, other[0]["item"])):
                break
            chosen.append(best)
            steps.append((len(steps) + 1, best, gains[best]))
            for items, n in groups:
                if best in items:
                    gains.update((i, gains[i] - n) for i in items)
            groups = [(items, n) for items, n in groups if best not in items]
        left = left.where(~F.arrays_overlap("items", F.array(*map(F.lit, chosen)).cast(left.schema["items"].dataType)))
    total, so_far, rows = sum(gain for *_, gain in steps), 0, []
    for step, best, gain in steps:
        so_far += gain
        rows.append((step, best, gain, 100.0 * so_far / total))
    return spark.createDataFrame(rows, f"step int, {item} {kind.simpleString()}, new_customers bigint, reached_percent double")
