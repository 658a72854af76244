"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``).

    The component is its smallest node. Each pass links a node's neighbours to the smallest of them:
    first the larger neighbours, then the smaller ones. The links end as one star for each component.
    Every pass is written to the shared folder, so a lost executor never costs more than one pass.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def with_least(links: DataFrame, name: str) -> DataFrame:
        """Links with ``least``, the smallest node among ``node`` and the nodes it links to.

        The smallest nodes are read back from a file, as Spark splits the links of a node with very
        many of them over tasks only where neither side of the join is an aggregate.
        """
        least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        return links.join(stored(least, name), "node")

    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    stars, before, turn = stored(stars, "links"), None, 0
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = with_least(both, f"least-of-all-{turn}").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        joined = with_least(stored(larger.distinct(), f"larger-{turn}"), f"least-of-larger-{turn}")
        smaller = joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        stars = stored(smaller.where("node <> other").distinct(), f"stars-{turn}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
