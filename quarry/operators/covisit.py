"""Co-visitation counts: for every pair of items, how many entities visited both.

The count for a pair is the size of the intersection of the two items' visitor sets. Each entity's
distinct items are cut into blocks, and every two blocks of an entity make one row, so an entity
with very many items is shared by many tasks. A task forms the pairs of its rows with NumPy, a
bounded number at a time, and adds them up. It sends on about one row for each different pair it
saw, and Spark sums those counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import filter_join

BLOCK_ITEMS = 500
PAIRS_AT_ONCE = 4_000_000


def _counted(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """How often each pair (a, b) occurs."""
    if len(a) and min(a.min(), b.min()) >= 0 and max(a.max(), b.max()) < 2**31:
        # Both ids fit in 31 bits: one packed 64-bit code per pair is much faster to count.
        codes, counts = np.unique((a << 32) | b, return_counts=True)
        a, b = codes >> 32, codes & 0xFFFFFFFF
    else:
        pairs, counts = np.unique(np.stack([a, b], axis=1), axis=0, return_counts=True)
        a, b = pairs[:, 0], pairs[:, 1]
    return pd.DataFrame({"item_a": a, "item_b": b, "n": counts.astype("int64")})


def _block_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of the batch's block rows, at most about ``PAIRS_AT_ONCE`` at a time."""
    left, right = batch.column("left_items"), batch.column("right_items")
    left_sizes, right_sizes = (c.value_lengths().to_numpy().astype("int64") for c in (left, right))
    left_items, right_items = (c.flatten().to_numpy() for c in (left, right))
    row = np.repeat(np.arange(len(left)), left_sizes)
    place = np.arange(len(left_items)) - (np.cumsum(left_sizes) - left_sizes)[row]
    # Within one block, an item meets only the items after it.
    skipped = np.where(batch.column("same").to_numpy(zero_copy_only=False)[row], place + 1, 0)
    partners = right_sizes[row] - skipped
    first = (np.cumsum(right_sizes) - right_sizes)[row] + skipped
    ends = np.cumsum(partners)
    start = 0
    while start < len(partners):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        here = partners[start:stop]
        offsets = np.repeat(first[start:stop] - (np.cumsum(here) - here), here)
        yield np.repeat(left_items[start:stop], here), right_items[np.arange(len(offsets)) + offsets]
        start = stop


def _task_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running = pd.DataFrame({"item_a": [], "item_b": [], "n": []}, dtype="int64")
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for a, b in _block_pairs(batch):
            waiting.append(_counted(a, b))
            if sum(map(len, waiting)) > PAIRS_AT_ONCE:
                running = pd.concat([running, *waiting]).groupby(["item_a", "item_b"], as_index=False, sort=False).sum()
                waiting = []
                if len(running) > PAIRS_AT_ONCE:
                    yield pa.RecordBatch.from_pandas(running, preserve_index=False)
                    running = running.iloc[:0]
    yield pa.RecordBatch.from_pandas(pd.concat([running, *waiting]), preserve_index=False)


def co_occurrence(pairs: DataFrame, entity: str, item: str) -> DataFrame:
    """For every pair of distinct items (item_a < item_b) with a common entity, the number of
    distinct entities holding both. ``pairs`` may repeat rows."""
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_block = F.floor((F.size("items") - 1) / BLOCK_ITEMS).cast("int")

    def block(number: str) -> Column:
        return F.slice("items", F.col(number) * BLOCK_ITEMS + 1, BLOCK_ITEMS)

    blocks = (
        pairs.groupBy(F.col(entity).alias("entity"))
        .agg(F.array_sort(F.collect_set(F.col(item).cast("long"))).alias("items"))
        .where(F.size("items") > 1)
        .select("entity", "items", F.explode(F.sequence(F.lit(0), last_block)).alias("i"))
        .select("entity", "items", "i", F.explode(F.sequence("i", last_block)).alias("j"))
        .select("entity", "i", "j", block("i").alias("left_items"), block("j").alias("right_items"))
        .repartition(tasks, "entity", "i", "j")
        .select("left_items", "right_items", (F.col("i") == F.col("j")).alias("same"))
    )
    counts = blocks.mapInArrow(_task_pair_counts, "item_a bigint, item_b bigint, n bigint")
    return counts.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))


def city_pair_co_visitors(visits: DataFrame, known_city_ids: DataFrame) -> DataFrame:
    """Pairs of known city ids (city_a < city_b) and how many distinct customers visited both."""
    known = known_city_ids.select(F.col("city_id").alias("city_id_visited")).distinct()
    scoped = filter_join(visits.select("customer_id", "city_id_visited"), known, ["city_id_visited"])
    return co_occurrence(scoped, "customer_id", "city_id_visited").select(
        F.col("item_a").alias("city_a"), F.col("item_b").alias("city_b"), F.col("n").alias("customers")
    )


def top_partners(pairs: DataFrame, top: int = 3) -> DataFrame:
    """For every city of ``city_pair_co_visitors``, the partner cities sharing most customers.

    ``partner_rank`` is 1 plus the number of partners that share more; ties are all kept.
    """
    both_ways = F.array(
        F.struct(F.col("city_a").alias("city_id"), F.col("city_b").alias("partner_city_id")),
        F.struct(F.col("city_b").alias("city_id"), F.col("city_a").alias("partner_city_id")),
    )
    most_shared = Window.partitionBy("city_id").orderBy(F.desc("customers"))
    return (
        pairs.select(F.inline(both_ways), "customers")
        .withColumn("partner_rank", F.rank().over(most_shared))
        .where(F.col("partner_rank") <= top)
    )
