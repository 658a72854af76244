"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a repetition rate, and every document is taken
``floor(rate)`` times plus once more with a probability equal to the rest of the rate. That last
draw comes from a hash of the document's id, so reruns agree and no text is shuffled. Of a fixed
number of hash seeds, each source uses the one whose draws come closest to its target; with few or
very uneven documents a single seed can miss it by far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import unit_hash, word_count

WEIGHTS = (5, 2, 1)
SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source, for a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``max_repeats`` times its source's size. What is cut off there goes to
    the other sources by weight: every target is the smaller of its limit and one common level
    times its weight. The windows see one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = rows.withColumn("level", (budget - spent) / open_weight)
    # The level rises while sources reach their limit and falls once one that doesn't counts as full.
    common = F.max("level").over(everything)
    return rows.withColumn("target", F.least("limit", common * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """Every row of ``docs`` with its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null or blank text has size 0. Null is a source of its own. Rows with equal ids draw alike.
    Columns of ``docs`` with one of the new names are replaced.
    """
    new = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c not in new]
    sized = docs.select(*kept, word_count(F.col(text_col)).alias("size"))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sizes, weights, share, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"), (rate - F.floor(rate)).alias("_rest")
    )
    drawn = F.array(*[F.sum(F.when(unit_hash(seed + k, F.col(id_col)) < F.col("_rest"), F.col("size")).otherwise(0)) for k in range(SEEDS)])
    missed = F.transform("_drawn", lambda words: F.abs(words - F.col("_rest") * F.col("source_size")))
    seeds = (
        sized.join(targets, sized[source_col].eqNullSafe(targets["_source"]))
        .groupBy("_source", "source_size", "target", "_whole", "_rest")
        .agg(drawn.alias("_drawn"))
        .withColumn("_seed", (F.array_position(missed, F.array_min(missed)) - 1 + seed).cast("int"))
        .drop("_drawn")
    )
    extra = F.shiftrightunsigned(F.xxhash64("_seed", F.col(id_col)), 11) / F.lit(float(2**53)) < F.col("_rest")
    return (
        sized.join(seeds, sized[source_col].eqNullSafe(seeds["_source"]), "left")
        .withColumn("copies", F.col("_whole") + extra.cast("long"))
        .select(*kept, *new)
    )


def repeat_documents(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each row ``copies`` times, in the given columns."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
