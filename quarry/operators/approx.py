"""Sketch-based estimates: distinct counts, quantiles and heavy hitters.

All three merge per-partition sketches, so a hot key costs one sketch per task, never a
collected group: HyperLogLog sketches, which hold few values as they are and grow only with
larger groups, for distinct counts and the Greenwald-Khanna summary (``percentile_approx``) for quantiles. Heavy hitters use an exact
grouped count (partially aggregated before the shuffle) and a top-k that keeps only k rows
per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A distinct-count sketch has at most 2^13 registers: a relative standard error of about 1%, which
# keeps 95% of estimates well inside a 5% error band.
DISTINCT_LOG_REGISTERS = 13
# Quantile summary accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(value: str, log_registers: int = DISTINCT_LOG_REGISTERS) -> Column:
    """Estimated number of distinct values in a group (nulls ignored).

    The sketch takes hashes, because it would ignore an empty string.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_registers))


def distinct_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``."""
    return df.groupBy(key).agg(distinct_estimate(value).alias(out))


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: tuple[float, ...],
    out_type: str,
    names: tuple[str, ...] | None = None,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row with an estimated quantile of ``column`` for each probability (nulls ignored)."""
    names = names or tuple(f"p{int(round(p * 100))}" for p in probabilities)
    est = F.percentile_approx(column, list(probabilities), accuracy)
    return df.agg(est.alias("q")).select(
        *[F.col("q")[i].cast(out_type).alias(n) for i, n in enumerate(names)]
    )


def top_k(df: DataFrame, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.desc(out), F.asc(key)).limit(k)
