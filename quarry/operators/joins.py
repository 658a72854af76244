"""Joins that share a hot key between tasks.

``filter_join`` keeps or drops the rows of a large table by a set of keys. The key set is written
first, so Spark knows its size when it plans the join: it broadcasts a small set, and otherwise
shuffles both sides plainly, which lets adaptive execution split a hot key's partition. (It can't
when one side is the output of an aggregation.) ``salted_inner_join`` is for streams, where
adaptive execution doesn't run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

SALT_BUCKETS = 32
_SALT = "_salt"


def row_salt(columns: list[str], buckets: int = SALT_BUCKETS) -> Column:
    """A bucket number in [0, buckets) computed from a row's columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets))


def salted_inner_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    salt: Column | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join where each small row is repeated once per bucket and each big row meets
    only its own bucket's copy, so the result equals the plain join while a hot key of ``big``
    is shared by ``buckets`` tasks. Useful where adaptive execution is unavailable, such as the
    stream-static joins of a streaming query."""
    chosen = row_salt(big.columns, buckets) if salt is None else salt
    salted = big.withColumn(_SALT, chosen.cast("long"))
    spread = small.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
    )
    return salted.join(spread, [*keys, _SALT]).drop(_SALT)


def filter_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """``big`` rows with (``left_semi``) or without (``left_anti``) a matching key in ``small``.

    The distinct keys are computed once, into a folder under the shared checkpoint folder.
    """
    spark = big.sparkSession
    folder = new_work_dir(spark, "keys")
    small.select(*keys).distinct().write.parquet(folder)
    return big.join(spark.read.parquet(folder), keys, how)
