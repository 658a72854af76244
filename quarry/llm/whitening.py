"""Whitening of embeddings with distributed block matrices.

Vectors are held as whole numbers, 64 steps to a unit, so that their sums are exact however the rows are
spread. The covariance is that of the distinct vectors, so copies don't pull it towards themselves.

Rows are centred and laid into blocks of a ``BlockMatrix``. Its product with its own transpose is the
scatter matrix, whose eigenvectors are found on the driver, and its product with the whitening matrix
projects the rows. Spark gives each block of a product to one task. So that many tasks share the work,
the blocks of rows are dealt over several columns of blocks instead of being stacked in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.session import new_work_dir

STEPS = 64
# Keeps all usual coordinates above zero.
SHIFT = 1_000_000
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """Whitened rows and how the distinct vectors spread.

    ``rows`` has the id, ``deviation`` (the sum over all dimensions of (count * x - sum)^2, exact) and
    ``whitened``, one number for each component. Components go by falling ``variances``.
    """

    rows: DataFrame
    count: int
    variances: list[float]
    total_variance: float
    identity_error: float


def whole_steps(vector: Column) -> Column:
    """The vector as whole numbers; null if it, or one of its entries, is null or not finite."""
    numbers = vector.cast("array<double>")
    usable = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda c: F.floor(c * STEPS) + SHIFT))


def _blocks_task(count: int, sums: np.ndarray):
    """Lay rows into blocks of centred vectors, column by column as MLlib keeps them."""

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, fits = batch.column(0), batch.column(2)
        scaled = count * batch.column(1).flatten().to_numpy().reshape(len(batch), -1) - sums
        largest = int(np.abs(scaled).max())
        exact = scaled if largest**2 * len(sums) < 1 << 63 else scaled.astype(object)
        deviation = pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0))
        whole = pa.array([0, len(batch)], pa.int32())
        columns = [pa.ListArray.from_arrays(whole, x) for x in (ids, deviation, fits)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([(scaled / count).tobytes("F")], pa.binary())], ["ids", "deviations", "fits", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                yield block(batch.slice(at, BLOCK_ROWS))

    return run


def _block_matrix(blocks: DataFrame, columns: int, dims: int, height: int, column_of, fit_only: bool) -> BlockMatrix:
    """The blocks as one matrix. Block b stands in row b and column ``column_of(b)`` of the grid."""

    def placed(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.frombuffer(row.vectors).reshape(dims, -1)
        if fit_only:
            values = values * np.array(row.fits)
        return (row.block, column_of(row.block)), DenseMatrix(values.shape[1], dims, values.ravel())

    return BlockMatrix(blocks.select("block", "vectors", "fits").rdd.map(placed), BLOCK_ROWS, dims, height * BLOCK_ROWS, columns * dims)


def _gram_task(size: int):
    """Sums of products between the whitened components of the distinct vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    return run


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Project vectors on their first principal components, each scaled to a variance of one.

    Rows whose vector is null, empty, or holds a null or a number that isn't finite are left out, and so are
    those with another length than most distinct vectors. Rows with equal ids all stay. Components without any
    variance are left out, so a table with fewer than two distinct vectors gives no rows.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    points = vectors.select(vectors[id_col].alias("id"), whole_steps(vectors[vector_col]).alias("x")).where("x is not null")
    points = stored(points.withColumn("point", F.monotonically_increasing_id()), "points")
    distinct = stored(points.groupBy("x").agg(F.min("point").alias("point")), "distinct")
    spread = distinct.select(F.size("x").alias("dims"), F.posexplode("x")).groupBy("dims", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")).collect()
    kind = vectors.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_col)
    if not spread:
        return Whitening(nothing, 0, [], 0.0, 0.0)
    count, dims = max((r.n, r.dims) for r in spread)
    sums = np.array([r.total for r in sorted(spread, key=lambda r: r.pos) if r.dims == dims], np.int64)

    firsts = distinct.select("point", F.lit(True).alias("first"))
    marked = points.where(F.size("x") == dims).join(firsts, "point", "left").select("id", "x", F.col("first").isNotNull().alias("fit"))
    blocks = marked.mapInArrow(_blocks_task(count, sums), f"ids array<{kind}>, deviations array<decimal(38,0)>, fits array<boolean>, vectors binary")
    blocks = stored(blocks.withColumn("place", F.monotonically_increasing_id()), "blocks")
    # Blocks are numbered without gaps: those of earlier tasks come first.
    task = F.shiftright("place", 33)
    held = sorted(blocks.groupBy(task.alias("task")).count().collect())
    before = dict(zip((r.task for r in held), np.cumsum([0, *(r["count"] for r in held)]).tolist()))
    height, side = sum(r["count"] for r in held), max(1, isqrt(blocks.rdd.getNumPartitions()))
    numbered = blocks.withColumn("block", (F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[task] + F.col("place").bitwiseAND((1 << 33) - 1)).cast("int"))

    dealt = _block_matrix(numbered, side, dims, height, lambda b: b % side, fit_only=False)
    fitted = _block_matrix(numbered, side, dims, height, lambda b: b // side % side, fit_only=True)
    parts = dealt.transpose().multiply(fitted).blocks.map(lambda part: part[1].toArray())
    covariance = parts.treeReduce(np.add) / count
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > variances[-1] * dims * np.finfo(float).eps]
    if not kept:
        return Whitening(nothing, count, [], float(np.trace(covariance)), 0.0)
    size, scale = len(kept), (axes[:, kept] / np.sqrt(variances[kept])).ravel("F")
    projection = spark.sparkContext.parallelize([((k, k), DenseMatrix(dims, size, scale)) for k in range(side)])
    whitened = dealt.multiply(BlockMatrix(projection, dims, size, side * dims, side * size)).blocks
    rows = whitened.map(lambda part: (part[0][0], part[1].toArray().tolist()))
    projected = stored(spark.createDataFrame(rows, "block int, whitened array<array<double>>"), "whitened")

    each = numbered.drop("vectors").join(projected, "block").select(F.inline(F.arrays_zip("ids", "deviations", "fits", "whitened")))
    gram = each.where("fits").select("whitened").mapInArrow(_gram_task(size), "place int, total double").groupBy("place").sum("total").collect()
    error = max(abs(total / count - (place % (size + 1) == 0)) for place, total in gram)
    result = each.select(F.col("ids").alias(id_col), F.col("deviations").alias("deviation"), "whitened")
    return Whitening(result, count, variances[kept].tolist(), float(np.trace(covariance)), float(error))
