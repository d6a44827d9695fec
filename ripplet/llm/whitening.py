"""Whitening of embeddings with distributed block matrices.

Centred vectors are the rows of a matrix that Spark MLlib cuts into blocks. Its transpose times itself
is the scatter matrix, as wide as a vector is long, whose eigenvectors are found on the driver. The blocks
times the eigenvectors, each divided by its standard deviation, are the whitened rows: without
correlation, and with variance 1.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.session import run_folder

ROWS_PER_BLOCK = 1024
_BLOCKS_PER_TASK = 16  # of those whose products one task adds up


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` of every component as a long; null if the vector or one of its components is
    null or not finite."""
    good = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with their place, ``index``, from 0 on without gaps. They are written once, so that every
    later step sees the same places; only one count for each task passes through the driver."""
    rows.withColumn("task_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    task, bits = F.shiftright("task_row", 33), (1 << 33) - 1
    sizes = sorted(rows.groupBy(task.alias("task")).count().collect())
    starts = np.cumsum([0] + [count for _, count in sizes])
    offsets = rows.sparkSession.createDataFrame(
        [(task, int(start)) for (task, _), start in zip(sizes, starts)], "task long, start long")
    return rows.withColumn("task", task).join(F.broadcast(offsets), "task").withColumn(
        "index", F.col("start") + F.col("task_row").bitwiseAND(F.lit(bits))).drop("task", "start", "task_row")


def _blocks(rows: DataFrame, row_count: int, width: int, rows_per_block: int) -> BlockMatrix:
    """``rows`` (index, values) as a matrix of blocks that hold whole rows."""
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, row_count, width).toBlockMatrix(rows_per_block, width)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``. The dimension that they share is split over ``splits`` tasks; otherwise one
    task would get all blocks that add up to the same result."""
    model = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every usable row and each of
    the first ``components`` principal components (fewer, if the vectors vary in fewer directions).

    A component ``c`` of a vector counts as ``floor(scale * c)``. Rows whose vector is null or holds null or
    non-finite components are left out; missing components at the end of shorter vectors are 0. The mean and
    the covariance are those of the distinct vectors, so copies don't pull them; ``n`` is the number of
    distinct vectors. ``deviation`` is the exact ``sum((n * x - S) ** 2)``, with ``S`` their sum (null beyond a long);
    ``explained`` is the component's share of the variance; ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity. Rows are kept with their ids, also null or repeated ones. Without
    rows or without any variance the result is empty.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), scaled(F.col(f"`{vector_col}`"), scale).alias("x")
                          ).where("x is not null")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    rows = numbered(rows.withColumn("x", padded), f"{folder}/rows")
    once = rows.groupBy("x").agg(F.min("index").alias("index"))
    once.write.parquet(f"{folder}/distinct")
    once = spark.read.parquet(f"{folder}/distinct")
    sums = {r["at"]: r["s"] for r in once.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(
        F.sum("c").alias("s")).collect()}
    n, row_count, total = once.count(), rows.count(), [sums[i] for i in range(len(sums))]
    names = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double"
    empty = spark.createDataFrame([], f"{names}, explained double, identity_error double")
    if n < 2 or not width:
        return empty.withColumnRenamed("id", id_col)

    from_mean = F.zip_with("x", F.lit(total), lambda x, s: n * x - s)  # n times, so exact
    centred = F.transform(from_mean, lambda d: d.cast("double") / n)
    fitted = _blocks(once.select("index", centred.alias("values")), row_count, width, rows_per_block)
    fitted.persist(StorageLevel.MEMORY_AND_DISK)
    row_blocks = -(-row_count // rows_per_block)
    splits = min(row_blocks, max(spark.sparkContext.defaultParallelism, row_blocks // _BLOCKS_PER_TASK))
    scatter = _product(fitted.transpose(), fitted, splits).toLocalMatrix().toArray()
    fitted._java_matrix_wrapper._java_model.blocks().unpersist(False)
    variance, direction = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    variance, direction = variance[::-1], direction[:, ::-1]
    found = int((variance[:components] > variance[0] * width * np.finfo(float).eps).sum()) if variance[0] > 0 else 0
    if not found:
        return empty.withColumnRenamed("id", id_col)

    turn = (direction[:, :found] / np.sqrt(variance[:found])).tolist()
    turn = _blocks(spark.createDataFrame(list(enumerate(turn)), "index long, values array<double>"), width, found, width)
    projected = _product(_blocks(rows.select("index", centred.alias("values")), row_count, width, rows_per_block),
                         turn, 1).toIndexedRowMatrix()
    values = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        "index", vector_to_array("vector").alias("y"))
    square = lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)")
    deviation = F.aggregate(from_mean, F.lit(0).cast("decimal(38,0)"),
                            lambda so_far, d: (so_far + square(d)).cast("decimal(38,0)")).try_cast("long")
    # A row at the mean has only zeros, which the matrix may leave out.
    y = F.coalesce("y", F.array_repeat(F.lit(0.0), found))
    rows.select("id", "index", deviation.alias("deviation")).join(values, "index", "left").join(
        once.select("index", F.lit(True).alias("fit")), "index", "left").select(
        "id", "deviation", "fit", y.alias("y")).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    errors = whitened.where("fit").agg(*[F.abs(F.covar_pop(F.col("y")[i], F.col("y")[j]) - float(i == j)).alias(f"{i}_{j}")
                                         for i, j in pairs]).first()
    share = F.lit([float(v) for v in variance[:found] / variance.sum()])
    return whitened.select("id", "deviation", F.posexplode("y").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", share[F.col("at")].alias("explained"), F.lit(float(max(errors))).alias("identity_error"))
