"""Whitening of embeddings: uncorrelated components of equal variance, fitted on the distinct vectors.

Vectors become whole numbers first, so that sums and means are exact and equal vectors are equal. Their centred
rows lie in distributed blocks (MLlib's ``BlockMatrix``). The transpose times the blocks gives the scatter matrix,
which is as small as a vector is long; its eigenvectors are found locally, and the blocks times the whitening
matrix are the components of every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import read_table, record
from clickscope.session import run_folder

#: Most components that are returned.
COMPONENTS = 16
#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Rows of a block, and blocks that one task of the scatter product adds up.
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 16
MATRIX = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
                    ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])


def whole_numbers(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null or has an entry that is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT))


@dataclass
class Blocks:
    """Rows in blocks of up to ``BLOCK_ROWS``: ``table`` has the block's ``place`` and an array for each column."""

    table: DataFrame
    places: int
    count: int


def in_blocks(rows: DataFrame, folder: str) -> Blocks:
    """Write ``rows`` to the new ``folder``, one row for each block, and give every block its place."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, turn = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ends = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([turn]), *[pa.ListArray.from_arrays(ends, c) for c in part.columns]],
                                                 ["_task", "_turn", *batch.schema.names])
                turn += 1

    schema = record(_task="long", _turn="long")
    for field in rows.schema:
        schema = schema.add(field.name, T.ArrayType(field.dataType))
    rows.mapInArrow(gather, schema).write.parquet(folder)
    table = rows.sparkSession.read.parquet(folder)
    tasks, turns, count = table.agg(F.max("_task"), F.max("_turn"), F.count("*")).first()
    place = F.col("_turn") * ((tasks or 0) + 1) + F.col("_task")
    return Blocks(table.select(place.alias("place"), *rows.columns), ((tasks or 0) + 1) * ((turns or 0) + 1), count)


def _numbers(vectors: pa.Array) -> np.ndarray:
    """The matrix of a block's vectors."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def exact_sums(blocks: DataFrame) -> tuple[int, list[int]]:
    """How many vectors the column ``x`` of ``blocks`` holds, and the sum of each of their dimensions."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                sums = _numbers(block.values).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.array([len(block)] * len(sums))],
                                                 ["dimension", "total", "n"])

    sums = blocks.select("x").mapInArrow(add, record(dimension="long", total="long", n="long"))
    rows = sums.groupBy("dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
    return (rows[0].n if rows else 0), [r.total for r in rows]


@dataclass
class Whitening:
    """What whitening learns: number and sums of the distinct vectors, and for each component its variance,
    its share of all variance, and its column of the whitening matrix."""

    n: int
    sums: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    matrix: np.ndarray
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the vectors' distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def centred(self, blocks: Blocks) -> BlockMatrix:
        """The vectors ``x`` of ``blocks`` less their mean; blocks that are not full end in rows of zeros."""
        dimensions = len(self.sums)

        def centre(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place, block in zip(batch.column(0), batch.column(1)):
                    full = np.zeros((BLOCK_ROWS, dimensions))
                    full[:len(block)] = self.deviations(_numbers(block.values)) / self.n
                    matrix = {"type": 1, "numRows": BLOCK_ROWS, "numCols": dimensions, "values": full.ravel("F"), "isTransposed": False}
                    yield pa.RecordBatch.from_arrays([pa.array([place.as_py()]), pa.array([matrix], MATRIX)], ["place", "matrix"])

        made = blocks.table.select("place", "x").mapInArrow(centre, record(place="long").add("matrix", MatrixUDT()))
        made = made.select(F.struct("place", F.lit(0).cast("long").alias("column")).alias("at"), "matrix")
        return BlockMatrix(callMLlibFunc("createBlockMatrix", made, BLOCK_ROWS, dimensions, blocks.places * BLOCK_ROWS, dimensions),
                           BLOCK_ROWS, dimensions)

    def components(self, rows: BlockMatrix) -> BlockMatrix:
        """Whitened components of centred rows."""
        whitening = Matrices.dense(*self.matrix.shape, self.matrix.ravel("F"))
        context = SparkSession.active().sparkContext
        return rows.multiply(BlockMatrix(context.parallelize([((0, 0), whitening)], 1), *self.matrix.shape))


def scatter(rows: BlockMatrix, blocks: int) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``, added up by one task for every ``BLOCKS_A_TASK`` blocks first."""
    left, right = (m._java_matrix_wrapper._java_model for m in (rows.transpose(), rows))
    product = left.multiply(right, -(-blocks // BLOCKS_A_TASK))
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def fit_whitening(blocks: Blocks, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors ``x`` of ``blocks``; none if there is no variance.

    Directions without variance beyond rounding cannot be scaled to variance 1 and give no component.
    """
    n, sums = exact_sums(blocks.table)
    if not n:
        return None
    model = Whitening(n, np.array(sums), *[np.empty(0)] * 3)
    rows = model.centred(blocks)
    variance, vectors = np.linalg.eigh(scatter(rows, blocks.count) / n)
    variance, vectors = variance[::-1], vectors[:, ::-1]
    kept = (variance > variance[0] * len(sums) * np.finfo(float).eps)[:components].sum()
    if variance[0] <= 0 or not kept:
        return None
    model.variance, model.explained = variance[:kept], variance[:kept] / variance.sum()
    model.matrix = vectors[:, :kept] / np.sqrt(model.variance)
    model.identity_error = float(np.abs(scatter(model.components(rows), blocks.count) / n - np.eye(kept)).max())
    return model


RESULT = record(component="integer", n="long", deviation="long", whitened="double", explained="double", identity_error="double")


def whiten(vectors: DataFrame, vector: str, id_col: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: the id column, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (the sum over dimensions of (n * x - S)^2, S the sum of all distinct x),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (the largest entry
    by which the covariance of the whitened distinct vectors differs from the identity).

    Rows whose vector is null or has null or non-finite entries are left out, and so are vectors that are not as
    long as most are (of equally many, the longer stay). Repeated rows are returned one by one. Vectors without
    any variance, and an empty table, give an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    usable = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector)).alias("x")).where("size(x) > 0")
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("x") == (lengths.length if lengths else 0))
    model = fit_whitening(in_blocks(usable.select("x").distinct(), f"{folder}/distinct"), components)
    schema = T.StructType([vectors.schema[id_col], *RESULT.fields])
    if model is None:
        return spark.createDataFrame([], schema)
    rows = in_blocks(usable, f"{folder}/rows")
    whitened = callMLlibFunc("getMatrixBlocks", model.components(model.centred(rows))._java_matrix_wrapper._java_model)
    joined = rows.table.join(whitened.select(F.col("_1._1").cast("long").alias("place"), F.col("_2").alias("matrix")), "place")
    return joined.select("id", "x", "matrix").mapInArrow(lambda batches: _one_row_each(batches, model, schema.names), schema)


def _one_row_each(batches: Iterable[pa.RecordBatch], model: Whitening, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and component."""
    kept = len(model.variance)
    for batch in batches:
        for ids, block, matrix in zip(*batch.columns):
            away = model.deviations(_numbers(block.values))
            if float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0 ** 63:
                raise OverflowError("the deviation of a vector does not fit 64 bits")
            size = len(away)
            values = matrix["values"].values.to_numpy().reshape(kept, -1)[:, :size].T.ravel()
            each = pa.array(np.repeat(np.arange(size), kept))
            yield pa.RecordBatch.from_arrays([
                ids.values.take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                pa.array(np.full(size * kept, model.n)), pa.array((away ** 2).sum(axis=1)).take(each), pa.array(values),
                pa.array(np.tile(model.explained, size)), pa.array(np.full(size * kept, model.identity_error))], names)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every usable embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")
