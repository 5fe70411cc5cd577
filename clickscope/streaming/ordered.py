"""Exact arrival-order event time on a stream.

Spark's streaming watermark advances between micro-batches, so inside one micro-batch every
row sees the same watermark. The click jobs judge each click by the greatest event time of
all clicks that arrived before it. This stage restores that rule on a stream:

* each micro-batch (``foreachBatch``) is scanned in ``seq`` order with the same distributed
  prefix scan as the batch jobs, seeded with the greatest event time and ``seq`` of all earlier
  micro-batches;
* that carry is one row per micro-batch, written under the run's checkpoint folder; a
  micro-batch replayed after a failure finds its output already in place and leaves it alone;
* rows at or below the carried ``seq`` are redelivered copies and are dropped.

The classified rows go to a per-batch folder that a native streaming aggregation reads as a
file stream. Because every kept row's window lies beyond that aggregation's watermark when
its delay is ``size + d`` (a row is kept only while M - d < its window end), the native
aggregation never drops a kept row and emits each window once, when final.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import event_time as et
from clickscope.operators.scans import SeqBuckets
from clickscope.session import file_system


class ArrivalCarry:
    """Greatest event time and ``seq`` over all micro-batches before a given one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def before(self, batch_id: int) -> tuple[int | None, int | None]:
        last = read_batch(self.spark, self.folder, batch_id - 1)
        row = last.first() if last is not None else None
        return (row["max_ts"], row["max_seq"]) if row is not None else (None, None)

    def record(self, batch_id: int, max_ts: int | None, max_seq: int | None) -> None:
        row = self.spark.createDataFrame([(max_ts, max_seq)], "max_ts bigint, max_seq bigint").coalesce(1)
        write_batch(row, self.folder, batch_id)


def classify_micro_batch(batch: DataFrame, carry: ArrivalCarry, batch_id: int, order: str = "seq",
                         ts: str = "ts_ms") -> DataFrame:
    """The batch's new rows, one per ``order``, with ``progress_ms`` = greatest earlier ``ts``
    over this and all earlier micro-batches (null only for the very first row)."""
    prior_ts, prior_seq = carry.before(batch_id)
    rows = batch if prior_seq is None else batch.where(F.col(order) > F.lit(prior_seq))
    rows = rows.distinct()  # copies are equal in every column
    scanned = et.with_progress(rows, SeqBuckets.plan(rows, order=order), order=order, ts=ts)
    if prior_ts is not None:
        scanned = scanned.withColumn("progress_ms", F.greatest(F.col("progress_ms"), F.lit(prior_ts)))
    stats = rows.agg(F.max(ts), F.max(order)).first()
    carry.record(batch_id, _greatest(prior_ts, stats[0]), _greatest(prior_seq, stats[1]))
    return scanned


def _greatest(*values):
    known = [v for v in values if v is not None]
    return max(known) if known else None


def start_ordered(stream: DataFrame, run: str, emit: Callable[[DataFrame, int], None],
                  order: str = "seq", ts: str = "ts_ms", name: str | None = None):
    """Start the ordered stage: ``emit(classified_rows, batch_id)`` per micro-batch.

    ``emit`` must write once for each ``batch_id`` (``write_batch`` does); the carry lives in ``run/carry`` and the
    query checkpoint in ``run/ordered_checkpoint``.
    """
    spark = stream.sparkSession
    carry = ArrivalCarry(spark, f"{run}/carry")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            emit(classify_micro_batch(batch, carry, batch_id, order=order, ts=ts), batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/ordered_checkpoint")
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write a micro-batch's output once, to ``folder/batch_id=<id>``; returns whether it was written now.

    The files are written to a hidden folder and appear under their final name in one rename,
    so a stream that reads ``folder`` never sees half a batch. A replayed micro-batch has the
    same rows, so output that is already there stays, and no reader takes it a second time.
    """
    spark = df.sparkSession
    fs, path = file_system(spark, folder)
    done = path(f"{folder}/batch_id={batch_id}")
    if fs.exists(done):
        return False
    written = f"{folder}/_written/{uuid.uuid4().hex}"
    df.write.parquet(written)
    if not fs.rename(path(written), done):
        raise OSError(f"could not move {written} to {done}")
    return True


def write_batch_by(df: DataFrame, folder: str, key: str, batch_id: int) -> list[str]:
    """Write a micro-batch's output once, apart for each value of ``key``, to ``folder/<key>=<value>/batch_id=<id>``.

    Returns the folders of the values it has, which also hold what earlier micro-batches wrote for these.
    """
    fs, path = file_system(df.sparkSession, folder)
    written = f"{folder}/_written/{uuid.uuid4().hex}"
    df.write.partitionBy(key).parquet(written)
    values = [s.getPath().getName() for s in fs.listStatus(path(written)) if s.getPath().getName().startswith(f"{key}=")]
    for value in values:
        done = path(f"{folder}/{value}/batch_id={batch_id}")
        if not fs.exists(done):
            fs.mkdirs(done.getParent())
            if not fs.rename(path(path(written), value), done):
                raise OSError(f"could not move {written}/{value} to {done}")
    return [f"{folder}/{value}" for value in values]


def read_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The output that ``write_batch`` left for one micro-batch; none before the first."""
    return spark.read.parquet(f"{folder}/batch_id={batch_id}") if batch_id >= 0 else None
