"""Replaying a table through a streaming job, and running bounded streams to completion.

A backfill or a test feeds history through the same streaming code that runs live. The table
is laid out as files holding consecutive ranges of its order column, with rising modification
times, so that a file source reading a fixed number of files per trigger delivers the rows in
order, one range per micro-batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickscope.session import file_system


#: Rows in one file of a replay, about. One task writes each file, so this bounds what a task reads.
FILE_ROWS = 1 << 19
#: Rows in one micro-batch of a replay, about; small tables still make several micro-batches.
BATCH_ROWS = 1 << 24
LEAST_BATCHES = 4


def replay(df: DataFrame, folder: str, order: str, files: int | None = None, file_rows: int = FILE_ROWS,
           batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` as a stream in ``order``, staged in ``folder``.

    With ``files``, there are that many files and each is a micro-batch. Else neither a file nor a micro-batch
    grows with the table: only their numbers do.
    """
    per_batch = 1
    if not files:
        rows = df.count()
        batches = max(LEAST_BATCHES, -(-rows // batch_rows))
        per_batch = max(1, -(-rows // (batches * file_rows)))
        files = batches * per_batch
    stage_replay(df, folder, order, files)
    return replay_stream(df.sparkSession, folder, df.schema, per_batch)


def stage_replay(df: DataFrame, folder: str, order: str, files: int) -> str:
    """Append ``df`` to ``folder`` as ``files`` Parquet files of consecutive ``order`` ranges.

    Equal ``order`` values land in the same file. The new files get modification times after
    every file already in ``folder``, rising with their range, so a file source lists them in
    order; files already there are left untouched, so a running stream never sees them again.
    """
    spark = df.sparkSession
    before = set(_data_files(spark, folder))
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.mode("append").parquet(folder)
    _stamp_in_order(spark, folder, before)
    return folder


def _data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    fs, path = file_system(spark, folder)
    if not fs.exists(path(folder)):
        return {}
    return {st.getPath().toString(): st.getModificationTime() for st in fs.listStatus(path(folder))
            if st.getPath().getName().startswith("part-")}


def _stamp_in_order(spark: SparkSession, folder: str, before: set[str]) -> None:
    """Give the files written since ``before`` rising modification times in name order."""
    fs, path = file_system(spark, folder)
    files = _data_files(spark, folder)
    start = max([int(time.time() * 1000)] + list(files.values())) + 1000
    for i, name in enumerate(sorted(n for n in files if n not in before)):
        fs.setTimes(path(name), start + 1000 * i, -1)


def replay_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over the staged files, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long its input takes; then make sure it is stopped."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_until_timers_fire(query: StreamingQuery, wait_ms: int) -> None:
    """For a query with processing-time timers: wait until it has taken all available input,
    keep it running ``wait_ms`` longer so the timers due after the last input fire, wait for
    one more completed micro-batch, then stop it."""

    def check() -> None:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    try:
        while query.lastProgress is None or query.status["isDataAvailable"]:
            check()
            time.sleep(0.5)
        time.sleep(wait_ms / 1000)
        seen = query.lastProgress["batchId"]
        while query.lastProgress["batchId"] <= seen + 1:
            check()
            time.sleep(0.5)
    finally:
        query.stop()
