"""Replayed tables: files and micro-batches keep their size as the table grows."""

import os

from pyspark.sql import functions as F

from clickscope.streaming.replay import replay, run_available


def test_files_and_micro_batches_are_bounded(spark, tmp_path):
    folder = str(tmp_path / "in")
    stream = replay(spark.range(8000).withColumnRenamed("id", "seq"), folder, "seq", file_rows=250, batch_rows=1000)
    ranges = []

    def note(batch, batch_id):
        ranges.append(batch.agg(F.min("seq"), F.max("seq"), F.count("seq")).first())

    run_available(stream.writeStream.foreachBatch(note).option("checkpointLocation", str(tmp_path / "ck"))
                  .trigger(availableNow=True).start())
    files = spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()
    assert max(f["count"] for f in files) < 500 and len([f for f in os.listdir(folder) if f.startswith("part-")]) == 32
    assert len(ranges) == 8 and sum(r[2] for r in ranges) == 8000
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:]))
