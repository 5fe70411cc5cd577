"""Session settings the jobs rely on, and where jobs keep their durable scratch data.

Every job works on epoch milliseconds, so results do not depend on the session time zone,
except text rendering, which takes an explicit zone. Jobs still pin the session zone to UTC so
that timestamp columns they return print the same everywhere.

Durable scratch data (stream checkpoints, lineage cuts, sink folders) goes under the folder that
the cluster names in ``spark.checkpoint.dir``. It must be a shared file system on a cluster; a
machine-local folder would lose state with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and make keyed streaming state spill to RocksDB."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: jobs that cut lineage or keep stream state must not fall
    back to a local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that keep state or cut lineage"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, folder: str):
    """The file system that holds ``folder``, and the constructor of its paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
