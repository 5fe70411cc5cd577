"""What the corpus operators share: reading a table, the word rule, and cutting lineage."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.session import checkpoint_root

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Small tables are broadcast up to this many rows; beyond it Spark joins them by shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, written out and counted: broadcast up to ``BROADCAST_ROWS`` rows, else left to Spark."""
    done = cut_lineage(df)
    return F.broadcast(done) if done.count() <= BROADCAST_ROWS else done


def record(**fields: str) -> T.StructType:
    """A struct type from names and simple types; unlike a DDL string it needs no running session."""
    kind = T.StructType()
    for name, simple in fields.items():
        kind = kind.add(name, simple)
    return kind


class Remembered(dict):
    """Values by text, all forgotten by ``make_room`` once they take more than ``limit`` bytes."""

    #: Memory of an entry besides its text and value.
    ENTRY_BYTES = 200

    def __init__(self, limit: int):
        self.limit, self.bytes = limit, 0

    def __setitem__(self, text: str, value: bytes) -> None:
        super().__setitem__(text, value)
        self.bytes += 2 * len(text) + len(value) + self.ENTRY_BYTES

    def missing(self, texts: list[str]) -> list[str]:
        """Those of ``texts`` without a value, each once. (A set's ``difference`` would read this whole table.)"""
        return [t for t in set(texts) if t not in self]

    def make_room(self) -> None:
        if self.bytes > self.limit:
            self.clear()

    def clear(self) -> None:
        super().clear()
        self.bytes = 0
