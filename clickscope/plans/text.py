"""Word-count jobs over lines of text, and reading text files as a table or a stream.

Tokens follow String.split(" "): lines split on U+0020 only, leading and inner empty tokens
kept, trailing ones dropped; no case folding or normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import split_on_space
from clickscope.session import prepare
from clickscope.sinks import files
from clickscope.sources.lines import read_text_lines


def tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token: the line's columns plus ``pos`` (0-based) and ``word``."""
    return lines.select("*", F.posexplode(split_on_space(F.col(line))).alias("pos", "word"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each token; partial counts combine before the shuffle."""
    words = lines.select(F.explode(split_on_space(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its id and its text, unchanged."""
    prepare(spark)
    return read_text_lines(spark, data_dir).select("line_id", F.col("line").alias("value"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split into tokens on single spaces, one row per token with its position."""
    prepare(spark)
    t = tokens(read_text_lines(spark, data_dir).select("line_id", "line"))
    return t.select("line_id", F.col("pos").cast("int"), "word")


def batch_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total occurrences of each token over all lines (written to ``out_dir`` if given)."""
    prepare(spark)
    counts = word_counts(read_text_lines(spark, data_dir).select("line"))
    if out_dir:
        files.write_table(counts, out_dir)
    return counts


def running_word_count(spark: SparkSession, data_dir: str, piece: int = 100_000) -> DataFrame:
    """Every intermediate count of the keyed running word count: a word seen n times gives
    1, 2, ..., n. The set of rows does not depend on arrival order, so it is generated from
    the final counts; no word's occurrences are ever sorted together. A frequent word's counts
    are made in runs of ``piece``, dealt over all tasks."""
    counts = batch_word_count(spark, data_dir)
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("word_count"), F.lit(piece).cast("bigint")))
    runs = counts.select("word", "word_count", first.alias("first"))
    dealt = runs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word", "first")
    last = F.least(F.col("word_count"), F.col("first") + F.lit(piece - 1))
    return dealt.select("word", F.explode(F.sequence(F.col("first"), last)).alias("running_count"))


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct tokens from one HyperLogLog sketch (about 0.4% relative
    error at the default), built per task and merged."""
    prepare(spark)
    words = read_text_lines(spark, data_dir).select(F.explode(split_on_space(F.col("line"))).alias("word"))
    # sketches skip empty strings, and the empty token counts as a word
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("word")), lg_k))
    return words.agg(estimate.cast("bigint").alias("distinct_words_estimate"))
