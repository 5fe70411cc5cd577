"""Prefix scans in arrival order, distributed.

Many click jobs need a value "over every earlier click": the greatest event time seen so far
(the watermark a click meets), a user's running count, the best click so far. A bare
``Window.orderBy("seq")`` would send the whole table to one task, and a ``partitionBy(user)``
window would send a hot user's clicks to one task. Both scans here instead cut the arrival order
into contiguous ``seq`` ranges (buckets):

1. scan inside each bucket (or each (key, bucket)) with an ordinary window, in parallel;
2. aggregate each bucket to one row and scan that small table across buckets;
3. combine the carry from earlier buckets with the in-bucket value.

The bucket table has at most ``max_buckets`` rows, which is the only thing ever broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
#: The bucket of what was carried over from earlier input; it lies before all others.
CARRIED = -2


@dataclass(frozen=True)
class SeqBuckets:
    """Contiguous ranges of an arrival-order column, balanced by row count.

    ``knots`` are approximate quantiles of the order column: segment i covers
    [knots[i], knots[i + 1]) and holds about the same share of rows as any other, whatever the
    distribution of the values (gaps, clusters, outliers). Each segment is cut into ``per``
    equal-width sub-ranges of ``steps[i]`` values. Values below the first knot or past the last
    fall into the first or last segment. A bucket number never decreases as the order value
    grows, so every bucket is one contiguous range.
    """

    knots: tuple[int, ...]
    steps: tuple[int, ...]
    per: int

    @property
    def count(self) -> int:
        return len(self.steps) * self.per

    def column(self, order: str) -> Column:
        v = F.col(order)

        # Segment number: how many inner knots lie at or below the value. A sum of comparisons
        # has no branches and stays inside whole-stage code generation.
        i = F.lit(1)
        for k in self.knots[1:-1]:
            i = i + (v >= F.lit(k)).cast("int")
        # The segment's first value and step come from constant arrays.
        start = F.element_at(F.array(*[F.lit(k) for k in self.knots[:-1]]), i)
        step = F.element_at(F.array(*[F.lit(w) for w in self.steps]), i)
        offset = v - start
        inner = ((offset - F.pmod(offset, step)) / step).cast("bigint")  # exact floor division
        bucket = (i - F.lit(1)) * F.lit(self.per) + F.least(F.lit(self.per - 1), F.greatest(F.lit(0), inner))
        # Never null (the order column is always set); a non-null key keeps Spark from adding
        # an inferred null filter on one side of a join, which would stop two branches of a
        # plan from sharing the same dedupe exchange.
        return F.coalesce(bucket.cast("bigint"), F.lit(-1).cast("bigint"))

    @staticmethod
    def equal_width(low: int, width: int, buckets: int) -> "SeqBuckets":
        """``buckets`` ranges of ``width`` values from ``low`` (one segment)."""
        return SeqBuckets((low, low + width * buckets), (width,), buckets)

    @staticmethod
    def plan(df: DataFrame, order: str = "seq", rows_per_bucket: int = 1 << 21,
             min_buckets: int | None = None, max_buckets: int = 1 << 17,
             segments: int = 64) -> "SeqBuckets":
        """Size buckets from approximate quantiles and the count of ``order`` (one aggregate).

        ``df`` may be the raw input before any dedupe: only the distribution matters. The
        bucket count lies between ``min_buckets`` (default: twice the default parallelism, so
        small inputs still spread over all cores) and ``max_buckets``.
        """
        probs = [j / segments for j in range(segments + 1)]
        stats = df.agg(F.percentile_approx(order, probs, 100 * segments).alias("q"),
                       F.count(order).alias("n")).first()
        if stats is None or not stats["n"]:
            return SeqBuckets((0, 1), (1,), 1)
        n = int(stats["n"])
        knots = sorted(set(int(k) for k in stats["q"]))
        if len(knots) == 1:
            knots.append(knots[0] + 1)
        if min_buckets is None:
            min_buckets = 2 * df.sparkSession.sparkContext.defaultParallelism
        wanted = max(1, min(max_buckets, max(min_buckets, math.ceil(n / rows_per_bucket))))
        widths = [knots[i + 1] - knots[i] for i in range(len(knots) - 1)]
        mean = (knots[-1] - knots[0]) / len(widths)
        if len(widths) == segments and max(widths) <= 2 * mean and min(widths) >= mean / 2:
            # Near-uniform values: equal-width buckets over the quantile range are balanced
            # within a factor of two, and cost the least to compute.
            return SeqBuckets.equal_width(knots[0], max(1, math.ceil((knots[-1] - knots[0] + 1) / wanted)), wanted)
        per = max(1, math.ceil(wanted / len(widths)))
        steps = tuple(max(1, math.ceil(w / per)) for w in widths)
        return SeqBuckets(tuple(knots), steps, per)


def global_running_max(df: DataFrame, value: Column, out: str, buckets: SeqBuckets,
                       order: str = "seq", inclusive: bool = False) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows of smaller ``order`` (or equal, if inclusive).

    Null for the first row when not inclusive. ``value`` may be any orderable type, structs
    included, so an arg-max is a max over ``struct(score, tiebreak, payload...)``.
    """
    end = Window.currentRow if inclusive else -1
    b = df.withColumn(BUCKET, buckets.column(order)).withColumn("_v", value)
    within = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    scanned = b.withColumn("_in", F.max("_v").over(within))
    per_bucket = b.groupBy(BUCKET).agg(F.max("_v").alias("_bmax"))
    across = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(BUCKET, F.max("_bmax").over(across).alias("_carry"))
    return (
        scanned.join(F.broadcast(carry), BUCKET, "left")
        .withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
        .drop(BUCKET, "_v", "_in", "_carry")
    )


def _encode_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a non-null value column and a null flag, so keys join by equality."""
    cols: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            default = F.lit(0).cast(dtype)
        else:
            raise TypeError(f"unsupported key type {dtype} for {k}")
        df = df.withColumn(f"_k{i}v", F.coalesce(F.col(k), default)).withColumn(f"_k{i}n", F.col(k).isNull())
        cols += [f"_k{i}v", f"_k{i}n"]
    return df, cols


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    buckets: SeqBuckets,
    within: Callable[[Window], dict[str, Column]],
    per_bucket: dict[str, Column],
    carry: Callable[[Window, Window], dict[str, Column]],
    combine: dict[str, Column],
    order: str = "seq",
    earlier: DataFrame | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Per-key prefix scan in ``order``, split over (key, bucket) so a hot key is spread out.

    ``within(w)`` gives columns computed with ``w`` = the (key, bucket) window ordered by
    ``order`` (no frame set). ``per_bucket`` aggregates each (key, bucket). ``carry(before, all_)``
    gives columns over the per-key bucket table: ``before`` frames the buckets before the current
    one, ``all_`` frames all of the key's buckets. ``combine`` computes the outputs from both.

    ``earlier`` continues the scan of earlier input, such as the micro-batches before: it has at most one row
    for each key, with the columns of ``per_bucket`` over all that input. Rows of equal ``order`` go by ``ties``.
    """
    enc, kcols = _encode_keys(df, keys)
    b = enc.withColumn(BUCKET, buckets.column(order))
    w = Window.partitionBy(*kcols, BUCKET).orderBy(order, *ties)
    scanned = b.select("*", *[c.alias(n) for n, c in within(w).items()])
    table = b.groupBy(*kcols, BUCKET).agg(*[c.alias(n) for n, c in per_bucket.items()])
    if earlier is not None:
        carried_over = _encode_keys(earlier, keys)[0].withColumn(BUCKET, F.lit(CARRIED).cast("bigint"))
        table = table.unionByName(carried_over.select(table.columns))
    key_w = Window.partitionBy(*kcols).orderBy(BUCKET)
    before = key_w.rowsBetween(Window.unboundedPreceding, -1)
    all_ = key_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = table.select(*kcols, BUCKET, *[c.alias(n) for n, c in carry(before, all_).items()])
    joined = scanned.join(carried, [*kcols, BUCKET], "inner")
    out = joined.select("*", *[c.alias(n) for n, c in combine.items()])
    return out.drop(*kcols, BUCKET, *within(w).keys(), *carry(before, all_).keys())
