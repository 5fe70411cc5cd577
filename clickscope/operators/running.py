"""Keyed running aggregates in arrival order: the batch form of per-key state.

A streaming job that keeps per-user state emits one result per click. Over a table the same
trace is a prefix scan per key in ``seq`` order, which ``keyed_scan`` spreads over
(key, seq-bucket) tasks, so one user holding a third of all clicks still runs in parallel.
Final forms (one row per key) are plain aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.scans import SeqBuckets, global_running_max, keyed_scan

_ALL = (Window.unboundedPreceding, Window.currentRow)


def running_count(clicks: DataFrame, keys: list[str], buckets: SeqBuckets, out: str = "clicks",
                  total: str | None = None, order: str = "seq", earlier: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = number of the key's rows with ``order`` <= this row's (1, 2, ..., n).

    With ``total`` set, also add the key's row count over the whole input. ``earlier`` (the keys and ``n``) tells
    how many rows of each key came before this input; they count too.
    """
    def carry_cols(before: Window, all_: Window) -> dict[str, Column]:
        cols = {"_scan_before": F.coalesce(F.sum("_scan_n").over(before), F.lit(0))}
        if total:
            cols["_scan_total"] = F.sum("_scan_n").over(all_)
        return cols

    combine = {out: (F.col("_scan_pos") + F.col("_scan_before")).cast("bigint")}
    if total:
        combine[total] = F.col("_scan_total").cast("bigint")
    return keyed_scan(
        clicks, keys, buckets,
        within=lambda w: {"_scan_pos": F.row_number().over(w)},
        per_bucket={"_scan_n": F.count(F.lit(1))},
        carry=carry_cols,
        combine=combine,
        order=order,
        earlier=None if earlier is None else earlier.withColumnRenamed("n", "_scan_n"),
    )


def running_sum(df: DataFrame, keys: list[str], value: str, buckets: SeqBuckets, out: str, order: str = "seq") -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one."""
    return keyed_scan(
        df, keys, buckets,
        within=lambda w: {"_scan_sum": F.sum(value).over(w.rowsBetween(*_ALL))},
        per_bucket={"_scan_part": F.sum(value)},
        carry=lambda before, all_: {"_scan_before": F.coalesce(F.sum("_scan_part").over(before), F.lit(0))},
        combine={out: F.col("_scan_sum") + F.col("_scan_before")},
        order=order,
    )


def running_max_first(clicks: DataFrame, keys: list[str], buckets: SeqBuckets,
                      value: str = "ts_ms", first: str = "url", order: str = "seq") -> DataFrame:
    """Keyed running max of ``value`` that keeps the other field from the key's first row.

    Adds ``first_<first>`` (the ``first`` field of the key's smallest-``order`` row, null if it
    is null) and ``max_<value>`` (greatest ``value`` over the key's rows so far).
    """
    return keyed_scan(
        clicks, keys, buckets,
        within=lambda w: {"_mx": F.max(value).over(w.rowsBetween(*_ALL))},
        per_bucket={"_bmx": F.max(value), "_bfirst": F.min_by(first, order)},
        carry=lambda before, all_: {
            "_cmx": F.max("_bmx").over(before),
            "_first": F.first("_bfirst").over(all_),
        },
        combine={f"first_{first}": F.col("_first"), f"max_{value}": F.greatest("_mx", "_cmx")},
        order=order,
    )


def best_click(ts: str = "ts_ms", order: str = "seq", payload: tuple[str, ...] = ("url",)) -> Column:
    """Orderable struct whose max is the click with the greatest ``ts``, the earliest on ties."""
    return F.struct(F.col(ts).alias("ts"), (-F.col(order)).alias("neg_order"),
                    F.col(order).alias("order"), *[F.col(p) for p in payload])


def running_max_by(clicks: DataFrame, keys: list[str], buckets: SeqBuckets, ts: str = "ts_ms",
                   order: str = "seq", out: str = "best") -> DataFrame:
    """Add ``out``: the key's click so far with the greatest ``ts``, earliest arrival on ties."""
    return keyed_scan(
        clicks.withColumn("_cand", best_click(ts, order)), keys, buckets,
        within=lambda w: {"_bw": F.max("_cand").over(w.rowsBetween(*_ALL))},
        per_bucket={"_bb": F.max("_cand")},
        carry=lambda before, all_: {"_cb": F.max("_bb").over(before)},
        combine={out: F.greatest("_bw", "_cb")},
        order=order,
    ).drop("_cand")


def row_record(fields: tuple[str, ...] = ("url", "ts_ms"), order: str = "seq") -> Column:
    """A row as a struct that starts with its order, so that the greatest is the last."""
    return F.struct(F.col(order).alias("order"), *[F.col(f) for f in fields])


def previous_row(clicks: DataFrame, keys: list[str], buckets: SeqBuckets,
                 fields: tuple[str, ...] = ("url", "ts_ms"), order: str = "seq",
                 out: str = "prev", earlier: DataFrame | None = None, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: struct(order, *fields) of the key's previous row in ``order``, or null.

    Rows of equal ``order`` go by ``ties``, which must then be the first of ``fields``.

    ``earlier`` (the keys and ``last``, such a struct) has the last row of each key before this input.
    """
    rec = row_record(fields, order)
    return keyed_scan(
        clicks.withColumn("_rec", rec), keys, buckets,
        within=lambda w: {"_lag": F.lag("_rec").over(w)},
        # The record leads with the order column, so the max is the bucket's last row.
        per_bucket={"_last": F.max("_rec")},
        carry=lambda before, all_: {"_cprev": F.max("_last").over(before)},
        combine={out: F.coalesce("_lag", "_cprev")},
        order=order,
        earlier=None if earlier is None else earlier.withColumnRenamed("last", "_last"),
        ties=ties,
    ).drop("_rec")


def leader_trace(counted: DataFrame, buckets: SeqBuckets, key: str = "user", count: str = "clicks",
                 order: str = "seq") -> DataFrame:
    """Add ``leader``: over all rows so far, the one with the greatest running count, the
    newest on ties (a global prefix arg-max in arrival order)."""
    cand = F.struct(F.col(count).alias("count"), F.col(order).alias("order"), F.col(key).alias("key"))
    return global_running_max(counted, cand, "leader", buckets, order=order, inclusive=True)


def groups_of_n(counted: DataFrame, keys: list[str], n: int, count: str = "clicks") -> DataFrame:
    """Number consecutive, non-overlapping groups of ``n`` rows per key from a running count."""
    return counted.withColumn("group_no", F.expr(f"(`{count}` - 1) div {int(n)} + 1"))
