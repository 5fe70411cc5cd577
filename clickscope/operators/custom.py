"""Operators that run caller-supplied logic where no built-in expression fits.

Column expressions come first: every operator here accepts a ``Column`` where one makes sense
and runs it JVM-side. Python logic runs on Arrow batches (pandas), never one row per call
across the JVM boundary, and per-key logic is split so that a hot key is not one task's work:

* ``reduce_by_key`` folds each (key, seq bucket) slice and then folds the slices in order,
  which is exact for the associative two-argument functions a streaming reduce assumes;
* ``aggregate_custom`` builds accumulators per input partition (map-side combine), shuffles
  only accumulators, and merges them per key.
"""

from __future__ import annotations

import pickle
from typing import Any, Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.scans import BUCKET, SeqBuckets


def map_rows(df: DataFrame, fn: Column | Callable[[pd.DataFrame], pd.Series], out: str,
             return_type: str = "string", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One value per row from a Column, or from a vectorized function of the row's fields.

    ``fn`` as a Python callable receives a pandas DataFrame of the row fields (one Arrow batch)
    and returns a Series of the same length.
    """
    if isinstance(fn, Column):
        return df.select(*keep, fn.alias(out))
    fields = [c for c in df.columns]

    @F.pandas_udf(return_type)
    def apply(*cols: pd.Series) -> pd.Series:
        return fn(pd.concat(cols, axis=1, keys=fields))

    return df.select(*keep, apply(*[F.col(c) for c in fields]).alias(out))


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows for which the predicate holds (a Column, or a vectorized Python function)."""
    if isinstance(predicate, Column):
        return df.where(predicate)
    marked = map_rows(df, predicate, "_keep", "boolean", keep=tuple(df.columns))
    return marked.where(F.col("_keep")).drop("_keep")


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero-to-many expansion: ``fn`` maps one batch of rows to the rows it emits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def map_with_setup(df: DataFrame, setup: Callable[[int], Any],
                   per_batch: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[Any], None], schema: str) -> DataFrame:
    """Per-task map with setup before the first row and teardown after the last.

    ``setup(task_index)`` runs once per task (partition) and returns a resource that
    ``per_batch`` uses; ``teardown(resource)`` runs after the last batch, also on failure. On a
    stream this happens once per micro-batch task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx is not None else 0)
        try:
            for pdf in batches:
                yield per_batch(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def _fold_runs(batches: Iterator[pd.DataFrame], group: list[str], value_cols: list[str],
               fn: Callable[[dict, dict], dict], out_cols: list[str]) -> Iterator[pd.DataFrame]:
    """Fold consecutive rows with equal ``group`` values (input sorted by group, then order).

    A run may span Arrow batches; the open accumulator is carried from one batch to the next.
    """
    current, acc, out = None, None, []
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            g = tuple(rec[c] for c in group)
            value = {c: rec[c] for c in value_cols}
            if acc is not None and g == current:
                acc = fn(acc, value)
                continue
            if acc is not None:
                out.append({**dict(zip(group, current)), **acc})
            current, acc = g, value
        if len(out) >= 10_000:
            yield pd.DataFrame(out)[out_cols]
            out = []
    if acc is not None:
        out.append({**dict(zip(group, current)), **acc})
    if out:
        yield pd.DataFrame(out)[out_cols]


def reduce_by_key(df: DataFrame, keys: list[str], fn: Callable[[dict, dict], dict], value_cols: list[str],
                  buckets: SeqBuckets, order: str = "seq") -> DataFrame:
    """Fold each key's rows in ``order`` with an associative two-argument function.

    ``fn(a, b)`` takes two records (dicts of ``value_cols``) and returns one. Rows are laid out
    by (key, bucket) and sorted, and each task folds its runs in order; the per-slice results,
    one row each, are then laid out by key and folded in bucket order. Returns keys plus
    ``value_cols`` with the final value.
    """
    cols = list(dict.fromkeys([*keys, *value_cols]))
    schema = df.select(*cols).schema
    part_schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.LongType())])
    part_cols = [f.name for f in part_schema.fields]

    sliced = df.select(*dict.fromkeys([*cols, order])).withColumn(BUCKET, buckets.column(order))
    sorted_slices = sliced.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, order)
    partial = sorted_slices.mapInPandas(
        lambda it: _fold_runs(it, [*keys, BUCKET], value_cols, fn, part_cols), part_schema)
    sorted_partials = partial.repartition(*keys).sortWithinPartitions(*keys, BUCKET)
    return sorted_partials.mapInPandas(lambda it: _fold_runs(it, keys, value_cols, fn, cols), schema)


#: Keys whose accumulators a task holds before it hands them on.
HELD_KEYS = 100_000


def accumulate(df: DataFrame, keys: list[str], create: Callable[[], Any], add: Callable[[Any, dict], Any],
               value_cols: list[str]) -> DataFrame:
    """``keys`` and ``_acc``: pickled accumulators of parts of each key's rows, made where the rows are."""
    schema = T.StructType([*df.select(*keys).schema.fields, T.StructField("_acc", T.BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}

        def out() -> pd.DataFrame:
            rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
            accs.clear()
            return pd.DataFrame(rows, columns=schema.names)

        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                accs[k] = add(accs[k] if k in accs else create(), {c: rec[c] for c in value_cols})
            if len(accs) > HELD_KEYS:
                yield out()
        if accs:
            yield out()

    return df.select(*dict.fromkeys([*keys, *value_cols])).mapInPandas(partials, schema)


def merge_accumulators(partials: DataFrame, keys: list[str], merge: Callable[[Any, Any], Any]) -> DataFrame:
    """One accumulator for each key."""

    def both(a: dict, b: dict) -> dict:
        return {"_acc": pickle.dumps(merge(pickle.loads(a["_acc"]), pickle.loads(b["_acc"])))}

    columns = partials.columns
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        lambda batches: _fold_runs(batches, keys, ["_acc"], both, columns), partials.schema)


def accumulated_results(merged: DataFrame, keys: list[str], result: Callable[[Any], dict], out_schema: str) -> DataFrame:
    """What ``result`` makes of each key's accumulator."""

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame([{**{k: rec[k] for k in keys}, **result(pickle.loads(rec["_acc"]))} for rec in pdf.to_dict("records")])

    return merged.mapInPandas(finish, out_schema)


def aggregate_custom(df: DataFrame, keys: list[str], create: Callable[[], Any],
                     add: Callable[[Any, dict], Any], merge: Callable[[Any, Any], Any],
                     result: Callable[[Any], dict], value_cols: list[str], out_schema: str) -> DataFrame:
    """Aggregate each key with a caller accumulator (create, add, merge, result).

    Accumulators are built per input partition and key (map-side), pickled, shuffled by key
    and merged; no task ever holds a key's raw rows. ``result(acc)`` returns a dict of output
    fields (keys are added). ``merge`` must be a real merge: it combines partials.
    """
    merged = merge_accumulators(accumulate(df, keys, create, add, value_cols), keys, merge)
    return accumulated_results(merged, keys, result, out_schema)


def process_window(windowed: DataFrame, keys: list[str], aggregate: list[Column],
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over each (key, window) with its bounds and its aggregate.

    The window is aggregated incrementally with built-in aggregates (``aggregate``), then ``fn``
    sees one row per (key, window): keys, ``window_start_ms``, ``window_end_ms`` and the
    aggregate columns, one Arrow batch at a time. The rows of a window are never buffered.
    """
    agg = windowed.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggregate)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return agg.mapInPandas(run, schema)
