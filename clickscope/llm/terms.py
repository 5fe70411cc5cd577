"""Summing a value of each term over every document, when the terms outgrow any one machine.

Terms are counted over the whole corpus first. The frequent ones are few, by their very frequency, and go to
every task, which sums them where the text is read. Only rare terms travel to the table of all terms, so no
term is sent there by a large part of the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A term is frequent if it makes up at least 1 / FREQUENT of all terms, so at most this many are.
FREQUENT = 1_000_000
#: Distinct chunks that a task holds before it hands their terms on, or forgets them.
HELD_CHUNKS = 700_000


class Splitter:
    """How texts become terms: a text into chunks, quickly, and each distinct chunk into its terms."""

    def chunks(self, text: str) -> list[str]:
        return text.split()

    def terms(self, chunk: str) -> list[str]:
        return [chunk]


def corpus_terms(texts: DataFrame, splitter: Callable[[], Splitter]) -> DataFrame:
    """``term``, ``n``: how often each term occurs in the single text column of ``texts``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = splitter()
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            total: dict[str, int] = {}
            for chunk, times in held.items():
                for term in own.terms(chunk):
                    total[term] = total.get(term, 0) + times
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(own.chunks(text.as_py() or ""))
                if len(held) > HELD_CHUNKS:
                    yield out()
        yield out()

    return texts.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


class KnownValues:
    """Sums the values of a text's frequent terms, and lists its rare ones."""

    def __init__(self, splitter: Splitter, frequent: dict[str, tuple]):
        self.splitter, self.frequent = splitter, frequent
        #: By chunk: for each value the sum over its frequent terms, and its rare terms, if any.
        self.sums: list[dict[str, float]] = [{} for _ in next(iter(frequent.values()), (0,))]
        self.rare: dict[str, list[str]] = {}

    def learn(self, chunk: str) -> None:
        terms = self.splitter.terms(chunk)
        for place, own in enumerate(self.sums):
            own[chunk] = sum(self.frequent[t][place] for t in terms if t in self.frequent)
        if rare := [t for t in terms if t not in self.frequent]:
            self.rare[chunk] = rare

    def of_chunks(self, chunks: list[str]) -> tuple[list, dict[str, int]]:
        """Sums over the frequent terms of ``chunks``, and how often each rare term occurs."""
        if len(self.sums[0]) > HELD_CHUNKS:
            for held in (*self.sums, self.rare):
                held.clear()
        for chunk in set(chunks).difference(self.sums[0]):
            self.learn(chunk)
        rare: dict[str, int] = {}
        for chunk in filter(self.rare.__contains__, chunks):
            for term in self.rare[chunk]:
                rare[term] = rare.get(term, 0) + 1
        return [sum(map(own.__getitem__, chunks)) for own in self.sums], rare


def frequent_terms(vocabulary: DataFrame, *values: str) -> dict[str, tuple]:
    """The values of the frequent terms of ``vocabulary`` (``term``, ``n`` and more): at most ``FREQUENT``."""
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    rows = vocabulary.where(F.col("n") * FREQUENT >= total).select("term", *values)
    return {term: tuple(rest) for term, *rest in rows.toLocalIterator()}


def sum_rare_terms(rows: DataFrame, vocabulary: DataFrame, heads: list[str], sums: dict[str, Column]) -> DataFrame:
    """One row for each ``row``: its ``heads`` and the ``sums`` over its rare terms.

    ``rows`` holds a row with ``heads`` (numbers, null elsewhere) for each document, and one with ``term`` and
    ``times`` for each of its rare terms. ``sums`` are expressions over ``times`` and the columns of
    ``vocabulary``. The first has a term that no text can hold, so that these rows spread over all tasks.
    """
    joined = rows.join(vocabulary, "term", "left")
    return joined.groupBy("row").agg(*[F.max(c).alias(c) for c in heads],
                                     *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])


def term_rows(number: int, rare: dict[str, int]) -> tuple[list, list, list]:
    """The ``row``, ``term`` and ``times`` values of one document, its own row first."""
    return [number] * (len(rare) + 1), [f"\0{number}", *rare], [0, *rare.values()]
