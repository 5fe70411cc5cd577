"""Packing documents into training sequences of a fixed number of tokens, with as little left empty as possible.

Minimum bin slack fills one sequence after another: among the lengths still there, a subset-sum search over a
bitset finds the combination that fills a sequence best, and takes it away. Only lengths matter for this, and
there are no more of them than a sequence has tokens. So the search runs on a table of piece counts by length,
takes a combination as often as the counts allow, and costs the same for any number of documents. Each piece
then finds its place by its rank among the pieces of its length, without being sorted or sent anywhere.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding
from tokenizers import Tokenizer

from clickscope.llm.common import Remembered, broadcast_if_small, cut_lineage, read_table, record
from clickscope.llm.token_counts import PATTERN, SPACE, model_path

#: Tokens of a sequence, and the id that ends every document.
CAPACITY = 1024
END_ID = 2
#: Memory for the ids of words that a task has met, and bytes of ids that it hands on at once.
HELD_BYTES = 192 << 20
OUT_BYTES = 32 << 20


#: How the vocabulary writes the 256 bytes: visible characters as themselves, the others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}


@cache
def _coders(model: str) -> tuple[Tokenizer, Encoding]:
    """The model's own library, and a faster one for ordinary text with the same vocabulary, whose ids rank its merges."""
    library = Tokenizer.from_str(model)
    ranks = {bytes(map(_BYTES.__getitem__, token)): i for token, i in library.get_vocab(with_added_tokens=False).items()
             if set(token) <= _BYTES.keys()}
    specials = {t.content for t in library.get_added_tokens_decoder().values()}
    ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in specials}
    return library, Encoding("ordinary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenIds:
    """Token ids of texts as 32-bit numbers one after another, the same as the library gives.

    No token reaches across a space that follows a visible character. So texts are cut there, and each distinct
    part is coded once. A text that holds the string of a special token goes to the library whole.
    """

    def __init__(self, model: str):
        self.library, self.ordinary = _coders(model)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.odd_space = re.compile(rf"[{SPACE}\x1c-\x1f] ").search
        self.split = re.compile(rf"(?<![{SPACE}\x1c-\x1f]) ").split
        self.held = Remembered(HELD_BYTES)

    def code(self, part: str) -> bytes:
        return array("I", self.ordinary.encode_ordinary(part)).tobytes()

    def learn(self, parts: list[str]) -> None:
        for part in self.held.missing(parts):
            self.held[part] = self.code(" " + part)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.specials):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = self.split(text) if self.odd_space(text) else text.split(" ")
        self.held.make_room()
        self.learn(rest)
        return self.code(first) + b"".join(map(self.held.__getitem__, rest))


def token_pieces(docs: DataFrame, model: str, capacity: int = CAPACITY, text: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """``docs`` as token ids that end with ``END_ID``, cut into pieces that fit a sequence.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length`` and
    ``ids`` (little-endian 32-bit numbers). A document that fits is one piece; of a longer one, every piece but
    the first is full. Null texts count as empty: a single end id. Repeated rows are cut one by one, other
    columns are left out, and an empty table gives an empty result.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *record(piece="integer", start="long", length="long", ids="binary").fields])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TokenIds(model)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for row, text_ in enumerate(batch.column(1)):
                ids = coder.encode(text_.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total - (total - 1) // capacity * capacity, total + 1, capacity)]
                rows += [(row, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > OUT_BYTES:
                    yield out(batch, rows)
                    rows, held = [], 0
            if rows:
                yield out(batch, rows)

    def out(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, piece, start, length, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(ids)],
            schema.names)

    return docs.select(id_col, text).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The combination of the lengths in ``counts`` that fills ``room`` best, with the longest lengths it can have.

    Bit k of a bitset says whether some of the lengths so far add up to k. A length that is there n times enters
    as groups of 1, 2, 4... up to n, which can make any number of it.
    """
    groups, sums = [], [1]
    for length in sorted(counts):
        left, size = min(counts[length], room // length), 1
        while left:
            size = min(size, left)
            groups.append((length, size))
            sums.append((sums[-1] | sums[-1] << length * size) & (2 << room) - 1)
            left, size = left - size, size * 2
    best, chosen = sums[-1].bit_length() - 1, Counter()
    for (length, size), before in zip(reversed(groups), reversed(sums[:-1])):
        rest = best - length * size
        if rest >= 0 and before >> rest & 1:
            chosen[length] += size
            best = rest
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, longest_first: bool) -> list[tuple[int, Counter]]:
    """How often each combination of lengths is used: together they use up ``counts``.

    With ``longest_first``, every sequence starts with the longest piece left; else any combination may come.
    """
    counts, plan = dict(counts), []
    while counts:
        seed = Counter([max(counts)] if longest_first else [])
        left = {length: n - seed[length] for length, n in counts.items() if n > seed[length]}
        lengths = seed + fullest(left, capacity - sum(seed.elements()))
        times = min(counts[length] // n for length, n in lengths.items())
        plan.append((times, lengths))
        for length, n in lengths.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
    return plan


def best_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    plans = [plan_sequences(counts, capacity, first) for first in (True, False)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


class Places:
    """Where the r-th piece of each length goes."""

    #: Ranks of one length lie below this.
    RANKS = 1 << 50

    def __init__(self, plan: list[tuple[int, Counter]]):
        ranks: Counter = Counter()
        sequence, rows = 0, []
        for times, lengths in plan:
            offset = 0
            for length in lengths.elements():
                rows.append((length * self.RANKS + ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            sequence += times
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        keys = lengths * self.RANKS + ranks
        slot = np.searchsorted(self.first, keys, "right") - 1
        return self.sequence[slot] + keys - self.first[slot], self.offset[slot]


def _number(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add the task, and how many earlier pieces of the same length it has met."""
    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        order = np.argsort(length, kind="stable")
        turn = np.empty(len(length), np.int64)
        turn[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(turn + seen[length])],
            [*batch.schema.names, "_task", "_turn"])
        seen += np.bincount(length, minlength=capacity + 1)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens, given by the long column ``length``.

    The pieces of a sequence follow one another from offset 0 without gaps. Other columns pass through; those
    named ``_task``, ``_turn`` and ``_before`` are the operator's own. An empty table gives an empty result.
    """
    schema = T.StructType([*pieces.schema.fields, *record(_task="integer", _turn="long").fields])
    numbered = cut_lineage(pieces.mapInArrow(lambda batches: _number(batches, capacity), schema))
    counts = cut_lineage(numbered.groupBy("length", "_task").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    by_length = {length: n for length, n in counts.groupBy("length").agg(F.sum("n")).collect()}
    places = Places(best_plan(by_length, capacity))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    placed = F.arrow_udf(place, record(sequence_id="long", offset="long"))
    ranked = numbered.join(broadcast_if_small(before), ["length", "_task"])
    return ranked.withColumn("_place", placed("length", F.col("_turn") + F.col("_before"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence: its pieces' ids, one after another."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the sequences, with a checksum of its ids."""
    with open(model_path(tokenizer_dir), encoding="utf-8") as file:
        model = file.read()
    pieces = token_pieces(read_table(spark, data_dir, "documents"), model)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
