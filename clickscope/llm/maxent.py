"""Scoring texts with a hashed maximum-entropy language model.

Tokens are the leaves of a binary tree. The probability of a token is that of every turn on the way to its leaf,
given the tokens before it: the last token, the last two together, and the one before the last (a skip feature).
Each turn is a softmax over two classes of tokens, with a weight for each pair of turn and feature; the pairs are
hashed. Without weights, turns go by the corpus counts. Weights are trained by gradient steps in every task, on
each text once, and averaged.

Each frequent token has a leaf of its own. Rare ones share leaves, a few to each, and are told apart there by
their counts. Leaves and weights grow with the vocabulary up to what a task can hold; beyond that, more tokens
share a leaf and more features a weight. The counts always cover all tokens.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import terms
from clickscope.llm.common import WORD, cut_lineage, lower_ascii, read_table, record, text_or_empty
from clickscope.llm.terms import HELD_CHUNKS, KnownValues, Splitter, corpus_terms, frequent_terms, sum_rare_terms, term_rows

#: The token after the last word of a text. No word is empty.
END = ""
#: Rare tokens to a leaf, on average at most, as long as MOST_SHARED leaves suffice. Those with the same last letters
#: lie in one part of 1 / PARTS of the leaves.
LEAF_TOKENS, PARTS, MOST_SHARED = 4, 16, 2**20
ENDING = 2
#: Weights for each distinct token, and the fewest and most weights, as powers of two.
TOKEN_WEIGHTS, LEAST_BITS, MOST_BITS = 4, 18, 24
#: The step of a weight with many uses. ``DAMPING`` makes the first steps small, so that a feature seen once or twice says little.
RATE, DAMPING = 0.3, 1
#: Tokens in one gradient step.
STEP_TOKENS = 4096
#: Weights in one row when they are averaged.
CHUNK = 2**15
FOLDS, HELD_OUT_FOLD = 7, 2

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Words(Splitter):
    """Words of a text, and the end."""

    def __init__(self):
        self.find = re.compile(WORD).findall

    def chunks(self, text: str) -> list[str]:
        return [*self.find(text), END]


def shared_leaf(term: Column, shared: int) -> Column:
    """The place of a rare token among the ``shared`` leaves, as in ``Contexts``."""
    ending = F.crc32(F.substring(term, -ENDING, ENDING).cast("binary"))
    return (ending + F.crc32(term.cast("binary")) % (shared // PARTS)) % shared


class Tree:
    """Splits leaves, in their order, into halves of about equal mass, down to single leaves.

    A turn has the number of the first leaf on its right side.
    """

    def __init__(self, masses: np.ndarray):
        self.logs = np.log10(masses)
        total = np.r_[0.0, np.cumsum(masses)]
        #: The next turn to the left and right of each, 0 at a leaf; the first turn stands at 0.
        self.next = np.zeros(2 * len(masses), np.int32)
        #: Log odds of going right, by mass.
        self.lean = np.zeros(len(masses), np.float32)
        low, high, slot = np.array([0]), np.array([len(masses)]), np.array([0])
        while (more := high - low > 1).any():
            low, high, slot = low[more], high[more], slot[more]
            half = (total[low] + total[high]) / 2
            turn = np.searchsorted(total, half)
            turn -= half - total[turn - 1] < total[turn] - half
            turn = np.clip(turn, low + 1, high - 1)
            self.next[slot] = turn
            self.lean[turn] = np.log((total[high] - total[turn]) / (total[turn] - total[low]))
            low, high, slot = np.r_[low, turn], np.r_[turn, high], np.r_[2 * turn, 2 * turn + 1]

    def turns(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All turns on the way to ``leaves``: the place in ``leaves``, the turn, and whether it goes right."""
        place, turn = np.arange(len(leaves), dtype=np.int32), np.full(len(leaves), self.next[0])
        found = []
        while len(place):
            right = leaves >= turn
            found.append((place, turn, right))
            turn = self.next[2 * turn + right]
            more = np.flatnonzero(turn)
            place, turn, leaves = place[more], turn[more], leaves[more]
        return tuple(map(np.concatenate, zip(*found)))


class Contexts(dict):
    """Turns tokens into leaves and hashed features; remembers the code of each token."""

    def __init__(self, own: dict[str, int], shared: int):
        self.own, self.shared = own, shared

    def __missing__(self, token: str) -> int:
        """The token's hash and, in the lowest 32 bits, its leaf."""
        digest = crc32(token.encode())
        leaf = self.own.get(token)
        if leaf is None:
            leaf = len(self.own) + (crc32(token[-ENDING:].encode()) + digest % (self.shared // PARTS)) % self.shared
        code = self[token] = digest << 32 | leaf
        return code

    def of_texts(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves, features (three for each token) and where each text starts."""
        if len(self) > HELD_CHUNKS:
            self.clear()
        sizes = [len(t) for t in texts]
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, sum(sizes))
        starts = np.cumsum([0, *sizes[:-1]])
        last = (np.r_[codes[:1], codes[:-1]] >> np.uint64(32)) + np.uint64(1)
        last[starts] = 0
        before = np.r_[last[:1], last[:-1]]
        before[starts] = 0
        mixed = np.stack([(last + np.uint64(1)) * _MIX[0], (last * _MIX[1] ^ before * _MIX[2]) * _MIX[0] + _MIX[2], (before + np.uint64(3)) * _MIX[1]])
        return (codes & np.uint64(0xFFFFFFFF)).astype(np.int32), (mixed >> np.uint64(32)).astype(np.uint32), starts


class Model:
    """The tree and the weights of its turns, 2^k of them."""

    def __init__(self, tree: Tree, weights: np.ndarray):
        self.tree, self.weights = tree, weights
        self.shift = np.uint32(33 - len(weights).bit_length())

    def odds(self, leaves: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each turn: its token, whether it goes right, the log odds of that, and its weights' rows."""
        place, turn, right = self.tree.turns(leaves)
        mixed = turn.astype(np.uint32) * np.uint32(0x9E3779B1)
        rows = np.stack([(own[place] + mixed) >> self.shift for own in features]).astype(np.int64)
        odds = self.tree.lean[turn]
        for own in rows:
            odds += self.weights[own]
        return place, right, odds, rows

    def log_probabilities(self, leaves: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each token's turns."""
        place, right, odds, _ = self.odds(leaves, features)
        return np.bincount(place, -np.logaddexp(0, np.where(right, -odds, odds)), len(leaves))

    def gradient_step(self, squares: np.ndarray, leaves: np.ndarray, features: np.ndarray) -> None:
        """One adaptive step on a batch of tokens, in place."""
        _, right, odds, rows = self.odds(leaves, features)
        slope = 1 / (1 + np.exp(-odds)) - right.astype(np.float32)
        # Sorting rows and places as one number is much faster than argsort.
        order = np.sort((rows << 32 | np.arange(len(slope))).ravel())
        rows = order >> 32
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        rows = rows[starts]
        total = np.add.reduceat(slope[order & 0xFFFFFFFF], starts)
        known = squares[rows] + total * total
        squares[rows] = known
        self.weights[rows] -= np.float32(RATE) * total / np.sqrt(known + np.float32(DAMPING))


def _grouped(texts: Iterable[list[str]], size: int) -> Iterator[list[list[str]]]:
    """Texts in groups of about ``size`` tokens."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _averaged(rows: pa.Table) -> pa.Table:
    """Weights of one chunk, each task's counted by its squared slopes."""
    total, squares = np.zeros(CHUNK, np.float32), np.zeros(CHUNK, np.float32)
    for weights, own in zip(rows["weights"], rows["squares"]):
        gained = np.frombuffer(own.as_buffer(), np.float16).astype(np.float32) ** 2
        total += gained * np.frombuffer(weights.as_buffer(), np.float16)
        squares += gained
    mean = np.divide(total, squares, out=total, where=squares > 0)
    return pa.table({"chunk": rows["chunk"][:1], "weights": [mean.astype(np.float16).tobytes()]})


def weight_bits(distinct: int) -> int:
    """How many weights so many distinct tokens get, as a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(TOKEN_WEIGHTS * max(1, distinct)))))


def train(texts: DataFrame, tree: Broadcast, bits: int) -> np.ndarray:
    """``2**bits`` weights, as half floats, from the column ``text`` (A-Z lower-cased)."""
    schema = record(chunk="long", weights="binary", squares="binary")

    def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, shared = tree.value
        model, squares = Model(known, np.zeros(2**bits, np.float32)), np.zeros(2**bits, np.float32)
        contexts, words = Contexts(own, shared), Words()
        for group in _grouped((words.chunks(t.as_py()) for b in batches for t in b.column(0)), STEP_TOKENS):
            leaves, features, _ = contexts.of_texts(group)
            for at in range(0, len(leaves), STEP_TOKENS):
                model.gradient_step(squares, leaves[at:at + STEP_TOKENS], features[:, at:at + STEP_TOKENS])
        for chunk, at in enumerate(range(0, 2**bits, CHUNK)):
            gained = squares[at:at + CHUNK]
            if gained.any():  # as half floats, and roots of the squares, which fit into these
                sent = [values.astype(np.float16).tobytes() for values in (model.weights[at:at + CHUNK], np.sqrt(gained))]
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), *(pa.array([v], pa.binary()) for v in sent)], schema.names)

    # As many tasks as run at once: each sends all its weights.
    trained = texts.select("text").coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(steps, schema)
    weights = np.zeros(2**bits, np.float16)
    for chunk, mean in trained.groupBy("chunk").applyInArrow(_averaged, record(chunk="long", weights="binary")).toLocalIterator():
        weights[chunk * CHUNK:(chunk + 1) * CHUNK] = np.frombuffer(mean, np.float16)
    return weights


def plant(vocabulary: DataFrame, frequent: dict[str, tuple]) -> tuple[Tree, dict[str, int], int]:
    """The tree over all tokens, the leaves of the frequent ones, and how many leaves the rare ones share."""
    own = {term: leaf for leaf, term in enumerate(sorted(frequent, key=lambda t: t[::-1]))}
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = min(MOST_SHARED, PARTS * 2 ** max(0, math.ceil(math.log2(max(1, distinct - len(own)) / LEAF_TOKENS / PARTS))))
    masses = np.ones(len(own) + shared)
    for term, leaf in own.items():
        masses[leaf] = 10 ** frequent[term][0]
    rare = vocabulary.where(F.col("n") * terms.FREQUENT < total).groupBy(shared_leaf(F.col("term"), shared).alias("leaf")).agg(F.sum(F.col("n") + 1).alias("mass"))
    found = rare.toArrow()
    masses[len(own) + found["leaf"].to_numpy()] += found["mass"].to_numpy()
    return Tree(masses), own, shared


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for rows of ``doc_id``, ``text`` and ``fold``; all folds but ``HELD_OUT_FOLD`` are learned from.

    Null texts count as empty: just the end token. Repeated rows are scored one by one. Tokens that were not
    learned share one place in their leaf. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("text", lower_ascii(text_or_empty()))
    learned = docs.where(F.col("fold") != HELD_OUT_FOLD)
    vocabulary = cut_lineage(corpus_terms(learned.select("text"), Words).withColumns(
        {"log_n": F.log10(F.col("n") + 1), "seen": F.lit(1)}))
    frequent = spark.sparkContext.broadcast(frequent_terms(vocabulary, "log_n", "seen"))
    planted = spark.sparkContext.broadcast(plant(vocabulary, frequent.value))
    all_tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weights = spark.sparkContext.broadcast(train(learned, planted, weight_bits(distinct)))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id", "fold")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, own, shared = planted.value
        words, contexts, model = Words(), Contexts(own, shared), Model(tree, weights.value.astype(np.float32))
        values = KnownValues(words, frequent.value)

        def by_turns(texts: list[list[str]]) -> np.ndarray:
            leaves, features, starts = contexts.of_texts(texts)
            logs = np.empty(len(leaves))
            for at in range(0, len(leaves), STEP_TOKENS):
                some = slice(at, at + STEP_TOKENS)
                logs[some] = model.log_probabilities(leaves[some], features[:, some])
            logs /= math.log(10)
            return np.add.reduceat(logs - tree.logs[leaves], starts)

        for batch in batches:
            texts = (words.chunks(t.as_py()) for t in batch.column(1))
            numbers = iter(zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))))
            for group in _grouped(texts, STEP_TOKENS):
                out: list[list] = [[] for _ in range(9)]
                for text, turned in zip(group, by_turns(group)):
                    number, doc_id, fold = next(numbers)
                    (logs, seen), rare = values.of_chunks(text) if frequent.value else ([0, 0], Counter(text))
                    blank = [None] * len(rare)
                    row, term, times = term_rows(number, rare)
                    for column, own_values in zip(out, (row, term, times, [doc_id, *blank], [fold, *blank], [len(text), *blank],
                                                        [float(turned), *blank], [float(logs), *blank], [int(seen), *blank])):
                        column += own_values
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds)], schema.names)

    schema = record(row="long", term="string", times="integer", doc_id="long", fold="long", n_tokens="long",
                    by_turns="double", logs="double", seen="long")
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
    summed = sum_rare_terms(numbered.mapInArrow(rows, schema), vocabulary.select("term", F.col("log_n").alias("own_log"), F.col("seen").alias("own_seen")),
                            ["doc_id", "fold", "n_tokens", "by_turns", "logs", "seen"],
                            {"rare_logs": F.col("times") * F.col("own_log"), "rare_seen": F.col("times") * F.col("own_seen")})
    logs = F.col("logs") + F.col("rare_logs")
    return summed.select(
        "doc_id", (F.col("fold") == HELD_OUT_FOLD).alias("held_out"), "n_tokens", (F.col("seen") + F.col("rare_seen")).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(all_tokens + distinct + 1)).alias("base_score"),
        (logs + F.col("by_turns")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, under the model and under plain token counts."""
    check = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (check % FOLDS).alias("fold")))
