"""Collocations: phrases of two or three words that occur together more often than their parts would.

A phrase's score is a^2 / (l * r) for the cut that gives the least, a being how often it occurs and l and r how
often its parts do. No phrase occurs more often than its first two words do, so their count bounds the score of
every phrase that they begin. Three-word phrases are therefore counted best first: only those whose beginning can
still reach the scores at the top, further down from round to round, until the best of each language are settled.

Sets of words and word pairs go to the tasks as maps of hashed bits of a fixed size. A false hit costs time, not
exactness: a phrase is counted everywhere or nowhere.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import broadcast_if_small, cut_lineage, read_table, text_or_empty

#: Phrases returned for each language, and the least number of times that they occur.
TOP = 2000
LEAST = 10
#: A phrase is left out if a longer one that holds it occurs at least this percentage of its times.
PERCENT_INSIDE = 50
#: A score of 1 counts as this.
UNIT = 1_000_000
#: The first round settles scores down to that of the FIRST * TOP-th word pair, each further one of GROWTH times as many.
FIRST, GROWTH = 2, 4
#: Bits of a map: 8 MB.
MAP_BITS = 26
#: Distinct phrases that a task counts, or remembers, before it hands them on, or forgets them.
HELD = 800_000
#: Parts in which a language's best phrases are picked first.
PARTS = 64

#: Marks of a word pair: it occurs often enough; it may begin a phrase at the top; it is at the top itself.
COMMON, BEGINS, SCORED = 1, 2, 4
BREAKS = b".,;:!?\n\v\f\r"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode() + BREAKS + b"\t", string.ascii_lowercase.encode() + b"\n" * len(BREAKS) + b" ")


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z lower-cased, and a line feed wherever punctuation parts them."""
    return list(filter(None, text.translate(_LOWER).replace(b"\n", b" \n ").split(b" ")))


class Marked(dict):
    """What the maps of hashed bits say about a word or word pair: one bit of the value for each map.

    The first map holds whatever the others do, and leaves out most.
    """

    def __init__(self, maps: list[bytes]):
        self.first, *self.others = maps

    def __missing__(self, key: bytes) -> int:
        if len(self) > HELD:
            self.clear()
        slot = crc32(key) & 2**MAP_BITS - 1
        place, bit = slot >> 3, slot & 7
        found = self.first[place] >> bit & 1 if key != b"\n" else 0
        if found:
            for i, own in enumerate(self.others, 1):
                found |= (own[place] >> bit & 1) << i
        self[key] = found
        return found


def bit_map(phrases: DataFrame) -> bytes:
    """The map of the hashes of the column ``phrase``: 2^MAP_BITS bits for any number of rows."""
    slot = F.crc32(F.col("phrase").cast("binary")).bitwiseAND(2**MAP_BITS - 1) + 1
    bits = np.zeros(2**MAP_BITS // 8, np.uint8)
    parts = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    for bucket, part in parts.toLocalIterator():
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits.tobytes()


def count_phrases(texts: DataFrame, finder: Callable[[], Callable[[bytes], Iterable[bytes]]]) -> DataFrame:
    """``lang``, ``phrase``, ``n``: how often ``finder`` finds each phrase in ``texts`` (``lang``, ``text``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        held: dict[str, Counter] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())],
                    ["lang", "phrase", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, Counter()).update(find(text.as_buffer().to_pybytes()))
                if sum(map(len, held.values())) > HELD:
                    yield from out()
        yield from out()

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def find_words() -> Callable[[bytes], list[bytes]]:
    """Finds the words, and for each of them the empty phrase, which so counts all words."""

    def find(text: bytes) -> list[bytes]:
        words = [t for t in tokens(text) if t != b"\n"]
        return words + [b""] * len(words)

    return find


def _pairs(words: list[bytes], common: Marked) -> list[bytes | None]:
    """The pair that starts at each word; none where a word is rare or punctuation comes between."""
    known = [w if common[w] else None for w in words]
    return [a + b" " + b if a and b else None for a, b in zip(known, known[1:])]


def find_pairs(common: bytes) -> Callable[[bytes], Iterable[bytes]]:
    """Finds pairs of ``common`` words."""
    marks = Marked([common])
    return lambda text: filter(None, _pairs(tokens(text), marks))


def find_triples(common: bytes, pair_maps: list[bytes]) -> Callable[[bytes], list[bytes]]:
    """Finds three-word phrases that may come to the top, or that hold a pair which is there."""
    words, pairs = Marked([common]), Marked(pair_maps)

    def find(text: bytes) -> list[bytes]:
        own = tokens(text)
        found = _pairs(own, words)
        marks = [pairs[p] if p else 0 for p in found]
        return [p + b" " + w for p, w, a, b in zip(found, own[2:], marks, marks[1:])
                if a & b & COMMON and (a & BEGINS or b & SCORED)]

    return find


def _ratio(top: str, bottom: str) -> Column:
    """UNIT * top / bottom, rounded down, for products that may pass 64 bits."""
    return F.expr(f"{UNIT} * {top} div ({bottom})")


def with_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut with the least score, the first of equals, to ``lang``, ``phrase``
    and ``a``. ``counts`` has the number ``n`` of every part."""
    words = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for part, number in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(number)), ["lang", part])
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = _ratio(f"{wide['a']} * {wide['a']}", f"{wide['l']} * {wide['r']}")
    return (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def score_limits(pairs: DataFrame, rank: int) -> DataFrame:
    """``lang``, ``limit``: the score that ``rank`` pairs of the language reach; 0 if there are fewer.

    Works on the number of pairs for each score, of which there are no more than UNIT + 1.
    """
    scores = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs"))
    reached = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (scores.withColumn("reached", reached).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("score"))), F.lit(0)).alias("limit")))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language and their ``rank``; picked in parts first, so that no task sorts a language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = phrases.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` best-scored phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time. Of equal scores, the
    more frequent phrase comes first, then the one whose bytes do. Languages without a phrase that occurs
    ``LEAST`` times have no rows, as has an empty table. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_or_empty(text).alias("text"))
    enough = F.col("n") >= LEAST
    words = cut_lineage(count_phrases(texts, find_words).where(enough | (F.col("phrase") == "")))
    totals, words = words.where("phrase = ''").select("lang", F.col("n").alias("total")), words.where("phrase != ''").where(enough)
    context = docs.sparkSession.sparkContext
    common = context.broadcast(bit_map(words))
    pair_counts = cut_lineage(count_phrases(texts, lambda: find_pairs(common.value)).where(enough))
    pairs = cut_lineage(with_scores(pair_counts.withColumnRenamed("n", "a"), words))
    counts = words.unionByName(pair_counts)

    settled, rank = [], FIRST * top
    while not pairs.isEmpty():
        limits = broadcast_if_small(score_limits(pairs, rank))
        known = pairs.join(limits, "lang")
        pair_maps = context.broadcast([bit_map(known), bit_map(known.where(_ratio("a", "l") >= F.col("limit"))),
                                       bit_map(known.where(F.col("score") >= F.col("limit")))])
        triples = count_phrases(texts, lambda: find_triples(common.value, pair_maps.value)).where(enough)
        triples = cut_lineage(triples.withColumnRenamed("n", "a").join(limits.select("lang"), "lang"))
        found = cut_lineage(_surviving(known.drop("limit"), with_scores(triples, counts), triples)
                            .join(limits, "lang").where(F.col("score") >= F.col("limit")))
        # Every phrase that scores the limit or more is known now, so a language with enough of them is settled.
        open_ = (limits.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
                 .where((F.col("limit") > 0) & (F.coalesce("found", F.lit(0)) < top)).select("lang"))
        open_ = broadcast_if_small(open_)
        settled.append(found.drop("limit").join(open_, "lang", "left_anti"))
        pairs = cut_lineage(pairs.join(open_, "lang", "left_semi"))
        rank *= GROWTH
    found = reduce(DataFrame.unionByName, settled) if settled else pairs
    return (_best(found, top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long")))


def _surviving(pairs: DataFrame, scored_triples: DataFrame, triples: DataFrame) -> DataFrame:
    """All phrases but the pairs that mostly occur inside one longer phrase."""
    first = F.substring_index("phrase", " ", 2)
    last = F.substring_index("phrase", " ", -2)
    inside = triples.select("lang", F.explode(F.array(first, last)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = pairs.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < PERCENT_INSIDE * F.col("a"))).drop("longer")
    return free.unionByName(scored_triples)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents"))
