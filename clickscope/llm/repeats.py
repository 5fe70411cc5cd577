"""Removing passages that repeat anywhere in the corpus, found with FM-indexes.

A window is ``WINDOW`` consecutive words. To search the whole corpus without searching every shard for every
document, a window goes to the shard of its anchor: the short word sequence in it with the smallest hash. Equal
windows have equal anchors, so they meet. Consecutive windows with one anchor travel as one fragment. Each shard
builds an FM-index of its fragments, streams them against it by backward search over a wavelet matrix, and
reports which windows occur more than once.

Anchors that occur once cannot belong to a repeated window; a bitmap of fixed size leaves most of them out.
Very frequent anchors are chosen last, so a passage that many documents share does not gather the texts around
it in one shard, and its own copies are one fragment that is counted where it is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import cut_lineage, read_table, record, text_or_empty

WINDOW = 35
#: A power of two.
ANCHOR_WORDS = 8
#: An anchor is frequent from 1 / FREQUENT of all anchors on, so at most this many are.
FREQUENT = 20_000
#: Bits of the map of anchors that occur twice or more: 16 MB. False hits only cost time.
MAP_BITS = 27
#: Words in one index. Anchors of a shard are indexed in groups of about this size.
INDEX_WORDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xC2B2AE3D27D4EB4F
#: A random code for each byte; 0 for those that part words.
_CODES = np.array([0 if b in b" \t\n\v\f\r" else int.from_bytes(blake2b(bytes([b]), digest_size=8).digest()) for b in range(256)], np.uint64)


class WordHashes:
    """64-bit hashes of words, made for a whole text at once.

    A word's hash is the sum of its bytes' codes, each times a power of ``_BASE`` that tells its place in the word.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(0, np.uint64)

    def of_text(self, text: bytes | pa.Buffer) -> np.ndarray:
        """The hashes of the words of a text in UTF-8, in order."""
        data = np.frombuffer(text, np.uint8)
        if len(data) > len(self.powers):
            self.powers, self.inverses = (np.multiply.accumulate(np.full(2 * len(data), base, np.uint64))
                                          for base in (_BASE, pow(_BASE, -1, 2**64)))
        values = _CODES[data]
        inside = np.r_[False, values != 0]
        starts = np.flatnonzero(inside[1:] > inside[:-1])
        if not len(starts):
            return np.empty(0, np.uint64)
        values *= self.powers[:len(data)]
        sums = np.add.reduceat(values, starts) * self.inverses[starts]
        return (sums ^ sums >> np.uint64(32)) * _ODD


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The ``best`` (np.minimum or np.maximum) of each ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = best(values[:-step], values[step:])
        size += step
    return values


def anchor_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each ``ANCHOR_WORDS`` consecutive words, from those of half as many."""
    value, size = words, 1
    while size < ANCHOR_WORDS:
        value = (value[:-size] * _ODD ^ value[size:]) * _ODD
        value ^= value >> np.uint64(29)
        size *= 2
    return value >> np.uint64(2)


PER_WINDOW = WINDOW - ANCHOR_WORDS + 1


def chosen_anchors(words: np.ndarray) -> np.ndarray:
    """Hashes of the places that are the anchor of some window, one for each place."""
    hashes = anchor_hashes(words)
    least = _sliding(hashes, PER_WINDOW, np.minimum)
    edge = np.zeros(PER_WINDOW - 1, np.uint64)
    return hashes[_sliding(np.r_[edge, least, edge], PER_WINDOW, np.maximum) == hashes]


def fragments(words: np.ndarray, repeated: np.ndarray, frequent: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Anchor, first word and end of each run of windows that may repeat and share an anchor."""
    hashes = anchor_hashes(words)
    slot = _sliding(hashes, PER_WINDOW, np.minimum) & np.uint64(2**MAP_BITS - 1)
    possible = (repeated[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
    if not possible.any():
        return
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        hashes = hashes | (np.uint64(1) << np.uint64(62)) * (frequent[place] == hashes).astype(np.uint64)
    anchors = _sliding(hashes, PER_WINDOW, np.minimum)
    borders = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (possible[1:] != possible[:-1]), True])
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if possible[start]:
            yield int(anchors[start]), start, end + WINDOW - 1


class FMIndex:
    """Counts how often word sequences occur in a text, by backward search over a wavelet matrix."""

    def __init__(self, text: np.ndarray):
        order = self._suffixes(text)
        last = text[order - 1]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)].astype(np.int32), len(last) - int(ones.sum())))
            last = np.r_[last[~ones], last[ones]]
        symbols = np.arange(int(text.max()) + 1)
        #: From a symbol's place in the last level to its place among the sorted suffixes.
        self.shift = np.r_[0, np.cumsum(np.bincount(text))][:-1] - self._descend(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Starts of all rotations of the text in order. The end symbol is unique.

        They are sorted by their first few symbols; those that tie are sorted again by what follows, which is
        sorted twice as far each time.
        """
        bits = int(text.max()).bit_length()
        size = 63 // bits
        key = text.astype(np.int64)
        for i in range(1, size):
            key = key << bits | np.roll(text, -i)
        order, rank, tied = np.arange(len(text)), np.empty(len(text), np.int64), np.arange(len(text))
        while True:
            by = np.argsort(key)
            own, key = order[tied][by], key[by]
            order[tied] = own
            new = np.r_[True, key[1:] != key[:-1], True]
            rank[own] = tied[new[:-1]][np.cumsum(new[:-1]) - 1]
            tied = tied[~(new[:-1] & new[1:])]
            if not len(tied):
                return order
            key = rank[order[tied]] * len(text) + rank[(order[tied] + size) % len(text)]
            size *= 2

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[places]
            places = np.where(symbols >> bit & 1 > 0, zeros + before, places - before)
        return places

    def extend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """The ranges (a row of starts, one of ends) of the sequences that start with ``symbols`` and go on as
        those in the given ranges."""
        return self._descend(symbols, ranges) + self.shift[symbols]


def repeated_windows(pieces: list[np.ndarray], copies: np.ndarray) -> list[np.ndarray]:
    """For each fragment, whether each of its windows occurs more than once among all fragments and their copies."""
    sizes = np.array([len(p) for p in pieces])
    flags = [np.full(n - WINDOW + 1, c > 1) for n, c in zip(sizes, copies)]
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    text = np.ones(ends[-1] + 1, np.int64)  # 1 parts the fragments, 0 ends the text
    inside = np.ones(len(text), bool)
    inside[ends - 1] = inside[-1] = False
    text[inside] = np.unique(np.concatenate(pieces), return_inverse=True)[1] + 2
    text[-1] = 0
    index = FMIndex(text)

    def matched(last: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words up to each place ``last``, ``most`` at the utmost, occur twice or more."""
        length = np.zeros(len(last), np.int64)
        ranges = np.zeros((2, len(last)), np.int64)
        ranges[1] = len(text)
        going = np.arange(len(last))
        while len(going):
            ranges = index.extend(text[last[going] - length[going]], ranges)
            twice = ranges[1] - ranges[0] > 1
            length[going[twice]] += 1
            more = twice & (length[going] < most[going])
            going, ranges = going[more], ranges[:, more]
        return length

    single = np.flatnonzero(copies < 2)
    whole = matched(ends[single] - 2, sizes[single])
    parts = []
    for i, length in zip(single.tolist(), whole.tolist()):
        first = sizes[i] - max(length, WINDOW - 1)
        flags[i][first:] = True
        # the windows before these are not known yet
        parts += [(i, at, min(at + PER_WINDOW, first)) for at in range(0, first, PER_WINDOW)]
    owner, window, stop = np.array(parts, np.int64).reshape(-1, 3).T
    while len(owner):
        length = matched(starts[owner] + window + WINDOW - 1, np.full(len(owner), WINDOW))
        found = length == WINDOW
        for i, at in zip(owner[found].tolist(), window[found].tolist()):
            flags[i][at] = True
        # the last length + 1 words of a window that fails occur once, so all windows that hold them fail
        window = window + np.maximum(WINDOW - length, 1)
        going = window < stop
        owner, window, stop = owner[going], window[going], stop[going]
    return flags


def covered_spans(flags: np.ndarray) -> list[dict[str, int]]:
    """First word and end of each stretch of words that the flagged windows cover."""
    steps = np.diff(np.r_[0, flags.astype(np.int8), 0])
    spans: list[dict[str, int]] = []
    for start, end in zip(np.flatnonzero(steps == 1).tolist(), (np.flatnonzero(steps == -1) + WINDOW - 1).tolist()):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
    return spans


def _index_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in each fragment; rows come sorted by anchor."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def out(rows: list[tuple]) -> pa.RecordBatch:
        flags = repeated_windows([np.frombuffer(r[2], np.uint64) for r in rows], np.array([r[3] for r in rows]))
        found = [(r[1], covered_spans(f)) for r, f in zip(rows, flags) if f.any()]
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], kind)], ["fragment", "spans"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held > INDEX_WORDS and row[0] != rows[-1][0]:
                yield out(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[2]) // 8
    if rows:
        yield out(rows)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key``, ``spans``: the stretches of words to remove from each text of ``texts`` (``key``, ``text``)."""
    context = texts.sparkSession.sparkContext

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            own = [chosen_anchors(w) for t in batch.column(1) if len(w := hashes.of_text(t.as_buffer())) >= WINDOW]
            values, counts = np.unique(np.concatenate(own) if own else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], ["anchor", "n"])

    counts = cut_lineage(texts.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = np.array(sorted(r[0] for r in counts.where(F.col("n") * FREQUENT >= total).select("anchor").collect()), np.uint64)
    slot = F.expr(f"(anchor & {2**MAP_BITS - 1}L) + 1")
    bits = np.zeros(2**MAP_BITS // 8, np.uint8)
    for bucket, part in (counts.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).toLocalIterator()):
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    known = context.broadcast((bits, often))

    def cut(contents: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                rows = []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = hashes.of_text(text.as_buffer())
                    for anchor, start, end in fragments(words, *known.value) if len(words) >= WINDOW else ():
                        own = words[start:end].tobytes()
                        name = blake2b(own, digest_size=16).digest()
                        rows.append((anchor, name, own) if contents else (key, start, name))
                kinds = (pa.int64(), pa.binary(), pa.binary()) if contents else (pa.binary(), pa.int32(), pa.binary())
                names = ("anchor", "fragment", "words") if contents else ("key", "at", "fragment")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, kinds)], names)
        return run

    distinct = texts.mapInArrow(cut(True), "anchor long, fragment binary, words binary").groupBy("anchor", "fragment", "words").agg(F.count("*").alias("copies"))
    found = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_shard, "fragment binary, spans array<struct<start:int,end:int>>")
    places = texts.mapInArrow(cut(False), "key binary, at int, fragment binary").distinct()
    return (places.join(cut_lineage(found), "fragment")
            .select("key", F.transform("spans", lambda s: F.struct((s["start"] + F.col("at")).alias("start"), (s["end"] + F.col("at")).alias("end"))).alias("spans"))
            .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


REMOVED = record(n_words="long", n_removed="long", kept_text="string")


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """The same words in spans that are in order and do not overlap."""
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(span["end"], merged[-1]["end"])
        else:
            merged.append(span)
    return merged


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes, removed, kept = [], [], []
    for text, own in zip(texts, spans):
        words = text.as_buffer().to_pybytes().split()  # bytes part at just the white space that parts words
        sizes.append(len(words))
        for span in reversed(_merged(own.as_py() or [])):
            del words[span["start"]:span["end"]]
        removed.append(sizes[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], REMOVED.names)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_cut``: number of words, of removed words, and the text that is left, its words joined by a space.

    All copies of a repeated passage go. Null texts count as empty; texts shorter than a window stay whole;
    repeated rows repeat their passages. An empty table gives an empty result.
    """
    keyed = docs.withColumns({"_text": text_or_empty(text), "_key": F.unhex(F.md5(text_or_empty(text)))})
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")))
    return (keyed.join(spans.withColumnsRenamed({"key": "_key", "spans": "_spans"}), "_key", "left")
            .withColumn("_cut", F.arrow_udf(_without, REMOVED)("_text", "_spans")).select(*docs.columns, "_cut"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "_cut.n_words", "_cut.n_removed", F.sha2("_cut.kept_text", 256).alias("kept_sha256"))
