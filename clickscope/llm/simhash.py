"""Near-duplicate texts by SimHash, found through the anchor points of a covering code.

Fingerprints that differ in at most three bits differ in at most one bit in the first 31 or in the last 31
bits. On each side the anchors are the codewords of the Hamming code of length 31: every value lies within
one bit of exactly one anchor, its home. A value within one bit of another is then within two bits of the
other's home. So each fingerprint is sent to all anchors within two bits (16 at most), and each anchor
compares the fingerprints at home there with all that were sent to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickscope.llm.common import WORD, broadcast_if_small, cut_lineage, lower_ascii, read_table, text_or_empty
from clickscope.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
SIDE_BITS = 31
#: An anchor with more fingerprints at home than this is split by the bits outside its side.
HOT_ANCHOR = 50_000
#: Shingle hashes whose bits are counted at once.
VOTE_BLOCK = 1 << 18

_WORD = re.compile(WORD)


def shingle_hashes(text: str) -> np.ndarray:
    """XXH64 of each shingle of the text's words; of the whole text if it has fewer words than a shingle."""
    words = _WORD.findall(text)
    if not words:
        return np.empty(0, np.uint64)
    size = min(len(words), SHINGLE_WORDS)
    shingles = map(" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes, as a signed integer; 0 without hashes."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BLOCK):
        block = hashes[start:start + VOTE_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([majority_bits(shingle_hashes(text.as_py())) for text in texts], pa.int64())


def fingerprint(text: str = "text") -> Column:
    """The 64-bit SimHash of a text column with A-Z lower-cased, as a signed integer; 0 for null."""
    return F.arrow_udf(_fingerprints, "long")(lower_ascii(text_or_empty(text)))


def _side_anchors(side: int) -> tuple[Column, Column]:
    """The home anchor and the other anchors within two bits, for one side of ``fingerprint``."""
    value = f"(shiftrightunsigned(fingerprint, {side * (64 - SIDE_BITS)}) & {2**SIDE_BITS - 1}L)"
    checks = [sum(1 << (p - 1) for p in range(1, SIDE_BITS + 1) if p >> k & 1) for k in range(5)]
    odd = "|".join(f"((bit_count({value} & {mask}L) & 1) * {1 << k})" for k, mask in enumerate(checks))
    return F.expr(value), F.expr(f"cast({odd} as int)")


def anchored(fingerprints: DataFrame) -> DataFrame:
    """``anchor``, ``fingerprint``, ``home``: each distinct fingerprint at all anchors near it."""
    flip = "shiftleft(1L, {} - 1)"
    sides = []
    for side in (0, 1):
        value, odd = _side_anchors(side)
        own = f"if(odd = 0, value, value ^ {flip.format('odd')})"
        others = (f"transform(filter(sequence(1, {SIDE_BITS}), i -> odd != 0 and i != odd and i < (i ^ odd)), "
                  f"i -> struct(value ^ {flip.format('i')} ^ {flip.format('(i ^ odd)')} as anchor, false as home))")
        near = F.expr(f"concat(array(struct({own} as anchor, true as home)), {others})")
        sides.append(fingerprints.select("fingerprint", value.alias("value"), odd.alias("odd"))
                     .select("fingerprint", F.inline(near))
                     .withColumn("anchor", F.col("anchor") * 2 + side))
    return sides[0].unionByName(sides[1])


def split_hot_anchors(members: DataFrame) -> DataFrame:
    """Add ``part``: 0, or for anchors with very many fingerprints the value of one quarter of the rest.

    At most three bits differ, so two linked fingerprints agree in at least one of four quarters of the bits
    outside the anchor's side.
    """
    hot = (members.where("home").groupBy("anchor").count().where(F.col("count") > HOT_ANCHOR)
           .select("anchor", F.lit(True).alias("hot")))
    rest = "shiftrightunsigned(fingerprint, if(anchor % 2 = 0, 31, 0))"
    quarters = ", ".join(f"{q + 1} + 8 * (shiftrightunsigned({rest}, {9 * q}) & {511 if q < 3 else 63})" for q in range(4))
    return (members.join(broadcast_if_small(hot), "anchor", "left")
            .withColumn("part", F.explode(F.expr(f"if(hot, array({quarters}), array(0L))"))).drop("hot"))


def spanning_links(prints: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one anchor as all its links do, each node being reached once.

    The search starts from the fingerprints at home only: pairs without one meet at their own anchors.
    """
    links = []
    at_home = set(prints[home].tolist())
    left = np.unique(prints)
    while at_home and len(left) > 1:
        queue = [at_home.pop()]
        left = left[left != queue[0]]
        while queue:
            one = queue.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= MAX_BITS
            if near.any():
                reached = left[near].tolist()
                left = left[~near]
                links += [(one, other) for other in reached]
                queue += reached
                at_home.difference_update(reached)
    return links


def _linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each anchor; rows come sorted by anchor, and one anchor may span batches."""

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        anchor, part, prints, home = columns
        starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
        ends = np.r_[starts[1:], len(anchor)]
        busy = (ends - starts > 1) & (np.add.reduceat(home, starts, dtype=np.int64) > 0)
        found = [x for s, e in zip(starts[busy], ends[busy]) for x in spanning_links(prints[s:e], home[s:e])]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        last = int(np.argmax((columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])))
        if last or held and (held[-1][0][-1], held[-1][1][-1]) != (columns[0][0], columns[1][0]):
            whole = [np.concatenate(c) for c in zip(*held, [c[:last] for c in columns])]
            held = []
            if len(whole[0]):
                yield links(whole)
        held.append([c[last:] for c in columns])
    if held:
        yield links([np.concatenate(c) for c in zip(*held)])


def with_components(prints: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id``, ``fingerprint``: the smallest id reachable by links.

    Equal fingerprints are one node, so a text with very many copies counts once. Null ids are not
    chosen unless a component has no other.
    """
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = split_hot_anchors(anchored(nodes.select("fingerprint")))
    links = (members.select("anchor", "part", "fingerprint", "home").repartition("anchor", "part")
             .sortWithinPartitions("anchor", "part").mapInArrow(_linked, "a long, b long"))
    roots = connected_components(links)
    linked = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    labels = linked.join(smallest, "root").select("fingerprint", "least_id")
    every = cut_lineage(nodes.join(labels, "fingerprint", "left")
                        .select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id")))
    return prints.join(every, "fingerprint")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Should documents of a group share that id, one of their texts stays; a row that is repeated whole is
    one document and stays as it is. All columns pass unchanged.
    """
    key = F.xxhash64("text")
    prints = cut_lineage(docs.select("doc_id", fingerprint().alias("fingerprint"), key.alias("_text")))
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text")
    kept = with_components(prints).groupBy("component_id").agg(F.min(first).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first._text").alias("_kept_text"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (key == kept["_kept_text"]), "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates for every document."""
    docs = read_table(spark, data_dir, "documents")
    prints = cut_lineage(docs.select("doc_id", fingerprint().alias("fingerprint")))
    return with_components(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
