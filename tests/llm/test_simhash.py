"""SimHash against a plain version that compares all pairs, over small built rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from clickscope.llm import simhash
from clickscope.llm.common import read_table


def _rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "One", "one two", "ONE TWO", "É a b c", "long " * 50_000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(40, 400))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\t".join(copy).title())
    texts += [texts[-1]] * 40
    rows = [(i, t, None, "s", 1, 1) for i, t in enumerate(texts)]
    return rows + rows[-2:] + [(None, "One", None, None, None, None)]


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, fingerprint long"
    spark.createDataFrame(_rows(), schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def _components(prints):
    nodes = sorted(set(prints.values()))
    group = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for n in group[b]:
                    group[n] = group[a]
    return {i: min(j for j, q in prints.items() if q in group[p]) for i, p in prints.items()}


@pytest.mark.parametrize("hot", [50_000, 0])
def test_components_match_all_pairs(spark, data_dir, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT_ANCHOR", hot)
    prints = {r[0]: _fingerprint(r[1]) for r in _rows() if r[0] is not None}
    want = _components(prints)
    got = simhash.near_copies(spark, data_dir).collect()
    assert len(got) == len(_rows())
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])
    docs = read_table(spark, data_dir, "documents")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_anchors_bring_close_fingerprints_together(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            b ^= 1 << bit
        pairs.append((a, b))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(x),) for p in pairs for x in p], "fingerprint long")
    at = {}
    for r in simhash.anchored(prints).collect():
        at.setdefault(r.fingerprint, {})[r.anchor] = r.home
    assert all(len(a) <= 32 and sum(a.values()) == 2 for a in at.values())
    for a, b in pairs:
        a, b = at[signed(a)], at[signed(b)]
        assert any(home and anchor in b for anchor, home in a.items())


def test_majority_of_long_texts(monkeypatch):
    monkeypatch.setattr(simhash, "VOTE_BLOCK", 4)
    bits = lambda *hashes: simhash.majority_bits(np.array(hashes, np.uint64))
    assert (bits(), bits(1, 1, 2), bits(*[3] * 9), bits(2**64 - 1), bits(1, 2)) == (0, 1, 3, -1, 0)


def test_empty_table(spark, data_dir):
    assert simhash.near_copies(spark, f"{data_dir}/none").count() == 0
    assert simhash.drop_near_copies(read_table(spark, f"{data_dir}/none", "documents")).count() == 0
