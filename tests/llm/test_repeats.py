"""Repeated passages against a plain count of all windows, over small built rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickscope.llm import repeats

WINDOW = 35


def _rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(words, k=n)
    shared = [text(60), text(35), text(200), text(34)]
    texts = [None, "", " a ", "a " * 300, "b " * 35, "c " * 36, "a b " * 40, "é\tü\n" * 30]
    for i in range(120):
        parts = [*text(rng.randint(0, 90)), *rng.choice(shared), *text(rng.randint(0, 90))]
        if i % 3 == 0:
            parts += shared[0]
        texts.append("\n".join(parts))
    base = text(400)
    for i in range(0, 400, 25):
        texts.append(" ".join(base[:i] + ["odd%d" % i] + base[i + 1:]))
    texts += [texts[-1]] * 30 + [" ".join(text(500)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + rows[-2:]


def _expected(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    counts = Counter(tuple(w[i:i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    for (doc_id, *_), w in zip(rows, split):
        gone = {j for i in range(len(w) - WINDOW + 1) if counts[tuple(w[i:i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    schema = "doc_id long, text string, _key string"
    spark.createDataFrame(_rows(), schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    return folder


@pytest.mark.parametrize("index_words, frequent", [(1_000_000, 20_000), (500, 50)])
def test_document_repeats(spark, data_dir, monkeypatch, index_words, frequent):
    monkeypatch.setattr(repeats, "INDEX_WORDS", index_words)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    got = [tuple(r) for r in repeats.document_repeats(spark, data_dir).collect()]
    assert sorted(got) == sorted(_expected(_rows()))


def test_index_counts_sequences():
    rng = np.random.default_rng(1)
    text = np.r_[rng.integers(1, 6, 500), 0]
    index = repeats.FMIndex(text)
    plain = "".join(map(str, text))
    for _ in range(200):
        start, size = rng.integers(0, 490), rng.integers(1, 7)
        found = np.array([[0], [len(text)]])
        for symbol in text[start:start + size][::-1]:
            found = index.extend(np.array([symbol]), found)
        wanted = plain[start:start + size]
        assert found[1, 0] - found[0, 0] == sum(plain.startswith(wanted, i) for i in range(len(plain)))


def test_word_hashes_follow_the_words():
    texts = ["", " \t", "a", "ab ba\x0bab\x00 b", "é\u00a0x  é\u00a0x\r\nx", "ba " * 50]
    hashes = repeats.WordHashes()
    known = {}
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        got = hashes.of_text(text.encode()).tolist()
        assert len(got) == len(words)
        for word, value in zip(words, got):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_empty_table(spark, data_dir):
    assert repeats.document_repeats(spark, f"{data_dir}/none").count() == 0
