"""Language-model scores: base scores against plain Python, the model by probability and held-out texts."""

import math
import re
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest

from clickscope.llm import maxent, terms


@pytest.fixture(scope="module")
def rows(sf_small):
    some = duckdb.sql(f"select doc_id, text from '{sf_small}/documents.parquet'").fetchall()
    odd = [None, "", " \n", "One", "ÉCOLE école", "word " * 30_000, "x" * 100_000]
    rows = some + [(10_000_000 + i, t) for i, t in enumerate(odd)]
    return rows + rows[-2:]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    schema = "doc_id long, text string, fold string, row int"
    spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def _tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.mark.parametrize("frequent, most_bits, most_shared", [(1_000_000, 24, 2**20), (20, 24, 2**20), (1000, 17, 64)])
def test_scores(spark, data_dir, rows, monkeypatch, frequent, most_bits, most_shared):
    monkeypatch.setattr(terms, "FREQUENT", frequent)
    monkeypatch.setattr(maxent, "MOST_BITS", most_bits)
    monkeypatch.setattr(maxent, "MOST_SHARED", most_shared)
    held = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in _tokens(text))
    total = sum(counts.values())
    texts = dict(rows)
    got = maxent.document_scores(spark, data_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        tokens = _tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def _trained(own, texts, bits, steps=40):
    """Probabilities of each token of ``texts``, and of every leaf after the first token."""
    counts = Counter(t for text in texts for t in text)
    tree = maxent.Tree(np.array([counts[t] + 1 for t in own] + [1] * maxent.PARTS))
    leaves, features, starts = maxent.Contexts({t: i for i, t in enumerate(own)}, maxent.PARTS).of_texts(texts)
    everything = np.arange(len(own) + maxent.PARTS)
    model, squares = maxent.Model(tree, np.zeros(2**bits, np.float32)), np.zeros(2**bits, np.float32)
    for _ in range(steps):
        model.gradient_step(squares, leaves, features)
    logs = model.log_probabilities(leaves, features)
    whole = model.log_probabilities(everything, np.repeat(features[:, 1:2], len(everything), axis=1))
    return np.exp(logs), np.exp(whole), starts


def test_gradient_steps_learn_what_follows():
    found, whole, starts = _trained(["a", "b", "c"], [["a", "b", "c"] * 300, ["a", "b"]], 14)
    assert starts.tolist() == [0, 900]
    assert whole.sum() == pytest.approx(1, abs=1e-4)
    assert found.min() > 0.9


def test_context_tells_words_of_equal_count_and_ending_apart():
    firsts, seconds = [f"{i}x" for i in range(500)], [f"{i}ing" for i in range(500)]
    found, whole, _ = _trained(firsts + seconds, [[a, b] for a, b in zip(firsts, seconds)], 18, steps=200)
    assert whole.sum() == pytest.approx(1, abs=1e-4)
    assert found[1::2].min() > 0.5


def test_weights_grow_with_the_vocabulary():
    for distinct in (10**5, 10**6):
        assert 2 ** maxent.weight_bits(distinct) >= maxent.TOKEN_WEIGHTS * distinct
    assert maxent.weight_bits(10**9) == maxent.MOST_BITS


def test_empty_table(spark, data_dir):
    assert maxent.document_scores(spark, f"{data_dir}/none").count() == 0
