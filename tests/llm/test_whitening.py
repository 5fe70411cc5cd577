"""Whitened components against numpy over small built vectors."""

from collections import defaultdict

import numpy as np
import pytest

from clickscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int, place string"


def _rows():
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20))
    vectors = [v.tolist() for v in mixed] + [[0.5] * 20] * 900
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    rows = [(i, v, "a", 1, "b") for i, v in enumerate(vectors + odd)]
    return rows + rows[:2]


@pytest.mark.parametrize("block_rows", [1024, 64])
def test_components(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    spark.createDataFrame(_rows(), SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = defaultdict(list)
    for r in whitening.whitened_embeddings(spark, str(tmp_path)).collect():
        got[r.vec_id].append(r)

    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v, *_ in _rows()[:1600]}
    distinct = np.unique(np.array(list(usable.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    assert set(got) == set(usable)
    assert len(got[0]) == 32 and len(got[5]) == 16
    components = np.empty((len(usable), 16))
    for i, x in usable.items():
        own = sorted(got[i], key=lambda r: r.component)[::2 if i < 2 else 1]
        assert [r.component for r in own] == list(range(1, 17))
        assert {(r.n, r.deviation) for r in own} == {(n, sum(int(d) ** 2 for d in n * x - sums))}
        assert own[0].identity_error < 1e-9
        components[i] = [r.whitened for r in own]
    variance = np.sort(np.linalg.eigvalsh(covariance))[::-1][:16]
    assert np.allclose([r.explained for r in own], variance / np.trace(covariance))
    # Each component's direction, recovered from the rows, is a unit eigenvector.
    all_rows = np.array([usable[i] for i in range(len(usable))]) - sums / n
    matrix = np.linalg.lstsq(all_rows, components, rcond=None)[0] * np.sqrt(variance)
    assert np.allclose(np.linalg.norm(matrix, axis=0), 1)
    assert np.allclose(covariance @ matrix, matrix * variance, atol=1e-6 * variance[0])


def test_nothing_to_whiten(spark):
    none = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(1, [1.0, 2.0], "a", 1, "b")] * 3, SCHEMA)
    for rows in (none, same):
        assert whitening.whiten(rows, "embedding", "vec_id").collect() == []


def test_directions_without_variance_give_no_component(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "a", 1, "b") for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id").collect()
    assert len(got) == 9 and {r.component for r in got} == {1}
