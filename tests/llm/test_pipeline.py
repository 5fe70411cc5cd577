"""The corpus pipeline over small rows with odd texts and extra columns."""

import random

import pytest

import corpus_pipeline

#: The columns after ``n_chars`` are extra ones, with names that operators use for their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, target long, cut string, source_size int, all_times int, "
          "_digest string, _size string, _hash string, _row string, _kept string, fingerprint string")


def _prose(i):
    rng = random.Random(i)
    words = [a + b for a in ("ri", "sto", "mar", "let", "gar", "win", "tea") for b in ("ver", "ne", "ket", "ter", "den", "dow", "cher")]
    return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(12))


def _rows():
    texts = [None, "", " ", "\n\n", "Home | About | News", "word " * 30_000] + [_prose(i) for i in range(60)]
    texts += [_prose(7), _prose(7).upper(), _prose(8) + " Indeed."] + [_prose(9)] * 40
    extra = (3, "a", 4, 5, "b", "c", "d", "e", "f", "g")
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), *extra) for i, t in enumerate(texts)]
    return rows + rows[10:12]


def test_pipeline(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r[0]: r[1] for r in _rows()}
    kept = {r.doc_id for r in got}
    assert kept and all(r.lossless and r.n_pieces == len(r.piece_ids) > 0 for r in got)
    assert len({texts[i].lower() for i in kept}) == len(kept)
    assert kept.isdisjoint(range(6))


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_return_all_columns(spark, stage):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    assert {tuple(r)[5:] for r in got.collect()} == {_rows()[0][5:]}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
