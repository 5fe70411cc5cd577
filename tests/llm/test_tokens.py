"""Token counts and piece ids against the tokenizers' own libraries."""

import os
import random

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickscope.llm import pieces, terms, token_counts

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n\n b", "a\t b\x1c c\x85d", "I'll don't 'S 's", "x<|endoftext|>y <|endoftext|>",
       "é ü ß 漢字 かな 🙂👍🏽 ﬁ \u200b\ufeff", "123 4567 ½ ² ٣", "\u2581a \u2581", "a" * 3000, " " * 77 + "x", "\r\n\r\n", "\0 x\0", "word " * 40_000,
       "    if x:\n        return  y", "ÉCOLE 'tis O'Neil's", "\u3000a\u2003b", "aaaaabaaab", "\n \n a"]


@pytest.fixture(scope="module")
def texts(sf_small):
    some = [r[0] for r in duckdb.sql(f"select text from '{sf_small}/documents.parquet'").fetchall()]
    rng = random.Random(1)
    mixed = ["".join(rng.choices("ab tion\n  .,'s\u2581é7", k=rng.randint(1, 60))) for _ in range(400)]
    return ODD + some + mixed


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    schema = "doc_id long, text string, _known string, row int"
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:3], schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    return folder


@pytest.mark.parametrize("frequent", [1_000_000, 50])
def test_token_counts(spark, data_dir, texts, monkeypatch, frequent):
    monkeypatch.setattr(terms, "FREQUENT", frequent)
    library = Tokenizer.from_file(token_counts.model_path())
    got = token_counts.document_tokens(spark, data_dir).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        text = texts[r.doc_id] or ""
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), want, want > 512), repr(text[:80])


def test_piece_ids(spark, data_dir, texts):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    got = pieces.document_pieces(spark, data_dir).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.piece_ids == library.encode(text), repr(text[:80])
        assert r.lossless == (pieces.BLANK not in text) and r.n_pieces == len(r.piece_ids)


def test_decoding_a_column(spark):
    model = pieces.read_model()
    rows = spark.createDataFrame([("a b",), ("",), (" é\n",)], "text string")
    ids = rows.select("text", pieces.encode(rows.text, model)["piece_ids"].alias("ids"))
    assert all(r.text == r.back for r in ids.select("text", pieces.decode(ids.ids, model).alias("back")).collect())


def test_coder_forgets_words(monkeypatch):
    monkeypatch.setattr(pieces, "HELD_BYTES", 500)
    monkeypatch.setattr(pieces, "HELD_PAIRS", 2)
    own = pieces.PieceCoder(pieces.read_model())
    for text in ("one two three", "four five one two"):
        assert own.decode(own.encode(text)) == text


def test_empty_tables(spark, data_dir):
    assert token_counts.document_tokens(spark, f"{data_dir}/none").count() == 0
    assert pieces.document_pieces(spark, f"{data_dir}/none").count() == 0
