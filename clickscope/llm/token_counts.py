"""Token counts of a byte-level BPE tokenizer without making the token ids of any document.

The tokenizer splits a text into pre-tokens and encodes each by itself. So each distinct pre-token is
encoded once, and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm.common import cut_lineage, read_table, record, text_or_empty
from clickscope.llm.terms import KnownValues, Splitter, corpus_terms, frequent_terms, sum_rare_terms, term_rows

MODEL_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: White space as the tokenizer's split pattern knows it, and that pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
def model_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PreTokens(Splitter):
    """Splits texts into pre-tokens; special strings in a text are pre-tokens of their own.

    A space between two visible characters always starts a pre-token. So ordinary texts are split at spaces,
    and the pre-tokens are found once for each distinct chunk. A chunk that starts with a space is a single
    pre-token after that space: no other chunk holds one.
    """

    def __init__(self, specials: list[str]):
        self.split = regex.compile(PATTERN).findall
        self.odd_space = re.compile(rf"[{SPACE}\x1c-\x1f] ").search
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def chunks(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [" " + p for p in parts[1::2]] + [c for p in parts[::2] for c in self.chunks(p)]
        if self.odd_space(text):
            return [" " + p for p in self.split(text)]
        first, *rest = text.split(" ")
        return rest + [" " + p for p in self.split(first)]

    def terms(self, chunk: str) -> list[str]:
        return [chunk[1:]] if chunk[:1] == " " else self.split(" " + chunk)


@cache
def _tokenizer(model: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def piece_counts(terms: Column, model: str) -> Column:
    """How many tokens each string of ``terms`` has."""

    def count(batch: pa.Array) -> pa.Array:
        found = _tokenizer(model).encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
        return pa.array([len(x) for x in found], pa.int32())

    return F.arrow_udf(count, "int")(terms)


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """The other columns of ``docs``, which are numbers, and ``n_tokens``, for every row.

    ``model`` is the content of a tokenizer file. Null and empty texts have no tokens; repeated rows are
    counted one by one; an empty table gives an empty result.
    """
    tokenizer = Tokenizer.from_str(model)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    terms = corpus_terms(docs.select(text), lambda: PreTokens(specials))
    vocabulary = cut_lineage(terms.withColumn("pieces", piece_counts(F.col("term"), model)))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_terms(vocabulary, "pieces"))
    heads = [c for c in docs.columns if c != text]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokens(specials)
        values = KnownValues(splitter, frequent.value)
        for batch in batches:
            columns: list[list] = [[], [], []]
            place, known = [], []
            for number, text_ in zip(batch.column(0).to_pylist(), batch.column(1)):
                total, rare = values.of_chunks(splitter.chunks(text_.as_py() or ""))
                place += [len(known)] + [None] * len(rare)
                known.append(sum(total))
                for column, own in zip(columns, term_rows(number, rare)):
                    column += own
            at = pa.array(place, pa.int32())
            row, term, times = columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), pa.array(term, pa.string()), pa.array(times, pa.int32()),
                 pa.array(known, pa.int64()).take(at), *[c.take(at) for c in batch.columns[2:]]],
                ["row", "term", "times", "_known", *heads])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), text, *heads)
    schema = record(row="long", term="string", times="integer", _known="long")
    for head in heads:
        schema = schema.add(docs.schema[head].name, docs.schema[head].dataType)
    return sum_rare_terms(numbered.mapInArrow(rows, schema), vocabulary.select("term", "pieces"), ["_known", *heads],
                          {"_rare": F.col("times") * F.col("pieces")}).select(
        *heads, (F.col("_known") + F.col("_rare")).alias("n_tokens"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``TOKEN_LIMIT`` tokens."""
    with open(model_path(tokenizer_dir), encoding="utf-8") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, model).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
