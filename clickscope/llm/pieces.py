"""SentencePiece encoding and decoding of BPE models, exact to the library, in one pass over each word.

An Aho-Corasick automaton over all pieces reports every piece that ends at each position. BPE has exactly one
encoding for each prefix of a text, so the best path to a position is known by its last piece: the one whose
own start was reached, and which BPE would leave next to the piece before it. Following the matches at a
position (the automaton's output links) finds it, and no merge queue is needed.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from clickscope.llm.common import Remembered, read_table, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
#: The library writes a space as this character, and puts one before the text.
BLANK = "\u2581"
#: Memory for the ids of words, and for those of their parts, that a task has met.
HELD_BYTES = 64 << 20
#: Pairs of neighbouring pieces that a task remembers.
HELD_PAIRS = 400_000
CODED = T.StructType().add("piece_ids", T.ArrayType(T.IntegerType())).add("lossless", "boolean")


class PieceCoder:
    """Ids of texts and texts of ids, for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.pieces = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.output[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.output[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        known = "".join(re.escape(p) for p in self.pieces if len(p) == 1)
        self.unknown = re.compile(f"([^{known}])")
        #: Characters that stand side by side in some piece: no merge crosses any other border.
        self.joined = {a + b for piece in self.pieces for a, b in zip(piece, piece[1:])}
        self.runs = re.compile(f"{BLANK}*\\w+|[^\\w{BLANK}]+|{BLANK}+").findall
        self.made_of: dict[str, tuple[str, str]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.parts, self.words = Remembered(HELD_BYTES), Remembered(HELD_BYTES)

    def forget(self) -> None:
        """Free the memory of what was met. The pieces themselves, and what they are made of, stay."""
        for held in (self.neighbours, self.parts, self.words):
            held.clear()

    def merges(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """BPE as defined: join the best-scored neighbours, leftmost first, until none is a piece.

        Returns what is left, and the pair that was joined last.
        """
        parts, last = list(text), None
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts, last
            _, i = min(pairs)
            last = parts[i], parts[i + 1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces that BPE joins last to make ``piece``."""
        if piece not in self.made_of:
            self.made_of[piece] = self.merges(piece)[1]
        return self.made_of[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether BPE leaves the two pieces as they are when they stand side by side.

        Goes back in time: as long as a piece beside the border was not made yet, its half was there. If two
        neighbours across the border could have been joined before either grew, they would have been.
        """
        if BLANK * 2 in left + right:  # runs of blanks share one score
            return self.merges(left + right)[0] == [left, right]
        until = math.inf
        while True:
            joined = self.scores.get(left + right)
            if joined is not None and -joined < until:
                return False
            made_left = -self.scores[left] if len(left) > 1 else -1
            made_right = -self.scores[right] if len(right) > 1 else -1
            if made_left > made_right:
                until, left = made_left, self.halves(left)[1]
            elif made_right >= 0:
                until, right = made_right + 0.5, self.halves(right)[0]
            else:
                return True

    def best_path(self, text: str) -> list[str]:
        """The pieces of a text all of whose characters are pieces."""
        last: list[str | None] = [None] * (len(text) + 1)
        neighbours = self.neighbours
        if len(neighbours) > HELD_PAIRS:
            neighbours.clear()
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                if start:
                    pair = last[start], piece
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self.may_follow(*pair)
                    if not fits:
                        continue
                last[end + 1] = piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def part_ids(self, part: str) -> bytes:
        """Ids of a part of a text; characters that are no pieces become their bytes."""
        ids = array("i")
        for place, text in enumerate(self.unknown.split(part)):
            if place % 2:
                ids.extend(self.bytes[b] for b in text.encode())
            elif text:
                ids.extend(self.pieces[p] for p in self.best_path(text))
        return ids.tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a word. Letters and marks are coded apart, and remembered, where no piece joins them."""
        ids = []
        held = self.parts
        held.make_room()
        runs = self.runs(word)
        for place, run in enumerate(runs):
            if place + 1 < len(runs) and run[-1] + runs[place + 1][0] in self.joined:
                runs[place + 1] = run + runs[place + 1]
                continue
            if run not in held:
                held[run] = self.part_ids(run)
            ids.append(held[run])
        return b"".join(ids)

    def encode(self, text: str) -> array:
        """The ids of a text. No piece has a blank after another character, so words are coded one by one."""
        if not text:
            return array("i")
        text = BLANK + text.replace(" ", BLANK)
        words = text.split(BLANK)[1:]
        if "" in words:
            words = [w[1:] for w in re.findall(f"{BLANK}+[^{BLANK}]*", text)]
        known = self.words
        known.make_room()
        for word in known.missing(words):
            known[word] = self.word_ids(BLANK + word)
        return array("i", b"".join(map(known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def coder(model: bytes) -> PieceCoder:
    """One coder for each model and Python worker."""
    return PieceCoder(model)


def _lists(arrays: list[array]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def encode(text: Column, model: bytes) -> Column:
    """``piece_ids`` of a text column without nulls, and ``lossless``: whether decoding them gives back the text."""

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = coder(model)
        try:
            for batch in batches:
                texts = batch.to_pylist()
                ids = [own.encode(t) for t in texts]
                same = [own.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.StructArray.from_arrays([_lists(ids), pa.array(same, pa.bool_())], ["piece_ids", "lossless"])
        finally:
            own.forget()  # workers outlive their tasks

    return F.arrow_udf(coded, CODED)(text)


def decode(ids: Column, model: bytes) -> Column:
    """Texts of a column of piece ids; null stays null."""

    def texts(lists: pa.Array) -> pa.Array:
        own = coder(model)
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(texts, "string")(ids)


def read_model(folder: str | None = None) -> bytes:
    """The model's content, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, piece ids, their number, and whether decoding them gives back the text.

    Null texts count as empty: no ids. A text that holds the blank character itself comes back with a space
    in its place, as from the library, and is marked as not ``lossless``.
    """
    coded = docs.select("doc_id", encode(text_or_empty(), model).alias("coded"))
    return coded.select("doc_id", "coded.piece_ids", F.size("coded.piece_ids").cast("long").alias("n_pieces"), "coded.lossless")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_model(tokenizer_dir))
