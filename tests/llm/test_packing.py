"""Packed sequences against the tokenizer's library and a plain packer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm import packing
from clickscope.llm.token_counts import model_path

SCHEMA = "doc_id long, text string, length string, _task int"
ODD = [None, "", " ", "  ", " a", "a  b", "a \n b", "\n a\x1c c\x85 d \x1f e", "x<|endoftext|>y <|endoftext|>", "é 漢字 🙂 \u3000 a",
       "word " * 5000, "\t" * 3000, "x" * 9000, "    if x:\n        return  y"]


def _texts():
    rng = random.Random(5)
    some = ["".join(rng.choices("ab tion\n  .,'s7", k=rng.randint(1, 3000))) for _ in range(300)]
    return ODD + some + ["hot text"] * 200


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return packing.packed_documents(spark, folder).collect()


def test_pieces_hold_the_library_s_ids(packed):
    library = Tokenizer.from_file(model_path())
    pieces = defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
    assert len(pieces) == len(_texts())
    for doc_id, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == packing.CAPACITY for r in own[1:])
        assert len(own) == -(-len(ids) // packing.CAPACITY)
        place = 0
        for r in own:
            part = np.array(ids[place:place + r.length], "<u4")
            assert (r.start, r.ids_crc32) == (place, zlib.crc32(part.tobytes()))
            place += r.length
        assert place == len(ids)


def _first_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        for i, room in enumerate(free):
            if room >= length:
                free[i] -= length
                break
        else:
            free.append(capacity - length)
    return len(free)


def test_sequences_have_no_gaps_and_little_is_left_empty(packed):
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= packing.CAPACITY
    assert len(by_sequence) <= _first_fit_decreasing([r.length for r in packed], packing.CAPACITY)


def test_fullest_combination():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(1, 60)
        chosen = packing.fullest(Counter(lengths), room)
        assert not chosen - Counter(lengths)
        best = max(s for n in range(len(lengths) + 1) for s in map(sum, combinations(lengths, n)) if s <= room)
        assert sum(chosen.elements()) == best


def test_sequences_hold_whole_documents(spark):
    with open(model_path(), encoding="utf-8") as file:
        model = file.read()
    docs = spark.createDataFrame([(1, "a b c"), (2, "some longer text of words"), (2, None), (None, "a b c")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, model, capacity=4)
    packed = packing.pack(pieces, capacity=4)
    texts = b"".join(r.ids for r in packing.sequences(packed).collect())
    assert len(texts) == 4 * sum(r.length for r in packed.collect()) == 4 * (4 + 6 + 1 + 4)
    assert packing.pack(pieces.where("false")).collect() == []
