"""Collocations against a plain count of every phrase."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from clickscope.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, a int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["the"] * 30 + ["New York", "new york City", "São Paulo", "a\tb", "x. y", " "]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 300))) + rng.choice([".", "!\n", "  ", "\r"]) for _ in range(200)]
    texts += [None, "", " ", ".", "hot pair " * 20_000]
    rows = [(i, t, rng.choice(["en", "de", None, "und"]), "p", 1, 2) for i, t in enumerate(texts)]
    return rows + rows[:3]


def _brute_force(rows, top):
    counts = defaultdict(Counter)
    total = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        enough = {p: a for p, a in own.items() if a >= 10 and len(p) > 1}
        longer = Counter()
        for p, a in enough.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        best = []
        for p, a in enough.items():
            if len(p) == 2 and 100 * longer[p] >= 50 * a:
                continue
            score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top, held", [(2000, 800_000), (15, 50)])
def test_collocations(spark, tmp_path, monkeypatch, top, held):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "FIRST", 1)
    monkeypatch.setattr(phrases, "GROWTH", 2)
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    want = _brute_force(_rows(), top)
    assert len(want) > 40
    assert got == want


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "p", 1, 2)], SCHEMA)
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.where("false")).collect() == []
