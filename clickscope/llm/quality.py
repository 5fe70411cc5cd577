"""Quality rules, line first: drop bad lines, then reject documents that lose too much text.

Each line is judged by itself: is it mostly punctuation, a navigation bar, or boilerplate? Lines that
fail are removed. A document is rejected if it is short, repeats itself, or loses more than
``MAX_LOST`` of its word characters with its bad lines.
"""

from __future__ import annotations

import re
from collections import Counter
from unicodedata import category

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import WORD, read_table, record

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST = 0.4
#: A line of at least this many words fails if marks are more than MAX_MARKS of its visible characters.
MARKS_MIN_WORDS, MAX_MARKS = 4, 0.2
#: A navigation bar has at least two separators and at most this many words for each part.
NAVIGATION_WORDS = 4
#: Phrases of page furniture, in lower case. Only lines of up to BOILERPLATE_WORDS words fail by them.
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "we use cookies", "accept cookies", "enable javascript", "skip to content", "back to top")
BOILERPLATE_WORDS = 30

#: Marks of plain prose, beside opening and closing quotes. They count only in runs of four or more, as in dot leaders.
PROSE_MARKS = "\"'`„‚「」『』〝〞〟＂＇.,;:!?…¡¿।॥。、，．！？；：､｡،؛؟۔։՝՞՜׃״׳።፣፤፥፧၊။។៕"

_WORD, _OTHER, _BAR = re.compile(WORD), re.compile(r"[^\w\s]"), re.compile(r"[|>•·]")
_LEADER = re.compile(f"([{re.escape(PROSE_MARKS)}])\\1{{3,}}")
#: A trail like "Home » News » Sport". As a quote the sign touches a word, or has its partner on the line.
_TRAIL = re.compile(r"\s»(?=\s)")
_PHRASE = re.compile("|".join(BOILERPLATE), re.IGNORECASE)

SCHEMA = record(n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long",
                base_failed="boolean", lost_chars="long", kept="boolean", clean_text="string")


def repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


class Marks(dict):
    """Whether a character is punctuation or a symbol that plain prose has little of. Vowel signs are neither."""

    def __missing__(self, char: str) -> bool:
        kind = category(char)
        found = self[char] = kind[0] in "PS" and kind not in ("Pi", "Pf") and char not in PROSE_MARKS
        return found


_is_mark = Marks().__getitem__


def count_marks(line: str) -> int:
    return sum(map(_is_mark, _OTHER.findall(line))) + sum(len(m[0]) for m in _LEADER.finditer(line))


def line_fails(line: str, words: list[str]) -> bool:
    """Whether the line is mostly marks, a navigation bar or boilerplate."""
    chars = sum(map(len, words))
    if len(words) >= MARKS_MIN_WORDS and count_marks(line) > MAX_MARKS * chars:
        return True
    bars = len(_BAR.findall(line)) + (0 if "«" in line else len(_TRAIL.findall(line)))
    if bars >= 2 and len(words) - bars <= NAVIGATION_WORDS * (bars + 1):
        return True
    return len(words) <= BOILERPLATE_WORDS and _PHRASE.search(line) is not None


def judge(text: str | None) -> tuple:
    """The values of ``SCHEMA`` for one text. Null counts as empty: no words, so it is rejected."""
    text = text or ""
    words: list[str] = []
    kept_lines, seen, duplicates, lost = [], set(), 0, 0
    for line in text.split("\n"):
        own = _WORD.findall(line)
        if own:
            words += own
            duplicates += line in seen
            seen.add(line)
            if line_fails(line, own):
                lost += sum(map(len, own))
                continue
        kept_lines.append(line)
    chars = sum(map(len, words))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), duplicates, repeated, failed, lost,
            not failed and lost <= MAX_LOST * chars, "\n".join(kept_lines))


@F.pandas_udf(SCHEMA)
def judged(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(judge, texts)), columns=SCHEMA.names)


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents that pass, without their bad lines; ``n_chars``, where there is one, follows the text.

    Null and empty texts are rejected. All other columns and repeated rows pass unchanged.
    """
    once = judged.asNondeterministic()  # else Spark judges again for the filter
    passed = docs.withColumn("_q", once(text)).where("_q.kept").withColumn(text, F.col("_q.clean_text"))
    if "n_chars" in docs.columns:
        passed = passed.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return passed.select(docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the rules, and the verdict, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", judged("text").alias("q"))
    return docs.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines",
                       "q.n_repeat_words", "q.base_failed", "q.kept", "q.lost_chars")
