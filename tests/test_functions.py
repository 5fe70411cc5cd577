from pyspark.sql import functions as F

from clickscope.functions.text import (java_timestamp_text, java_trim, render_event, signed_long,
                                       split_on_space, utf16_length)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_on_space_matches_string_split(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"], "": [""], "  ": [],
             "a\tb": ["a\tb"], "a\u00a0b c": ["a\u00a0b", "c"]}
    for line, want in cases.items():
        assert _one(spark, split_on_space, line) == want, line
    assert _one(spark, split_on_space, None) is None


def test_java_trim_strips_control_and_space_only(spark):
    assert _one(spark, java_trim, "\t a b\r\n") == "a b"
    assert _one(spark, java_trim, "\ufeffx ") == "\ufeffx"
    assert _one(spark, java_trim, "\u00a0y\u00a0") == "\u00a0y\u00a0"
    assert _one(spark, java_trim, "\x00z\x1f") == "z"


def test_signed_long(spark):
    good = {"+5": 5, "-7": -7, "007": 7, "9223372036854775807": 2 ** 63 - 1, "-9223372036854775808": -(2 ** 63)}
    for text, want in good.items():
        assert _one(spark, signed_long, text) == want, text
    for text in ["1.5", "1.5e12", "NaN", "", " 5", "5ms", "9223372036854775808", "++5", "x"]:
        assert _one(spark, signed_long, text) is None, text


def test_utf16_length_counts_code_units(spark):
    assert _one(spark, utf16_length, "./home") == 6
    assert _one(spark, utf16_length, "./prod?id=1") == 11
    assert _one(spark, utf16_length, "hé\U0001F600") == 4
    assert _one(spark, utf16_length, "é") == 2
    assert _one(spark, utf16_length, "") == 0
    assert _one(spark, utf16_length, None) is None


def test_timestamp_text_drops_trailing_zeros(spark):
    for ms, want in {1000: "1970-01-01 00:00:01.0", 3500: "1970-01-01 00:00:03.5",
                     3123: "1970-01-01 00:00:03.123", 3120: "1970-01-01 00:00:03.12",
                     3005: "1970-01-01 00:00:03.005", 0: "1970-01-01 00:00:00.0"}.items():
        assert _one(spark, lambda c: java_timestamp_text(c), ms, "bigint") == want


def test_render_event_in_another_zone(spark):
    df = spark.createDataFrame([("Alice", "./prod?id=200", 3500), (None, None, 10000)], "user string, url string, ts_ms bigint")
    got = [r[0] for r in df.select(render_event(tz="Asia/Shanghai")).collect()]
    assert got == ["Event{user='Alice', url='./prod?id=200', timestamp=1970-01-01 08:00:03.5}",
                   "Event{user='null', url='null', timestamp=1970-01-01 08:00:10.0}"]
