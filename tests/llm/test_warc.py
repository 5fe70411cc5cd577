"""Archives: exact round trips of small built pages, and damaged records."""

import hashlib
import random

import pytest

from clickscope.llm import warc
from clickscope.llm.common import read_table


def _pages():
    rng = random.Random(2)
    html = [None, "", "short", "short", "é🙂\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 100, "é🙂" * 60_000, "x" * 999, "x" * 999, "x" * 1000]
    html += ["same page " * 200] * 30 + ["long copy " * 20_000] * 3 + ["".join(rng.choices("ab\r\n", k=3000)) for _ in range(20)]
    rows = [(i, f"http://a/{i} b\n" if i % 5 else None, h, "x") for i, h in enumerate(html)]
    return rows + [rows[38], rows[38], (None, None, "no id", None)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    schema = "page_id long, url string, html string, _digest string"
    spark.createDataFrame(_pages(), schema).repartition(3).write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/pages.parquet")
    return folder


def test_archived_pages(spark, data_dir):
    payloads = {r[0]: (r[2] or "").encode() for r in _pages()}
    got = warc.archived_pages(spark, data_dir).collect()
    assert sorted(str(r.page_id) for r in got) == sorted(str(r[0]) for r in _pages())
    for r in got:
        payload = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        first = max((i for i, p in payloads.items() if p == payload and i is not None), default=None)
        if len(payload) < 1000 or r.page_id != first:
            assert (r.record_type, r.refers_to) == (("response", None) if len(payload) < 1000 else ("revisit", first))
    tied = [r.record_type for r in got if r.page_id == 38]
    assert sorted(tied) == ["response", "revisit", "revisit"]


def test_payloads_come_back(spark, data_dir, tmp_path):
    warc.write_archives(read_table(spark, data_dir, "pages"), str(tmp_path / "warc"))
    got = warc.read_archives(spark, str(tmp_path / "warc")).where("record_type = 'response'").collect()
    assert {bytes(r.payload) for r in got} == {(r[2] or "").encode() for r in _pages()}


def test_damaged_records():
    record = warc.page_records(1, 1, None, b"payload", hashlib.sha1(b"payload").hexdigest(), None)[0] + b"\r\n\r\n"
    assert warc.decode_record(*next(warc.parse_records(record)))[-1] == b"payload"
    with pytest.raises(ValueError):
        list(warc.parse_records(record[:-9]))
    with pytest.raises(ValueError):
        warc.decode_record(*next(warc.parse_records(record.replace(b"payload\r", b"Payload\r"))))
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def test_empty_table(spark, data_dir):
    assert warc.archived_pages(spark, f"{data_dir}/none").count() == 0
