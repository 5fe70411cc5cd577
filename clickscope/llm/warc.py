"""WARC archives of web pages: writing, and reading with reassembly of segmented records.

A page becomes an HTTP response whose body has chunked transfer framing. Responses longer than a segment are
written as a first record and continuation records. The reader groups continuations by the id of the first
record, puts them in order, checks the total length, and takes the body out of its framing. Pages whose
content was seen before become revisit records, which refer to the page that holds it.

Spark's text writer makes the files: a record is one value, and the line separator is the pair of line
breaks that ends every record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import broadcast_if_small, read_table, record
from clickscope.session import run_folder

#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
CHUNK_BYTES = 16_384
SEGMENT_BYTES = 65_536
#: Records in one archive file, so that a file stays within SEGMENT_BYTES times this.
FILE_RECORDS = 1000
VERSION = b"WARC/1.1"
RECORDS = record(record_id="string", record_type="string", refers_to="string", target_uri="string",
                 payload_digest="string", payload_bytes="long", payload="binary")
SEGMENTS = record(origin_id="string", number="long", total_length="long", headers="binary", block="binary")


def _fields(name: bytes, fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {v}".encode() for k, v in fields.items() if v is not None]
    return b"\r\n".join([name, *lines, b"", b""])


def chunked(body: bytes) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = []
    for at in range(0, len(body), CHUNK_BYTES):
        part = body[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """The body of chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if end + 2 + size > len(framed):
            raise ValueError("a chunk is cut short")
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 4 + size


def page_records(row: int, page_id: int | None, url: str | None, payload: bytes, digest: str, kept_in: int | None) -> list[bytes]:
    """The records of one page, without the line breaks that end them. ``kept_in``: the page it repeats."""
    own = f"<urn:page:{page_id}:{row}>"
    fields = {"WARC-Target-URI": re.sub(r"\s+", "%20", url) if url else None, "WARC-Payload-Digest": f"sha1:{digest}"}
    if kept_in is not None:
        block = _fields(b"HTTP/1.1 200 OK", {"Content-Length": len(payload)})
        return [_fields(VERSION, {"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Refers-To": f"<urn:page:{kept_in}>",
                                  **fields, "Content-Length": len(block)}) + block]
    block = _fields(b"HTTP/1.1 200 OK", {"Transfer-Encoding": "chunked"}) + chunked(payload)
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    records = []
    for number, part in enumerate(parts, 1):
        head = {"WARC-Type": "continuation" if number > 1 else "response", "WARC-Record-ID": own if number == 1 else f"{own[:-1]}:{number}>"}
        if len(parts) > 1:
            head |= {"WARC-Segment-Number": number, "WARC-Segment-Origin-ID": own if number > 1 else None,
                     "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
        records.append(_fields(VERSION, {**head, **(fields if number == 1 else {}), "Content-Length": len(part)}) + part)
    return records


def with_kept_pages(pages: DataFrame) -> DataFrame:
    """Add ``_kept_in`` to rows of ``page_id`` and ``_digest``: the page that a repeated payload is stored with.

    Of equal payloads of ``REVISIT_BYTES`` or more, the row with the largest page id is stored; should that row
    itself be repeated, one of its copies is.
    """
    long = pages.where(F.octet_length("_payload") >= REVISIT_BYTES)
    repeated = (long.groupBy("_digest", "page_id").agg(F.count("*").alias("n"))
                .groupBy("_digest").agg(F.max(F.struct("page_id", "n")).alias("top"), F.sum("n").alias("total"))
                .where("total > 1").select("_digest", F.col("top.page_id").alias("_top"), (F.col("top.n") > 1).alias("_tied")))
    repeated = broadcast_if_small(repeated)
    marked = pages.join(repeated, "_digest", "left")
    is_top = F.col("page_id").eqNullSafe(F.col("_top"))
    if repeated.where("_tied").isEmpty():
        return marked.withColumn("_kept_in", F.when(~is_top, F.col("_top")))
    tied = F.coalesce(F.col("_tied") & is_top, F.lit(False))
    place = F.row_number().over(Window.partitionBy("_digest").orderBy("url"))
    return (marked.where(~tied).withColumn("_kept_in", F.when(~is_top, F.col("_top")))
            .unionByName(marked.where(tied).withColumn("_kept_in", F.when(place > 1, F.col("_top")))))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) as WARC files into the new ``folder``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("_payload"))
    rows = with_kept_pages(rows.withColumn("_digest", F.sha1("_payload")))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                own = page_records(*(x.as_py() for x in row))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary())], ["record"])

    (rows.select(F.monotonically_increasing_id(), "page_id", "url", "_payload", "_digest", "_kept_in")
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, size = end + 4, int(fields["content-length"])
        if start + size > len(archive):
            raise ValueError(f"the record at byte {at} is cut short")
        yield fields, archive[start:start + size]
        at = start + size + 4


def decode_record(fields: dict[str, str], block: bytes) -> tuple:
    """The values of ``RECORDS`` for a whole record."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = {k.strip().lower(): v.strip().lower() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    if http.get("transfer-encoding") == "chunked":
        body = unchunked(body)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields["warc-type"] == "revisit"
    if digest and not revisit and hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    size = int(http.get("content-length", 0)) if revisit else len(body)
    return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            digest, size, None if revisit else body)


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[f.dataType.simpleString()]) for c, f in zip(columns, schema)], schema.names)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of all archives in ``folder``, segments put together.

    ``payloads=False`` leaves the payloads out once they are checked. A record with a wrong length, digest or
    missing segment raises an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def finish(row: tuple) -> tuple:
        return row if payloads else (*row[:-1], None)

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                yield _batch([finish(decode_record(f, b)) for f, b in parse_records(archive.as_py())
                              if "warc-segment-number" not in f], RECORDS)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                yield _batch([(f.get("warc-segment-origin-id", f["warc-record-id"]), int(f["warc-segment-number"]),
                               int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
                               _fields(VERSION, f) if f["warc-segment-number"] == "1" else None, b)
                              for f, b in parse_records(archive.as_py()) if "warc-segment-number" in f], SEGMENTS)

    def reassembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origin, total, parts in zip(*(c.to_pylist() for c in batch.columns)):
                block = b"".join(p["block"] for p in parts)
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
                    raise ValueError(f"{origin}: segments are missing")
                lines = parts[0]["headers"].decode().split("\r\n")[1:-2]
                yield _batch([finish(decode_record(dict(x.split(": ", 1) for x in lines), block))], RECORDS)

    grouped = files.mapInArrow(segments, SEGMENTS).groupBy("origin_id").agg(
        F.max("total_length"), F.array_sort(F.collect_list(F.struct("number", "headers", "block"))))
    return files.mapInArrow(whole, RECORDS).unionByName(grouped.mapInArrow(reassembled, RECORDS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return what each page's record says."""
    folder = run_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), folder)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<urn:page:([0-9-]+)', 1) as long)")
    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
