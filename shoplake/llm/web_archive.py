"""Web pages as WARC archives, and archives back as pages.

Each page becomes an HTTP response with a chunked body. A response longer than
``segment_bytes`` is split into a first record and continuations, so no record is
long. Pages with equal content share one response; the others refer to it.

Archives are written and read by Spark's own text files: records are the lines,
and the version line that opens every record is the line separator. Bodies are
chunked in such a way that this line never occurs inside one. Reading groups the
continuations by the record they came from, puts them in order, compares their
length with the total that the last one states, and decodes the chunks. Only split
responses are shuffled.

Defined results: null or empty html gives an empty payload; pages that repeat an id
and its content give one record each; a null id never becomes the response that
others refer to, unless all equal pages have none; an empty table gives an empty
archive. Records whose length, total or digest disagrees are returned as not intact.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.row_batches import BatchMaker, rows_of
from shoplake.operators.joins import lookup_join

VERSION_LINE = "WARC/1.1\r\n"
VERSION = re.compile(b"WARC/1[.]1")
BLANK_LINE = "\r\n\r\n"
CHUNK_BYTES = 1 << 16
RECORD_ID = "urn:page"
DIGEST_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """An HTTP body in chunks, which end inside every text that looks like a version line."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload),
            *(found.start() + 4 for found in VERSION.finditer(payload))}
    cuts = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (end - start, payload[start:end]) for start, end in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2 + size + 2
        parts.append(body[line_end + 2:at - 2])


def _record(block: bytes, **headers) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items() if value is not None]
    return f"{VERSION_LINE}{''.join(lines)}Content-Length: {len(block)}{BLANK_LINE}".encode() + block


def page_records(record_id: str, url: str | None, html: bytes, refers_to: str | None, date: str,
                 segment_bytes: int) -> list[bytes]:
    """The WARC records of one page."""
    digest = payload_digest(html)
    about = {"WARC_Record_ID": f"<{record_id}>", "WARC_Date": date,
             "WARC_Target_URI": url and re.sub(r"[\s<>\x00-\x1f]", lambda c: quote(c[0]), url)}
    http = {"WARC_Payload_Digest": f"sha1:{digest}", "Content_Type": "application/http;msgtype=response"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        block = f"{head}Content-Length: {len(html)}{BLANK_LINE}".encode()
        return [_record(block, WARC_Type="revisit", **about, **http, WARC_Refers_To=f"<{refers_to}>",
                        WARC_Profile=DIGEST_PROFILE)]
    block = f"{head}Transfer-Encoding: chunked{BLANK_LINE}".encode() + chunked(html)
    if len(block) <= segment_bytes:
        return [_record(block, WARC_Type="response", **about, **http)]
    starts = range(0, len(block), segment_bytes)
    records = [_record(block[:segment_bytes], WARC_Type="response", **about, **http, WARC_Segment_Number=1)]
    for number, start in enumerate(starts[1:], 2):
        records.append(_record(
            block[start:start + segment_bytes], WARC_Type="continuation",
            **about | {"WARC_Record_ID": f"<{record_id}:{number}>"}, WARC_Segment_Origin_ID=f"<{record_id}>",
            WARC_Segment_Number=number,
            WARC_Segment_Total_Length=len(block) if number == len(starts) else None))
    return records


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = 0,
                   segment_bytes: int = 1 << 15) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files to the new folder ``path``.

    Of pages with equal html of at least ``least_shared_bytes``, only the one with the greatest
    id is written whole.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    batch_of = BatchMaker("record binary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of([(record,) for record_id, url, html, refers_to in rows_of([batch])
                            for record in page_records(record_id, url, html, refers_to, date, segment_bytes)])

    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("content"))
    shared = (pages.where(F.length("html") >= least_shared_bytes).groupBy("content")
              .agg(F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("response_id"))
              .where("copies > 1").drop("copies"))

    def record_id(page_id: str) -> Column:
        return F.concat_ws(":", F.lit(RECORD_ID), F.coalesce(F.col(page_id).cast("string"), F.lit("")), "content")

    refers = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    (lookup_join(pages, shared, "content")
     .select(record_id("page_id"), "url", "html", F.when(refers, record_id("response_id")))
     .mapInArrow(write, batch_of.columns).select(F.col("record").cast("string"))
     .write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: their headers' values and their blocks."""
    head = F.substring_index("value", BLANK_LINE, 1)
    lines = spark.read.text(path, lineSep=VERSION_LINE).where("value != ''").select(
        head.alias("head"), F.col("value").cast("binary").alias("record"))

    def header(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*<?([^\r>]*)", 1), F.lit(""))

    length = header("Content-Length").cast("int")
    return lines.select(
        header("WARC-Type").alias("record_type"),
        F.coalesce(header("WARC-Segment-Origin-ID"), header("WARC-Record-ID")).alias("record_id"),
        header("WARC-Target-URI").alias("url"), header("WARC-Refers-To").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Segment-Number").cast("int").alias("segment"),
        header("WARC-Segment-Total-Length").cast("long").alias("total_length"), length.alias("length"),
        F.substring("record", F.octet_length("head") + 5, length).alias("block"))


def whole_records(records: DataFrame) -> DataFrame:
    """Join the segments of split records; ``intact`` is false where bytes are missing."""
    fine = F.octet_length("block") == F.col("length")
    single = records.where("segment is null").withColumn("intact", fine)
    segments = F.array_sort(F.collect_set(F.struct("segment", "length", "block")))
    joined = (records.where("segment is not null").groupBy("record_id").agg(
        segments.alias("segments"), F.max("total_length").alias("total_length"),
        F.count_if(F.col("segment") == 1).alias("copies"),
        *(F.max(c).alias(c) for c in ("url", "payload_digest"))))
    blocks = F.transform("segments", lambda s: s["block"].cast("string"))
    joined = joined.select(
        F.lit("response").alias("record_type"), "record_id", "url", F.lit(None).cast("string").alias("refers_to"),
        "payload_digest", F.array_join(blocks, "").cast("binary").alias("block"), "total_length",
        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    joined = joined.withColumn("intact", F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)))
    columns = ["record_type", "record_id", "url", "refers_to", "payload_digest", "block", "intact"]
    return single.select(*columns).unionByName(joined.select(*columns))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages from WARC files of HTTP responses.

    Columns: page_id (null for records of other archives), url, record_type, refers_to (a page id),
    payload (null for revisits), payload_bytes, payload_digest and intact.
    """
    batch_of = BatchMaker("record_id string, url string, record_type string, refers_to string, "
                          "payload binary, payload_bytes long, payload_digest string, intact boolean")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = []
            for kind, record_id, url, refers_to, digest, block, intact in rows_of([batch]):
                head, _, payload = block.partition(BLANK_LINE.encode())
                if kind == "revisit":
                    length = re.search(rb"(?im)^content-length: *(\d+)", head)
                    payload, size = None, length and int(length[1])
                else:
                    try:
                        if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
                            payload = unchunked(payload)
                    except ValueError:
                        intact = False
                    size, stated = len(payload), digest
                    digest = payload_digest(payload)
                    intact = intact and digest == (stated or digest)
                pages.append((record_id, url, kind, refers_to, payload, size, digest, intact))
            yield batch_of(pages)

    def page_id(record_id: str) -> Column:
        return F.regexp_extract(record_id, f"^{RECORD_ID}:(.*):", 1)

    found = (whole_records(read_records(spark, path)).where(F.col("record_type").isin("response", "revisit"))
             .mapInArrow(decode, batch_of.columns))
    return found.select(F.nullif(page_id("record_id"), F.lit("")).alias("page_id"), "url", "record_type",
                        F.nullif(page_id("refers_to"), F.lit("")).alias("refers_to"),
                        "payload", "payload_bytes", "payload_digest", "intact")
