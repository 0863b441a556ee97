"""Pages through WARC files and back."""

import base64
import hashlib

import pytest

from shoplake.llm import web_archive
from shoplake.session import new_run_folder

#: Made-up pages: copies, empty and long ones, characters of many bytes, and text that looks like
#: the archive's own lines.
HTML = ["<p>one</p>", "<p>one</p>", "<p>one</p>", None, "", "é漢😀" * 9000, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40,
        "WARC/1.1" * 20000, "0\r\n\r\n"]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize(("shared", "segment"), [(0, 1000), (5, 1 << 15)])
def test_round_trip(spark, shared, segment):
    rows = [(i, f"https://example.org/a b/{i}", html, "x") for i, html in enumerate(HTML)]
    rows += [(None, None, "<p>one</p>", None), (None, "u", "alone", None), rows[5]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    path = new_run_folder(spark, "archives")
    web_archive.write_archives(pages, path, shared, segment)
    expected = []
    for page_id, _, html, _ in rows:
        size = len((html or "").encode())
        same = [r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None]
        response = max(same) if size >= shared and len(same) and max(same) != page_id else None
        expected.append((None if page_id is None else str(page_id), "response" if response is None else "revisit",
                         None if response is None else str(response), html or "" if response is None else None,
                         size, digest(html), True))
    found = [(r.page_id, r.record_type, r.refers_to, None if r.payload is None else r.payload.decode(),
              r.payload_bytes, r.payload_digest, r.intact) for r in web_archive.read_pages(spark, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_lost_segments_are_reported(spark):
    pages = spark.createDataFrame([(1, "u", "a" * 5000), (2, "u", "b")], "page_id long, url string, html string")
    path = new_run_folder(spark, "archives")
    web_archive.write_archives(pages, path, segment_bytes=1000)
    records = web_archive.read_records(spark, path)
    assert records.where("segment is not null").count() == 6
    for lost in (1, 2, 6):
        left = web_archive.whole_records(records.where(f"segment is null or segment != {lost}"))
        assert sorted(r.intact for r in left.collect()) == [False, True]


def test_empty_table(spark):
    path = new_run_folder(spark, "archives")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_pages(spark, path).count() == 0
