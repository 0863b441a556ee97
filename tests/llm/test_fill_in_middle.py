"""Fill-in-the-middle texts against a plain version that works on whole strings."""

import hashlib
import re

import pytest

from shoplake.llm import fill_in_middle

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Made-up texts: white space of many kinds at both ends, marks inside, characters of many bytes.
TEXTS = ["  two words\t\n", " \x0b\x0c\r", "naïve 漢字 😀 end ", "has <M> inside", "a" * 5000,
         "x y z " * 3000, "<P and S> apart", "\x1c\x85 odd breaks here"]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units_per_piece", [1, 7, 4096])
def test_texts_and_digests(spark, odd_docs, units_per_piece):
    more = spark.createDataFrame(
        [(100 + i, TEXTS[i % len(TEXTS)]) for i in range(60)], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    pieces = fill_in_middle.output_pieces(docs, units_per_piece=units_per_piece)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    wanted = sorted((str(i), *expected(i, text)) for i, text in rows)
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    found = fill_in_middle.output_texts(pieces).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == wanted

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()
    digests = fill_in_middle.output_digests(pieces).collect()
    assert sorted(map(tuple, digests), key=str) == sorted(
        ((i, *about, sha(output), sha(text)) for i, text in rows
         for *about, output in [expected(i, text)]), key=str)


def test_empty_table(spark):
    pieces = fill_in_middle.output_pieces(spark.createDataFrame([], "doc_id long, text string"))
    assert fill_in_middle.output_texts(pieces).count() == 0
    assert fill_in_middle.output_digests(pieces).count() == 0
