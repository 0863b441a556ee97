"""Fill-in-the-middle training texts: a part from the middle of a document moves to its end.

A document is cut into units, each white space with the word after it. Two
positions, drawn from a hash of the document's id, bound the middle. Marks name
the parts in their new order.

No task has to hold the result of a long document. Every document becomes
pieces of at most ``units_per_piece`` units, keyed by document and place in the
output. One shuffle brings the pieces of a document together in that order, and
readers stream them, into a digest for instance. Sorting the same partitions
again by the places that the marks imply restores the original text.

Defined results: a null or empty text stays as it is, as does one that holds a
mark; a null id draws like an empty one; repeated rows are transformed each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.row_batches import BatchMaker, rows_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Where the part behind a mark stands in the original text.
PLACE_OF_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Columns that only the first piece of a document carries.
ABOUT = "n long, form string, prefix_chars long, middle_chars long"


class Draws(NamedTuple):
    """How documents are chosen and cut; equal seeds give equal results."""

    seed: int = 42
    changed_percent: int = 50
    suffix_first_percent: int = 80


def unit_ends(text: bytes) -> np.ndarray:
    """The position behind each unit of a UTF-8 text."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(text, np.uint8)
    space = (data == 0x20) | (data - np.uint8(9) < 5)
    return np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(data))


def output_parts(doc_id, text: bytes, n: int, draws: Draws) -> tuple[str, list[tuple[bytes, int, int]]]:
    """The form, and (mark, first unit, end) of each part in output order."""
    name = f"{draws.seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    one, other, change, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    if not n or change % 100 >= draws.changed_percent or any(mark in text for mark in PLACE_OF_PART):
        return "plain", [(b"", 0, n)]
    start, end = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, start), (MIDDLE, start, end), (SUFFIX, end, n)
    if order % 100 < draws.suffix_first_percent:
        return "spm", [suffix, prefix, middle]
    return "psm", [prefix, suffix, middle]


def output_pieces(docs: DataFrame, draws: Draws = Draws(), units_per_piece: int = 4096) -> DataFrame:
    """Pieces of the transformed texts: every document's lie in one partition, in output order.

    Columns: doc_id, row (one number per row of ``docs``), place, piece (bytes), and those of
    ``ABOUT`` where place is 0.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    batch_of = BatchMaker(f"doc_id {doc_type}, home long, row long, place int, piece binary, {ABOUT}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, text, home, row in rows_of([batch]):
                text = text or b""
                ends = unit_ends(text)
                form, parts = output_parts(doc_id, text, len(ends), draws)
                place, chars = 0, {}
                steps = ends[units_per_piece - 1::units_per_piece].tolist()
                found = []
                for mark, first, end in parts:
                    start, stop = (int(ends[unit - 1]) if unit else 0 for unit in (first, end))
                    chars[mark] = len(text[start:stop].decode())
                    inner = steps[first // units_per_piece:max(0, end - 1) // units_per_piece]
                    for a, b in pairwise([start, *inner, stop]):
                        found.append((doc_id, home, row, place, mark + text[a:b]))
                        place, mark = place + 1, b""
                about = len(ends), form, chars.get(PREFIX), chars.get(MIDDLE)
                pieces.append((*found[0], *about))
                pieces += [(*piece, None, None, None, None) for piece in found[1:]]
            yield batch_of(pieces)

    # A document's partition follows from its content, so a task that runs again sends it to the
    # same one even if its rows are numbered anew.
    return (docs.select("doc_id", F.encode("text", "UTF-8").alias("text"),
                        F.xxhash64("doc_id", "text").alias("home"),
                        F.monotonically_increasing_id().alias("row"))
            .mapInArrow(cut, batch_of.columns)
            .repartition("home").sortWithinPartitions("row", "place").drop("home"))


def output_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and the transformed text of every document."""
    doc_type = pieces.schema["doc_id"].dataType.simpleString()
    batch_of = BatchMaker(f"doc_id {doc_type}, {ABOUT}, text string")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for _, rows in groupby(rows_of(batches), itemgetter(1)):
            doc_id, _, _, piece, *about = next(rows)
            texts.append((doc_id, *about, b"".join([piece, *(row[3] for row in rows)]).decode()))
            if len(texts) == 1000:
                yield batch_of(texts)
                texts = []
        yield batch_of(texts)

    return pieces.mapInArrow(join, batch_of.columns)


def output_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every transformed text, and of the original text restored from it.

    Columns: doc_id, those of ``ABOUT``, output_sha256 and restored_sha256.
    """
    doc_type = pieces.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {doc_type}, {ABOUT}, output_sha256 string"
    placed = BatchMaker(f"row long, part int, place int, piece binary, {result}")
    restored = BatchMaker(f"{result}, restored_sha256 string")

    def read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces with their place in the original; behind them a row with the output's digest."""
        digest, about, last, part = hashlib.sha256(), None, None, 0
        for batch in batches:
            found = []
            for doc_id, row, place, piece, *more in rows_of([batch]):
                if row != last:
                    if about:
                        found.append((last, 3, 0, None, *about, digest.hexdigest()))
                    digest, about, last, part = hashlib.sha256(), (doc_id, *more), row, 0
                digest.update(piece)
                if about[2] != "plain" and piece[:3] in PLACE_OF_PART:
                    part, piece = PLACE_OF_PART[piece[:3]], piece[3:]
                found.append((row, part, place, piece, *(None,) * 6))
            yield placed(found)
        if about:
            yield placed([(last, 3, 0, None, *about, digest.hexdigest())])

    def read_original(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            found = []
            for _, part, _, piece, *about in rows_of([batch]):
                if part < 3:
                    digest.update(piece)
                else:
                    found.append((*about, digest.hexdigest()))
                    digest = hashlib.sha256()
            yield restored(found)

    return (pieces.mapInArrow(read_output, placed.columns)
            .sortWithinPartitions("row", "part", "place")
            .mapInArrow(read_original, restored.columns))
