"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_digests(docs: DataFrame, scanner: Callable[[], Callable[[str], list[Span]]],
                 base_kinds: list[str]) -> DataFrame:
    """doc_id, a count per base kind, base_sha256 of the base spans, and all spans as a string.

    ``scanner`` makes the function that lists a text's spans; each task calls it once. A null
    text counts as empty; repeated rows give repeated results.
    """
    counts = [f"n_{kind}" for kind in base_kinds]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner()
        for batch in batches:
            found = [find(text.as_py() or "") for text in batch.column("text")]
            base = [[s for s in spans if s[0] in base_kinds] for spans in found]
            columns = [batch.column("doc_id")]
            columns += [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64())
                        for kind in base_kinds]
            columns.append(pa.array([hashlib.sha256(listed(spans).encode()).hexdigest()
                                     for spans in base], pa.string()))
            columns.append(pa.array([listed(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", *counts, "base_sha256", "spans"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join([f"doc_id {doc_type}", *(f"{c} long" for c in counts),
                        "base_sha256 string", "spans string"])
    return docs.select("doc_id", "text").mapInArrow(scan, fields)
