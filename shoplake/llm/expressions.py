"""Column helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


#: What identifies a document: hashes of its id and of its text, so that rows which repeat an
#: id with another text stay apart, and null ids can be joined.
DOC_KEY = ["id_key", "text_key"]


def document_key() -> list[Column]:
    """The two columns of ``DOC_KEY`` for a table with doc_id and text."""
    return [F.xxhash64("doc_id").alias("id_key"),
            F.xxhash64("text", F.col("doc_id").isNull()).alias("text_key")]


def rows_by_key(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, beside its key: joins cannot clash with the row's own columns."""
    return docs.select(F.struct("*").alias("doc"), *document_key())
