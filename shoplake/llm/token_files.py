"""Token ids of documents as Parquet files that can be read in part.

One row per document holds its ids as a list. Rows ascend by document id over
all files. The ids are dictionary-encoded; the ascending and small numbers
beside them are delta-encoded. Row groups and pages are small enough for the
page indexes to lead a reader to the rows it wants, and a query that needs only
metadata reads none of the ids.

Each file knows its tokens' positions from its own start; adding the totals of
the files before gives positions in the whole stream, so no pass over all
documents has to run in one task.

Defined results: a null or empty text gives the end id alone; null document ids
come first; rows of equal id follow each other by a hash of the text; an empty
table gives an empty token table.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.chunks import ChunkCache
from shoplake.llm.token_counts import byte_symbols

END_ID = 1
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


#: Control characters that Python splits a text at, though they are no white space.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Ids of texts as little-endian 32-bit integers, remembered by word.

    For byte-level tokenizers that compose (NFC) and lower-case a text, drop its white space and
    split letters from signs. Texts are composed and lower-cased as a whole, so that a word is
    remembered once however it is written, and plain words go to the tokenizer's model directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.symbols = tokenizer, tokenizer.model, byte_symbols()
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.cache = ChunkCache(self._encode_word)

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():
            # Printable ASCII stands for itself.
            symbols = word if word.isascii() else "".join(map(self.symbols.__getitem__, word.encode()))
            return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()
        # Sentence ends share the ids of the plain word.
        core = word.rstrip(".,;:!?")
        if core != word and core[-1:].isalnum():
            return self.cache[core] + self.cache[word[len(core):]]
        return self._encode_whole(word)

    def encode(self, text: str) -> bytes:
        # A capital sigma would become another letter at the end of a word.
        plain = normalize("NFC", text).replace("Σ", "σ").lower()
        # Small letters may compose where capitals do not, and special strings count as they are written.
        if (not is_normalized("NFC", plain) or SEPARATORS.search(plain)
                or any(token in plain for token in self.special)):
            return self._encode_whole(text)
        return b"".join(map(self.cache.__getitem__, plain.split()))


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_file(SparkFiles.get(file_name)))


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write token files to the new folder ``path``.

    ``tokenizer_path`` is a local file on the machine that starts the job.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    file_name = tokenizer_path.rsplit("/", 1)[-1]
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(file_name), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = [encoder.encode(text.as_py()) + end for text in batch.column("text")]
            counts = np.array([len(row) // 4 for row in rows], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                 pa.array(start + offsets[:-1]), pa.array(counts), ids],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(offsets[-1])

    text_hash = F.xxhash64("text")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id", text_hash).sortWithinPartitions("doc_id", text_hash)
     .mapInArrow(encode, f"doc_id {doc_type}, part int, part_start long, n_tokens long, "
                         "ids array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids from token files.

    Columns that a caller does not use are not read.
    """
    tokens = spark.read.parquet(path)
    # One row per file: small enough for one window and a broadcast.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0))
                          .alias("base"))
    return tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].data) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    doc_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(
        checksum, f"doc_id {doc_type}, start long, n_tokens long, ids_crc32 long")
