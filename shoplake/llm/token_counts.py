"""Token counts of texts under a byte-level BPE vocabulary, without making token ids.

A piece of text starts as one symbol per byte, held in a linked list. A heap
yields the adjacent pair with the lowest merge rank (the leftmost of equals);
merging it removes one symbol. The count is the number of symbols less the
number of merges.

Defined results: a null or empty text has no tokens; repeated rows are counted
each time; texts of any length are counted whole. The vocabulary's special
strings count as one token inside a text, as the tokenizer itself does.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.chunks import SPACED_WORD, ChunkCache

#: The split pattern of byte-level BPE: contractions, letters, digits, other signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the rest for characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class MergeCounter:
    """Counts tokens by merging; built from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.chunks = ChunkCache(self._count_chunk, max_chunks=500_000)
        self.pieces = ChunkCache(self.count_piece, max_chunks=500_000)

    def count(self, text: str) -> int:
        return sum(map(self.chunks.__getitem__, SPACED_WORD.findall(text)))

    def _count_chunk(self, chunk: str) -> int:
        parts = self.special.split(chunk) if self.special else [chunk]
        return len(parts) - 1 + sum(
            self.pieces[piece] for part in parts for piece in PIECE.findall(part))

    def count_piece(self, piece: str) -> int:
        """Symbols less merges of one piece."""
        symbols = [self.symbols[b] for b in piece.encode()]
        last = count = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        rank_of = self.ranks.get
        heap = [(rank, i) for i in range(last - 1)
                if (rank := rank_of((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # Skip pairs that an earlier merge has changed.
            if symbols[i] is None or j >= last or rank_of((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < last:
                before[k] = i
                if (new := rank_of((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := rank_of((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (new, h))
        return count


@lru_cache(maxsize=2)
def _counter(file_name: str) -> MergeCounter:
    """One counter per worker process; the file was sent along by the session."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return MergeCounter(file.read())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per document.

    ``tokenizer_path`` is a local file on the machine that starts the job; Spark sends it to
    the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    file_name = tokenizer_path.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(file_name)
        for batch in batches:
            texts = batch.column("text")
            counts = [counter.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, f"doc_id {doc_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
