"""N-best SentencePiece segmentation of texts, and decoding back to text.

All ways to cut a text into vocabulary pieces form a lattice; the score of a
way is the sum of its pieces' log-probabilities. A forward pass finds the best score
up to every position. The search then runs backward from the end, always extending
the path whose own score plus the forward score of what remains is highest. That sum
is exact, so complete paths appear in order, best first.

A BPE model ranks its pieces instead of giving them probabilities, and cuts words by
merging in that order. Ranks follow frequency, so Zipf's law turns them into
probabilities. The best way is then the model's own for nearly all words of ordinary
prose. The model's way always comes first, since that is what language models with this
vocabulary have learnt from. The likeliest other ways of the whole text follow in order
of their exact scores, those that score higher than the model's included.

No piece joins a word to the space after it, so each word is searched by itself and
remembered, and the n best ways for a text combine those of all its words.
Characters without a piece are written as their UTF-8 bytes.

Defined results: a null or empty text has no pieces and score 0; repeated rows
are segmented each time; texts of any length are segmented whole. Decoding gives
the text back, except that a text's own U+2581 becomes a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import accumulate
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shoplake.llm.chunks import ChunkCache
from shoplake.llm.row_batches import BatchMaker, rows_of

SPACE = "▁"
#: Models give this score to pieces that should only serve where nothing else does.
UNUSABLE = -1e9
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
LETTER = re.compile(f"[{LATIN}]")
#: Latin letters apart from all else, for vocabularies without pieces that join them.
LETTERS_APART = re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+")


#: (own, gain, gap, ways) of a word, ids as 32-bit integers: how the model cuts it, how much higher the
#: best way scores than that and than the next best one, and the best ways in order. A plain tuple costs
#: the garbage collector nothing, however many are remembered.
Word = tuple[bytes, float, float, tuple[bytes, ...]]


def log_probability(rank: float) -> float:
    """Of the piece with this rank, by Zipf's law."""
    return -log(rank + 10) - 4


#: (start, length, ids): these ids stand in place of ``length`` ids of the best way from ``start``.
Change = tuple[int, int, list[int]]


def with_changes(ids: list[int], changes: list[Change]) -> list[int]:
    """All ids of another way, from those of the best one."""
    ids = list(ids)
    for start, length, others in reversed(changes):
        ids[start:start + length] = others
    return ids


ID_BYTES = 4


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def unpacked(ids: bytes) -> list[int]:
    return array("i", ids).tolist()


class PieceLattice:
    """Encodes and decodes with the pieces of a SentencePiece BPE model."""

    def __init__(self, model: SentencePieceProcessor, n_best: int = 2):
        self.model, self.n_best = model, n_best
        self.pieces, self.bytes, self.byte_ids = {}, [b""] * model.vocab_size(), {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score = model.get_score(i)
                self.pieces[piece] = i, score if score <= UNUSABLE else log_probability(-score)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.byte_score = log_probability(model.vocab_size()) - 1
        self.score_of = dict.fromkeys(self.byte_ids.values(), self.byte_score) | dict(self.pieces.values())
        #: Pieces, and None for texts that only begin one.
        self.begins = {piece[:end]: None for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        joined = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        mixed = any(bool(LETTER.match(a)) != bool(LETTER.match(b))
                    for a, b in joined if SPACE not in (a, b))
        self.word = WORD if mixed else LETTERS_APART
        self.words = self.word.finditer
        self.chunks = ChunkCache(self._ways_of_word, max_chunks=250_000)

    def paths(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, ids) of a text, without splitting it into words."""
        begins, size, lowest = self.begins.get, len(text), float("-inf")
        # Per position: the arcs that end there, the best of them and its score from the start.
        arcs, first, best = [[] for _ in range(size + 1)], [None] * (size + 1), [lowest] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            score = best[start]
            if text[start] not in self.pieces:
                ids = [self.byte_ids[b] for b in text[start].encode()]
                arc = start, ids, self.byte_score * len(ids)
                arcs[start + 1].append(arc)
                if score + arc[2] > best[start + 1]:
                    best[start + 1], first[start + 1] = score + arc[2], arc
            for end in range(start + 1, size + 1):
                if piece := begins(text[start:end], ""):
                    i, gain = piece
                    arcs[end].append(arc := (start, i, gain))
                    if (gain := gain + score) > best[end]:
                        best[end], first[end] = gain, arc
                elif piece is not None:
                    break
        # Every entry stands for one complete way with its exact score. Of equal ones the oldest
        # goes first.
        queue, ways, made = [(-best[-1], 0, size, 0.0, None)], [], 0
        while queue and len(ways) < n:
            _, _, at, score, path = heappop(queue)
            while at:
                # The best arc keeps the way's score, so it is followed at once; the others wait.
                for arc in arcs[at]:
                    if arc is not first[at]:
                        start, piece, gain = arc
                        made += 1
                        gain += score
                        heappush(queue, (-gain - best[start], made, start, gain, (piece, path)))
                at, piece, gain = first[at]
                score, path = score + gain, (piece, path)
                if len(queue) > 1000 + n:
                    queue = nsmallest(n - len(ways), queue)
            ids = []
            while path:
                piece, path = path
                ids += piece if isinstance(piece, list) else (piece,)
            ways.append((score, ids))
        return ways

    def own_ids(self, chunk: str) -> list[int]:
        """How the model itself cuts a word or a part of one."""
        if chunk == SPACE:
            return [self.pieces[SPACE][0]]
        if chunk[0] == SPACE:
            return self.model.encode(chunk[1:].replace(SPACE, " "))
        # The model puts a space before a text; a sign that no piece joins to the chunk takes it.
        before = "." if LETTER.match(chunk) else "a"
        return self.model.encode(before + chunk)[len(self.model.encode(before)):]

    def score(self, ids: list[int]) -> float:
        return sum(map(self.score_of.__getitem__, ids))

    def _ways_of_word(self, word: str) -> Word:
        own, found = self.own_ids(word), self.paths(word, self.n_best)
        best = found[0][0]
        gain = max(0.0, best - next((score for score, ids in found if ids == own), self.score(own)))
        gap = best - found[1][0] if len(found) > 1 else float("inf")
        ways = [packed(ids) for _, ids in found]
        own = packed(own)
        if not gain:  # of equal ways, the model's own goes first
            ways = [own, *(way for way in ways if way != own)][:self.n_best]
        return own, gain, gap, tuple(ways)

    def encode(self, text: str) -> tuple[list[int], list[tuple[float, list[Change]]]]:
        """Ids of the model's way, and the best others as (loss of score, changes to the model's way)."""
        if not text:
            return [], []
        words = map(self.chunks.__getitem__, self.word.findall(self.model.normalize(text)))
        own, gains, gaps, ways = zip(*words)
        return unpacked(b"".join(own)), self._other_ways(own, gains, gaps, ways) if self.n_best > 1 else []

    def _other_ways(self, own: tuple[bytes, ...], gains: tuple[float, ...], gaps: tuple[float, ...],
                    ways: tuple[tuple[bytes, ...], ...]) -> list[tuple[float, list[Change]]]:
        """The best ways of a text but the model's own, from those of its words.

        The best way takes every word's best. The next ones differ from it in few words: as many as
        ways are wanted can matter, those whose second way loses least.
        """
        # (loss against the best way, {place of a word: which of its ways})
        found = [(0.0, {})]
        for place in nsmallest(self.n_best - 1, range(len(gaps)), key=gaps.__getitem__):
            scores = [self.score(unpacked(ids)) for ids in ways[place]]
            found = nsmallest(self.n_best, [
                (loss + max(0.0, scores[0] - score), chosen | {place: which} if which else chosen)
                for loss, chosen in found for which, score in enumerate(scores)], key=itemgetter(0))
        starts = list(accumulate(map(len, own), initial=0))
        best = {place: 0 for place, gain in enumerate(gains) if gain}
        gain, others = sum(gains), []
        for loss, chosen in found:
            changes = [(starts[place] // ID_BYTES, len(own[place]) // ID_BYTES, unpacked(ways[place][which]))
                       for place, which in sorted((best | chosen).items()) if ways[place][which] != own[place]]
            if changes:
                others.append((loss - gain, changes))
        return others[:self.n_best - 1]

    def decode(self, ids) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode()
        return text[1:]  # the space that the model puts before a text


@lru_cache(maxsize=2)
def _lattice(file_name: str, n_best: int) -> PieceLattice:
    return PieceLattice(SentencePieceProcessor(model_file=SparkFiles.get(file_name)), n_best)


def segment_documents(docs: DataFrame, model_path: str, n_best: int = 2) -> DataFrame:
    """doc_id, n_pieces, score, losses, restored, ids and changes of each document.

    ``losses``: how much lower the next ``n_best - 1`` ways score. ``changes``: where the ids of
    each of those ways differ from ``ids``; ``with_changes`` joins the two. ``restored``: whether
    decoding ``ids`` gives the text back. ``model_path`` is a local file on the machine that
    starts the job.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    file_name = model_path.rsplit("/", 1)[-1]

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    batch_of = BatchMaker(f"doc_id {doc_type}, n_pieces long, score double, losses array<double>, "
                          "restored boolean, ids array<int>, "
                          "changes array<array<struct<start: int, length: int, ids: array<int>>>>")

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(file_name, n_best)
        # Few documents at a time, as the changes of all their words take far more memory than the texts.
        for batch in (batch.slice(at, 200) for batch in batches for at in range(0, batch.num_rows, 200)):
            rows = []
            for doc_id, text in rows_of([batch]):
                text = text or ""
                ids, others = lattice.encode(text)
                rows.append((doc_id, len(ids), lattice.score(ids), [loss for loss, _ in others],
                             lattice.decode(ids) == text, np.array(ids, np.int32),
                             [[dict(zip(("start", "length", "ids"), change)) for change in changes]
                              for _, changes in others]))
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(segment, batch_of.columns)
