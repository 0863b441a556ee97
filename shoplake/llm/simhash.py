"""SimHash near-duplicates by joining a binary trie of fingerprints with itself.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's
word shingles. Two documents link when few bits differ. Equal fingerprints
collapse first, so any number of exact copies counts as one.

The trie holds fingerprints by their bits from the first to the last. Starting
with a node paired with itself, the join walks to the children of both nodes,
adds one to the pair's error where the bits differ, and drops the pair once the
error exceeds the budget. Two fingerprints within ``max_bits`` agree on at least
one of ``max_bits + 1`` blocks, so the trie is built once per block, with that
block's bits first, and the walk starts below it: these subtrees are spread
over the cluster. A node pair with too many fingerprints for one task is
walked one level at a time as rows of a table until its parts are small, so no
group is ever gathered whole.

Defined results: texts without words have fingerprint zero and link like any
other; repeated rows share a component; rows without an id never name one, so
a component without any id has a null component_id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.expressions import DOC_KEY, document_key, rows_by_key
from shoplake.operators.components import component_roots
from shoplake.session import materialize

BITS = 64
#: Most fingerprints of one node pair that a task walks by itself.
MAX_GROUP = 4096
PAIR = ["block", "left", "right", "depth"]


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text with A-Z lower-cased; words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key and fingerprint (a signed 64-bit integer) of each document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words)
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints, pa.int64())],
                ["doc_id", "text_key", "fingerprint"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", document_key()[1], F.col("text").cast("binary").alias("text"))
            .mapInArrow(compute, f"doc_id {doc_type}, text_key long, fingerprint long"))


def _walk(values: np.ndarray, pairs: tuple[np.ndarray, ...], max_bits: int) -> np.ndarray:
    """Index pairs of ``values`` (unsigned, ascending in each range) within ``max_bits``.

    ``pairs`` holds the node pairs to start from: bounds of the left range, bounds of the
    right range; a node paired with itself has the same bounds twice.
    """
    a0, a1, b0, b1 = pairs
    errors, found = np.zeros(len(a0), np.int64), []
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        every, cross = np.full(len(a0), True), a0 != b0
        children = [(a0, a, b0, b, errors, every), (a, a1, b, b1, errors, every),
                    (a0, a, b, b1, errors + 1, every), (a, a1, b0, b, errors + 1, cross)]
        a0, a1, b0, b1, errors = (np.concatenate([c[i][c[5]] for c in children]) for i in range(5))
        itself = a0 == b0
        keep = (a1 > a0) & (b1 > b0) & (errors <= max_bits) & ~(itself & (a1 - a0 == 1))
        leaves = keep & ~itself & (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaves], b0[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        found.append(np.stack([x[near], y[near]], axis=1))
        keep &= ~leaves
        a0, a1, b0, b1, errors = a0[keep], a1[keep], b0[keep], b1[keep], errors[keep]
        if not len(a0):
            break
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _spanning_links(size: int, links: np.ndarray) -> np.ndarray:
    """For each index its component's least index, from index pairs."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        for side in (0, 1):
            np.minimum.at(new, links[:, side], low)
            np.minimum.at(new, root[links[:, side]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _rotated(value, by: int):
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def _start_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per block, rotated so that the block comes first."""
    width = BITS // (max_bits + 1)
    turned = F.array(*[F.struct(F.lit(i).alias("block"),
                                _rotated(F.col("fingerprint"), i * width).alias("value"))
                       for i in range(max_bits + 1)])
    node = F.shiftrightunsigned("value", BITS - width)
    return (prints.select(F.explode(turned).alias("t")).select("t.*")
            .select("block", node.alias("left"), node.alias("right"), F.lit(width).alias("depth"),
                    F.lit(0).alias("side"), "value"))


def _child_pairs(rows: DataFrame, max_bits: int) -> DataFrame:
    """Walk node pairs one level down; ``side`` is 0 for a node paired with itself, else 1 or 2."""
    rows = rows.withColumn("bit", F.expr(f"shiftrightunsigned(value, {BITS - 1} - depth) & 1"))
    moved = rows.withColumn("other", F.explode(F.array(F.lit(0), F.lit(1)))).selectExpr(
        "block",
        "left * 2 + CASE side WHEN 0 THEN least(bit, other) WHEN 1 THEN bit ELSE other END AS left",
        "right * 2 + CASE side WHEN 0 THEN greatest(bit, other) WHEN 1 THEN other ELSE bit END AS right",
        "depth + 1 AS depth",
        "CASE WHEN side > 0 THEN side WHEN bit = other THEN 0 WHEN bit < other THEN 1 ELSE 2 END AS side",
        "value")
    return moved.where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits)


def near_links(prints: DataFrame, max_bits: int, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Every near pair is connected, not every one listed.
    """
    todo, ready = materialize(_start_pairs(prints, max_bits), "trie"), []
    while True:
        # At most rows / max_group node pairs are too large.
        large = (todo.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > max_group).drop("n"))
        large = materialize(large, "trie")
        if large.isEmpty():
            ready.append(todo)
            break
        ready.append(todo.join(large, PAIR, "left_anti"))
        todo = materialize(_child_pairs(todo.join(large, PAIR), max_bits), "trie")
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)

    width = BITS // (max_bits + 1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            keys = np.stack([held.column(c).to_numpy() for c in PAIR])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if len(cuts):  # the last node pair may go on in the next batch
                yield from links(held.slice(0, cuts[-1]))
                held = held.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield from links(held)

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [table.column(c).to_numpy() for c in (*PAIR, "side")]
        values = table.column("value").to_numpy().view(np.uint64)
        bounds = np.flatnonzero(np.concatenate(
            [[True], np.any([c[1:] != c[:-1] for c in columns], axis=0), [True]]))
        lo, hi, side = bounds[:-1], bounds[1:], columns[4][bounds[:-1]]
        # A left range and the right range of the same node pair follow each other.
        first = [c[bounds[:-1]] for c in columns[:4]]
        met = np.append(np.all([c[1:] == c[:-1] for c in first], axis=0), False) & (side == 1)
        own, crossed = np.flatnonzero((side == 0) & (hi - lo > 1)), np.flatnonzero(met)
        left, right = np.concatenate([own, crossed]), np.concatenate([own, crossed + 1])
        near = _walk(values, (lo[left], hi[left], lo[right], hi[right]), max_bits)
        if not len(near):
            return
        # Back to the unrotated fingerprints.
        by = (columns[0] * width).astype(np.uint64)
        back = np.where(by == 0, values, (values >> by) | (values << (np.uint64(BITS) - by) % np.uint64(BITS)))
        used, index = np.unique(back[near], return_inverse=True)
        root = _spanning_links(len(used), index.reshape(-1, 2))
        linked = np.flatnonzero(root != np.arange(len(used)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[linked].view(np.int64)), pa.array(used[root[linked]].view(np.int64))], ["a", "b"])

    # Unsigned order within a node pair: flipping the first bit makes signed order agree.
    unsigned = F.col("value").bitwiseXOR(F.lit(-(1 << 63)))
    return (rows.repartition(*PAIR).sortWithinPartitions(*PAIR, "side", unsigned)
            .mapInArrow(walk, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    max_group: int = MAX_GROUP) -> DataFrame:
    """doc_id, text_key, fingerprint, root and component_id of each document.

    ``component_id`` is the least doc_id that can be reached over links, ``root`` the least
    fingerprint.
    """
    prints = materialize(add_fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "fingerprints")
    roots = component_roots(near_links(distinct, max_bits, max_group), "a", "b")
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(components, "fingerprint")


def one_per_component(docs: DataFrame, **options) -> DataFrame:
    """One document of each component, with its own columns: that of the least id.

    Of rows that repeat an id, the one with the least text hash stays; ids come before null.
    """
    found = near_duplicates(docs, **options)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = materialize(found.groupBy("root").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
                         .select(F.xxhash64("first.doc_id").alias("id_key"), "first.text_key", "n"), "chosen")
    kept = rows_by_key(docs).join(chosen, DOC_KEY)
    # Exact repeats of a row share its key; they can only be in components of several rows.
    alone, shared = kept.where("n = 1"), kept.where("n > 1")
    return alone.unionByName(shared.dropDuplicates(DOC_KEY)).select("doc.*")
