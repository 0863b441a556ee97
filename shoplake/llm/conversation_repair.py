"""Repair of chat conversations, so that user and assistant take turns.

Damaged exports hold empty, repeated and cut-off turns, wrong roles and gaps. A
repair keeps, re-roles or deletes each turn, or inserts an empty one, so that a
conversation reads: perhaps a system turn, then pairs of user and assistant. The
cheapest repair is wanted; of equally cheap ones, the one whose edits come first
in the alphabet.

Repairs are derived like sentences of a weighted grammar. An item says how many
turns are consumed and who spoke last; an edit leads from one item to the next and
appends its letter to the audit. Weights (cost, audit) never shrink on the way, so
an agenda that always takes the lightest item next has found the best repair once
it takes the goal.

Turns are first judged and counted without their texts. The edits found then meet
the texts in one sorted stream per conversation. Long conversations are solved in
segments: neither step holds more of one than its edits and a segment of turns.

Defined results: null roles and texts count as one space; turns without a number
come first; turns of equal number follow each other by role and text; roles other
than system, user and assistant can't stay; null conversation ids are one
conversation; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.row_batches import BatchMaker, rows_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Who may speak after whom, by initial; nobody has spoken before the first turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Stands for a turn that must be deleted. Other turns are the initial of their role, in upper
#: case if truncated.
UNUSABLE = "-"
SEGMENT_TURNS = 64
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string")
#: The order of turns within a conversation; an ascending sort puts nulls first.
IN_ORDER = ["turn", "role", "text_start", "text_key"]


@lru_cache(maxsize=100_000)
def lightest_edits(turns: str, speaker: str, ends: bool) -> list[tuple[str, int, str]]:
    """(last speaker, cost, audit) of the best ways through ``turns``, given who spoke before.

    One way for each possible last speaker; if the conversation ends here, only the best that
    leaves it complete.
    """
    agenda, done, found = [(0, "", 0, speaker)], set(), []
    while agenda:
        cost, audit, at, last = heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and (not ends or last in COMPLETE):
            found.append((last, cost, audit))
            if ends:
                break
        for role in NEXT[last]:
            if role in ROLES:
                heappush(agenda, (cost + INSERT_COST, audit + INSERT, at, role))
        if at == len(turns):
            continue
        heappush(agenda, (cost + DELETE_COST, audit + DELETE, at + 1, last))
        if turns[at] == UNUSABLE:
            continue
        own = turns[at].lower()
        kept = cost + TRUNCATED_COST * (own != turns[at])
        for role in NEXT[last]:
            if role == own:
                heappush(agenda, (kept, audit + KEEP, at + 1, role))
            elif role in ROLES:
                heappush(agenda, (kept + REROLE_COST, audit + REROLE, at + 1, role))
    return found


def cheapest_repair(turns: Iterable[str], segment_turns: int = SEGMENT_TURNS) -> tuple[int, str]:
    """Cost and audit of a conversation's best repair, one character per turn given."""
    turns = iter(turns)
    # By last speaker: cost, a key that orders audits like the whole strings, and the audit's parts.
    ways = {"": (0, "", None)}
    while True:
        segment = "".join(islice(turns, segment_turns))
        ends, best = len(segment) < segment_turns, {}
        for speaker, (cost, key, parts) in ways.items():
            for last, more, audit in lightest_edits(segment, speaker, ends):
                way = (cost + more, key + audit, (parts, audit))
                place = "" if ends else last
                if place not in best or way[:2] < best[place][:2]:
                    best[place] = way
        if ends:
            cost, _, parts = best[""]
            audit = []
            while parts:
                parts, part = parts
                audit.append(part)
            return cost, "".join(reversed(audit))
        # A single character can stand for an audit, unless another one continues it.
        keys, start = {}, None
        for key in sorted({key for _, key, _ in best.values()}):
            if start is None or not key.startswith(start):
                start, keys[key] = key, chr(len(keys) + 1)
            else:
                keys[key] = keys[start] + key[len(start):]
        ways = {last: (cost, keys[key], parts) for last, (cost, key, parts) in best.items()}


def _turns(turns: DataFrame) -> DataFrame:
    """Turns without nulls but for their number, with a short key that orders texts."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.substring(text, 1, 40).alias("text_start"), F.sha2(text, 256).alias("text_key"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours that may not follow each other.
    ``audit`` has one letter per edit, in order: K, R, D and I for keep, re-role, delete and insert.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    batch_of = BatchMaker(f"conv_id {conv_type}, {SUMMARY}")

    def summary(conversation: Iterator[tuple]) -> tuple:
        faults, illegal, numbers, first, latest = {}, 0, 0, None, None

        def signs() -> Iterator[str]:
            nonlocal illegal, numbers, first, latest
            before = None
            for _, turn, initial, fault in conversation:
                faults[fault] = faults.get(fault, 0) + 1
                illegal += before is not None and f"{before}{initial}" not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != latest:
                    first, latest, numbers = turn if first is None else first, turn, numbers + 1
                if fault in ("blank", "duplicate"):
                    yield UNUSABLE
                else:
                    yield initial.upper() if fault else initial

        cost, audit = cheapest_repair(signs())
        gaps = latest - first + 1 - numbers if numbers else 0
        return (gaps, faults.get("blank", 0), faults.get("duplicate", 0), faults.get("truncated", 0),
                illegal, cost, audit)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *summary(conversation))
                 for conv_id, conversation in groupby(rows_of(batches), itemgetter(0)))
        while some := list(islice(found, 5000)):
            yield batch_of(some)

    last_sign = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")
    initial = F.substring("role", 1, 1)
    judged = (_turns(turns).withColumn("last_sign", last_sign).drop("text")
              .withColumn("fault", F.when(F.col("last_sign") == "", "blank")
                          .when(F.row_number().over(same) > 1, "duplicate")
                          .when(~F.col("last_sign").isin(".", "!", "?"), "truncated")))
    return (judged.repartition("conv_id").sortWithinPartitions("conv_id", *IN_ORDER)
            .select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), "fault")
            .mapInArrow(solve, batch_of.columns))


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that a repaired conversation has."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[NEXT[last][-1]]
        last = role[0]
        yield edit, role, text


def _repaired(turns: DataFrame, repairs: DataFrame, use: Callable, columns: str) -> DataFrame:
    """What ``use(summary, repaired turns)`` yields for every conversation.

    The summary of a conversation travels as a row before its turns.
    """
    batch_of = BatchMaker(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                _, _, _, *summary = next(rows)
                fixed = apply_edits(summary[-1], ((role, text) for _, role, text, *_ in rows))
                yield from ((conv_id, *row) for row in use(summary, fixed))

        found = results()
        while some := list(islice(found, 5000)):
            yield batch_of(some)

    names = [name.split()[0] for name in SUMMARY.split(", ")]
    rows = _turns(turns).unionByName(repairs, allowMissingColumns=True)
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *IN_ORDER)
            .select("conv_id", "role", "text", *names).mapInArrow(apply, batch_of.columns))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 0), edit, role and text of every turn after the repair."""
    def numbered(_, fixed: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        return ((position, *turn) for position, turn in enumerate(fixed))

    return _repaired(turns, find_repairs(turns), numbered,
                     "position long, edit string, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """Every conversation's faults and repair, and repaired_sha256 of its ``role:text`` lines."""
    def digest(summary: list, fixed: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        lines, between = hashlib.sha256(), ""
        for _, role, text in fixed:
            lines.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield *summary, lines.hexdigest()

    return _repaired(turns, find_repairs(turns), digest, f"{SUMMARY}, repaired_sha256 string")
