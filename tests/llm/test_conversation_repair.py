"""Repairs against a search through every sequence of edits."""

import hashlib
import itertools
import random
import re

from shoplake.llm import conversation_repair as repair


def every_repair(turns, inserts=3):
    """Cost and audit of the best repair, from all edits of each turn with a few insertions."""
    found = []
    for edits in itertools.product("KRD", repeat=len(turns)):
        for before in itertools.product(range(inserts), repeat=len(turns) + 1):
            if sum(before) >= inserts:
                continue
            audit = "".join("I" * n + edit for n, edit in zip(before, [*edits, ""]))
            cost, rest, slots = 2 * audit.count("I"), iter(turns), []
            for edit in audit:
                turn = "" if edit == "I" else next(rest)
                if edit == "D":
                    cost += 3
                    continue
                if turn == "-":
                    break
                cost += 2 * (edit == "R") + turn.isupper()
                slots.append(turn.lower() if edit == "K" else "[ua]")
            else:
                if any(all(re.fullmatch(slot, c) for slot, c in zip(slots, roles))
                       for roles in complete(len(slots))):
                    found.append((cost, audit))
    return min(found)


def complete(length):
    """All role initials of that length which a repaired conversation may have."""
    if length % 2 == 0:
        return ["ua" * (length // 2)]
    return ["s" + "ua" * (length // 2)] if length > 1 else []


def test_cheapest_edits():
    for turns in itertools.chain.from_iterable(itertools.product("suaxUA-", repeat=n) for n in range(4)):
        wanted = every_repair(turns)
        assert repair.cheapest_repair(turns) == wanted
        assert repair.cheapest_repair(turns, segment_turns=1) == wanted


def test_segments_change_nothing():
    draw = random.Random(1)
    for signs in ("suaxSUAX-", "u", "ux", "ua", "uaua-U"):
        for _ in range(40):
            turns = draw.choices(signs, k=draw.randrange(60))
            whole = repair.cheapest_repair(turns, segment_turns=1000)
            assert {repair.cheapest_repair(turns, n) for n in (1, 2, 7, 30)} == {whole}


def test_conversations(spark):
    # Made-up chat turns: gaps, faults of every kind, ties, nulls and a clashing column.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 0, "user", "One"), (2, 0, "user", "One"), (2, 3, "assistant", " \t"), (2, 7, "tool", "Done. "),
            (3, None, None, None), (3, None, "user", "Late?"), (None, 5, "assistant", "Alone."), (4, None, "", "")]
    turns = spark.createDataFrame([(*row, "x") for row in rows],
                                  "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: r for r in repair.repair_digests(turns).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (5, 1, 1, 1, 2, 9, "KDDR")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 1, 5, "DKI")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "IK")
    assert tuple(found[4])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    fixed = {}
    for r in sorted(repair.repaired_turns(turns).collect(), key=lambda r: r.position):
        fixed.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert fixed == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"], 2: ["user:One", "assistant:Done. "],
                     3: ["user:Late?", "assistant:"], None: ["user:", "assistant:Alone."]}
    for conv_id, row in found.items():
        text = "\n".join(fixed.get(conv_id, []))
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair.repair_digests(turns.limit(0)).count() == 0
