"""Conversation repair against a search through all edits, on made-up conversations."""

from __future__ import annotations

import functools
import hashlib
import random
import re

from experiment_analytics.llm import conversation_repair

ROWS = "conv_id long, turn long, role string, text string, audit string, place string"


def plain_repair(messages):
    """Faults, least cost, least audit and digest by trying every edit everywhere."""
    faults, seen = [], set()
    for role, text in messages:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def rest(i, last, inserted):
        """The cheapest way on from message i, after a role's initial and so many insertions."""
        found = [(0, "", ())] if i == len(messages) and last in ("", "a") else []
        options = [("I", 5, i, "user", ""), ("I", 5, i, "assistant", "")] if inserted < 3 else []  # more in a row never pay
        if i < len(messages):
            role, text = messages[i]
            more = 5 * (faults[i] == "truncated")
            found += [(2 + c, "D" + a, lines) for c, a, lines in rest(i + 1, last, 0)]
            if faults[i] not in ("blank", "duplicate"):
                options += [("K", more, i + 1, role, text), ("R", 1 + more, i + 1, "user", text), ("R", 1 + more, i + 1, "assistant", text)]
        for edit, price, then, role, text in options:
            if (last, role[:1]) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                found += [(price + c, edit + a, (f"{role}:{text}", *lines)) for c, a, lines in rest(then, role[0], inserted + 1 if edit == "I" else 0)]
        return [min(found)] if found else []

    cost, audit, lines = rest(0, "", 0)[0]
    initials = [role[:1] for role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def digests(repaired):
    last = {}
    for row in repaired.orderBy("place").collect():
        last[row.conv_id] = row.sha256
    return last


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(7)
    convs = {0: [("user", "")], 1: [(" ", "x.")], 2: [("system", "s.")], 3: [("assistant", "Hi.")] * 3, 4: [("user", "a"), ("assistant", "b")]}
    for i in range(5, 400):
        convs[i] = [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(["", " \n", "a.", "b!", "c?", "d", "é.\n", f"{i}. ", "e. f"]))
                    for _ in range(rng.randrange(1, 8))]
    rows = [(conv, turn, role, text, "own", "own") for conv, messages in convs.items() for turn, (role, text) in enumerate(messages)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, ROWS).repartition(3)
    plans = conversation_repair.repair_plans(frame)
    last = digests(conversation_repair.repaired_messages(frame, plans))
    for row in plans.collect():
        assert row.gaps == 0
        assert (*row[2:], last.get(row.conv_id, hashlib.sha256().hexdigest())) == plain_repair(convs[row.conv_id]), convs[row.conv_id]
    assert plans.count() == len(convs) and conversation_repair.repair_plans(frame.limit(0)).count() == 0


def test_odd_turns_and_long_conversations(spark):
    rows = [(1, None, "user", "First."), (1, 3, "assistant", "Second."), (1, 3, "assistant", "Second."), (1, 7, None, None), (2, None, "user", "Only."),
            (None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    rows += [(9, turn, ("user", "assistant")[turn % 2], f"Message {turn}.") for turn in range(5000)] + [(9, 2500, "user", "cut"), (8, 0, "user", "long " * 50_000 + ".")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = conversation_repair.repair_plans(frame)
    got = {row.conv_id: tuple(row[1:]) for row in plans.collect()}
    assert got[1] == (3, 1, 1, 0, 2, 4, "KKDD") and got[2] == (0, 0, 0, 0, 0, 2, "D") and got[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[8][5] == 2 and got[9][5] == 2 and sorted(got[9][6]) == ["D"] + ["K"] * 5000
    repaired = conversation_repair.repaired_messages(frame, plans).collect()
    texts = [row.text for row in sorted((r for r in repaired if r.conv_id == 9), key=lambda r: r.place)]
    assert texts == [f"Message {turn}." for turn in range(5000)] and [r.text for r in repaired if r.conv_id == 1] == ["First.", "Second."]
    assert re.fullmatch("[0-9a-f]{64}", repaired[0].sha256)
