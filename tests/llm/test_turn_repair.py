"""Repair of conversations against every possible way of editing them. All chat turns are made up."""

import hashlib
import random
import re
from functools import lru_cache

from shelfscope.llm import turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, fault string"
LEGAL = re.compile("(s?(ua)+)?")


def first_faults(turns):
    """Turns in order as (number, role, text, fault), written out plainly."""
    rows, seen = [], set()
    for number, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((number, role, text, fault))
    return rows


def brute_force(turns):
    """Least (cost, edits, lines) over all edits, with up to three turns put in at any place."""
    rows = first_faults(turns)

    @lru_cache(None)
    def rest(i, state, put_in):
        ways = []
        if i == len(rows) and state in ("", "a"):
            ways.append((0, "", ()))
        if put_in < 3:
            for role in ("user", "assistant"):
                if role[0] in turn_repair.FOLLOWS[state]:
                    ways += [(c + 3, "I" + e, (f"{role}:", *lines)) for c, e, lines in rest(i, role[0], put_in + 1)]
        if i < len(rows):
            _, role, text, fault = rows[i]
            ways += [(c + 4, "D" + e, lines) for c, e, lines in rest(i + 1, state, 0)]
            if fault not in ("blank", "duplicate"):
                for edit, new, cost in [("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)]:
                    if new and new[0] in turn_repair.FOLLOWS[state]:
                        cost += 3 * (fault == "truncated")
                        ways += [(c + cost, edit + e, (f"{new}:{text}", *lines)) for c, e, lines in rest(i + 1, new[0], 0)]
        return [min(ways)] if ways else []

    return rest(0, "", 0)[0]


def test_cheapest_edits_match_brute_force(spark):
    draw = random.Random(3)
    conversations = {}
    for conv in range(400):
        texts = ["yes.", "no!", "well", " ", "is it?\n", None, *(f"t{i}." for i in range(6))]
        roles = ["user", "assistant", "user", "assistant", "system", "tool", None] if conv % 2 else ["user", "assistant"]
        conversations[conv] = [
            (draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 8))
        ]
    conversations[None] = [(0, "system", "x" * 300_000)]
    rows = [(conv, *turn, "own") for conv, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    report = {r.conv_id: r for r in turn_repair.repair_report(frame).collect()}
    edits = {}
    for r in sorted(turn_repair.repaired_turns(frame).collect(), key=lambda r: r.place):
        edits.setdefault(r.conv_id, []).append(r)
    assert report.keys() == conversations.keys()
    for conv, turns in conversations.items():
        cost, audit, lines = brute_force(turns)
        found = report[conv]
        assert (found.cost, found.audit) == (cost, audit)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [f"{r.role}:{r.text}" for r in edits[conv] if r.edit != "D"] == list(lines)
        assert LEGAL.fullmatch("".join(line[0] for line in lines))
        plain = first_faults(turns)
        for name in ("blank", "duplicate", "truncated"):
            assert found[name] == sum(fault == name for *_, fault in plain)
        initials = [role[:1] for _, role, _, _ in plain]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {number for number, *_ in plain if number is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_certain_edits_leave_memory():
    """A long conversation with a stray turn is written while it is read."""
    read = 0

    def turns():
        nonlocal read
        for i in range(3001):
            read += 1
            yield {"role": ("user", "assistant")[(i > 1000) ^ i % 2], "text": f"{i}.", "fault": None, "turn": i}

    assert max(read - written for written, _ in enumerate(turn_repair.cheapest_edits(turns()))) < 10


def test_no_turns(spark):
    frame = spark.createDataFrame([], TURNS)
    assert turn_repair.repair_report(frame).count() == turn_repair.repaired_turns(frame).count() == 0
