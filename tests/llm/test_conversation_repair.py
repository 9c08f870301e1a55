"""Repaired conversations against a search that tries edits message by message."""

from __future__ import annotations

import hashlib
import random

from ledgerspark.llm.conversation_repair import conversation_hashes, repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(messages):
    """(cost, audit, repaired messages) over all states after each message."""

    def put(found, state, option):
        if state not in found or option[:2] < found[state][:2]:
            found[state] = option

    def with_insertions(found):
        for _ in range(3):
            for state, (cost, audit, out) in list(found.items()):
                for role in set(NEXT[state]) & {"u", "a"}:
                    put(found, role, (cost + 3, audit + "I", (*out, (NAMES[role], ""))))
        return found

    states = with_insertions({"": (0, "", ())})
    for role, text, fault in messages:
        found = {}
        for state, (cost, audit, out) in states.items():
            put(found, state, (cost + 4, audit + "D", out))
            if fault in ("", "truncated"):
                more = cost + (3 if fault else 0)
                if role[:1] and role[:1] in NEXT[state]:
                    put(found, role[:1], (more, audit + "K", (*out, (role, text))))
                for new in set(NEXT[state]) & {"u", "a"}:
                    put(found, new, (more + 3, audit + "R", (*out, (NAMES[new], text))))
        states = with_insertions(found)
    return min((states[end] for end in ("", "a") if end in states), key=lambda x: x[:2])


def with_faults(rows):
    seen, found = set(), []
    filled = [((turn is not None, turn or 0), *(" " if x is None else x for x in message)) for turn, *message in rows]
    for _, role, text in sorted(filled):
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def made_up_conversations():
    """Short ones of every kind, and one that is longer than a block of messages."""
    draw, conversations = random.Random(6), {}
    for conversation in [None, *range(150)]:
        size = 9000 if conversation == 0 else draw.randrange(1, 14)
        rows = []
        for turn in range(size):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice([f"Message {turn}.", f"Message {turn}!", f"cut off {turn}", "The same.", " \n", "", None])
            rows.append((draw.choice([turn, turn, turn, turn * 2, None]), role, text))
        conversations[conversation] = rows
    return conversations


def test_repair_equals_search(spark):
    conversations = made_up_conversations()
    rows = [(c, *row, "x") for c, rows in conversations.items() for row in rows]
    reports, repaired = repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    got = {r.conv_id: r for r in reports.collect()}
    assert got.keys() == conversations.keys()
    for conversation, rows in conversations.items():
        messages, report = with_faults(rows), got[conversation]
        cost, audit, out = cheapest(messages)
        assert (report.cost, report.audit) == (cost, audit)
        for fault in ("blank", "duplicate", "truncated"):
            assert report[fault] == sum(m[2] == fault for m in messages)
        initials = [m[0][:1] for m in messages]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        turns = {turn for turn, _, _ in rows if turn is not None}
        assert report.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert hashes.get(conversation) == (hashlib.sha256(text.encode()).hexdigest() if out else None)


def test_no_messages(spark):
    reports, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == conversation_hashes(repaired).count() == 0
