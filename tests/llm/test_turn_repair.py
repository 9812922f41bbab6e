"""Conversation repair against a search through all edits.

All turns here are made up for the tests.
"""

import functools
import hashlib
import random
import re

from tierflow.llm import turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, row_id string, k int"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def fault(rows, i):
    _, role, text = rows[i]
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in [r[1:] for r in rows[:i]]:
        return "duplicate"
    return "" if re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1] in ".!?" else "truncated"


def all_edits(rows):
    """The report of one conversation, from every possible repair."""
    faults = [fault(rows, i) for i in range(len(rows))]

    @functools.cache
    def best(i, last, inserted=0):
        options = [(0, "", "")] if i == len(rows) and last in ("", "a") else []

        def add(edit, cost, role, text, i, inserted=0):
            after = FOLLOWS.get((last, role[:1]))
            if after:
                rest = best(i, after, inserted)
                options.append((cost + rest[0], edit + rest[1], f"{role}:{text}\n{rest[2]}"))

        if i < len(rows):
            cost, audit, text = best(i + 1, last)
            options.append((cost + 2, "D" + audit, text))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                add("K", extra, *rows[i][1:], i + 1)
                for role in ("user", "assistant"):
                    add("R", extra + 1, role, rows[i][2], i + 1)
        if inserted < 3:
            for role in ("user", "assistant"):
                add("I", 5, role, "", i, inserted + 1)
        return min(options, default=(10 ** 9, "", ""))

    cost, audit, text = best(0, "")
    turns = [r[0] for r in rows if r[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256(text[:-1].encode()).hexdigest())


def conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", "Fine. And", "ü.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    for conv in [*range(150), None]:
        size = 120 if conv in (0, None) else rng.randint(1, 9)  # long ones span several pieces
        for _ in range(size):
            text = rng.choice(texts)
            if text and rng.random() < 0.7:
                text = f"{rng.randint(1, 99)} {text}"
            yield conv, rng.choice([None, *range(12 * size)]), rng.choice(roles), text


def test_reports_match_a_search_through_all_edits(spark):
    rows = list(conversations())
    expected = {}
    for conv, turn, role, text in rows:
        expected.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for turns in expected.values():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], TURNS)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(frame).collect()}
    assert got == {conv: all_edits(turns) for conv, turns in expected.items()}


def test_repaired_turns(spark):
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Hi!"), (2, 1, "system", "Rules."),
            (2, 2, "user", "One?")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = turn_repair.repaired_turns(frame).orderBy("conv_id", "row_id", "k").select(
        "conv_id", "role", "text", "edit").collect()
    assert list(map(tuple, got)) == [(1, "user", "Hello.", "K"), (1, "assistant", "Hi!", "R"),
                                     (2, "user", "Rules.", "R"), (2, "assistant", "One?", "R")]
    assert turn_repair.repair_report(frame.limit(0)).count() == 0
