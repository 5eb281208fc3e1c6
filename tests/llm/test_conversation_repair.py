"""Conversation repair, compared with a search over all series of edits. All turns here are made up for the test."""

import random
import re

import pytest

from changeloom.llm.conversation_repair import block_repairs, conversation_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """Tries every series of edits that costs no more than deleting all turns."""
    best = [(4 * len(rows), "D" * len(rows), [])]

    def search(at, cost, audit, turns):
        if (cost, audit) > best[0][:2]:
            return
        roles = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit, turns), key=lambda b: b[:2])
        for new in NAMES.values():
            search(at, cost + 3, audit + "I", [*turns, (new, "")])
        if at == len(rows):
            return
        _, role, text = rows[at]
        search(at + 1, cost + 4, audit + "D", turns)
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 * (faults[at] == "truncated")
            search(at + 1, cost + extra, audit + "K", [*turns, (role, text)])
            for new in NAMES.values():
                search(at + 1, cost + extra + 3, audit + "R", [*turns, (new, text)])

    search(0, 0, "", [])
    return best[0]


def random_conversation(r):
    texts = ["Yes.", "No!", "Why", "", " \n", "So?", "Well. "]
    return [(r.choice([None, i, i, i, 300 * i]), r.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), r.choice([*texts, None])) for i in range(r.randrange(1, 5))]


def test_repairs_equal_exhaustive_search(spark):
    r = random.Random(5)
    talks = {i: random_conversation(r) for i in range(150)} | {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")]}
    table = [(i, *row, "x") for i, rows in talks.items() for row in rows]
    r.shuffle(table)
    report, repaired = repair_conversations(spark.createDataFrame(table, SCHEMA).repartition(3))
    turns = {}
    for t in sorted(repaired.collect(), key=lambda t: (t["part"] is not None, t["part"] or 0, t["place"])):
        turns.setdefault(t["conv_id"], []).append((t["role"], t["text"]))
    found = {row["conv_id"]: row for row in report.collect()}
    assert found.keys() == talks.keys()
    for i, rows in talks.items():
        rows = sorted(((t, role or ("" if role == "" else " "), " " if text is None else text) for t, role, text in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        faults, numbers = faults_of(rows), {t for t, *_ in rows if t is not None}
        cost, audit, kept = cheapest(rows, faults)
        assert (found[i]["cost"], found[i]["audit"], turns.get(i, [])) == (cost, audit, kept), rows
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in rows]
        assert found[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


@pytest.mark.parametrize("cut", [1, 3, 7])
def test_blocks_give_the_repair_of_the_whole(cut):
    r = random.Random(cut)
    for _ in range(200):
        symbols = "".join(r.choice("uauauasUA-o") for _ in range(r.randrange(1, 16)))
        cost, audits = conversation_repair([block_repairs(symbols)])
        parts = [block_repairs(symbols[at : at + cut]) for at in range(0, len(symbols), cut)]
        assert (cost, "".join(audits)) == (lambda c, a: (c, "".join(a)))(*conversation_repair(parts))


def test_long_conversation_is_repaired_in_blocks(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(2000)]
    rows[700] = (1, 700, "user", "Turn 2.", "x")
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    row = report.first()
    assert (row["duplicate"], row["cost"], row["audit"].count("K"), len(row["audit"])) == (1, 7, 1999, 2001)
    assert repaired.count() == 2000 and repaired.select("part").distinct().count() == 8


def test_extreme_numbers_and_no_rows(spark):
    ends = [(1, -(2**63), "user", "Hello.", "x"), (1, 2**63 - 1, "assistant", "Hi.", "x")]
    report, _ = repair_conversations(spark.createDataFrame(ends, SCHEMA))
    assert report.first()["gaps"] is None
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
