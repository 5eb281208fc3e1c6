"""Repair conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Every turn can be kept, given
another role or deleted, and empty turns can be inserted; each edit has a cost,
and the cheapest series of edits is looked for as a lightest derivation. An
item says that the turns up to some place are repaired and which role came
last. Deductions extend an item by the repairs of the turns that follow. The
agenda always gives out the lightest open item, which is thereby final, until
the whole conversation is derived.

An item's weight is its cost and then its audit, the edits' initials in order.
Extending an item never makes it lighter and keeps the order of any two, which
is what makes an item final once it leaves the agenda.

Long conversations are cut into blocks of turns: each block's repairs are
derived by itself for every role that may come before it, and the
conversation is then derived from its blocks.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.tables import stage

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# What came last: nothing yet, the system, the user or the assistant; and what may follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
TURNS_BITS = 8

Repair = tuple[int, int, str]
EXAMINED = "struct<symbols:string,duplicate:long,spans:array<struct<before:int,after:int,cost:long,audit:string>>>"
RESOLVED = "struct<cost:long,illegal:long,audits:array<string>,before:array<int>>"
EDITS = "array<struct<place:int,role:string>>"


def turn_repairs(symbol: str, before: int) -> list[Repair]:
    """What one turn can become after `before`: (role that comes last then, cost, edit).

    The symbol is the role's initial, in upper case if the turn is cut off, or
    '-' if the turn has to go.
    """
    repairs = [(before, DELETE, "D")]
    if symbol != "-":
        extra = CUT_OFF if symbol.isupper() else 0
        for role, after in NEXT[before].items():
            if role == symbol.lower():
                repairs.append((after, extra, "K"))
            if role != "s":
                repairs.append((after, extra + RELABEL, "R"))
    return repairs


def derive(length: int, before: int, deductions, goals: int) -> dict[int, tuple[int, str, list[str]]]:
    """Lightest derivations over `length` places, by the role that comes last: (cost, audit, the audit's pieces).

    `deductions(place, role)` gives steps (places passed, role after, cost,
    edits). The search ends when `goals` different ends are final, or all.
    """
    agenda: list = [(0, "", 0, before, None)]
    final: dict[tuple[int, int], tuple] = {}
    ends: dict[int, tuple[int, str, list[str]]] = {}
    while agenda and len(ends) < goals:
        cost, audit, place, role, origin = heapq.heappop(agenda)
        if (place, role) in final:
            continue
        final[place, role] = origin
        if place == length:
            pieces, at = [], (place, role)
            while final[at]:
                at, piece = final[at]
                pieces.append(piece)
            ends[role] = cost, audit, pieces[::-1]
        for passed, after, more, edits in deductions(place, role):
            if (place + passed, after) not in final:
                heapq.heappush(agenda, (cost + more, audit + edits, place + passed, after, ((place, role), edits)))
    return ends


@lru_cache(maxsize=1 << 14)
def block_repairs(symbols: str) -> tuple[tuple[int, int, int, str], ...]:
    """Lightest repairs of a run of turns: (role before, role after, cost, audit) for every pair that can be had."""

    def deductions(place: int, role: int):
        for letter, after in NEXT[role].items():
            if letter != "s":
                yield 0, after, INSERT, "I"
        if place < len(symbols):
            for after, cost, edit in turn_repairs(symbols[place], role):
                yield 1, after, cost, edit

    return tuple((before, after, cost, audit) for before in NEXT for after, (cost, audit, _) in derive(len(symbols), before, deductions, len(NEXT)).items())


def conversation_repair(blocks: list[tuple]) -> tuple[int, list[str]]:
    """Cost and audit pieces, one for each block, of the lightest repair of a whole conversation."""

    def deductions(place: int, role: int):
        if place < len(blocks):
            for before, after, cost, audit in blocks[place]:
                if before == role:
                    yield 1, after, cost, audit
        elif role in COMPLETE:
            yield 1, NOTHING, 0, ""

    cost, _, pieces = derive(len(blocks) + 1, NOTHING, deductions, 1)[NOTHING]
    return cost, pieces[:-1]


def repaired_turns(symbols: str, audit: str, before: int) -> tuple[list[tuple[int | None, str | None]], int]:
    """Turns that an audit leaves: (place of the turn or None, new role or None); and the role that comes last."""
    turns, place = [], 0
    for edit in audit:
        if edit in "RI":
            new = "a" if before == USER else "u"
            turns.append((place if edit == "R" else None, {"u": "user", "a": "assistant"}[new]))
            before = NEXT[before][new]
        elif edit == "K":
            turns.append((place, None))
            before = NEXT[before][symbols[place].lower()]
        place += edit != "I"
    return turns, before


def _examine(symbols: pa.Array, keys: pa.Array, earlier: pa.Array) -> pa.Array:
    """Mark turns whose key came before as '=', and derive the block's repairs."""
    out = []
    for marks, own, said in zip(symbols.to_pylist(), keys.to_pylist(), earlier.to_pylist()):
        said, marked = set(said or ()), []
        for mark, key in zip(marks, own):
            marked.append("=" if mark != "-" and key in said else mark)
            said.add(key)
        marks = "".join(marked)
        spans = [dict(zip(("before", "after", "cost", "audit"), s)) for s in block_repairs(marks.replace("=", "-"))]
        out.append({"symbols": marks, "duplicate": marks.count("="), "spans": spans})
    return pa.array(out, pa.struct([("symbols", pa.string()), ("duplicate", pa.int64()), ("spans", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))]))


def _resolve(blocks: pa.Array, initials: pa.Array) -> pa.Array:
    """The conversation's cost, its illegal pairs of neighbours, and each block's audit with the role before it."""
    out = []
    for parts, letters in zip(blocks.to_pylist(), initials.to_pylist()):
        cost, audits = conversation_repair([[tuple(s.values()) for s in p["spans"]] for p in parts])
        before = [NOTHING]
        for part, audit in zip(parts, audits):
            before.append(repaired_turns(part["symbols"], audit, before[-1])[1])
        out.append({"cost": cost, "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:])), "audits": audits, "before": before[:-1]})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("audits", pa.list_(pa.string())), ("before", pa.list_(pa.int32()))]))


def _edit(symbols: pa.Array, audit: pa.Array, before: pa.Array) -> pa.Array:
    rows = zip(symbols.to_pylist(), audit.to_pylist(), before.to_pylist())
    return pa.array([[{"place": p, "role": r} for p, r in repaired_turns(*row)[0]] for row in rows], pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))


def _symbol(role: Column, text: Column) -> Column:
    said = F.rtrim(text, F.lit(BLANKS))
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("o")
    return F.when(said == "", "-").when(F.right(said, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation, and the repaired turns.

    The first table has a row per conversation: gaps (turn numbers missing
    between its first and last), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours whose roles can't follow each
    other), cost and audit. The second has (conversation, part, place, role,
    text), ordered by part and place within a conversation; a conversation
    whose turns all go has no row there.

    Turns are taken by number, nulls first, then by role and text. A null role
    or text counts as one blank. Blank turns and repeats of an earlier turn's
    role and text are always deleted; a turn that doesn't end in '.', '!' or
    '?' is truncated. Rows without a conversation id form one conversation.
    Turns whose numbers agree but for the last 8 bits are examined together;
    of all others a task holds a few characters each.
    """
    given = turns.select(
        F.col(conversation).alias("id"), F.shiftright(F.col(turn).cast("long"), TURNS_BITS).alias("part"),
        F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")).alias("said"),
    )
    blocks = stage(given.groupBy("id", "part").agg(F.sort_array(F.collect_list("said")).alias("said")), "conversations")
    key = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    keyed = blocks.select(
        "id", "part", F.transform("said", key).alias("keys"), F.array_join(F.transform("said", lambda t: _symbol(t["role"], t["text"])), "").alias("symbols"),
        F.array_join(F.transform("said", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")), "").alias("initials"), F.array_compact(F.array_distinct("said.turn")).alias("numbers"),
    )
    # What earlier blocks of the same conversation said; most conversations have one block.
    said = keyed.select("id", F.struct("part").alias("at"), F.explode(F.array_distinct("keys")).alias("key")).groupBy("id", "key").agg(F.sort_array(F.collect_list("at")).alias("at")).where(F.size("at") > 1)
    repeats = said.select("id", "key", F.explode(F.slice("at", 2, F.size("at") - 1)).alias("at")).groupBy(F.col("id").alias("of"), F.col("at.part").alias("in")).agg(F.collect_list("key").alias("earlier"))
    examined = stage(
        keyed.join(repeats, F.col("id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("in")), "left")
        .select("id", "part", "initials", "numbers", F.arrow_udf(_examine, EXAMINED)("symbols", "keys", "earlier").alias("found")).select("id", "part", "initials", "numbers", "found.*"), "conversation-blocks"
    )
    marks = F.col("symbols")
    parts = examined.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("part", "symbols", "spans", "initials"))).alias("blocks"),
        F.max(F.array_max("numbers")).cast("decimal(38,0)").alias("last"), F.min(F.array_min("numbers")).alias("first"), F.sum(F.size("numbers")).alias("held"),
        F.sum(F.length(marks) - F.length(F.replace(marks, F.lit("-"), F.lit("")))).alias("blank"), F.sum("duplicate").alias("duplicate"),
        F.sum(F.length(F.regexp_replace(marks, "[^A-Z]", ""))).alias("truncated"),
    )
    gaps = F.when(F.col("held") == 0, F.lit(0)).otherwise((F.col("last") - F.col("first") + 1 - F.col("held")).try_cast("long"))
    resolved = stage(
        parts.withColumn("made", F.arrow_udf(_resolve, RESOLVED)("blocks", F.array_join("blocks.initials", ""))).select("id", F.col("blocks.part").alias("parts"), gaps.alias("gaps"), "blank", "duplicate", "truncated", "made.*"), "conversation-repairs"
    )
    report = resolved.select(F.col("id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("audits", "").alias("audit"))
    plans = resolved.select(F.col("id").alias("of"), F.explode(F.arrays_zip("parts", "audits", "before")).alias("plan"))
    same = F.col("id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("plan.parts"))
    edits = examined.join(plans, same).select(F.col("id").alias("of"), F.col("part").alias("in"), F.arrow_udf(_edit, EDITS)("symbols", "plan.audits", "plan.before").alias("edits"))
    edited = blocks.join(edits, F.col("id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("in"))).select("id", "part", "said", F.posexplode("edits").alias("place", "edit"))
    source = F.get("said", F.col("edit.place"))
    repaired = edited.select(F.col("id").alias(conversation), "part", "place", F.coalesce("edit.role", source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))
    return report, repaired
