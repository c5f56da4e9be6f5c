"""Repairs conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn. The least cost from each state to the end is
worked out backwards and kept only at checkpoints, one for each square root of
the longest conversation's turns. The blocks between them are worked out again
while walking forward, which picks the first of the cheapest edits by letter.
Blocks are the unit of work, so tasks share a long conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import staged
from larder.operators.ranking import numbered

#: States by the last turn so far: none, system, user, assistant. The role that an edit gives to the next turn, and the state after it.
WANTED, NEXT = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
STATES = range(4)
#: What an edit costs; a truncated turn that stays adds one.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Least cost from each state at the end of a conversation, where turns may still be inserted.
END = [0, 4, 2, 0]
FAR = 1 << 50
#: Turns of a block, at least.
LEAST_BLOCK = 1 << 12

BLANK, SPACE = r"\A[\x20\x09-\x0D]*\z", r"[\x20\x09-\x0D]"


def _steps(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in order of their letter: letter, cost and the state after it."""
    yield "D", COST["D"], state
    if fault in ("blank", "duplicate"):
        return
    more = int(fault == "truncated")
    if initial == WANTED[state][0]:
        yield "K", more, NEXT[state]
    elif state == 0 and initial == "s":
        yield "K", more, 1
    yield "R", COST["R"] + more, NEXT[state]


def _before(turn: dict, after: list[int]) -> list[int]:
    """The least cost from each state before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in _steps(s, turn["initial"], turn["fault"])) for s in STATES]
    user, assistant = min(own[2], COST["I"] + own[3]), min(own[3], COST["I"] + own[2])
    return [min(own[0], COST["I"] + user), min(own[1], COST["I"] + user), user, assistant]


def _walk(block: list[dict], after: list[int], state: int, ends: bool) -> tuple[list[tuple], int]:
    """The first of the cheapest edits of a block by letter, as (at, step, edit, role), and the state after them."""
    costs = [after]
    for turn in reversed(block):
        costs.append(_before(turn, costs[-1]))
    edits = []
    for turn in block:
        now, then, step = costs.pop(), costs[-1], 0
        while True:
            tight = [(edit, to) for edit, cost, to in _steps(state, turn["initial"], turn["fault"]) if cost + then[to] == now[state]]
            if COST["I"] + now[NEXT[state]] != now[state] or tight and tight[0][0] == "D":
                break
            edits.append((turn["at"], step, "I", WANTED[state]))
            state, step = NEXT[state], step + 1
        edit, to = tight[0]
        edits.append((turn["at"], step, edit, WANTED[state] if edit == "R" else None))
        state = to
    while ends and END[state]:
        step += 1
        edits.append((block[-1]["at"], step, "I", WANTED[state]))
        state = NEXT[state]
    return edits, state


def _by_block(turns: DataFrame, work: Callable[[list[dict]], list[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the turns of every block; many blocks share one call."""
    names = [x.split()[0] for x in schema.split(", ")]

    def each(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["at"])
        out = [row for _, block in groupby(rows, key=lambda r: (r["conv"], r["block"])) for row in work(list(block))]
        return pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in out], kinds)

    kinds = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}[x.split()[1]]) for n, x in zip(names, schema.split(", "), strict=True)])
    return turns.groupBy("share").applyInArrow(each, schema)


def _along(blocks: DataFrame, column: str, backwards: bool, carry: Callable[[list[int], object], tuple], start: object, schema: str) -> DataFrame:
    """Carry a value along the blocks of each conversation; a block gets the value that reaches it."""

    def chain(table: pa.Table) -> pa.Table:
        value, out = start, []
        for row in sorted(table.to_pylist(), key=lambda r: r["block"], reverse=backwards):
            out.append({"conv": row["conv"], "block": row["block"], column: value})
            value = carry(row["found"], value)
        return pa.Table.from_pylist(out, pa.schema([("conv", pa.string()), ("block", pa.int64()), (column, pa.list_(pa.int64()) if backwards else pa.int64())]))

    return blocks.groupBy("conv").applyInArrow(chain, f"conv string, block long, {column} {schema}")


def _costs_across(block: list[dict]) -> list[tuple]:
    """The least cost of a block from each state before it to each one after it."""
    found = []
    for end in STATES:
        after = [0 if s == end else FAR for s in STATES]
        for turn in reversed(block):
            after = _before(turn, after)
        found += after
    return [(block[0]["conv"], block[0]["block"], found)]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their place ``at`` in the whole table, by conversation and turn, and their ``fault``.

    Null roles and texts become one space. Turns without a number come first;
    of those that share one, users come before assistants. A turn is ``blank``,
    else a ``duplicate`` of an earlier one with the same role and text, else
    ``truncated`` if its last character ends no sentence.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    turns = conversations.select("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    turns = numbered(turns, [F.col("conv"), F.asc_nulls_first("turn"), F.desc("role"), F.col("text")], "at")
    said = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    first = turns.groupBy("conv", said.alias("said")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated"))
    return staged(turns.join(first, "at", "left").withColumn("fault", fault).drop("first"))


def cheapest_edits(turns: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """The edits of turns from ``ordered_turns``: at, step, edit and role.

    An edit keeps (K), deletes (D) or renames (R) the turn ``at`` that place, or
    inserts one (I) beside it; ``step`` orders those of one place. ``role`` is
    that of a renamed or inserted turn. Of the cheapest edits of a conversation
    the first by letter are chosen.
    """
    sizes = turns.groupBy("conv").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    total, longest = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    size = max(least_block, isqrt(longest))
    block = F.floor((F.col("at") - F.col("start")) / size)
    share = F.pmod(F.xxhash64("conv", "block"), F.lit(total // (4 * size) + 1))
    codes = (turns.join(sizes, "conv").withColumn("block", block).withColumn("ends", F.floor((F.col("n") - 1) / size) == F.col("block"))
             .select("at", "conv", "block", share.alias("share"), "ends", F.substring("role", 1, 1).alias("initial"), "fault", (F.col("n") > size).alias("long")))
    if longest > size:
        codes = staged(codes)
        split = codes.filter("long")
        across = _by_block(split, _costs_across, "conv string, block long, found array<long>")
        add = lambda found, after: [min(found[4 * end + s] + after[end] for end in STATES) for s in STATES]
        after = staged(_along(across, "after", True, add, END, "array<long>"))
        leave = lambda block: [(block[0]["conv"], block[0]["block"], [_walk(block, block[0]["after"], s, False)[1] for s in STATES])]
        exits = _by_block(split.join(after, ["conv", "block"]), leave, "conv string, block long, found array<long>")
        entry = _along(exits, "entry", False, lambda found, state: found[state], 0, "long")
        codes = codes.join(after.join(entry, ["conv", "block"]), ["conv", "block"], "left")
    else:
        codes = codes.withColumns({"after": F.lit(None).cast("array<long>"), "entry": F.lit(None).cast("long")})
    return _by_block(codes, lambda block: _walk(block, block[0]["after"] or END, block[0]["entry"] or 0, block[0]["ends"])[0], "at long, step int, edit string, role string")


def repair(turns: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """Every edit of turns from ``ordered_turns`` with the turn that results.

    Returns conv_id, at, step, edit, cost, role and text. Deleted turns keep
    both as they were, inserted ones have an empty text.
    """
    edits = cheapest_edits(turns, least_block).withColumnRenamed("role", "new_role")
    stays = (F.col("fault") == "truncated") & F.col("edit").isin("K", "R")
    cost = F.element_at(F.create_map(*(F.lit(x) for pair in COST.items() for x in pair)), F.col("edit")) + F.when(stays, 1).otherwise(0)
    return edits.join(turns, "at").select("conv_id", "at", "step", "edit", cost.cast("long").alias("cost"), F.coalesce("new_role", "role").alias("role"),
                                          F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def repair_report(conversations: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """One row per conversation: its faults, its repair and what that costs.

    ``conversations`` needs conv_id, turn, role and text; other columns are not
    read, and rows without an id form one conversation. Returns conv_id,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (the letters of all edits) and ``repaired``, the turns
    left as role:text lines. Only this report gathers a conversation in a row.
    """
    turns = ordered_turns(conversations)
    initials = turns.select("conv", "at", F.substring("role", 1, 1).alias("initial"))
    ahead = initials.select("conv", (F.col("at") + 1).alias("at"), F.col("initial").alias("before"))
    illegal = initials.join(ahead, ["at", "conv"]).filter(~F.concat("before", "initial").isin("su", "ua", "au")).select("at", F.lit(1).alias("illegal"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = turns.join(illegal, "at", "left").groupBy("conv_id").agg(gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), F.count("illegal").alias("illegal"))
    edits = repair(turns, least_block).groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("at", "step", "edit", "role", "text"))).alias("edits"))
    left = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    edits = edits.select(F.col("conv_id").alias("_id"), "cost", F.array_join("edits.edit", "").alias("audit"), F.array_join(left, "\n").alias("repaired"))
    return faults.join(edits, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
