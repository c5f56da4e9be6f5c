"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest

from larder.llm import turn_repair


def _chats() -> list[tuple]:
    rng = random.Random(2)
    texts = ["Ok.", "Why?\n", "no end", "", None, " \t", "So!", "Yes. ", "a", "b."]
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
            for c in range(60) for t in rng.sample(range(14), rng.randrange(1, 12))]
    return [*rows, *rows[:5], *((None, t, "user", f"{t}.") for t in range(3))]


def _plain(turns: list[tuple]) -> tuple:
    """Faults, cost, letters and result of one conversation, by trying all edits."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, [-ord(c) for c in t[1]] + [1], t[2]))
    faults = ["blank" if not x.strip(" \t\n\v\f\r") else "duplicate" if (r, x) in [t[1:] for t in turns[:k]] else "truncated" if x.strip(" \t\n\v\f\r")[-1] not in ".!?" else ""
              for k, (_, r, x) in enumerate(turns)]

    @cache
    def best(k: int, roles: str, inserted: int) -> tuple | None:
        found = [(0, "", ())] if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []

        def add(cost, letter, then, role=None, text=""):
            if then is not None:
                found.append((cost + then[0], letter + then[1], (() if role is None else (f"{role}:{text}",)) + then[2]))

        for role in ("user", "assistant"):
            if inserted < 2 and re.fullmatch("s?(ua)*u?", roles + role[0]):
                add(2, "I", best(k, roles + role[0], inserted + 1), role)
        if k < len(turns):
            _, role, text = turns[k]
            add(3, "D", best(k + 1, roles, 0))
            if faults[k] not in ("blank", "duplicate"):
                more = faults[k] == "truncated"
                for edit, cost, new in [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")]:
                    if re.fullmatch("s?(ua)*u?", roles + new[0]):
                        add(cost + more, edit, best(k + 1, roles + new[0], 0), new, text)
        return min(found, default=None)

    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, left = best(0, "", 0)
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(left)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_repair_is_the_first_of_the_cheapest(spark, block):
    rows = _chats()
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(frame, block).collect()}
    assert found == {c: _plain([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_turns(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
