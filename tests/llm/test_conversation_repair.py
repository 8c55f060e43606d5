"""Cheapest repairs against a search through all edits, on made-up damaged chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from martguard.llm.conversation_repair import Edits, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, place string"
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def plain(rows: list[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, and the cheapest edits by a plain best-first search."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    numbers = {t for known, t, _, _ in rows if known}
    faults, seen = [], set()
    for _, _, role, text in rows:
        left = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        then = 3 if state == 2 else 2
        new = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", at, then, (*lines, new + ":")))
        if at < len(rows):
            role, text = rows[at][2:]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, then, (*lines, f"{new}:{text}")))
                if state in AFTER.get(role[:1], {}):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, AFTER[role[:1]][state], (*lines, f"{role}:{text}")))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_equal_a_search_through_all_edits(spark):
    draw = random.Random(11)
    rows = []
    for c in range(400):
        for t in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = draw.choice(["Hi.", "Well!", "Ok?\n", "cut", "no end \t", "", " ", None, f"One {t}.", f"Two {t}.", f"Three {t}."])
            rows.append((c, draw.choice([t, t, t, 2 * t, None]), role, text, "x"))
    rows += [(900, t, "user" if t % 2 else "assistant", f"Turn {t}{'.' if t % 50 else ''}", None) for t in range(300)]
    rows += [(901, 5, "user", "Same.", None)] * 4 + [(None, 1, "user", "Lost.", None)]
    turns = spark.createDataFrame(rows, TURNS)
    named = turns.select("conv_id").unionByName(spark.createDataFrame([(999,), (None,)], "conv_id long"))
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, named).collect()}
    own: dict[int, list] = {999: []}
    for c, t, role, text, _ in rows:
        if c is not None:
            own.setdefault(c, []).append((t, role, text))
    assert found == {c: plain(turns) for c, turns in own.items()}


def test_empty_table(spark):
    plans, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert plans.count() == 0 and turns.count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_ropes_compare_like_texts(seed):
    draw = random.Random(seed)
    texts = ["".join(draw.choices("DK", k=draw.randint(0, 6))) for _ in range(12)]
    ropes = [Edits(t) for t in texts]
    for _ in range(60):
        i, j = draw.randrange(len(texts)), draw.randrange(len(texts))
        assert (ropes[i] < ropes[j]) == (texts[i] < texts[j])
        texts.append(texts[i] + texts[j])
        ropes.append(ropes[i] + ropes[j])
        assert str(ropes[-1]) == texts[-1]
