"""Turn repair against an exhaustive search by cost and letters, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from keelson.llm.turn_repair import PIECE, repair_turns, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def expected(rows):
    """Counts, cost, edits and digest of one conversation by a best-first search."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    known = {t for t, _, _ in rows if t is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    queue, done = [(0, "", 0, "", None)], set()
    while True:
        cost, edits, at, state, made = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        name = "assistant" if state == "u" else "user"
        heapq.heappush(queue, (cost + 2, edits + "I", at, name[0], (made, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state, made))
            if faults[at] in ("", "truncated"):
                more = int(faults[at] == "truncated")
                if role[:1] == name[0] or (role[:1] == "s" and not state):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, role[:1], (made, f"{role}:{text}")))
                heapq.heappush(queue, (cost + more + 2, edits + "R", at + 1, name[0], (made, f"{name}:{text}")))
    lines = []
    while made:
        made, line = made
        lines.append(line)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(reversed(lines)).encode()).hexdigest()


def made_turns():
    rng = random.Random(4)
    rows = []
    for conv_id in [None, *range(60)]:
        size = rng.randint(1, 9) if conv_id != 7 else 4 * PIECE + 3
        for turn in range(size):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, f"Turn {turn}.", f"part {turn}"])
            rows += [(conv_id, rng.choice([turn] * 9 + [None]), role, text, "kept out")] * rng.choice([1, 1, 1, 3])
    return [*rows, (99, None, "user", "x" * 50_000, None)]


def test_repairs_are_the_first_of_the_cheapest(spark):
    rows = made_turns()
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    repairs = repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert max(len(r.edits) for r in repairs.collect()) < 2 * PIECE
    assert {r[0]: tuple(r)[1:] for r in summarize_repairs(repairs).collect()} == {key: expected(own) for key, own in groups.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", None), (1, 1, "user", "Hello.", None), (1, 2, "tool", "So.", None), (1, 3, "user", "And", None)]
    (piece,) = repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (piece.cost, piece.edits) == (8, "KDRD")
    assert [tuple(turn) for turn in piece.repaired] == [("user", "Hello."), ("assistant", "So.")]


def test_no_turns(spark):
    assert summarize_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).collect() == []
