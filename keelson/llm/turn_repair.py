"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant turns in pairs, none of them
blank, repeated or cut off. Iterative-deepening A* finds the cheapest edits: a depth-first search tries
them in alphabetical order under a rising cost bound and remembers the states that failed, so the first
path that arrives is the alphabetically first of the cheapest.

Rows are dealt out by ranges of (conversation, turn), so a conversation of any length is spread over
tasks. A piece whose neighbours lie elsewhere is searched for every state before and after it; the best
chain of pieces is then chosen from their costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import materialize

#: Turns searched together at most.
PIECE = 32
#: States between turns: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a new or renamed turn: users speak first, then both take turns.
NEXT = (USER, USER, ASSISTANT, USER)
#: State after a kept turn, by state before it and initial of its role.
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Insertions that end a conversation properly from each state.
ENDING = ("", "II", "I", "")
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE_COST, INSERT_COST, RENAME_COST = 3, 2, 2

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

PIECES = ("conv_id long, piece long, whole boolean, first_turn long, last_turn long, turns long, first_role string, last_role string, "
          "faults array<long>, illegal long, options array<struct<before int, after int, cost int, edits string>>, "
          "roles array<string>, texts array<string>")


def cheapest_edits(turns: list[tuple[str, int]], before: int, after: int | None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` (initial of the role, fault) between two states.

    Letters: D deletes, I inserts, K keeps and R renames a turn. Without ``after`` the conversation ends
    here and must end properly; with it, nothing is inserted behind the last turn. None if the state
    ``after`` cannot be reached.
    """
    if after == START != before or after == SYSTEM and (
            before > SYSTEM or before == START and ("s", SOUND) not in turns and ("s", TRUNCATED) not in turns):
        return None
    size = len(turns)
    # What the rest from a place costs at least: at first its required deletions and truncated turns, by
    # state as soon as a search from there has failed.
    least = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        fault = turns[i][1]
        least[i] = least[i + 1] + (DELETE_COST if fault >= DUPLICATE else int(fault == TRUNCATED))
    needed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> str | None:
        if needed.get((i, state), least[i]) > left:
            return None
        if i == size and (state == after if after is not None else not ENDING[state]):
            return ""
        steps = []
        if i < size:
            initial, fault = turns[i]
            steps.append(("D", DELETE_COST, i + 1, state))
        if i < size or after is None:
            steps.append(("I", INSERT_COST, i, NEXT[state]))
        if i < size and fault < DUPLICATE:
            if (state, initial) in KEEP:
                steps.append(("K", fault, i + 1, KEEP[state, initial]))
            steps.append(("R", RENAME_COST + fault, i + 1, NEXT[state]))
        for letter, cost, place, then in steps:
            found = search(place, then, left - cost)
            if found is not None:
                return letter + found
        needed[i, state] = min((cost + needed.get((place, then), least[place]) for _, cost, place, then in steps), default=highest + 1)
        return None

    # Deleting all turns and inserting two is always enough where the state can be reached.
    highest = DELETE_COST * size + 2 * INSERT_COST
    bound = least[0]
    while bound <= highest:
        edits = search(0, before, bound)
        if edits is not None:
            return bound, edits
        bound = max(bound + 1, needed[0, before])
    raise AssertionError("every reachable state is within the highest bound")


def edited_turns(edits: str, before: int, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    out, at, state = [], 0, before
    for edit in edits:
        if edit in "IR":
            state = NEXT[state]
            out.append((NAMES[state], texts[at] if edit == "R" else ""))
        elif edit == "K":
            state = KEEP[state, roles[at][:1]]
            out.append((roles[at], texts[at]))
        at += edit != "I"
    return out


def best_chain(pieces: list[list[tuple[int, int, int]]]) -> list[int]:
    """Option of each piece (state before, state after, cost) in the cheapest chain from the start to a
    proper end. Options are in alphabetical order of their edits, and the first wins."""
    rest = [INSERT_COST * len(ending) for ending in ENDING]
    totals = []
    for options in reversed(pieces):
        totals.append([cost + rest[after] for _, after, cost in options])
        rest = [min((t for (b, _, _), t in zip(options, totals[-1], strict=True) if b == before), default=1 << 60) for before in range(4)]
    chain, state = [], START
    for options, total in zip(pieces, reversed(totals), strict=True):
        fitting = [n for n, option in enumerate(options) if option[0] == state]
        chain.append(min(fitting, key=lambda n: (total[n], n)))
        state = options[chain[-1]][1]
    return chain


def describe_piece(key: int | None, number: int, whole: bool, rows: list[tuple]) -> dict:
    """One row of ``PIECES`` for turns in a row of one conversation."""
    _, turns, roles, texts, faults = zip(*rows, strict=True)
    initials = [role[:1] for role in roles]
    marks = list(zip(initials, faults, strict=True))
    options = []
    for before, after in [(START, None)] if whole else [(b, a) for b in range(4) for a in range(4)]:
        found = cheapest_edits(marks, before, after)
        if found:
            options.append({"before": before, "after": after, "cost": found[0], "edits": found[1]})
    known = [t for t in turns if t is not None]
    return {
        "conv_id": key, "piece": number, "whole": whole, "first_turn": known[0] if known else None,
        "last_turn": known[-1] if known else None, "turns": len(set(known)), "first_role": initials[0], "last_role": initials[-1],
        "faults": [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "options": sorted(options, key=lambda o: o["edits"]), "roles": roles, "texts": texts}


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the conversations of one sorted partition. Its first and last conversation may go on in
    its neighbours, so they and longer ones than a piece are not whole."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
        ("turns", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()), ("faults", pa.list_(pa.int64())), ("illegal", pa.int64()),
        ("options", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())]))),
        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []
    made: list[dict] = []
    fresh = False  # whether the rows held are the start of a conversation that began in this partition
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            ends = bool(held) and held[0][0] != row[0]
            if ends or len(held) == PIECE:
                made.append(describe_piece(held[0][0], number, fresh and ends, held))
                number, held, fresh = number + 1, [], ends
            held.append(row)
        if made:
            yield pa.RecordBatch.from_pylist(made, schema=schema)
            made = []
    if held:
        yield pa.RecordBatch.from_pylist([describe_piece(held[0][0], number, False, held)], schema=schema)


def mark_faults(turns: DataFrame) -> DataFrame:
    """Turns with the first of their faults: blank, duplicate of an earlier turn, or truncated.

    Equal rows are counted first, and each text is then matched with its own earliest turn only, so a
    text that fills a long conversation meets no crowded key."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    counted = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).groupBy("conv_id", "turn", "role", "text").count()
    counted = materialize(counted.withColumn("digest", F.sha2("text", 256)), "counted_turns")
    first = counted.groupBy("conv_id", "role", "digest").agg(
        F.when(F.bool_or(F.col("turn").isNull()), None).otherwise(F.min("turn")).alias("turn"))
    a, b = counted.alias("a"), first.withColumn("first", F.lit(True)).alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "turn", "role", "digest")]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    own = F.when(last == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    again = F.when(last == "", BLANK).otherwise(DUPLICATE)
    rows = a.join(b, same[0] & same[1] & same[2] & same[3], "left").select("a.*", own.alias("own"), again.alias("again"))
    copies = F.explode(F.concat(F.array("own"), F.expr("array_repeat(again, cast(count - 1 as int))")))
    return rows.select("conv_id", "turn", "role", "text", copies.alias("fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Cheapest repair of every conversation, in pieces of at most ``PIECE`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns are taken in the order
    of ``turn`` (nulls first), then role and text. A null role or text counts as one space; rows without
    ``conv_id`` form one conversation. Returns a row per piece: its ``conv_id`` and number ``piece`` (ascending
    within a conversation), counts of the turns before the repair, ``cost``, ``edits`` and the repaired turns as
    ``repaired`` (array of role and text). An empty table gives none.
    """
    order = ["conv_id", "turn", "role", "text", "fault"]
    marked = materialize(mark_faults(turns), "marked_turns")
    pieces = marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut_pieces, PIECES)
    pieces = materialize(pieces, "turn_pieces")

    def choose(rows):
        rows = rows.sort_values("piece")
        options = [[(o["before"], o["after"], o["cost"]) for o in piece] for piece in rows["options"]]
        return rows[["piece"]].assign(option=best_chain(options), last=[False] * (len(rows) - 1) + [True])

    light = F.transform("options", lambda o: F.struct(o.before.alias("before"), o.after.alias("after"), o.cost.alias("cost")))
    chosen = pieces.where("not whole").select("conv_id", "piece", light.alias("options")).groupBy("conv_id").applyInPandas(
        choose, "piece long, option int, last boolean")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost, edits, repaired = [], [], []
            for options, option, last, roles, texts in zip(*[batch.column(c).to_pylist() for c in ("options", "option", "last", "roles", "texts")],
                                                           strict=True):
                best = options[option or 0]
                ending = ENDING[best["after"]] if last else ""
                cost.append(best["cost"] + INSERT_COST * len(ending))
                edits.append(best["edits"] + ending)
                repaired.append([{"role": r, "text": t} for r, t in edited_turns(edits[-1], best["before"], roles, texts)])
            kept = batch.select([c for c in batch.schema.names if c not in ("whole", "options", "option", "last", "roles", "texts")])
            turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(repaired, turn)],
                                             names=[*kept.schema.names, "cost", "edits", "repaired"])

    return pieces.join(chosen, "piece", "left").mapInArrow(
        render, "piece long, conv_id long, first_turn long, last_turn long, turns long, first_role string, last_role string, "
                "faults array<long>, illegal long, cost long, edits string, repaired array<struct<role string, text string>>")


def summarize_repairs(pieces: DataFrame) -> DataFrame:
    """One row per conversation from the pieces of ``repair_turns``: gaps in the turn numbers, faulty turns,
    illegal neighbours, cost and edits, and the digest of the repaired ``role:text`` lines.

    The pieces of a conversation pass one task in order, one at a time, because a digest needs them so."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                           + [("audit", pa.string()), ("repaired_sha256", pa.string())])
        now: dict | None = None

        def closed() -> dict:
            gaps = now["high"] - now["low"] + 1 - now["turns"] if now["low"] is not None else 0
            return {**now, "gaps": gaps, "audit": "".join(now["edits"]), "repaired_sha256": now["digest"].hexdigest()}

        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if now is None or now["conv_id"] != piece["conv_id"]:
                    if now:
                        done.append(closed())
                    now = {"conv_id": piece["conv_id"], "low": None, "high": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                           "illegal": 0, "cost": 0, "edits": [], "digest": hashlib.sha256(), "role": None, "lines": 0}
                elif now["role"] + piece["first_role"] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                if piece["first_turn"] is not None:
                    now["turns"] += piece["turns"] - (piece["first_turn"] == now["high"])
                    now["low"] = piece["first_turn"] if now["low"] is None else now["low"]
                    now["high"] = piece["last_turn"]
                for name, count in zip(("blank", "duplicate", "truncated"), piece["faults"], strict=True):
                    now[name] += count
                now["illegal"] += piece["illegal"]
                now["cost"] += piece["cost"]
                now["edits"].append(piece["edits"])
                now["role"] = piece["last_role"]
                for turn in piece["repaired"]:
                    now["digest"].update(("\n" if now["lines"] else "").encode() + f"{turn['role']}:{turn['text']}".encode())
                    now["lines"] += 1
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([closed()], schema=schema)

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        fold, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
