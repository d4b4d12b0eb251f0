"""Seals over a log: a hash tree per day and a chain over the days, so that any later change shows.

A leaf is hashed with a leading byte 00, two joined nodes with 01 and a day's link of the chain with 02. A node without
a partner moves up as it is. That gives the tree in which the left part always has the greatest power of two below the
number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.digest import record_text
from keelson.operators.sequence import global_row_number
from keelson.session import shared_dir

#: Levels of the tree that one task joins; a task holds two to this power of nodes.
LEVELS = 10

# One level up: neighbours are joined, the last node may be alone.
_JOIN_PAIRS = """
transform(sequence(0, (size(level) - 1) div 2), i -> if(2 * i + 1 < size(level),
  unhex(sha2(concat(X'01', level[2 * i], level[2 * i + 1]), 256)), level[2 * i]))
"""
_CHAIN = """
aggregate(days, cast(array() as array<struct<day:date,entries:bigint,root:binary,seal:binary>>), (done, d) -> array_append(done,
  named_struct('day', d.day, 'entries', d.entries, 'root', d.root,
    'seal', unhex(sha2(concat(X'02', coalesce(try_element_at(done, -1).seal, unhex(repeat('00', 32))), d.root), 256)))))
"""


def day_roots(log: DataFrame, table: str, time: str) -> DataFrame:
    """``(day, entries, root)``: the root of each UTC day's hash tree over all rows by time, then content.

    Rows are numbered over ranges of time, so a busy day is spread over many tasks; each pass then joins blocks of
    neighbouring nodes.
    """
    shared_dir(log.sparkSession)
    entries = log.select(F.col(time).alias("at"), record_text(log.schema, table).alias("entry"))
    numbered = global_row_number(entries, F.unix_micros("at"), ["at", "entry"], start=0, name="place").select(
        F.to_date("at").alias("day"), "place", F.unhex(F.sha2(F.concat(F.lit(b"\0"), F.col("entry").cast("binary")), 256)).alias("node")).checkpoint()
    days = numbered.groupBy("day").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("entries"))
    nodes = numbered.join(days, "day").select("day", "entries", (F.col("place") - F.col("first")).alias("place"), "node")
    width = days.agg(F.max("entries")).first()[0] or 0
    while True:
        block = F.array_sort(F.collect_list(F.struct("place", "node")))
        joined = F.expr(f"aggregate(sequence(1, {LEVELS}), nodes, (level, n) -> {_JOIN_PAIRS})[0]")
        nodes = nodes.groupBy("day", "entries", F.shiftright("place", LEVELS).alias("place")).agg(
            F.transform(block, lambda x: x["node"]).alias("nodes")).select("day", "entries", "place", joined.alias("node"))
        width = -(-width // 2**LEVELS)
        if width <= 1:
            return nodes.select("day", "entries", F.col("node").alias("root"))


def seal_log(log: DataFrame, table: str, time: str) -> DataFrame:
    """One seal per day with rows, made of the day's root and the seal before; the chain runs over one row per day."""
    days = day_roots(log, table, time).agg(F.array_sort(F.collect_list(F.struct("day", "entries", "root"))).alias("days"))
    text = {c: F.concat(F.lit("sha256:"), F.lower(F.hex(c))) for c in ("root", "seal")}
    return days.select(F.inline(F.expr(_CHAIN))).withColumns(text)


def broken_days(sealed: DataFrame, now: DataFrame) -> DataFrame:
    """Days whose rows are no longer those that were sealed, also days that came or went since; rows added after the
    last sealed day are no breach."""
    last = sealed.agg(F.max("day").alias("last"))
    both = sealed.select("day", F.col("root").alias("sealed_root")).join(now.select("day", "root"), "day", "full")
    return both.join(F.broadcast(last), F.col("day") <= F.col("last")).filter(~F.col("sealed_root").eqNullSafe(F.col("root"))).select("day")
