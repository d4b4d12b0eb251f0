"""Histories, seals, backlogs and bursts against plain Python that looks at every moment by itself."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from keelson.functions.digest import record_text
from keelson.operators.backlog import outbox_backlog
from keelson.operators.seals import broken_days, seal_log
from keelson.plans import messages, requests
from keelson.sources import read_table
from tests.compare import _norm, spark_rows

STATE = ["order_id", "customer_id", "status", "currency", "created_at", "submitted_at", "line_count", "total"]
HOUR, DAY, TICK = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(microseconds=1)


def stored_rows(folder: str, table: str, columns: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()
    return [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r) for r in rows]


def root_of(entries: list[bytes]) -> bytes:
    if len(entries) == 1:
        return hashlib.sha256(b"\0" + entries[0]).digest()
    k = 1 << ((len(entries) - 1).bit_length() - 1)
    return hashlib.sha256(b"\1" + root_of(entries[:k]) + root_of(entries[k:])).digest()


@pytest.mark.parametrize("levels", [1, 10])
def test_seals_are_chained_tree_roots(spark, sf0001, odd, levels, monkeypatch):
    monkeypatch.setattr("keelson.operators.seals.LEVELS", levels)
    folder = odd if levels == 10 else sf0001
    log = read_table(spark, folder, "order_commands")
    if levels == 1:
        log = log.filter("received_at < '2026-01-20'")
    days = defaultdict(list)
    for day, at, entry in log.select(F.to_date("received_at"), F.unix_micros("received_at"), record_text(log.schema, "order_commands")).collect():
        days[day].append((at, entry.encode()))
    expected, seal = [], bytes(32)
    for day in sorted(days):
        root = root_of([entry for _, entry in sorted(days[day])])
        seal = hashlib.sha256(b"\2" + seal + root).digest()
        expected.append((day, len(days[day]), f"sha256:{root.hex()}", f"sha256:{seal.hex()}"))
    assert expected and [tuple(r) for r in seal_log(log, "order_commands", "received_at").orderBy("day").collect()] == expected


def test_a_changed_row_breaks_its_day_and_all_later_seals(spark, sf0001):
    log = read_table(spark, sf0001, "order_commands")
    sealed = seal_log(log, "order_commands", "received_at").cache()
    one = log.filter("quantity is not null").select("command_id", F.to_date("received_at").alias("day")).orderBy("command_id").first()
    forged = log.withColumn("quantity", F.when(F.col("command_id") == one[0], F.col("quantity") + 1).otherwise(F.col("quantity")).cast("int"))
    now = seal_log(forged, "order_commands", "received_at").cache()
    assert [r[0] for r in broken_days(sealed, now).collect()] == [one[1]]
    same = {r[0] for r in sealed.join(now, ["day", "seal"]).select("day").collect()}
    assert same == {r[0] for r in sealed.filter(F.col("day") < F.lit(one[1])).select("day").collect()}
    assert seal_log(log.limit(0), "order_commands", "received_at").count() == 0


def brute_backlog(events: list[tuple]) -> list[tuple]:
    def floor(t):
        return t.replace(minute=0, second=0, microsecond=0)

    hour, last, out = floor(min(c for c, _ in events)), floor(max(t for e in events for t in e if t)), []
    while hour <= last:
        end = hour + HOUR
        near = [(c, s) for c, s in events if c < end and (s is None or s >= hour)]
        moments = {hour, end - TICK} | {t for e in near for t in e if t and hour <= t < end}

        def waiting(t, near=near):
            return [c for c, s in near if c <= t and (s is None or s > t)]

        left = waiting(end - TICK)
        out.append((hour, sum(hour <= c < end for c, _ in events), sum(s is not None and hour <= s < end for _, s in events),
                    max(len(waiting(t)) for t in moments), len(left), (end - min(left)) // dt.timedelta(seconds=1) if left else None))
        hour = end
    return out


def test_backlog_counts_what_waits_at_every_moment(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = spark_rows(messages.outbox_backlog(spark, folder))[1]
        expected = brute_backlog(stored_rows(folder, "outbox", "created_at, sent_at"))
        assert got == {tuple(_norm(v) for v in row): 1 for row in expected}


def test_backlog_edges(spark):
    # Times made up for the test: sent at an hour's first moment, sent before creation, replaced in one moment, quiet hours.
    t = dt.datetime(2026, 3, 1, 10)
    events = [(t, t + HOUR), (t + HOUR, t + 2 * HOUR), (t, t), (t + 2 * HOUR, t + HOUR), (t + TICK, t + 5 * HOUR), (t + 7 * HOUR, None), (t, t + HOUR)]
    frame = spark.createDataFrame([(c.replace(tzinfo=dt.timezone.utc), s and s.replace(tzinfo=dt.timezone.utc)) for c, s in events], "created_at timestamp, sent_at timestamp")
    assert spark_rows(outbox_backlog(frame))[1] == {tuple(_norm(v) for v in row): 1 for row in brute_backlog(events)}
    assert outbox_backlog(frame.limit(0)).count() == 0


def test_bursts_hold_the_most_paths_of_any_day_long_span(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = stored_rows(folder, "request_log", "DISTINCT request_id, client_ip, ts, path, status")
        by_client = defaultdict(list)
        for _, client, ts, path, status in rows:
            if status in (401, 403, 404) and path is not None:
                by_client[client].append((ts, path))
        expected = {}
        for client, failed in by_client.items():
            spans = [(start, [p for t, p in failed if start <= t < start + DAY]) for start in sorted({t for t, _ in failed})]
            start, paths = max(spans, key=lambda s: (len(set(s[1])), -(s[0] - dt.datetime(1970, 1, 1)).total_seconds()))
            expected[tuple(_norm(v) for v in (client, start, len(set(paths)), len(paths), len(failed)))] = 1
        assert expected and spark_rows(requests.client_probe_bursts(spark, folder))[1] == expected
