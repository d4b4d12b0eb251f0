"""Inbox and outbox jobs against plain-Python parsing, hashing and signing."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keelson.operators import messages as ops
from keelson.plans import messages

KEY = b"inbox-signing-key-0001"


class Duplicate(Exception):
    pass


def strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate
    return dict(pairs)


def folded_pairs(pairs):
    keys = [k.lower() for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate
    return dict(pairs)


def classify(body: str, hook):
    try:
        plain = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(plain, dict):
        return None, plain
    try:
        value = json.loads(body, object_pairs_hook=hook)
    except Duplicate:
        return "duplicate_key", None
    return None, value


def profiles(folder: str):
    t = pq.read_table(f"{folder}/inbox_messages.parquet").to_pandas()
    return t[t.event_type == "CustomerProfileSubmitted"]


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_strict_ingest(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    got = Counter((r.event_id, r.reason, r.name, tuple(r.tags or ())) for r in messages.ingest_json_strict(spark, folder).collect())
    expected = Counter()
    for event_id, body in zip(profiles(folder).event_id, profiles(folder).body):
        reason, value = classify(body, strict_pairs)
        if reason is None and not isinstance(value, dict):
            reason = "not_object"
        name, tags = None, None
        if reason is None:
            name = value.get("name") if isinstance(value.get("name"), str) else None
            t = value.get("tags")
            tags = t if isinstance(t, list) and all(isinstance(x, str) for x in t) else None
        expected[(event_id, reason, name, tuple(tags or ()))] += 1
    assert got == expected


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_populate_ingest(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    got = Counter((r.event_id, r.reason, r.customer_id, tuple(r.tags or ())) for r in messages.ingest_json_populate(spark, folder).collect())
    expected = Counter()
    for event_id, body in zip(profiles(folder).event_id, profiles(folder).body):
        reason, value = classify(body, folded_pairs)
        if reason is None and value is None:
            reason = "null_payload"
        elif reason is None and not isinstance(value, dict):
            reason = "not_object"
        cid, tags = None, ()
        if reason is None:
            lowered = {k.lower(): v for k, v in value.items()}
            cid = lowered.get("customerid")
            tags = tuple(["existing"] + (lowered.get("tags") or []))
        expected[(event_id, reason, cid, tags)] += 1
    assert got == expected


def test_fingerprints_signatures_and_tags(spark, sf001):
    t = pq.read_table(f"{sf001}/inbox_messages.parquet").to_pandas()
    expected_digest = {e: "sha256:" + hashlib.sha256(b.encode()).hexdigest() for e, b in zip(t.event_id, t.body)}
    assert {r.event_id: r.digest for r in messages.fingerprint_messages(spark, sf001).collect()} == expected_digest
    full = {e: hmac.new(KEY, f"{n}\n{b}".encode(), hashlib.sha256).hexdigest() for e, n, b in zip(t.event_id, t.nonce, t.body)}
    assert {r.event_id: r.tag for r in messages.sign_messages(spark, sf001).collect()} == {e: h[:32] for e, h in full.items()}
    valid = {e: s is not None and s.lower() == full[e] for e, s in zip(t.event_id, t.signature)}
    assert {r.event_id: r.valid for r in messages.verify_message_tags(spark, sf001).collect()} == valid


def test_hmac_known_answer(spark):
    df = spark.createDataFrame([("e", None, "", "msg")], "event_id string, received_at timestamp, nonce string, body string")
    # the message is "" + "\n" + "msg"; compare with the standard library on the same bytes
    tag = ops.sign_messages(df, b"key").first().tag
    assert tag == hmac.new(b"key", b"\nmsg", hashlib.sha256).hexdigest()
    plain = spark.createDataFrame([("msg",)], "m string").select(
        __import__("keelson.functions.digest", fromlist=["x"]).hmac_sha256_hex("m", b"key").alias("h")).first().h
    assert plain == "2d93cbc1be167bcb1637a4a23cbff01a7878f0c50ee833954ea5221bb1b8c628"


def test_replay_guard_in_arrival_order(spark, sf001):
    t = pq.read_table(f"{sf001}/inbox_messages.parquet").to_pandas().sort_values(["received_at", "event_id", "nonce"])
    seen, expected = set(), []
    for e, n, b, s, occ, rec in zip(t.event_id, t.nonce, t.body, t.signature, t.occurred_at, t.received_at):
        good = s is not None and s.lower() == hmac.new(KEY, f"{n}\n{b}".encode(), hashlib.sha256).hexdigest()
        if not good:
            expected.append((e, "bad_tag"))
            continue
        stale = (rec - occ).total_seconds() > 15 * 60
        expected.append((e, "stale" if stale else ("reused_nonce" if n in seen else None)))
        seen.add(n)
    got = Counter((r.event_id, r.reason) for r in messages.replay_guard(spark, sf001).collect())
    assert got == Counter(expected)


def test_int_pairs(spark):
    # made-up upload bodies for the test
    df = spark.createDataFrame(
        [("a", None, "text/csv", "21,34\n21\n1,2,3\n 5 , -6 \n\n99999999999,1\n+7,x")],
        "event_id string, received_at timestamp, content_type string, body string")
    rows = ops.ingest_int_pairs(df).orderBy("line_no").collect()
    assert [(r.a, r.b, r.ok) for r in rows] == [
        (21, 34, True), (None, None, False), (None, None, False), (5, -6, True),
        (None, None, False), (None, None, False), (None, None, False)]


def test_duplicate_names_any_depth(spark):
    # made-up payloads for the test
    df = spark.createDataFrame(
        [("1", None, "CustomerProfileSubmitted", '{"name": "first", "name": "second"}'),
         ("2", None, "CustomerProfileSubmitted", '{"customerId": "c", "address": {"city": "A", "city": "B"}}'),
         ("3", None, "CustomerProfileSubmitted", "null"),
         ("4", None, "CustomerProfileSubmitted", '{"Name": "x", "NAME": "y"}'),
         ("5", None, "CustomerProfileSubmitted", '{"CustomerID": "c9", "Tags": ["new", "vip"]}'),
         ("6", None, "CustomerProfileSubmitted", "{bad")],
        "event_id string, received_at timestamp, event_type string, body string")
    strict = {r.event_id: r.reason for r in ops.ingest_json_strict(df).collect()}
    assert strict == {"1": "duplicate_key", "2": "duplicate_key", "3": "not_object", "4": None, "5": None, "6": "invalid_json"}
    pop = {r.event_id: r for r in ops.ingest_json_populate(df).collect()}
    assert [pop[k].reason for k in "123456"] == ["duplicate_key", "duplicate_key", "null_payload", "duplicate_key", None, "invalid_json"]
    assert pop["5"].customer_id == "c9" and pop["5"].tags == ["existing", "new", "vip"]


def test_saga_rules(spark):
    # made-up inbox events for the test
    rows = [
        ("s1", "OrderSubmitted", "o1", "2026-01-01 10:00:00"), ("r1", "InventoryReserved", "o1", "2026-01-01 10:30:00"),
        ("s2", "OrderSubmitted", "o2", "2026-01-01 10:00:00"), ("r2", "InventoryReserved", "o2", "2026-01-01 10:20:00"),
        ("f2", "InventoryReservationFailed", "o2", "2026-01-01 10:20:00"),
        ("s3", "OrderSubmitted", "o3", "2026-01-01 10:00:00"), ("r3", "InventoryReserved", "o3", "2026-01-01 11:00:01"),
        ("s4", "OrderSubmitted", "o4", "2026-01-01 10:00:00"), ("r4", "InventoryReserved", "o4", "2026-01-01 09:59:00"),
    ]
    df = spark.createDataFrame(rows, "event_id string, event_type string, order_id string, occurred_at string").select(
        "event_id", "event_type", "order_id", __import__("pyspark.sql.functions", fromlist=["x"]).col("occurred_at").cast("timestamp"),
        __import__("pyspark.sql.functions", fromlist=["x"]).col("occurred_at").cast("timestamp").alias("received_at"))
    got = {r.order_id: r.status for r in ops.saga_status(df).collect()}
    assert got == {"o1": "completed", "o2": "compensate", "o3": "timed_out", "o4": "timed_out"}


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_order_report_names(spark, request, tables_dir):
    from keelson.plans import orders

    folder = request.getfixturevalue(tables_dir)
    p = profiles(folder)
    best = {}
    for event_id, occurred, body in zip(p.event_id, p.occurred_at, p.body):
        reason, value = classify(body, folded_pairs)
        if reason is not None or not isinstance(value, dict):
            continue
        lowered = {k.lower(): v for k, v in value.items()}
        cid = lowered.get("customerid")
        if cid is None:
            continue
        key = (occurred, event_id)
        if cid not in best or key > best[cid][0]:
            name = lowered.get("name")
            best[cid] = (key, None if name is None else str(name))
    so = pq.read_table(f"{folder}/sales_orders.parquet").to_pandas()
    so = so[so.snapshot_date.astype(str) == orders.LATEST]
    expected = {}
    for oid, cid in zip(so.order_id, so.customer_id):
        name = best.get(cid, (None, None))[1] if cid is not None else None
        expected[oid] = name if name is not None else "<missing>"
    got = {r.order_id: r.customer_name for r in orders.order_report(spark, folder).collect()}
    assert got == expected
