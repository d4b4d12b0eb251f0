"""Profile clean-up, refused entity graphs and orders after status requests against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from keelson.plans import changes, messages, tables

STATUS = {"submitted": "Submitted", "cancelled": "Cancelled"}


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_profile_names_and_tags(spark, folder):
    accepted = [r for r in messages.ingest_json_populate(spark, folder).collect() if r.reason is None]
    names = Counter((r.event_id, r.received_at, (r.name or "").strip().upper() or None) for r in accepted)
    found = messages.clean_profile_names(spark, folder).collect()
    assert Counter((r.event_id, r.received_at, r.clean_name) for r in found) == names
    assert all(r.ok == (r.clean_name is not None) for r in found)

    tags = defaultdict(list)
    for r in sorted(accepted, key=lambda r: (r.received_at, r.event_id, r.tags)):
        if r.customer_id is not None:
            tags[r.customer_id] += r.tags
    merged = messages.merge_profile_tags(spark, folder).collect()
    assert {r.customer_id: r.tags for r in merged} == tags
    assert all(r.tags_text == ";".join(t for t in r.tags if t is not None) for r in merged)


def _reason(rows: list, stored: set) -> str | None:
    if len({r.entity_id for r in rows}) < len(rows):
        return "duplicate_entity"
    lines = [r for r in rows if r.entity_type == "OrderLine"]
    saved = [r for r in lines if r.is_new or (r.is_changed and not r.is_deleted)]
    if any(r.quantity is None or not 1 <= r.quantity <= 100 for r in saved):
        return "bad_quantity"
    return "existing_key" if any(r.is_new and r.entity_id in stored for r in lines) else None


def test_refused_graphs(spark, folder):
    stored = {r.line_id for r in spark.read.parquet(f"{folder}/order_lines.parquet").select("line_id").collect()}
    graphs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/tracked_entities.parquet").collect():
        graphs[r.graph_id].append(r)
    want = {graph: reason for graph, rows in graphs.items() if (reason := _reason(rows, stored))}
    assert {r.graph_id: r.reason for r in changes.rejected_entity_graphs(spark, folder).collect()} == want


def test_orders_after_status_requests(spark, folder):
    requested = {r.event_id: r.local for r in tables.status_change_requests(spark, folder).collect()}
    last = {}
    for r in tables.apply_versioned_status(spark, folder).collect():
        if r.outcome == "applied":
            last[r.order_id] = max(last.get(r.order_id, (0, "")), (r.new_version, requested[r.event_id]))
    assert last and {status for _, status in last.values()} <= set(STATUS.values())
    before = tables.latest_orders(spark, folder).collect()
    want = Counter((r.order_id, r.customer_id, *last.get(r.order_id, (r.version, r.status))) for r in before)
    after = tables.updated_orders_after_requests(spark, folder).collect()
    assert Counter((r.order_id, r.customer_id, r.version, r.status) for r in after) == want
