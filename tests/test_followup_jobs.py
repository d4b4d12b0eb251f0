"""Resumed replay, message fields, site reachability and configuration overrides against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from keelson.functions.jsonx import value_types
from keelson.plans import  corpus, messages
from tests.compare import spark_rows


def test_value_types():
    # Made-up payloads for the test.
    assert value_types('{"a": [1, {"b": null}], "a": "x", "\\u0041": true}') == {
        ((), "object"), (("a",), "array"), (("a",), "string"), (("a", "[]"), "number"), (("a", "[]"), "object"),
        (("a", "[]", "b"), "null"), (("A",), "boolean")}
    for bad in ("", None, "{'a': 1}", "NaN", "{} x", "[" * 100_000):
        assert value_types(bad) == {((), "invalid")}
    assert value_types("1e999") == value_types("9" * 5_000) == {((), "number")}
    assert value_types('{"\\ud800": 1}') == {((), "object"), (("?",), "number")}


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_message_fields(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    seen = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/inbox_messages.parquet").filter("content_type = 'application/json'").collect():
        for path, kind in value_types(r.body):
            seen[r.event_type, path, kind].append((r.event_id, r.occurred_at))
    want = {k: (len({e for e, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in seen.items()}
    rows = messages.profile_message_fields(spark, folder).collect()
    assert {(r.event_type, tuple(r.path), r.json_type): (r.messages, r.first_seen, r.last_seen) for r in rows} == want
    assert len(rows) == len(want)


def _walk(links: set, pages: set) -> dict:
    clicks, step, front = {}, 0, {p for p, _ in links if p.rsplit("/", 1)[-1] == "_sidebar.md"}
    while front:
        step += 1
        front = {b for a, b in links if a in front and b in pages and b not in clicks}
        clicks |= dict.fromkeys(front, step)
    return clicks


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_site_reachability(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    links = {(r.path, r.resolved) for r in corpus.check_links(spark, folder).filter("exists").collect()}
    files = {r.path for r in spark.read.parquet(f"{folder}/repo_files.parquet").select("path").collect()}
    pages = {p for p in files if p.endswith(".md") and p.rsplit("/", 1)[-1] != "_sidebar.md"}
    clicks = _walk(links, pages)
    want = {(p, clicks.get(p), sum(b == p != a for a, b in links)) for p in pages}
    assert {tuple(r) for r in corpus.site_reachability(spark, folder).collect()} == want


def test_long_chain_of_notes(spark):
    from keelson.operators.corpus import site_reachability

    # A made-up site: the sidebar leads to the first of twelve notes, each links to the next, the last back.
    notes = [(f"n{i}.md", f"[next](n{(i + 1) % 12}.md)".encode()) for i in range(12)]
    files = spark.createDataFrame([("_sidebar.md", b"[start](n0.md)"), ("lost.md", b"[me](lost.md)"), *notes], "path string, content binary")
    found = {r.path: (r.clicks, r.linked_from) for r in site_reachability(files).collect()}
    assert found == {"lost.md": (None, 0), **{f"n{i}.md": (i + 1, 2 if i == 0 else 1) for i in range(12)}}


def test_compensation_rerun_writes_nothing_twice(spark, sf001, tmp_path):
    path = f"{tmp_path}/commands"
    first = spark_rows(messages.compensate_failed_orders(spark, sf001, path))
    assert spark_rows(messages.compensate_failed_orders(spark, sf001, path)) == first
