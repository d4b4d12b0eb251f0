"""Folder moves that keep links whole, and erasing customers from stored tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.operators import corpus, moves
from keelson.operators.erasure import CUSTOMER_TEXTS, erase_customers, touched_rows
from keelson.operators.messages import tag_matches
from keelson.plans import maintenance
from keelson.plans.messages import SIGNING_KEY
from keelson.session import run_folder
from keelson.sources import read_table
from keelson.stored import StoredTables

LINK = re.compile(rb"\[([^\[\]\n]*)\]\(([^)\n]*)\)")
NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Notes made up for the test: links up, down and sideways, encoded names, bytes that are not UTF-8.
NOTES = {
    "r/README.md": b"\xff\x85 [a](Old/a%20(1).md#top) [b](Old/b.md?x=1#y)\r\n[c](other.md) [gone](Old/none.md) [h](https://x.test/Old/b.md)",
    "r/other.md": b"[self](other.md) no other",
    "r/Old/a (1).md": b"[b](b.md) [up](../other.md#\xc3\xa4) [code](sub/x.cs) `[b](../Old/b.md)` [abs](/r/Old/b.md)",
    "r/Old/b.md": b"\xef\xbb\xbf[q](../q/Old/b.md) [a](a%20%281%29.md)",
    "r/Old/sub/x.cs": b"[b](../b.md)",
    "r/Older/c.md": b"[b](../Old/b.md)",
    "s/Old/b.md": b"[r](../../r/Old/b.md)",
}


def check_move(files, old, new):
    """Every link that led to a file still does, only links that need it change, and no other byte does."""
    mended = moves.links_to_mend(files, old, new).cache()
    after = moves.move_folder(files, mended, old, new).cache()
    names = {r[0]: r[1] for r in files.select("path", moves.moved_path(F.col("path"), old, new)).collect()}
    before_links = {(names[r.path], r.ordinal): names[r.resolved] for r in corpus.check_links(files).filter("exists").collect()}
    after_links = {(r.path, r.ordinal): r.resolved for r in corpus.check_links(after).filter("exists").collect()}
    assert before_links.items() <= after_links.items()
    changed = {(r.new_path, r.ordinal): r.new_resolved for r in mended.collect()}
    assert changed.items() <= before_links.items()
    texts = {r.path: bytes(r.content) for r in after.collect()}
    for r in files.collect():
        was, now = bytes(r.content), texts.pop(names[r.path])
        assert LINK.sub(rb"[\1]()", was) == LINK.sub(rb"[\1]()", now)
        pairs = list(zip(LINK.findall(was), LINK.findall(now), strict=True))
        assert {(names[r.path], n) for n, (a, b) in enumerate(pairs, 1) if a != b} == {k for k in changed if k[0] == names[r.path]}
    assert not texts
    return {(r.path, r.ordinal): r.new_target for r in mended.collect()}


def test_moved_folder_keeps_links_whole(spark, sf001, odd):
    for folder in (sf001, odd):
        check_move(read_table(spark, folder, "repo_files"), "Component", "Guides/Component")


def test_moved_folder_on_awkward_links(spark):
    files = spark.createDataFrame([(p, bytearray(c), NOW) for p, c in NOTES.items()], "path string, content binary, modified_at timestamp")
    assert check_move(files, "Old", "New/Deep") == {
        ("r/README.md", 2): "New/Deep/b.md", ("r/Old/a (1).md", 2): "../../other.md", ("r/Old/a (1).md", 4): "b.md",
        ("r/Old/a (1).md", 5): "b.md", ("r/Older/c.md", 1): "../New/Deep/b.md", ("s/Old/b.md", 1): "../../../r/New/Deep/b.md",
    }
    check_move(files, "Old", "Old/Inner")
    with pytest.raises(ValueError, match="already taken"):
        moves.move_folder(files.union(files.limit(1).withColumn("path", F.lit("r/Older/b.md"))), moves.links_to_mend(files, "Old", "Older"), "Old", "Older")


@pytest.fixture
def tables(spark):
    root = run_folder(spark, "erasure_test")
    stored = StoredTables(spark, f"erasure_{root[-8:]}", root)
    yield stored
    stored.forget()


@pytest.mark.parametrize("done", [1, 3, None])
def test_erased_customers_are_named_nowhere(spark, sf001, tables, done):
    given = {name: read_table(spark, sf001, name) for name in CUSTOMER_TEXTS}
    tables.create(**given)
    customers = ["cus_7e3a90c1"]
    touched = touched_rows(tables, customers).cache()
    assert {r.table_name for r in touched.select("table_name").distinct().collect()} >= {"order_commands", "inbox_messages"}
    if done is not None:  # a run that stops after the first switches is finished by whoever opens the tables next
        switches = tables.switches
        tables.switches = lambda *args: switches(*args)[:done]
        try:
            erase_customers(tables, customers, SIGNING_KEY, touched)
        except RuntimeError:
            pass
        tables.switches = switches
        assert touched_rows(StoredTables(spark, tables.namespace, tables.root), customers).count() == 0
    else:
        erase_customers(tables, customers, SIGNING_KEY, touched)
        files = spark.read.schema("customer_id string, payload string, body string").option("recursiveFileLookup", "true").parquet(tables.root)
        assert not files.isEmpty() and files.filter("concat_ws(' ', customer_id, payload, body) rlike '\\\\bcus_7e3a90c1\\\\b'").isEmpty()
    for name, places in CUSTOMER_TEXTS.items():
        now = tables.read(name)
        texts = now.select(F.to_json(F.struct(*{p.split(".")[0] for p in places})))
        assert not [r for r in texts.collect() if re.search(r"(?<![A-Za-z0-9_])cus_7e3a90c1(?![A-Za-z0-9_])", r[0])]
        gone = sum(r.rows for r in touched.collect() if r.table_name == name and r.action == "deleted")
        assert now.count() == given[name].count() - gone
        same = [c for c in now.columns if c not in {p.split(".")[0] for p in places} | {"signature"}]
        kept = given[name].filter("not (event_type = 'CustomerProfileSubmitted' and body rlike '\\\\bcus_7e3a90c1\\\\b')") if name == "inbox_messages" else given[name]
        assert Counter(map(str, now.select(same).collect())) == Counter(map(str, kept.select(same).collect()))
    valid = [Counter(t.groupBy("event_id").agg(F.count_if(tag_matches(SIGNING_KEY)).alias("n")).collect()) for t in (tables.read("inbox_messages"), given["inbox_messages"])]
    assert valid[0] <= valid[1]
    stand_ins = {r[0] for r in tables.read("order_commands").select("customer_id").distinct().collect()} - {
        r[0] for r in given["order_commands"].select("customer_id").distinct().collect()}
    assert len(stand_ins) == 1 and touched_rows(tables, customers).count() == 0


def test_ids_inside_longer_words_are_other_customers(spark, tables):
    # Rows made up for the test.
    ids = ["cus_1", "cus_10", "xcus_1", "CUS_1", "é cus_1.", None]
    orders = spark.createDataFrame([(str(n), c) for n, c in enumerate(ids)], "order_id string, customer_id string")
    message = spark.createDataFrame([("e", "Other", "n", "cus_1 cus_1", "bad")], "event_id string, event_type string, nonce string, body string, signature string")
    graph = spark.createDataFrame([("g", "cus_2", [("cus_1", "Customer")]), ("h", None, [])], "graph_id string, entity_id string, refs array<struct<target_id:string,navigation:string>>")
    tables.create(order_commands=orders, sales_orders=orders.limit(0), outbox=orders.select("order_id", F.col("customer_id").alias("payload")).limit(0), inbox_messages=message, tracked_entities=graph)
    touched = touched_rows(tables, ["cus_1"]).cache()
    assert {tuple(r) for r in touched.collect()} == {("order_commands", "0", "changed", 1), ("order_commands", "4", "changed", 1),
                                                      ("inbox_messages", "e", "changed", 1), ("tracked_entities", "g", "changed", 1)}
    erase_customers(tables, ["cus_1"], SIGNING_KEY, touched)
    assert {r[1] for r in tables.read("order_commands").collect()} >= {"cus_10", "xcus_1", "CUS_1", None}
    assert tables.read("inbox_messages").first().signature == "bad"


def test_erasure_job_lists_rows(spark, sf0001):
    touched = maintenance.erase_customer(spark, sf0001)
    assert touched.columns == ["table_name", "id", "action", "rows"] and touched.count() > 0
