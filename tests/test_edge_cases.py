"""Cases that once gave wrong results: many routes, other planes of Unicode, odd JSON, trimmed histories."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.functions.jsonx import json_problem
from keelson.operators import changes, messages, requests, sequence, tables
from keelson.streaming import jobs


@pytest.mark.parametrize("count", [1, 300, 5000])
def test_routes_of_any_number(spark, count):
    paths = spark.createDataFrame([(1, "/r7/x"), (2, "/r299/"), (3, None), (4, "/r0/deep/y"), (5, "/other")], "request_id long, path string")
    table = [(f"/r{i}/", f"http://u{i}") for i in range(count - 1)] + [("/r0/deep", "http://deep/base")]
    got = {r.request_id: (r.upstream, r.forwarded_path) for r in requests.route(paths, spark.createDataFrame(table, "prefix string, upstream string")).collect()}
    plain = dict(table)

    def expected(path):
        best = max((p for p in plain if path and path.startswith(p)), key=len, default=None)
        return (plain[best], "/base" + path[len(best):] if best == "/r0/deep" else path) if best else (None, None)

    assert got == {r.request_id: expected(r.path) for r in paths.collect()}


def test_separator_after_a_wide_character(spark):
    log = spark.createDataFrame([(1, "/\U0001f600a?x=1"), (2, "/plain"), (3, "/a;b?c")], "request_id long, path string")
    got = {r.request_id: (r.sep_index, r.base, r.params) for r in requests.split_request_query(log).collect()}
    assert got == {1: (3, "/\U0001f600a", "x=1"), 2: (-1, "/plain", None), 3: (2, "/a", "b?c")}


def test_prices_at_a_finer_rate(spark):
    lines = spark.createDataFrame([("l", Decimal("10.0001"))], "line_id string, unit_price decimal(18,4)")
    assert tables.gross_prices(lines, "0.0825").first().gross == Decimal("10.82510825")


@pytest.mark.parametrize(("text", "problem"), [
    ('{"name":"a"}', None), ('{"name":"a"} trailing', "invalid"), ('{"name":"a\nb"}', "invalid"), ("{'name':1}", "invalid"),
    ('{"a":[{"b":1,"b":2}]}', "duplicate"), ("null", None), ("NaN", "invalid"), ("", "invalid"), (None, "invalid"), ("[" * 100_000, "invalid"),
])
def test_json_problems(text, problem):
    assert json_problem(text) == problem


def test_null_payload_after_a_tab(spark):
    row = [("e", "CustomerProfileSubmitted", "\tnull\n")]
    df = spark.createDataFrame(row, "event_id string, event_type string, body string").withColumn("received_at", F.current_timestamp())
    assert messages.ingest_json_populate(df).first().reason == "null_payload"


def test_more_ranges_than_sixty_four(spark):
    df = spark.range(3_000).select((F.col("id") * 7 % 3_001).alias("k"))
    got = sequence.global_row_number(df, F.col("k"), ["k"], ranges=200).orderBy("k").collect()
    assert [r.row_number for r in got] == list(range(1, 3_001))


def test_byte_totals_over_files_that_overlap_in_time(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    log.repartition(4, "request_id").write.parquet(f"{root}/log")
    jobs.bytes_total(spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/log"), f"{root}/out", f"{root}/ck")
    exact = requests.distinct_requests(log).groupBy(F.lower("host").alias("host")).agg(F.sum("bytes").alias("b"))
    assert {tuple(r) for r in spark.read.parquet(f"{root}/out").collect()} == {tuple(r) for r in exact.collect()}


def test_earliest_copy_in_a_trigger(spark, sf001):
    inbox = spark.read.parquet(f"{sf001}/inbox_messages.parquet")
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    inbox.repartition(8, "body").write.parquet(f"{root}/in")
    jobs.dedup_inbox(spark.readStream.schema(inbox.schema).parquet(f"{root}/in"), f"{root}/out", f"{root}/ck")
    got = {r.event_id: r.received_at for r in spark.read.parquet(f"{root}/out").collect()}
    first = inbox.groupBy("event_id").agg(F.min("received_at").alias("t")).collect()
    assert got == {r.event_id: r.t for r in first}


def test_saga_with_an_event_behind_the_watermark(spark):
    # Made-up events: order a gets an outcome days after its hour has passed.
    kinds = "event_id string, event_type string, order_id string, occurred_at timestamp"
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    batches = [[("1", "OrderSubmitted", "a", "2026-01-01 00:00:00")], [("2", "OrderSubmitted", "b", "2026-01-01 00:30:00")],
               [("3", "OrderSubmitted", "c", "2026-01-09 00:00:00")], [("4", "InventoryReserved", "a", "2026-01-08 00:30:00")],
               [("5", "OrderSubmitted", "d", "2026-02-01 00:00:00")]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "event_id string, event_type string, order_id string, t string")
        df.selectExpr("event_id", "event_type", "order_id", "cast(t as timestamp) occurred_at").coalesce(1).write.mode("append").parquet(f"{root}/in/{i}")
    stream = spark.readStream.schema(kinds).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    jobs.saga_status(stream, f"{root}/out", f"{root}/ck")
    got = {r.order_id: r.status for r in jobs.read_sagas(spark, f"{root}/out").collect()}
    assert got == {"a": "timed_out", "b": "timed_out", "c": "timed_out"}


def test_deleted_lines_stay_marked(spark):
    kinds = "graph_id string, entity_id string, entity_type string, is_root boolean, key_set boolean, is_deleted boolean, quantity int"
    rows = [("g", "o", "Order", True, True, False, None), ("g", "l1", "OrderLine", False, True, True, 1), ("g", "l2", "OrderLine", False, True, False, 9),
            ("g", "l9", "OrderLine", False, False, False, 5)]
    flags = spark.createDataFrame(rows, kinds).withColumns({"is_new": F.lit(False), "is_changed": F.lit(False)})
    lines = spark.createDataFrame([("o", "l1", 3), ("o", "l2", 4)], "order_id string, line_id string, quantity int").withColumns(
        {"product_id": F.lit("p"), "unit_price": F.lit(1).cast("decimal(18,4)"), "currency": F.lit("EUR")})
    kept, rejected = changes.save_entity_graphs(flags, lines, changes.key_state(), soft_delete=True)
    assert {(r.line_id, r.quantity, r.deleted) for r in kept.collect()} == {("l1", 3, True), ("l2", 9, False), ("l9", 5, False)}
    assert rejected.count() == 0
