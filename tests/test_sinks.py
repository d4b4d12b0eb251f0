"""Writers: reruns leave one copy of every row; relayed messages are published once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from keelson import sinks
from keelson.operators import messages as msg_ops
from keelson.sources import read_table


def test_outbox_publishes_each_message_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-sink-")
    relay = msg_ops.outbox_relay(read_table(spark, sf001, "outbox"))
    first = sinks.publish_outbox(relay.limit(10), f"{root}/published", f"{root}/sent", "2026-07-01 00:00:00")
    assert first.count() == 10
    second = sinks.publish_outbox(relay, f"{root}/published", f"{root}/sent", "2026-07-01 00:05:00")
    assert second.count() == relay.count() - 10
    published = spark.read.parquet(f"{root}/published")
    assert published.count() == published.select("message_id").distinct().count() == relay.count()
    assert spark.read.parquet(f"{root}/sent").count() == relay.count()


def test_order_namespace_lifecycle(spark, sf001):
    from keelson.plans import tables

    root = tempfile.mkdtemp(prefix="keelson-ns-") + "/db"
    current = tables.create_order_tables(spark, sf001, location=root)
    assert current.count() == current.select("order_id").distinct().count()
    assert set(current.select("channel").distinct().toPandas().channel) == {"web"}
    described = {r.col_name for r in tables.describe_order_tables(spark, root).collect()}
    assert "channel" in described
    tables.drop_order_namespace(spark, root)
    assert tables.order_namespace(root) not in [d.name for d in spark.catalog.listDatabases()]


def test_relay_stopped_before_recording_sent_times(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-sink-")
    relay = msg_ops.outbox_relay(read_table(spark, sf001, "outbox"))
    # The first run stops after publishing: its messages stand in the folder without sent times.
    relay.limit(10).withColumn("published_at", F.lit("2026-07-01 00:00:00").cast("timestamp")).write.parquet(f"{root}/published")
    for minute in (5, 10):
        sinks.publish_outbox(relay, f"{root}/published", f"{root}/sent", f"2026-07-01 00:0{minute // 5}:00")
    sent = spark.read.parquet(f"{root}/sent")
    assert sent.count() == sent.select("event_id").distinct().count() == relay.count()


def test_namespace_is_gone_after_the_load(spark, sf0001):
    from keelson.plans import tables

    assert tables.load_order_tables(spark, sf0001).count() > 0
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("keelson_orders_")]
