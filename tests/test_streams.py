"""Streaming jobs end where their batch forms end, also across a stop and restart."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from keelson.operators import messages as msg_ops
from keelson.operators import requests as req_ops
from keelson.plans import streams
from keelson.sources import read_table
from keelson.sources.tables import SCHEMAS
from keelson.streaming import jobs


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_byte_totals_equal_batch(spark, sf001):
    batch = req_ops.distinct_requests(read_table(spark, sf001, "request_log")).groupBy(
        F.lower("host").alias("host")).agg(F.sum("bytes").alias("total_bytes"))
    assert rows(streams.stream_bytes_total(spark, sf001)) == rows(batch)


def test_interval_counts_equal_batch(spark, sf001):
    log = req_ops.distinct_requests(read_table(spark, sf001, "request_log"))
    batch = log.groupBy(F.window("ts", "5 minutes").alias("w"), F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("requests")).select("w.start", "w.end", "host", "requests")
    assert rows(streams.stream_interval_counts(spark, sf001)) == rows(batch)


def test_route_tail_equals_routing(spark, sf001):
    batch = req_ops.route_requests(read_table(spark, sf001, "request_log"), read_table(spark, sf001, "proxy_routes"))
    assert rows(streams.request_replay_tail(spark, sf001)) == rows(batch, ["request_id", "ts", "upstream", "forwarded_path"])


def test_dedup_inbox_passes_each_event_once(spark, sf001):
    out = streams.stream_dedup_inbox(spark, sf001)
    inbox = read_table(spark, sf001, "inbox_messages")
    assert out.count() == inbox.select("event_id").distinct().count() == out.select("event_id").distinct().count()
    assert rows(out) == rows(msg_ops.dedup_events(inbox).select(*out.columns))


def test_replay_guard_stream_equals_batch(spark, sf001):
    from keelson.plans.messages import SIGNING_KEY

    batch = msg_ops.replay_guard(read_table(spark, sf001, "inbox_messages"), SIGNING_KEY)
    assert rows(streams.stream_replay_guard(spark, sf001)) == rows(batch)


def test_saga_stream_equals_batch(spark, sf001):
    batch = msg_ops.saga_status(read_table(spark, sf001, "inbox_messages"))
    assert rows(streams.stream_saga_status(spark, sf001)) == rows(batch)


def test_interval_counts_resume_without_double_counting(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    log = read_table(spark, sf001, "request_log")
    cut = log.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    src = f"{root}/input"
    log.filter(F.unix_micros("ts") <= cut).coalesce(1).write.parquet(f"{src}/a")

    def stream():
        return spark.readStream.schema(SCHEMAS["request_log"]).option("recursiveFileLookup", "true").parquet(src)

    jobs.interval_counts(stream(), f"{root}/out", f"{root}/ckpt")
    log.filter(F.unix_micros("ts") > cut).coalesce(1).write.parquet(f"{src}/b")
    jobs.interval_counts(stream(), f"{root}/out", f"{root}/ckpt")
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == out.select("window_start", "host").distinct().count()


def test_outbox_relay_stream_publishes_once_across_restarts(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    outbox = read_table(spark, sf001, "outbox")
    src = f"{root}/input"
    outbox.filter(F.col("created_at") < "2026-04-01").write.parquet(f"{src}/a")

    def stream():
        return spark.readStream.schema(SCHEMAS["outbox"]).option("recursiveFileLookup", "true").parquet(src)

    jobs.relay_outbox(stream(), f"{root}/published", f"{root}/ckpt")
    # the same events delivered again, plus the rest of the table
    outbox.write.parquet(f"{src}/b")
    jobs.relay_outbox(stream(), f"{root}/published", f"{root}/ckpt")
    published = spark.read.parquet(f"{root}/published")
    expected = msg_ops.outbox_relay(outbox)
    assert published.count() == published.select("message_id").distinct().count() == expected.count()
    assert published.where("sent_at is null").count() == 0


def test_replay_guard_keeps_nonces_across_restart(spark, sf001):
    from keelson.plans.messages import SIGNING_KEY

    root = tempfile.mkdtemp(prefix="keelson-stream-")
    inbox = read_table(spark, sf001, "inbox_messages")
    cut = inbox.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    src = f"{root}/input"
    inbox.filter(F.unix_micros("received_at") <= cut).write.parquet(f"{src}/a")

    def stream():
        return spark.readStream.schema(SCHEMAS["inbox_messages"]).option("recursiveFileLookup", "true").parquet(src)

    jobs.replay_guard(stream(), SIGNING_KEY, f"{root}/out", f"{root}/ckpt")
    inbox.filter(F.unix_micros("received_at") > cut).write.parquet(f"{src}/b")
    jobs.replay_guard(stream(), SIGNING_KEY, f"{root}/out", f"{root}/ckpt")
    assert rows(jobs.read_guard(spark, f"{root}/out")) == rows(msg_ops.replay_guard(inbox, SIGNING_KEY))


def test_sagas_over_several_files(spark, sf001):
    """Every saga whose time has passed comes from the stream itself, also across a stop."""
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    inbox = read_table(spark, sf001, "inbox_messages")
    cut = inbox.agg(F.percentile_approx(F.unix_micros("received_at"), 0.6)).first()[0]

    def stream():
        return spark.readStream.schema(SCHEMAS["inbox_messages"]).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{root}/input")

    inbox.where(F.unix_micros("received_at") <= cut).orderBy("received_at").coalesce(1).write.parquet(f"{root}/input/a")
    jobs.saga_status(stream(), f"{root}/out", f"{root}/ckpt")
    halfway = jobs.read_sagas(spark, f"{root}/out").count()
    inbox.where(F.unix_micros("received_at") > cut).orderBy("received_at").coalesce(1).write.parquet(f"{root}/input/b")
    mark = jobs.watermark_of(jobs.saga_status(stream(), f"{root}/out", f"{root}/ckpt"))
    got = jobs.read_sagas(spark, f"{root}/out")
    assert 0 < halfway < got.count()
    closed = msg_ops.saga_status(inbox).where(F.col("submitted_at") + F.expr("interval 1 hour") < F.lit(mark).cast("timestamp"))
    assert rows(got) & rows(closed) == rows(closed)
    assert rows(got) - rows(msg_ops.saga_status(inbox)) == Counter()


def test_rows_pass_once_whatever_their_age(spark):
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    kinds = "request_id long, ts timestamp, host string, bytes long"
    for n, times in enumerate([("2026-06-01", "2026-06-02"), ("2020-01-01", "2026-06-01")]):
        made = [(int(t[:4]) * 100 + int(t[-2:]), t, "h", 1) for t in times]
        spark.createDataFrame(made, "request_id long, ts string, host string, bytes long").withColumn("ts", F.col("ts").cast("timestamp")).coalesce(
            1).write.parquet(f"{root}/input/{n}")
        stream = spark.readStream.schema(kinds).option("recursiveFileLookup", "true").parquet(f"{root}/input")
        jobs.bytes_total(stream, f"{root}/out", f"{root}/ckpt")
    assert spark.read.parquet(f"{root}/out").first().total_bytes == 3


@pytest.mark.parametrize("job, table", [
    ("stream_interval_counts", "request_log"),
    ("request_replay_tail", "request_log"),
    ("stream_replay_orders", "order_commands"),
    ("stream_dedup_inbox", "inbox_messages"),
    ("stream_bytes_total", "request_log"),
    ("stream_replay_guard", "inbox_messages"),
    ("outbox_relay_stream", "outbox"),
    ("stream_saga_status", "inbox_messages"),
])
def test_small_files_are_read_in_one_trigger(spark, sf0001, tmp_path, monkeypatch, job, table):
    read_table(spark, sf0001, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    read_table(spark, sf0001, "proxy_routes").write.parquet(f"{tmp_path}/proxy_routes.parquet")
    run, triggers = jobs.run_available, []

    def counted(*args):
        query = run(*args)
        triggers.append(sum(p["numInputRows"] > 0 for p in query.recentProgress))
        return query

    monkeypatch.setattr(jobs, "run_available", counted)
    got = getattr(streams, job)(spark, str(tmp_path))
    assert set(triggers) == {1}
    same = [c for c in got.columns if c != "sent_at"]
    assert rows(got, same) == rows(getattr(streams, job)(spark, sf0001), same)


@pytest.mark.parametrize("job", ["stream_bytes_total", "stream_replay_guard", "outbox_relay_stream"])
def test_state_has_a_limited_number_of_partitions(spark, sf0001, monkeypatch, job):
    run, partitions = jobs.run_available, set()

    def watched(*args):
        query = run(*args)
        partitions.update(s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"])
        return query

    monkeypatch.setattr(jobs, "run_available", watched)
    monkeypatch.setattr(jobs, "STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    getattr(streams, job)(spark, sf0001)
    assert partitions == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("job", ["stream_replay_guard", "outbox_relay_stream"])
def test_state_is_limited_while_another_session_is_active(spark, sf0001, monkeypatch, job):
    run, partitions = jobs.run_available, set()

    def watched(*args):
        spark.createDataFrame([(1,)], "n int")  # makes this session the active one
        query = run(*args)
        partitions.update(s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"])
        return query

    monkeypatch.setattr(jobs, "run_available", watched)
    monkeypatch.setattr(jobs, "STATE_PARTITIONS", 3)
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "5")
    getattr(streams, job)(other, sf0001)
    assert partitions == {3}
    assert other.conf.get("spark.sql.shuffle.partitions") == "5"


def test_relay_keeps_its_state_in_few_partitions_however_many_the_session_has(spark, sf0001, monkeypatch):
    """Tasks send a figure for each partition (about 170 bytes) to the driver; together these stay under 1 MB."""
    run, partitions = jobs.run_available, set()

    def watched(*args):
        query = run(*args)
        partitions.update(s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"])
        return query

    monkeypatch.setattr(jobs, "run_available", watched)
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "600")
    streams.outbox_relay_stream(wide, sf0001)
    assert partitions and max(partitions) ** 2 * 170 < 1_000_000


def test_relay_streams_a_single_file_of_a_store_that_only_spark_reads(spark, sf0001):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tables.link./in", f"file://{sf0001}")
    got, same = (streams.outbox_relay_stream(spark, base).drop("sent_at") for base in ("viewfs://tables/in", sf0001))
    assert rows(got) == rows(same) != Counter()
