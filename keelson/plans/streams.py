"""Streaming jobs run over the tables read as bounded file streams.

Each job streams into a fresh folder of the shared folder (``spark.checkpoint.dir``) with its own
checkpoint, and returns the rows its sink holds once all available input has been processed.
Windowed and timed-out results are final only after the watermark passes them; for intervals
and sagas still open when the input ends, the result is completed from the batch form of the
same job, which shares its rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import messages as msg_ops
from keelson.operators import requests as req_ops
from keelson.plans.messages import SIGNING_KEY
from keelson.session import run_folder
from keelson.sinks import read_if_present
from keelson.sources import read_stream, read_table
from keelson.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_bytes_total(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_bytes_total")
    jobs.bytes_total(read_stream(spark, base, "request_log"), out, ckpt)
    try:
        return spark.read.parquet(out)
    except Exception:  # no trigger produced output: empty input
        return spark.createDataFrame([], "host string, total_bytes bigint")


def stream_interval_counts(spark: SparkSession, base: str, minutes: int = 5) -> DataFrame:
    out, ckpt = _folders(spark, "stream_interval_counts")
    q = jobs.interval_counts(read_stream(spark, base, "request_log"), out, ckpt, minutes)
    closed = spark.read.parquet(out)
    log = read_table(spark, base, "request_log")
    mark = jobs.watermark_of(q)
    if mark:
        # Only intervals ending after the watermark are still open; their rows start at most one
        # interval before it, so the filter reaches the scan and the tail alone is read.
        log = log.filter(F.col("ts") >= F.lit(mark).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
    batch = req_ops.distinct_requests(log).groupBy(
        F.window("ts", f"{minutes} minutes").alias("w"), F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("requests")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host", "requests")
    still_open = batch.filter(F.col("window_end") > F.lit(mark).cast("timestamp")) if mark else batch
    return closed.unionByName(still_open.join(closed.select("window_start", "host"), ["window_start", "host"], "left_anti"))


def request_replay_tail(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "request_replay_tail")
    jobs.route_tail(read_stream(spark, base, "request_log"), read_table(spark, base, "proxy_routes"), out, ckpt)
    return spark.read.parquet(out).select("request_id", "ts", "upstream", "forwarded_path")


def stream_dedup_inbox(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_dedup_inbox")
    jobs.dedup_inbox(read_stream(spark, base, "inbox_messages"), out, ckpt)
    return spark.read.parquet(out).drop("batch_id", "day")


def stream_replay_guard(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_replay_guard")
    jobs.replay_guard(read_stream(spark, base, "inbox_messages"), SIGNING_KEY, out, ckpt)
    return jobs.read_guard(spark, out)


def stream_saga_status(spark: SparkSession, base: str) -> DataFrame:
    """The inbox passes each event once into a table of accepted messages, and the sagas follow that table."""
    accepted, ckpt = _folders(spark, "saga_inbox")
    jobs.dedup_inbox(read_stream(spark, base, "inbox_messages"), accepted, ckpt)
    kinds = read_table(spark, base, "inbox_messages").schema
    out, ckpt = _folders(spark, "stream_saga_status")
    mark = jobs.watermark_of(jobs.saga_status(spark.readStream.schema(kinds).parquet(accepted), out, ckpt))
    emitted = jobs.read_sagas(spark, out)
    # Sagas still open when the input ends were submitted at most an hour before the watermark, so the batch form
    # reads only the messages since then.
    recent = spark.read.schema(kinds).parquet(accepted)
    if mark:
        recent = recent.where(F.col("occurred_at") >= F.lit(mark).cast("timestamp") - F.expr("interval 1 hour"))
    return emitted.unionByName(msg_ops.saga_status(recent).join(emitted.select("order_id"), "order_id", "left_anti"))


def stream_replay_orders(spark: SparkSession, base: str) -> DataFrame:
    root = run_folder(spark, "stream_replay_orders")
    jobs.replay_orders(read_stream(spark, base, "order_commands"), f"{root}/model", f"{root}/checkpoint")
    return jobs.read_model(spark, f"{root}/model")


STREAM_BYTES_TOTAL_SQL = """
SELECT lower(host) AS host, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT DISTINCT request_id, host, bytes FROM request_log) GROUP BY lower(host)
"""

STREAM_INTERVAL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 5 MINUTE AS window_end,
       lower(host) AS host, count(DISTINCT request_id)::BIGINT AS requests
FROM request_log GROUP BY 1, 2, 3
"""

STREAM_DEDUP_INBOX_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) AS rn FROM inbox_messages)
WHERE rn = 1
"""

STREAM_SAGA_STATUS_SQL = """
WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, event_type, order_id, occurred_at,
           row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) AS rn FROM inbox_messages)
  WHERE rn = 1 AND order_id IS NOT NULL
), s AS (
  SELECT order_id, min(occurred_at) AS submitted_at FROM m WHERE event_type = 'OrderSubmitted' GROUP BY order_id
), o AS (
  SELECT s.order_id, s.submitted_at, m.occurred_at AS outcome_at, m.event_type = 'InventoryReservationFailed' AS failed
  FROM s JOIN m ON m.order_id = s.order_id
   AND m.event_type IN ('InventoryReserved', 'InventoryReservationFailed')
   AND m.occurred_at >= s.submitted_at AND m.occurred_at <= s.submitted_at + INTERVAL 1 HOUR
), best AS (
  SELECT order_id, arg_min(outcome_at, (outcome_at, NOT failed)) AS outcome_at, arg_min(failed, (outcome_at, NOT failed)) AS failed
  FROM o GROUP BY order_id
)
SELECT s.order_id, s.submitted_at,
  CASE WHEN best.outcome_at IS NULL THEN 'timed_out' WHEN best.failed THEN 'compensate' ELSE 'completed' END AS status,
  best.outcome_at
FROM s LEFT JOIN best USING (order_id)
"""

REQUEST_REPLAY_TAIL_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, path FROM request_log),
m AS (
  SELECT r.request_id, arg_max(p.prefix, length(p.prefix)) AS prefix FROM r JOIN proxy_routes p ON starts_with(r.path, p.prefix)
  GROUP BY r.request_id
)
SELECT r.request_id, r.ts, p.upstream,
  CASE WHEN p.prefix IS NULL THEN NULL
       WHEN regexp_matches(p.upstream, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/')
         THEN regexp_extract(p.upstream, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/.*)$', 1) || substr(r.path, length(p.prefix) + 1)
       ELSE r.path END AS forwarded_path
FROM r LEFT JOIN m USING (request_id) LEFT JOIN proxy_routes p ON p.prefix = m.prefix
"""


def outbox_relay_stream(spark: SparkSession, base: str) -> DataFrame:
    """The outbox read as a stream and relayed batch by batch; returns what was published."""
    root = run_folder(spark, "outbox_relay_stream")
    jobs.relay_outbox(read_stream(spark, base, "outbox"), f"{root}/published", f"{root}/checkpoint")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in msg_ops.outbox_relay(read_table(spark, base, "outbox")).schema)
    return read_if_present(spark, f"{root}/published", kinds)
