"""Jobs over the inbox of bus messages and the outbox of domain events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import backlog
from keelson.operators import messages as ops
from keelson.plans.outputs import store
from keelson.session import run_folder
from keelson.sinks import append_new, publish_messages, publish_outbox, read_if_present
from keelson.sources import read_table

# Signing key of the inbox messages (UTF-8 text) and the clock used to judge stuck outbox events.
SIGNING_KEY = "inbox-signing-key-0001".encode("utf-8")
OUTBOX_AS_OF = "2026-07-01 00:00:00"
NEXT_RELAY = "2026-07-01 00:10:00"


def _inbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_messages")


def _outbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "outbox")


def ingest_json_strict(spark: SparkSession, base: str) -> DataFrame:
    """Typed profiles; quarantined payloads are written beside them with their reason."""
    rows = ops.ingest_json_strict(_inbox(spark, base), keep=("body",))
    bad = rows.filter("reason is not null").select("event_id", "received_at", "reason", "body")
    return store("ingest_json_strict", profiles=rows.drop("body"), quarantine=bad)["profiles"]


def ingest_json_populate(spark: SparkSession, base: str) -> DataFrame:
    return ops.ingest_json_populate(_inbox(spark, base))


def ingest_int_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Stock-count lines; rejected ones are written beside them with their text."""
    rows = ops.ingest_int_pairs(_inbox(spark, base))
    return store("ingest_int_pairs", lines=rows.drop("text"), quarantine=rows.filter("not ok"))["lines"]


def fingerprint_messages(spark: SparkSession, base: str) -> DataFrame:
    return ops.fingerprint_messages(_inbox(spark, base))


def sign_messages(spark: SparkSession, base: str) -> DataFrame:
    return ops.sign_messages(_inbox(spark, base), SIGNING_KEY, 128)


def verify_message_tags(spark: SparkSession, base: str) -> DataFrame:
    return ops.verify_message_tags(_inbox(spark, base), SIGNING_KEY)


def replay_guard(spark: SparkSession, base: str) -> DataFrame:
    return ops.replay_guard(_inbox(spark, base), SIGNING_KEY, 15)


def clean_profile_names(spark: SparkSession, base: str) -> DataFrame:
    return ops.clean_profile_names(ops.ingest_json_populate(_inbox(spark, base)))


def merge_profile_tags(spark: SparkSession, base: str) -> DataFrame:
    return ops.merge_profile_tags(ops.ingest_json_populate(_inbox(spark, base)))


def saga_status(spark: SparkSession, base: str) -> DataFrame:
    return ops.saga_status(_inbox(spark, base), 60)


def terminal_sagas(spark: SparkSession, base: str) -> DataFrame:
    return ops.terminal_sagas(saga_status(spark, base))


def saga_outcome_latency(spark: SparkSession, base: str) -> DataFrame:
    return ops.saga_outcome_latency(saga_status(spark, base))


def compensate_failed_orders(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Compensating commands, appended to the table at ``path`` (by default one of this run) unless it has them."""
    commands = ops.compensate_failed_orders(saga_status(spark, base), _inbox(spark, base))
    return append_new(commands, path or f"{run_folder(spark, 'compensation')}/commands", ["order_id", "action"])


def apply_stock_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stock after all whole uploads; the bad lines of rejected uploads are written beside it."""
    lines = store("stock_counts", lines=ops.stock_count_lines(_inbox(spark, base)))["lines"]
    rejected = lines.filter("not ok").select("event_id", "occurred_at", "line_no", "text")
    return store("stock_counts", stock=ops.apply_stock_counts(lines), rejected=rejected)["stock"]


def profile_message_fields(spark: SparkSession, base: str) -> DataFrame:
    return ops.profile_message_fields(_inbox(spark, base))


def outbox_relay(spark: SparkSession, base: str) -> DataFrame:
    """Messages published by this run; their sent times are recorded."""
    messages, root = ops.outbox_relay(_outbox(spark, base)), run_folder(spark, "outbox_relay")
    return publish_outbox(messages, f"{root}/published", f"{root}/sent", OUTBOX_AS_OF).select(messages.columns)


def outbox_relay_failure(spark: SparkSession, base: str) -> DataFrame:
    """Published messages and sent times per event after a relay run that stops before it records sent
    times, and after the next run; all read back from what the runs stored."""
    outbox, root = _outbox(spark, base), run_folder(spark, "outbox_relay_failure")
    messages, published, sent = ops.outbox_relay(outbox), f"{root}/published", f"{root}/sent"

    def stored(stage: str) -> DataFrame:
        count = read_if_present(spark, published, "message_id string").groupBy(F.col("message_id").alias("event_id")).agg(
            F.count(F.lit(1)).alias("n"))
        times = read_if_present(spark, sent, "event_id string, sent_at timestamp").withColumnRenamed("sent_at", "recorded_at")
        rows = outbox.select("event_id", "sent_at").join(count, "event_id", "left").join(times, "event_id", "left").select(
            "event_id", F.coalesce("n", F.lit(0)).cast("bigint").alias(f"messages_after_{stage}"),
            F.coalesce("sent_at", "recorded_at").alias(f"sent_at_after_{stage}"))
        return store("outbox_relay_failure", **{stage: rows})[stage]

    publish_messages(messages, published, OUTBOX_AS_OF)
    failure = stored("failure")
    publish_outbox(messages, published, sent, NEXT_RELAY)
    return failure.join(stored("rerun"), "event_id")


def outbox_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Outbox events waiting to be sent, hour by hour, to see when the relay falls behind."""
    return backlog.outbox_backlog(_outbox(spark, base))


def expired_outbox_events(spark: SparkSession, base: str) -> DataFrame:
    return ops.expired_outbox_events(_outbox(spark, base), OUTBOX_AS_OF, 5)


def inbox_to_outbox_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return ops.inbox_to_outbox_reconcile(_outbox(spark, base), _inbox(spark, base))


FINGERPRINT_MESSAGES_SQL = "SELECT event_id, received_at, 'sha256:' || sha256(body) AS digest FROM inbox_messages"

EXPIRED_OUTBOX_EVENTS_SQL = """
SELECT event_id, created_at, attempts,
  floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 1000000)::BIGINT AS age_seconds
FROM outbox WHERE sent_at IS NULL AND TIMESTAMPTZ '2026-07-01 00:00:00+00' >= created_at + INTERVAL 5 MINUTE
"""

OUTBOX_RELAY_SQL = """
SELECT event_id AS message_id, aggregate_id AS order_id, json_extract_string(payload, '$.customerId') AS customer_id,
  TRY_CAST(json_extract_string(payload, '$.total.amount') AS DECIMAL(18,2)) AS total_amount,
  json_extract_string(payload, '$.total.currency') AS currency, occurred_at
FROM outbox WHERE sent_at IS NULL AND event_type = 'OrderSubmitted'
"""

INBOX_TO_OUTBOX_RECONCILE_SQL = """
WITH o AS (SELECT event_id, sent_at IS NOT NULL AS sent FROM outbox WHERE event_type = 'OrderSubmitted'),
i AS (SELECT event_id, count(*) AS n FROM inbox_messages WHERE event_type = 'OrderSubmitted' GROUP BY event_id)
SELECT coalesce(o.event_id, i.event_id) AS event_id,
  CASE WHEN coalesce(o.sent, false) AND i.n IS NOT NULL THEN 'delivered' WHEN i.n IS NOT NULL THEN 'unrecorded'
       WHEN coalesce(o.sent, false) THEN 'lost' ELSE 'unsent' END AS status,
  coalesce(i.n, 0)::BIGINT AS deliveries
FROM o FULL JOIN i ON o.event_id = i.event_id
"""


INGEST_INT_PAIRS_SQL = """
WITH l AS (
  SELECT event_id, received_at, unnest(generate_series(1, len(string_split(body, chr(10))))) AS line_no,
         unnest(string_split(body, chr(10))) AS text
  FROM inbox_messages WHERE content_type = 'text/csv'
), p AS (
  SELECT *, regexp_full_match(text, ' *([+-]?[0-9]+) *, *([+-]?[0-9]+) *') AS shape,
         TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 1) AS INTEGER) AS x,
         TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 2) AS INTEGER) AS y
  FROM l
)
SELECT event_id, received_at, line_no::INTEGER AS line_no,
  CASE WHEN shape AND x IS NOT NULL AND y IS NOT NULL THEN x END AS a,
  CASE WHEN shape AND x IS NOT NULL AND y IS NOT NULL THEN y END AS b,
  coalesce(shape AND x IS NOT NULL AND y IS NOT NULL, false) AS ok
FROM p
"""


_SAGAS = """
m AS (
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
), t AS (
  SELECT order_id, any_value(submitted_at) AS submitted_at,
    CASE WHEN arg_min(failed, (outcome_at, NOT failed)) THEN 'compensate' ELSE 'completed' END AS status,
    min(outcome_at) AS outcome_at
  FROM o GROUP BY order_id
), sagas AS (
  SELECT s.order_id, s.submitted_at, coalesce(t.status, 'timed_out') AS status, t.outcome_at FROM s LEFT JOIN t USING (order_id)
)
"""

TERMINAL_SAGAS_SQL = f"WITH {_SAGAS} SELECT * FROM sagas WHERE status <> 'timed_out'"

COMPENSATE_FAILED_ORDERS_SQL = f"""
WITH {_SAGAS}, f AS (
  SELECT order_id, CASE status WHEN 'compensate' THEN 'reservation_failed' ELSE 'timed_out' END AS reason
  FROM sagas WHERE status <> 'completed'
)
SELECT order_id, 'cancel_order' AS action, reason FROM f
UNION ALL
SELECT order_id, 'release_stock', reason FROM f
WHERE order_id IN (SELECT order_id FROM inbox_messages WHERE event_type = 'InventoryReserved')
"""

SAGA_OUTCOME_LATENCY_SQL = f"""
WITH {_SAGAS}, l AS (
  SELECT submitted_at::DATE AS day, epoch_us(outcome_at) - epoch_us(submitted_at) AS us FROM sagas
), r AS (
  SELECT day, us, 100 * count(us) OVER (PARTITION BY day ORDER BY us) AS upto, count(us) OVER (PARTITION BY day) AS n FROM l
)
SELECT day, count(*)::BIGINT AS sagas, count_if(us IS NULL)::BIGINT AS timed_out, count_if(us IS NULL) / count(*) AS timed_out_share,
  min(us) FILTER (upto >= 50 * n) / 1e6 AS p50_seconds, min(us) FILTER (upto >= 95 * n) / 1e6 AS p95_seconds,
  min(us) FILTER (upto >= 99 * n) / 1e6 AS p99_seconds, max(us) / 1e6 AS max_seconds
FROM r GROUP BY day
"""

APPLY_STOCK_COUNTS_SQL = """
WITH u AS (
  SELECT event_id, occurred_at, row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) AS rn, body, received_at
  FROM inbox_messages WHERE event_type = 'StockCountUploaded'
), l AS (
  SELECT event_id, occurred_at, unnest(generate_series(1, len(string_split(body, chr(10))))) AS line_no,
         unnest(string_split(body, chr(10))) AS text
  FROM u WHERE rn = 1
), p AS (
  SELECT *, TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 1) AS INTEGER) AS a,
         TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 2) AS INTEGER) AS b
  FROM l
)
SELECT a AS product, b AS quantity, event_id, occurred_at AS counted_at FROM p
WHERE event_id NOT IN (SELECT event_id FROM p WHERE a IS NULL OR b IS NULL)
QUALIFY row_number() OVER (PARTITION BY a ORDER BY occurred_at DESC, event_id DESC, line_no DESC) = 1
"""

OUTBOX_RELAY_FAILURE_SQL = """
SELECT event_id, relayed::BIGINT AS messages_after_failure, sent_at AS sent_at_after_failure, relayed::BIGINT AS messages_after_rerun,
  CASE WHEN relayed THEN TIMESTAMPTZ '2026-07-01 00:10:00+00' ELSE sent_at END AS sent_at_after_rerun
FROM (SELECT *, sent_at IS NULL AND event_type = 'OrderSubmitted' AS relayed FROM outbox)
"""
