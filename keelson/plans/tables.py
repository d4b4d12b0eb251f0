"""Jobs that change, check and relate the stored order tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import messages as msg
from keelson.operators import tables as ops
from keelson.plans.orders import LATEST, PREVIOUS, latest_orders
from keelson.plans.outputs import store
from keelson.session import run_folder
from keelson.sinks import append_audit
from keelson.sources import read_table
from keelson.sources.tables import SCHEMAS


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sales_orders")


def diff_order_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return ops.diff_snapshots(latest_orders(spark, base, PREVIOUS), latest_orders(spark, base, LATEST))


def audit_changes(spark: SparkSession, base: str) -> DataFrame:
    """Audit lines of the snapshot changes, as appended to the audit table."""
    lines = ops.audit_lines(diff_order_snapshots(spark, base), "sales_orders")
    path = f"{run_folder(spark, 'audit')}/lines"
    append_audit(lines, path, run_id=LATEST)
    return spark.read.parquet(path).select(lines.columns)


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_orders(spark, base)
    orders, lines = ops.cascade_delete(latest, _lines(spark, base), F.col("status") == "Cancelled")
    return store("cascade_delete", orders=orders, lines=lines)["lines"]


def delete_where(spark: SparkSession, base: str) -> DataFrame:
    return ops.delete_where(_lines(spark, base), F.col("quantity") < 1)


def update_where(spark: SparkSession, base: str) -> DataFrame:
    return ops.cap_quantities(_lines(spark, base), 100)


def check_keys(spark: SparkSession, base: str) -> DataFrame:
    return ops.duplicate_keys(_lines(spark, base), "order_lines", ["line_id"], primary=True).unionByName(
        ops.duplicate_keys(_orders(spark, base), "sales_orders", ["order_id", "snapshot_date"], primary=False)
    )


def check_references(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base).select("order_id", "line_id").distinct()
    return ops.orphans(lines, _orders(spark, base).select("order_id").distinct())


def assign_serial(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_orders(spark, base).select("order_id", "created_at")
    return ops.assign_serial(latest, ["created_at", "order_id"], start=1000).select("order_id", "serial")


def classify_quantity(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_quantity(_lines(spark, base), 100)


def gross_prices(spark: SparkSession, base: str) -> DataFrame:
    return ops.gross_prices(_lines(spark, base), "0.13")


def product_quantity_checked(spark: SparkSession, base: str) -> DataFrame:
    return ops.product_quantity_checked(_lines(spark, base))


def every_other_line(spark: SparkSession, base: str) -> DataFrame:
    return ops.every_other_line(_lines(spark, base))


def top_products_page(spark: SparkSession, base: str, take: int | None = 10) -> DataFrame:
    return ops.top_products(_lines(spark, base), take, default=2, maximum=50)


def join_lines_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.full_join_lines(latest_orders(spark, base), _lines(spark, base))


def customers_seen(spark: SparkSession, base: str) -> DataFrame:
    return ops.union_counts(
        read_table(spark, base, "order_commands").select("customer_id"),
        _orders(spark, base).select("customer_id"),
    )


def frequent_customers(spark: SparkSession, base: str) -> DataFrame:
    return ops.frequent_customers(latest_orders(spark, base), 2)


def status_change_requests(spark: SparkSession, base: str) -> DataFrame:
    return msg.status_requests(read_table(spark, base, "inbox_messages"))


def apply_versioned_status(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each request; the updated orders are written beside it."""
    outcomes, updated = ops.apply_versioned(latest_orders(spark, base), status_change_requests(spark, base))
    return store("apply_versioned_status", outcomes=outcomes, orders=updated)["outcomes"]


def updated_orders_after_requests(spark: SparkSession, base: str) -> DataFrame:
    _, updated = ops.apply_versioned(latest_orders(spark, base), status_change_requests(spark, base))
    return updated


def lookup_request_orders(spark: SparkSession, base: str) -> DataFrame:
    return msg.lookup_request_orders(read_table(spark, base, "inbox_messages"), latest_orders(spark, base))


def translate_status_codes(spark: SparkSession, base: str) -> DataFrame:
    return msg.translate_status_codes(read_table(spark, base, "inbox_messages"))


ORDERS_DDL = SCHEMAS["sales_orders"]
LINES_DDL = SCHEMAS["order_lines"]


def load_order_tables(spark: SparkSession, base: str) -> DataFrame:
    """Current orders after a load into a namespace of their own, which is gone afterwards; the
    description of its tables is written beside them."""
    root = run_folder(spark, "order_namespace")
    try:
        current = create_order_tables(spark, base, root)
        return store("load_order_tables", orders=current, description=describe_order_tables(spark, root))["orders"]
    finally:
        drop_order_namespace(spark, root)


def create_order_tables(spark: SparkSession, base: str, location: str | None = None, day: str = LATEST) -> DataFrame:
    """Create an order namespace with declared tables (``channel`` defaults to 'web'), load both
    snapshots twice around a truncate, and return the ``current_orders`` view.

    Managed tables live under ``location`` (default: a fresh folder of the shared folder); the namespace is
    dropped by :func:`drop_order_namespace`.
    """
    root = location or run_folder(spark, "order_tables")
    ns = order_namespace(root)
    spark.sql(f"CREATE DATABASE {ns} COMMENT 'stored orders and lines' LOCATION '{root}'")
    spark.sql(
        f"""CREATE TABLE {ns}.orders ({ORDERS_DDL}, channel string DEFAULT 'web' COMMENT 'sales channel')
        USING parquet COMMENT 'stored order snapshots'"""
    )
    spark.sql(f"CREATE TABLE {ns}.lines ({LINES_DDL}) USING parquet COMMENT 'order lines'")
    _orders(spark, base).createOrReplaceTempView("keelson_orders_in")
    _lines(spark, base).createOrReplaceTempView("keelson_lines_in")
    cols = ", ".join(c.split()[0] for c in ORDERS_DDL.split(", "))
    for _ in range(2):
        spark.sql(f"TRUNCATE TABLE {ns}.orders")
        spark.sql(f"TRUNCATE TABLE {ns}.lines")
        spark.sql(f"INSERT INTO {ns}.orders ({cols}) SELECT {cols} FROM keelson_orders_in")
        spark.sql(f"INSERT INTO {ns}.lines SELECT * FROM keelson_lines_in")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW current_orders AS SELECT * FROM {ns}.orders WHERE snapshot_date = DATE'{day}'"
    )
    return spark.table("current_orders")


def order_namespace(root: str) -> str:
    """The namespace created for a table folder (one per run folder)."""
    return "keelson_orders_" + hashlib.sha256(root.encode()).hexdigest()[:12]


def describe_order_tables(spark: SparkSession, root: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {order_namespace(root)}.orders")


def drop_order_namespace(spark: SparkSession, root: str) -> None:
    """Drop the view and the namespace (with its tables) that :func:`create_order_tables` created."""
    spark.sql("DROP VIEW IF EXISTS current_orders")
    spark.sql(f"DROP DATABASE IF EXISTS {order_namespace(root)} CASCADE")


CASCADE_DELETE_SQL = f"""
SELECT * FROM order_lines WHERE order_id IS NULL OR order_id NOT IN (
  SELECT order_id FROM sales_orders WHERE snapshot_date = DATE '{LATEST}' AND status = 'Cancelled')
"""

DELETE_WHERE_SQL = "SELECT * FROM order_lines WHERE NOT coalesce(quantity < 1, false)"

UPDATE_WHERE_SQL = """
SELECT order_id, line_id, product_id,
       CASE WHEN quantity > 100 THEN 100 ELSE quantity END::INTEGER AS quantity,
       CASE WHEN quantity > 100 THEN round_even(unit_price * quantity / 100, 4) ELSE unit_price END::DECIMAL(18,4) AS unit_price,
       currency
FROM order_lines
"""

CHECK_REFERENCES_SQL = """
SELECT DISTINCT order_id, line_id FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
"""

CHECK_KEYS_SQL = """
SELECT 'order_lines' AS table_name, line_id AS key_value, count(*)::BIGINT AS row_count FROM order_lines
GROUP BY line_id HAVING line_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sales_orders', order_id || '|' || CAST(snapshot_date AS VARCHAR), count(*)::BIGINT FROM sales_orders
WHERE order_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY order_id, snapshot_date HAVING count(*) > 1
"""

ASSIGN_SERIAL_SQL = f"""
SELECT order_id, (1000 + row_number() OVER (ORDER BY created_at, order_id))::BIGINT AS serial
FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'
"""

DIFF_ORDER_SNAPSHOTS_SQL = f"""
WITH o AS (SELECT * FROM sales_orders WHERE snapshot_date = DATE '{PREVIOUS}'),
n AS (SELECT * FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'),
j AS (
  SELECT coalesce(o.order_id, n.order_id) AS order_id, o.order_id IS NOT NULL AS in_old, n.order_id IS NOT NULL AS in_new,
    list_filter([
      CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
      CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END,
      CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
      CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
      CASE WHEN o.submitted_at IS DISTINCT FROM n.submitted_at THEN 'submitted_at' END,
      CASE WHEN o.version IS DISTINCT FROM n.version THEN 'version' END], lambda x: x IS NOT NULL) AS changed
  FROM o FULL JOIN n ON o.order_id = n.order_id
)
SELECT order_id,
  CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'deleted' WHEN len(changed) > 0 THEN 'modified' ELSE 'unchanged' END AS state,
  CASE WHEN in_old AND in_new THEN changed ELSE []::VARCHAR[] END AS changed
FROM j
"""

CLASSIFY_QUANTITY_SQL = """
SELECT line_id, quantity,
  CASE WHEN quantity BETWEEN 1 AND 100 THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN quantity IS NULL THEN 'missing' WHEN quantity <= 0 THEN 'too_low' WHEN quantity > 100 THEN 'too_high' END AS reason
FROM (SELECT DISTINCT line_id, quantity FROM order_lines)
"""

GROSS_PRICES_SQL = """
SELECT DISTINCT line_id, unit_price, (unit_price * 1.13)::DECIMAL(24,6) AS gross FROM order_lines WHERE unit_price IS NOT NULL
"""

PRODUCT_QUANTITY_CHECKED_SQL = """
SELECT product_id, coalesce(sum(quantity), 0)::INTEGER AS quantity
FROM (SELECT DISTINCT line_id, product_id, quantity FROM order_lines) GROUP BY product_id
"""

EVERY_OTHER_LINE_SQL = """
SELECT order_id, line_id, position::INTEGER AS position FROM (
  SELECT order_id, line_id, row_number() OVER (PARTITION BY order_id ORDER BY line_id) - 1 AS position
  FROM (SELECT DISTINCT order_id, line_id FROM order_lines)) WHERE position % 2 = 0
"""

TOP_PRODUCTS_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY quantity DESC, product_id)::INTEGER AS rank, product_id, quantity FROM (
  SELECT product_id, coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS quantity
  FROM (SELECT DISTINCT line_id, product_id, quantity FROM order_lines) GROUP BY product_id)
ORDER BY quantity DESC, product_id LIMIT 10
"""

JOIN_LINES_ORDERS_SQL = f"""
SELECT o.order_id, o.status, l.order_id AS line_order_id, l.line_id, l.quantity
FROM (SELECT order_id, status FROM sales_orders WHERE snapshot_date = DATE '{LATEST}') o
FULL JOIN (SELECT DISTINCT order_id, line_id, quantity FROM order_lines) l ON o.order_id = l.order_id
"""

CUSTOMERS_SEEN_SQL = """
SELECT customer_id, count(*)::BIGINT AS row_count FROM (
  SELECT customer_id FROM order_commands UNION ALL SELECT customer_id FROM sales_orders)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FREQUENT_CUSTOMERS_SQL = f"""
SELECT customer_id, count(order_id)::BIGINT AS orders FROM sales_orders
WHERE snapshot_date = DATE '{LATEST}' AND status = 'Submitted' AND customer_id IS NOT NULL
GROUP BY customer_id HAVING count(order_id) >= 2
"""

LOOKUP_REQUEST_ORDERS_SQL = f"""
WITH r AS (
  SELECT event_id, arg_min_null(order_id, (received_at, body)) AS order_id FROM inbox_messages
  WHERE event_type = 'OrderStatusChangeRequested' GROUP BY event_id
)
SELECT r.event_id, r.order_id, o.order_id IS NOT NULL AS found, o.status, o.version
FROM r LEFT JOIN (SELECT * FROM sales_orders WHERE snapshot_date = DATE '{LATEST}') o ON r.order_id = o.order_id
"""

LOAD_ORDER_TABLES_SQL = f"SELECT *, 'web' AS channel FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'"

TRANSLATE_STATUS_CODES_SQL = """
SELECT external, CASE lower(trim(external)) WHEN 'submitted' THEN 'Submitted' WHEN 'cancelled' THEN 'Cancelled' END AS local,
  count(DISTINCT event_id)::BIGINT AS messages
FROM (SELECT event_id, json_extract_string(body, '$.status') AS external FROM inbox_messages
      WHERE event_type = 'OrderStatusChangeRequested')
WHERE external IS NOT NULL GROUP BY external
"""


AUDIT_CHANGES_SQL = f"""
WITH d AS ({DIFF_ORDER_SNAPSHOTS_SQL})
SELECT 'row' AS level, order_id,
  '[sales_orders] ' || state || ' ' || order_id || CASE WHEN state = 'modified' THEN ': ' || array_to_string(changed, ',') ELSE '' END AS text
FROM d WHERE state <> 'unchanged'
UNION ALL
SELECT 'statement', NULL, '[sales_orders] ' || state || ' ' || count(*) || ' rows' FROM d WHERE state <> 'unchanged' GROUP BY state
"""


def record_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Digests of stored orders, order lines and outbox records."""
    ids = {"sales_orders": "order_id", "order_lines": "line_id", "outbox": "event_id"}
    orders, lines, outbox = [ops.record_fingerprints(read_table(spark, base, name), name, key) for name, key in ids.items()]
    return orders.unionByName(lines).unionByName(outbox)


def _digest_sql(table: str, key: str, **texts: str) -> str:
    """Record digests of a table; ``texts`` gives each column's value as text."""
    parts = " || ".join(f"'{name}:' || coalesce(strlen({t}) || ':' || {t}, 'null') || chr(10)" for name, t in texts.items())
    return (f"SELECT '{table}' AS table_name, {key} AS id, 'sha256:' || sha256('record-v1:{table}' || chr(10) || {parts}) AS digest, "
            f"count(*)::BIGINT AS copies FROM {table} GROUP BY ALL")


def _text_sql(column: str) -> str:
    return f"nfc_normalize(regexp_replace({column}, '\\r\\n?', chr(10), 'g'))"


def _time_sql(column: str) -> str:
    return f"strftime({column} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


RECORD_FINGERPRINTS_SQL = " UNION ALL ".join([
    _digest_sql("sales_orders", "order_id", order_id=_text_sql("order_id"), snapshot_date="snapshot_date::VARCHAR",
                customer_id=_text_sql("customer_id"), currency=_text_sql("currency"), status=_text_sql("status"),
                created_at=_time_sql("created_at"), submitted_at=_time_sql("submitted_at"), version="version::VARCHAR"),
    _digest_sql("order_lines", "line_id", order_id=_text_sql("order_id"), line_id=_text_sql("line_id"),
                product_id=_text_sql("product_id"), quantity="quantity::VARCHAR", unit_price="unit_price::VARCHAR",
                currency=_text_sql("currency")),
    _digest_sql("outbox", "event_id", event_id=_text_sql("event_id"), aggregate_id=_text_sql("aggregate_id"),
                event_type=_text_sql("event_type"), occurred_at=_time_sql("occurred_at"), payload=_text_sql("payload"),
                created_at=_time_sql("created_at"), sent_at=_time_sql("sent_at"), attempts="attempts::VARCHAR"),
])
