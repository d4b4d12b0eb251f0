"""Jobs over the stored order snapshots, their lines and the customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import messages as msg
from keelson.operators import orders as ops
from keelson.operators.lookups import left_join_default
from keelson.plans.outputs import store
from keelson.plans.sql_common import currency as _cur
from keelson.plans.sql_common import trimmed as _trim
from keelson.session import run_folder
from keelson.sources import read_table

LATEST = "2026-07-01"
PREVIOUS = "2026-06-30"


def latest_orders(spark: SparkSession, base: str, day: str = LATEST) -> DataFrame:
    return ops.snapshot(read_table(spark, base, "sales_orders"), day)


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return ops.order_totals(latest_orders(spark, base), read_table(spark, base, "order_lines"))


def normalize_money(spark: SparkSession, base: str) -> DataFrame:
    return ops.normalize_money(read_table(spark, base, "order_lines"))


def validate_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.validate_orders(latest_orders(spark, base), read_table(spark, base, "order_lines"))


def nest_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.nest_orders(latest_orders(spark, base), read_table(spark, base, "order_lines"))


def latest_profile_names(profiles: DataFrame) -> DataFrame:
    """Name from each customer's latest accepted profile (by occurred_at, then greatest event_id)."""
    p = profiles.filter(F.col("reason").isNull() & F.col("customer_id").isNotNull())
    return p.groupBy("customer_id").agg(
        F.max_by("name", F.struct("occurred_at", "event_id")).alias("customer_name")
    )


def order_report(spark: SparkSession, base: str) -> DataFrame:
    """Order totals with the customer's latest profile name, ``<missing>`` when there is none."""
    orders = latest_orders(spark, base)
    totals = ops.order_totals(orders, read_table(spark, base, "order_lines"))
    inbox = read_table(spark, base, "inbox_messages")
    names = latest_profile_names(msg.ingest_json_populate(inbox, keep=("occurred_at",)))
    named = left_join_default(
        totals.join(orders.select("order_id", "customer_id"), "order_id"), names, "customer_id",
        {"customer_name": "<missing>"},
    )
    return named.select("order_id", "customer_id", "customer_name", "total", "error")


def export_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per order, also written as JSON-lines files."""
    docs = store("order_documents", documents=ops.order_documents(latest_orders(spark, base)))["documents"]
    ops.write_documents(docs, f"{run_folder(spark, 'order_documents')}/json")
    return docs


ORDER_TOTALS_SQL = f"""
WITH o AS (
  SELECT order_id, {_cur('currency')} AS currency FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'
), l AS (
  SELECT DISTINCT order_id, line_id, quantity, unit_price, {_cur('currency')} AS cur FROM order_lines
), agg AS (
  SELECT o.order_id, any_value(o.currency) AS currency, count(l.line_id) AS line_count,
         sum(round_even(l.unit_price, 2) * l.quantity) AS s,
         bool_or(l.line_id IS NOT NULL AND (l.quantity IS NULL OR l.quantity <= 0 OR l.unit_price IS NULL OR l.unit_price < 0)) AS bad,
         bool_or(l.line_id IS NOT NULL AND (l.cur IS NULL OR l.cur IS DISTINCT FROM o.currency)) AS mixed
  FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY o.order_id
), e AS (
  SELECT *, CASE WHEN currency IS NULL THEN 'bad_currency' WHEN bad THEN 'invalid_line'
                 WHEN mixed THEN 'mixed_currency' END AS error FROM agg
)
SELECT order_id, currency, line_count::BIGINT AS line_count,
       CASE WHEN error IS NULL THEN coalesce(s, 0)::DECIMAL(18,2) END AS total, error
FROM e
"""

NORMALIZE_MONEY_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, unit_price, currency, {_trim('currency')} AS t FROM order_lines),
r AS (
  SELECT *, CASE WHEN unit_price IS NULL THEN 'null_amount' WHEN unit_price < 0 THEN 'negative_amount'
                 WHEN currency IS NULL OR length(t) = 0 THEN 'missing_currency'
                 WHEN NOT regexp_full_match(t, '[A-Za-z]{{3}}') THEN 'bad_currency' END AS reason FROM l
)
SELECT line_id, CASE WHEN reason IS NULL THEN round_even(unit_price, 2)::DECIMAL(18,2) END AS amount,
       CASE WHEN reason IS NULL THEN upper(t) END AS currency, reason FROM r
"""

VALIDATE_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, status, created_at, submitted_at, {_cur('currency')} AS ocur
  FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'
), l AS (SELECT DISTINCT order_id, line_id, quantity, unit_price, {_cur('currency')} AS lcur FROM order_lines),
j AS (SELECT o.*, l.line_id, l.quantity, l.unit_price, l.lcur FROM o JOIN l USING (order_id))
SELECT order_id, line_id, 'bad_quantity' AS rule FROM j WHERE quantity IS NULL OR quantity <= 0
UNION ALL SELECT order_id, line_id, 'negative_price' FROM j WHERE unit_price < 0
UNION ALL SELECT order_id, line_id, 'missing_price' FROM j WHERE unit_price IS NULL
UNION ALL SELECT order_id, line_id, 'currency_mismatch' FROM j WHERE lcur IS NULL OR lcur IS DISTINCT FROM ocur
UNION ALL SELECT order_id, NULL, 'bad_currency' FROM o WHERE ocur IS NULL
UNION ALL SELECT order_id, NULL, 'empty_submission' FROM o
  WHERE status = 'Submitted' AND order_id NOT IN (SELECT order_id FROM l WHERE order_id IS NOT NULL)
UNION ALL SELECT order_id, NULL, 'submitted_before_created' FROM o WHERE submitted_at < created_at
UNION ALL SELECT order_id, NULL, 'missing_submission_time' FROM o WHERE status = 'Submitted' AND submitted_at IS NULL
"""

EXPORT_ORDER_DOCUMENTS_SQL = f"""
SELECT order_id,
  '{{"success":true,"data":{{"orderId":' || to_json(order_id) || ',"customerId":' || coalesce(to_json(customer_id), 'null')
  || ',"currency":' || coalesce(to_json(currency), 'null') || ',"status":' || coalesce(to_json(status), 'null')
  || ',"createdAt":' || coalesce('"' || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '0+00:00"', 'null')
  || ',"submittedAt":' || coalesce('"' || strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '0+00:00"', 'null')
  || ',"version":' || coalesce(version::VARCHAR, 'null') || '}}}}' AS json
FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'
"""
