"""Jobs over the reverse-proxy access log and the route table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import probes
from keelson.operators import requests as ops
from keelson.sources import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_log")


def _routes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "proxy_routes")


def route_requests(spark: SparkSession, base: str) -> DataFrame:
    return ops.route_requests(_log(spark, base), _routes(spark, base)).select("request_id", "upstream", "forwarded_path")


def route_host_matrix(spark: SparkSession, base: str) -> DataFrame:
    return ops.route_host_matrix(_log(spark, base), _routes(spark, base))


def running_counter(spark: SparkSession, base: str) -> DataFrame:
    return ops.running_counter(_log(spark, base))


def split_request_query(spark: SparkSession, base: str) -> DataFrame:
    return ops.split_request_query(_log(spark, base))


def host_counters(spark: SparkSession, base: str) -> DataFrame:
    return ops.host_counters(_log(spark, base))


def error_requests(spark: SparkSession, base: str) -> DataFrame:
    return ops.error_requests(
        _log(spark, base), "2026-03-01 00:00:00", "2026-03-31 23:59:59.999999",
        [500, 502, 503], ["10.0.0.1", "10.0.0.2"], "/api/orders%",
    )


def client_probe_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Most missing or forbidden addresses each client asked for within 24 hours, to find scans, slow ones too."""
    return probes.client_probe_bursts(read_table(spark, base, "request_log"))


def latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.latency_quantiles(_log(spark, base))


def heavy_paths(spark: SparkSession, base: str) -> DataFrame:
    return ops.heavy_paths(_log(spark, base), 0.01)


def sample_requests(spark: SparkSession, base: str) -> DataFrame:
    return ops.sample_requests(_log(spark, base), 1000, 7)


def shuffle_requests(spark: SparkSession, base: str) -> DataFrame:
    return ops.shuffle_requests(_log(spark, base), 7)


def approx_daily_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per issue day, estimated with HyperLogLog++ (1% relative error)."""
    log = read_table(spark, base, "order_commands")
    return log.groupBy(F.to_date("issued_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customers"))


ERROR_REQUESTS_SQL = """
SELECT DISTINCT request_id, ts, client_ip, path, status FROM request_log
WHERE path IS NOT NULL AND path LIKE '/api/orders%' AND status IN (500, 502, 503)
  AND ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999999+00'
  AND client_ip NOT IN ('10.0.0.1', '10.0.0.2')
"""

HOST_COUNTERS_SQL = """
SELECT lower(host) AS host, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
  coalesce(bit_or(CASE WHEN status >= 100 THEN (1 << (status // 100 - 1)) END), 0)::INTEGER AS classes
FROM (SELECT DISTINCT request_id, host, status FROM request_log) GROUP BY lower(host)
"""

SPLIT_REQUEST_QUERY_SQL = """
SELECT request_id, (CASE WHEN i = 0 THEN -1 ELSE i - 1 END)::INTEGER AS sep_index,
  CASE WHEN i = 0 THEN path ELSE substr(path, 1, i - 1) END AS base,
  CASE WHEN i = 0 THEN NULL ELSE substr(path, i + 1) END AS params
FROM (SELECT request_id, path,
        least(CASE WHEN strpos(path, '?') = 0 THEN 1 << 30 ELSE strpos(path, '?') END,
              CASE WHEN strpos(path, ';') = 0 THEN 1 << 30 ELSE strpos(path, ';') END) AS i0
      FROM (SELECT DISTINCT request_id, path FROM request_log WHERE path IS NOT NULL)) t,
     LATERAL (SELECT CASE WHEN i0 = 1 << 30 THEN 0 ELSE i0 END AS i)
"""

RUNNING_COUNTER_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, ts, lower(host) AS host, coalesce(path = '/admin/counters/reset', false) AS is_reset FROM request_log
), c AS (
  SELECT *, sum(CASE WHEN is_reset THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY ts, request_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM r
), l AS (
  SELECT *, max(CASE WHEN is_reset THEN cnt END) OVER (PARTITION BY host ORDER BY ts, request_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_reset FROM c
)
SELECT request_id, host, is_reset, (cnt - coalesce(last_reset, 0))::BIGINT AS value FROM l
"""

ROUTE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, path FROM request_log),
m AS (
  SELECT r.request_id, arg_max(p.prefix, length(p.prefix)) AS prefix FROM r JOIN proxy_routes p ON starts_with(r.path, p.prefix)
  GROUP BY r.request_id
)
SELECT r.request_id, p.upstream,
  CASE WHEN p.prefix IS NULL THEN NULL
       WHEN regexp_matches(p.upstream, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/')
         THEN regexp_extract(p.upstream, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/.*)$', 1) || substr(r.path, length(p.prefix) + 1)
       ELSE r.path END AS forwarded_path
FROM r LEFT JOIN m USING (request_id) LEFT JOIN proxy_routes p ON p.prefix = m.prefix
"""

APPROX_DAILY_CUSTOMERS_SQL = """
SELECT CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT customer_id)::BIGINT AS customers
FROM order_commands GROUP BY 1
"""


ROUTE_HOST_MATRIX_SQL = f"""
WITH routed AS ({ROUTE_REQUESTS_SQL}),
hosted AS (
  SELECT r.request_id, lower(any_value(l.host)) AS host, any_value(m.prefix) AS prefix
  FROM (SELECT DISTINCT request_id, host, path FROM request_log) l
  JOIN (SELECT r.request_id, arg_max(p.prefix, length(p.prefix)) AS prefix
        FROM (SELECT DISTINCT request_id, path FROM request_log) r JOIN proxy_routes p ON starts_with(r.path, p.prefix)
        GROUP BY r.request_id) m ON m.request_id = l.request_id
  JOIN routed r ON r.request_id = l.request_id
  GROUP BY r.request_id
)
SELECT p.prefix, h.host, count(x.request_id)::BIGINT AS requests
FROM proxy_routes p CROSS JOIN (SELECT DISTINCT lower(host) AS host FROM request_log) h
LEFT JOIN hosted x ON x.prefix = p.prefix AND x.host = h.host
GROUP BY p.prefix, h.host
"""
