"""Clients that ask for many missing or forbidden addresses within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.requests import distinct_requests
from keelson.operators.sequence import segmented_scan

PROBE_STATUSES = (401, 403, 404)


def client_probe_bursts(log: DataFrame, statuses: tuple[int, ...] = PROBE_STATUSES) -> DataFrame:
    """Per client, the 24 hours from one of its failed requests with the most different failed paths.

    A request at time t is the first of its path for all spans that start after the path's request before it (at most 24
    hours back) and not after t. Each request therefore adds one at the former time and takes it back at the latter, and
    running sums give the number of paths of every span. No span is ever gathered; a client with a large share of the log
    is cut into ranges of time.
    """
    failed = distinct_requests(log.filter(F.col("path").isNotNull() & F.col("status").isin(*statuses)).select("request_id", "client_ip", "ts", "path"))
    seen = failed.groupBy("client_ip", "path", "ts").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("ts"))
    # The request before lies on the same day or the one before, or it is too old to matter.
    last = seen.groupBy("client_ip", "path", F.date_add("day", 1).alias("day")).agg(F.max("ts").alias("day_before"))
    same_day = F.lag("ts").over(Window.partitionBy("client_ip", "path", "day").orderBy("ts"))
    spans = seen.withColumn("earlier", same_day).join(last, ["client_ip", "path", "day"], "left").withColumn(
        "day_back", F.expr("ts - interval 24 hours"))
    opened = F.greatest(F.coalesce("earlier", "day_before"), "day_back")

    def change(at: Column, paths: int, requests: Column, count: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(paths).alias("d_paths"), requests.alias("d_requests"), count.alias("here"))

    none, n = F.lit(0).cast("bigint"), F.col("n")
    changes = spans.select("client_ip", F.inline(F.array(
        change(opened, 1, none, none), change(F.col("day_back"), 0, n, none), change(F.col("ts"), -1, -n, n))))
    moments = changes.groupBy("client_ip", "at").agg(*[F.sum(c).alias(c) for c in ("d_paths", "d_requests", "here")])
    running = segmented_scan(moments, ["client_ip"], ["at"], F.unix_micros("at"), sums={"s_paths": F.col("d_paths"), "s_requests": F.col("d_requests")})
    # A change counts for spans that start after it, so a span's own moment is left out again.
    starts = running.filter("here > 0").select(
        "client_ip", "at", "here", (F.col("s_paths") - F.col("d_paths")).alias("paths"), (F.col("s_requests") - F.col("d_requests")).alias("requests"))
    best = F.max_by(F.struct("at", "paths", "requests"), F.struct("paths", -F.unix_micros("at")))
    return starts.groupBy("client_ip").agg(best.alias("b"), F.sum("here").alias("failed")).select(
        "client_ip", F.col("b.at").alias("burst_start"), F.col("b.paths").alias("paths"), F.col("b.requests").alias("requests"), "failed")
