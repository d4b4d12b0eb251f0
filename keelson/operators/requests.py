"""Reverse-proxy access log: routing, counters, error search, latency and sampling.

The log repeats some lines verbatim, so jobs first keep one row per ``request_id``. Hot hosts,
paths and clients are handled by partial (map-side) aggregation, and ordered scans per host use
range-split scans instead of one task per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.sequence import global_row_number, range_bucket, range_cuts
from keelson.session import shared_dir

def distinct_requests(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["request_id"])


def _upstream_path(upstream: Column) -> Column:
    """Path part of ``scheme://host[:port][/path]``, or null when there is none."""
    return F.when(upstream.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/"),
                  F.regexp_extract(upstream, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/.*)$", 1))


def _forwarded(path: Column, prefix: Column, upstream: Column) -> Column:
    up_path = _upstream_path(upstream)
    rest = F.substring(path, F.length(prefix) + 1, 1 << 30)
    return F.when(up_path.isNotNull(), F.concat(up_path, rest)).otherwise(path)


def route(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``prefix``, ``upstream`` and ``forwarded_path`` by longest case-sensitive prefix match.

    A path is cut to each length that some prefix has, and the longest cut that is a known prefix is
    joined with the route table. The plan has the same depth for any number of routes and works on
    streams. Only the prefixes, which are configuration, are read while the query is built. Of routes
    with equal prefixes the alphabetically first upstream counts.
    """
    table = routes.groupBy("prefix").agg(F.min("upstream").alias("upstream"))
    prefixes = [r.prefix for r in table.select("prefix").collect() if r.prefix is not None]
    path = F.col("path")
    lengths = sorted({len(p) for p in prefixes}, reverse=True)
    cuts = F.array(*[F.substring(path, 1, n) for n in lengths]).cast("array<string>")
    matched = requests.withColumn("prefix", F.get(F.filter(cuts, lambda c: c.isin(prefixes)), 0)).join(
        table, "prefix", "left")
    forwarded = F.when(F.col("prefix").isNotNull(), _forwarded(path, F.col("prefix"), F.col("upstream")))
    return matched.select(*requests.columns, "prefix", "upstream", forwarded.alias("forwarded_path"))


def route_requests(log: DataFrame, routes: DataFrame) -> DataFrame:
    return route(distinct_requests(log).select("request_id", "ts", "host", "path"), routes)


def route_host_matrix(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Every (route, host) pair with the number of that host's requests the route takes."""
    routed = route_requests(log, routes).withColumn("host", F.lower("host"))
    counts = routed.filter(F.col("prefix").isNotNull()).groupBy("prefix", "host").agg(
        F.count(F.lit(1)).alias("requests"))
    hosts = log.select(F.lower("host").alias("host")).distinct()
    # Every (route, host) combination is the result itself; the route side is broadcast only
    # within the checked size limit.
    pairs = hosts.crossJoin(routes.select("prefix"))
    return pairs.join(counts, ["prefix", "host"], "left").select(
        "prefix", "host", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))


RESET_PATH = "/admin/counters/reset"


def running_counter(log: DataFrame, reset_path: str = RESET_PATH) -> DataFrame:
    """Counter value per request of each host; a reset reports the old value and zeroes it.

    With C the running count of non-reset requests and L the value of C at the latest earlier reset, every row's value is
    C - L. Both are first counted within ranges of time; what earlier ranges of a host add comes from one row per range.
    """
    r = distinct_requests(log).select("request_id", "ts", F.lower("host").alias("host"), "path")
    r = r.withColumn("is_reset", F.coalesce(F.col("path") == reset_path, F.lit(False)))
    key = F.unix_micros("ts")
    inside = Window.partitionBy("host", "_range").orderBy("ts", "request_id")
    at_reset = F.when(F.col("is_reset"), F.col("_c"))
    counted = (
        r.withColumn("_range", range_bucket(key, range_cuts(r, key)))
        .withColumn("_c", F.count_if(~F.col("is_reset")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", F.max(at_reset).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    )
    earlier = Window.partitionBy("host").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counted.groupBy("host", "_range").agg(F.max("_c").alias("_n"), F.max(at_reset).alias("_at"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_last_before", F.max(F.col("_before") + F.col("_at")).over(earlier))
    )
    last = F.coalesce(F.col("_before") + F.col("_last"), "_last_before", F.lit(0))
    return counted.join(ranges, ["host", "_range"]).select(
        "request_id", "host", "is_reset", (F.col("_before") + F.col("_c") - last).cast("bigint").alias("value"))


def split_request_query(log: DataFrame) -> DataFrame:
    """Zero-based index of the first '?' or ';' (or -1), the path before it and the text after it."""
    r = distinct_requests(log.filter(F.col("path").isNotNull()).select("request_id", "path"))
    base = F.regexp_extract("path", r"^([^?;]*)", 1)
    found = F.length(base) < F.length("path")
    return r.select(
        "request_id",
        F.when(found, F.length(base)).otherwise(-1).alias("sep_index"),
        base.alias("base"),
        F.when(found, F.substring("path", F.length(base) + 2, 1 << 30)).alias("params"),
    )


def host_counters(log: DataFrame) -> DataFrame:
    """Requests, server and client errors, and the status classes seen (bit flags) per host."""
    s = F.col("status")
    r = distinct_requests(log).select(F.lower("host").alias("host"), "status")
    return r.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
        F.coalesce(F.bit_or(F.when(s >= 100, F.expr("shiftleft(1, status div 100 - 1)").cast("int"))), F.lit(0)).alias("classes"),
    )


def error_requests(log: DataFrame, start: str, end: str, statuses: list[int], excluded_clients: list[str],
                   path_like: str) -> DataFrame:
    """Failed requests on matching paths in [start, end], excluding listed clients."""
    hits = log.filter(
        F.col("path").isNotNull()
        & F.col("path").like(path_like)
        & F.col("status").isin(*statuses)
        & F.col("ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
        & ~F.col("client_ip").isin(*excluded_clients)
    )
    return distinct_requests(hits).select("request_id", "ts", "client_ip", "path", "status")


def latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per host (rank error about n/accuracy); n is exact."""
    lat = F.col("latency_ms")
    r = distinct_requests(log).select(F.lower("host").alias("host"), lat).filter(lat.isNotNull() & ~F.isnan(lat))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "host", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def heavy_paths(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Paths holding more than ``share`` of all counted requests, with their counts.

    Counts are exact: a grouped count with map-side combining costs one shuffle of at most one
    row per path and task, so no sketch is needed to stay within the promised error.
    """
    r = distinct_requests(log.filter(F.col("path").isNotNull()).select("request_id", "path"))
    shared_dir(log.sparkSession)
    counts = r.groupBy("path").agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    total = counts.agg(F.sum("requests")).first()[0] or 0
    return counts.filter(F.col("requests") > F.lit(share * total))


def numbered_population(log: DataFrame, seed: int | None = None) -> DataFrame:
    """Distinct request ids numbered 0..N-1, in id order or in a seeded hash order."""
    ids = log.select("request_id").distinct()
    if seed is None:
        return global_row_number(ids, F.col("request_id"), ["request_id"], start=0, name="position")
    h = F.xxhash64(F.lit(seed), F.col("request_id"))
    ids = ids.withColumn("_h", h)
    return global_row_number(ids, F.col("_h"), ["_h", "request_id"], start=0, name="position").drop("_h")


def shuffle_requests(log: DataFrame, seed: int) -> DataFrame:
    """A repeatable permutation: every request gets one position 0..N-1."""
    return numbered_population(log, seed).select("position", "request_id")


def sample_requests(log: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` independent uniform draws with replacement, repeatable for ``seed``."""
    shared_dir(log.sparkSession)
    population = numbered_population(log).checkpoint()
    size = population.count()
    spark = log.sparkSession
    if size == 0:
        return spark.createDataFrame([], "draw int, request_id bigint")
    draws = spark.range(n).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(size)).alias("position"),
    )
    return draws.join(population, "position").select("draw", "request_id")
