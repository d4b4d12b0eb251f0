"""Laws the jobs promise: diffs rebuild snapshots, nesting round-trips, sampling and estimates."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelson.operators import orders as order_ops
from keelson.operators import tables as table_ops
from keelson.plans import orders, requests, tables
from keelson.plans.orders import LATEST, PREVIOUS, latest_orders


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_diff_applied_to_old_gives_new(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    old, new = latest_orders(spark, folder, PREVIOUS), latest_orders(spark, folder, LATEST)
    diff = table_ops.diff_snapshots(old, new)
    rebuilt = table_ops.apply_diff(old.drop("snapshot_date"), new.drop("snapshot_date"), diff)
    assert Counter(rebuilt.collect()) == Counter(new.drop("snapshot_date").collect())


def test_nest_then_flatten_gives_the_lines(spark, sf001):
    nested = orders.nest_orders(spark, sf001)
    assert nested.filter(F.col("lines").isNull()).count() == 0
    flat = order_ops.flatten_orders(nested)
    ids = latest_orders(spark, sf001).select("order_id")
    lines = pq.read_table(f"{sf001}/order_lines.parquet").to_pandas().drop_duplicates()
    lines = lines.astype(object).where(lines.notna(), None)
    keep = set(r.order_id for r in ids.collect())
    expected = Counter(tuple(r) for r in lines[lines.order_id.isin(keep)].itertuples(index=False))
    assert Counter(tuple(r) for r in flat.collect()) == expected


def test_sample_and_shuffle(spark, sf001):
    population = {r.request_id for r in spark.read.parquet(f"{sf001}/request_log.parquet").select("request_id").collect()}
    sample = requests.sample_requests(spark, sf001).collect()
    assert sorted(r.draw for r in sample) == list(range(1000))
    assert all(r.request_id in population for r in sample)
    assert sorted(requests.sample_requests(spark, sf001).collect()) == sorted(sample)
    perm = requests.shuffle_requests(spark, sf001).collect()
    assert sorted(r.position for r in perm) == list(range(len(population)))
    assert {r.request_id for r in perm} == population


def test_estimates_within_promised_error(spark, sf001):
    log = pq.read_table(f"{sf001}/request_log.parquet").to_pandas().drop_duplicates("request_id")
    log["host"] = log.host.str.lower()
    for r in requests.latency_quantiles(spark, sf001).collect():
        v = log[(log.host == r.host) & log.latency_ms.notna()].latency_ms.sort_values().to_numpy()
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = (v < got).sum()
            hi = (v <= got).sum()
            assert lo - 0.01 * len(v) <= q * len(v) <= hi + 0.01 * len(v)
    cmds = pq.read_table(f"{sf001}/order_commands.parquet").to_pandas()
    exact = cmds.groupby(cmds.issued_at.dt.date).customer_id.nunique()
    for r in requests.approx_daily_customers(spark, sf001).collect():
        assert abs(r.customers - exact[r.day]) <= 0.05 * exact[r.day]
    counts = log[log.path.notna()].path.value_counts()
    heavy = {r.path: r.requests for r in requests.heavy_paths(spark, sf001).collect()}
    assert set(counts[counts > 0.01 * counts.sum()].index) <= set(heavy)
    assert all(heavy[p] == counts[p] for p in heavy)


def test_quantity_total_overflow_fails(spark):
    from pyspark.errors import PySparkException

    # made-up lines whose total passes the 32-bit limit
    df = spark.createDataFrame([("o", f"l{i}", "p", 2_000_000_000, None, "USD") for i in range(2)],
                               "order_id string, line_id string, product_id string, quantity int, unit_price decimal(18,4), currency string")
    with pytest.raises((PySparkException, Exception)):
        table_ops.product_quantity_checked(df).collect()
    ok = table_ops.product_quantity_checked(df.limit(1)).first()
    assert ok.quantity == 2_000_000_000


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_versioned_status_changes_fold_in_order(spark, request, tables_dir):
    import json

    folder = request.getfixturevalue(tables_dir)
    inbox = pq.read_table(f"{folder}/inbox_messages.parquet").to_pandas()
    reqs = inbox[inbox.event_type == "OrderStatusChangeRequested"].sort_values(["received_at", "body"], kind="stable")
    reqs = reqs.drop_duplicates("event_id")
    so = pq.read_table(f"{folder}/sales_orders.parquet").to_pandas()
    so = so[so.snapshot_date.astype(str) == LATEST]
    version = dict(zip(so.order_id, so.version))
    mapping = {"submitted": "Submitted", "cancelled": "Cancelled"}
    expected = {}
    for r in reqs.sort_values(["occurred_at", "event_id"]).itertuples():
        try:
            status = json.loads(r.body).get("status")
        except (ValueError, AttributeError):
            status = None
        local = mapping.get(status.strip().lower()) if isinstance(status, str) else None
        if local is None:
            expected[r.event_id] = ("unknown_status", None)
        elif r.order_id not in version:
            expected[r.event_id] = ("unknown_order", None)
        elif r.aggregate_version == version[r.order_id]:
            version[r.order_id] += 1
            expected[r.event_id] = ("applied", version[r.order_id])
        else:
            expected[r.event_id] = ("conflict", None)
    got = {r.event_id: (r.outcome, r.new_version) for r in tables.apply_versioned_status(spark, folder).collect()}
    assert got == expected


def _semver_key(v: str):
    import re

    m = re.fullmatch(r"v?(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-([0-9A-Za-z.-]+))?(?:\+[0-9A-Za-z.-]+)?", v or "")
    if not m:
        return None
    pre = m.group(4) or ""
    ids = tuple((0, int(x), "") if x.isdigit() else (1, 0, x) for x in pre.split(".")) if pre else ()
    return (int(m.group(1)), int(m.group(2)), int(m.group(3)), 0 if pre else 1, ids)


def _comparators(constraint):
    import re

    if constraint is None:
        return None
    c = re.sub(r"(>=|<=|>|<|=|~|\^)\s+", r"\1", constraint.strip())
    if not c:
        return None
    out = []
    for t in c.split():
        if t == "*":
            continue
        m = re.fullmatch(r"~(0|[1-9]\d*)\.(0|[1-9]\d*)(?:\.(0|[1-9]\d*))?(?:-([0-9A-Za-z.-]+))?", t)
        if m:
            a, b, p, pre = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), m.group(4) or ""
            out += [(">=", _semver_key(f"{a}.{b}.{p}" + (f"-{pre}" if pre else "")), bool(pre)), ("<", (a, b + 1, 0, 1, ()), False)]
            continue
        m = re.fullmatch(r"\^(0|[1-9]\d*)(?:\.(0|[1-9]\d*))?(?:\.(0|[1-9]\d*))?(?:-([0-9A-Za-z.-]+))?", t)
        if m:
            a, b, p, pre = int(m.group(1)), int(m.group(2) or 0), int(m.group(3) or 0), m.group(4) or ""
            out += [(">=", _semver_key(f"{a}.{b}.{p}" + (f"-{pre}" if pre else "")), bool(pre)), ("<", (a + 1, 0, 0, 1, ()), False)]
            continue
        m = re.fullmatch(r"(0|[1-9]\d*)\.x(?:\.x)?", t)
        if m:
            a = int(m.group(1))
            out += [(">=", (a, 0, 0, 1, ()), False), ("<", (a + 1, 0, 0, 1, ()), False)]
            continue
        m = re.fullmatch(r"(>=|<=|>|<|=)?(v?(0|[1-9]\d*)(?:\.(0|[1-9]\d*))?(?:\.(0|[1-9]\d*))?(?:-([0-9A-Za-z.-]+))?(?:\+[0-9A-Za-z.-]+)?)", t)
        if not m:
            return None
        pre = m.group(6) or ""
        key = _semver_key(f"{m.group(3)}.{m.group(4) or 0}.{m.group(5) or 0}" + (f"-{pre}" if pre else ""))
        out.append((m.group(1) or "=", key, bool(pre)))
    return out


def _satisfies(key, comps) -> bool:
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b,
           "<": lambda a, b: a < b, "=": lambda a, b: a == b}
    if key[3] == 0 and not any(pre for _, _, pre in comps):
        return False
    return all(ops[op](key, k) for op, k, _ in comps)
