"""Table changes, constraints and relational jobs over stored orders and lines.

Spark's Parquet tables accept no ``UPDATE``/``DELETE`` or constraint clauses, so every change
returns the next version of the table (put in place by ``keelson.stored``) and every
constraint is a job that reports violations in one scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.digest import record_digest
from keelson.functions.rules import first_failure, status_of
from keelson.operators.orders import distinct_lines
from keelson.operators.sequence import global_row_number
from keelson.session import shared_dir

ORDER_VALUE_COLUMNS = ["customer_id", "currency", "status", "created_at", "submitted_at", "version"]


def delete_where(df: DataFrame, cond: F.Column) -> DataFrame:
    """Rows where ``cond`` is not true; an unknown (null) condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: F.Column, assignments: dict[str, F.Column]) -> DataFrame:
    """Apply ``assignments`` where ``cond`` holds; every right-hand side reads the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )


def cap_quantities(lines: DataFrame, cap: int = 100) -> DataFrame:
    """Quantities above ``cap`` become ``cap``; the excess value moves into the unit price."""
    q, p = F.col("quantity"), F.col("unit_price")
    return update_where(
        lines,
        q > cap,
        {"quantity": F.lit(cap), "unit_price": F.bround(p * q / F.lit(cap), 4).cast("decimal(18,4)")},
    )


def cascade_delete(parents: DataFrame, children: DataFrame, deleted: F.Column, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Delete parents matching ``deleted`` with their children; children already orphaned stay."""
    gone = parents.filter(F.coalesce(deleted, F.lit(False))).select(key).distinct()
    return parents.join(gone, key, "left_anti"), children.join(gone, key, "left_anti")


def duplicate_keys(df: DataFrame, table: str, cols: list[str], primary: bool) -> DataFrame:
    """Key values held by more than one row; for a primary key a null key is a violation too."""
    any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
    keyed = df.select(*cols).withColumn("_null", any_null)
    if not primary:
        keyed = keyed.filter(~F.col("_null"))
    grouped = keyed.groupBy(*cols, "_null").agg(F.count(F.lit(1)).alias("row_count"))
    key_value = F.when(~F.col("_null"), F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))
    return grouped.filter(F.col("_null") | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), key_value.alias("key_value"), "row_count"
    )


def orphans(child: DataFrame, parent: DataFrame, key: str = "order_id") -> DataFrame:
    """Distinct child rows whose non-null key has no parent."""
    return child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "order_id",
                   columns: list[str] | None = None) -> DataFrame:
    """added, deleted, modified or unchanged per key, with the value columns that really changed
    (null equals null)."""
    columns = columns or ORDER_VALUE_COLUMNS
    o = old.select(key, F.struct(*columns).alias("o"), F.lit(True).alias("_in_old"))
    n = new.select(key, F.struct(*columns).alias("n"), F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in columns
    ]))
    state = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("deleted"))
        .when(F.size(changed) > 0, F.lit("modified"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        key,
        state.alias("state"),
        F.when(state == "modified", changed).otherwise(F.array().cast("array<string>")).alias("changed"),
    )


def range_digests(df: DataFrame, key: str, leaves: int = 4096) -> DataFrame:
    """Hash tree over ranges of a key's hash: for every node its ``level`` (0 is the root), ``node`` and a digest of the
    rows below it. Each level splits its ranges in 16; equal tables have equal roots.

    Stored beside a table, it tells in which ranges another copy differs without reading this one.
    """
    depth = (leaves.bit_length() - 1) // 4
    row = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
    tree = df.select(range_of(F.col(key), depth).alias("node"), row.alias("row")).groupBy("node").agg(F.sum("row").alias("total"), F.count("*").alias("n"))
    tree = tree.select(F.lit(depth).alias("level"), "node", F.xxhash64("total", "n").alias("digest"))
    levels = [tree]
    for level in range(depth - 1, -1, -1):
        below = levels[-1]
        parts = below.groupBy(F.expr("node div 16").alias("node")).agg(F.sum(F.xxhash64("node", "digest").cast("decimal(38,0)")).alias("total"))
        levels.append(parts.select(F.lit(level).alias("level"), "node", F.xxhash64("total").alias("digest")))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def range_of(key: F.Column, depth: int) -> F.Column:
    """Range of a key at a level of the tree."""
    return F.pmod(F.xxhash64(key), F.lit(16**depth))


def differing_ranges(old: DataFrame, new: DataFrame) -> tuple[int, list[int]]:
    """Depth of two hash trees and the ranges in which they differ, going down only below nodes that differ."""
    depth = old.unionByName(new).agg(F.max("level")).first()[0] or 0
    nodes = [0]
    for level in range(depth + 1):
        def at(tree: DataFrame, level: int = level, nodes: list[int] = nodes) -> DataFrame:
            return tree.where((F.col("level") == level) & F.expr("node div 16" if level else "node").isin(nodes)).select("node", "digest")

        both = at(old).join(at(new).withColumnRenamed("digest", "other"), "node", "full")
        nodes = sorted(row.node for row in both.where("not digest <=> other").select("node").collect())
        if not nodes:
            break
    return depth, nodes


def apply_diff(old: DataFrame, new: DataFrame, diff: DataFrame, key: str = "order_id") -> DataFrame:
    """Rebuild the new snapshot from the old one and a diff: keep unchanged rows, drop deleted
    ones, take added and modified rows from the new snapshot."""
    keep = old.join(diff.filter(F.col("state") == "unchanged").select(key), key, "left_semi")
    take = new.join(diff.filter(F.col("state").isin("added", "modified")).select(key), key, "left_semi")
    return keep.unionByName(take)


def audit_lines(diff: DataFrame, table: str) -> DataFrame:
    """Audit text per changed row and one summary line per kind of change."""
    changes = diff.filter(F.col("state") != "unchanged")
    prefix = F.lit(f"[{table}] ")
    rows = changes.select(
        F.lit("row").alias("level"),
        "order_id",
        F.concat(
            prefix, F.col("state"), F.lit(" "), F.col("order_id"),
            F.when(F.col("state") == "modified", F.concat(F.lit(": "), F.array_join("changed", ","))).otherwise(F.lit("")),
        ).alias("text"),
    )
    stmts = changes.groupBy("state").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("statement").alias("level"),
        F.lit(None).cast("string").alias("order_id"),
        F.concat(prefix, F.col("state"), F.lit(" "), F.col("n").cast("string"), F.lit(" rows")).alias("text"),
    )
    return rows.unionByName(stmts)


def upsert(target: DataFrame, source: DataFrame, key: str = "order_id") -> DataFrame:
    """Source rows for their keys, target rows for keys only in the target (absent is not a delete)."""
    return source.unionByName(target.join(source.select(key), key, "left_anti"))


def upsert_counts(target: DataFrame, source: DataFrame, key: str = "order_id") -> DataFrame:
    """inserted, updated and kept row counts of :func:`upsert`."""
    t = target.select(key, F.lit(True).alias("_t"))
    s = source.select(key, F.lit(True).alias("_s"))
    j = t.join(s, key, "full")
    return j.agg(
        F.count(F.when(F.col("_t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_t") & F.col("_s"), 1)).alias("updated"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("kept"),
    )


def assign_serial(df: DataFrame, order_cols: list[str], start: int, name: str = "serial") -> DataFrame:
    """Consecutive serials ``start + 1``, ``start + 2``, … in ``order_cols`` order, computed in parallel."""
    first = F.col(order_cols[0])
    key = F.unix_micros(first) if dict(df.dtypes)[order_cols[0]].startswith("timestamp") else first
    return global_row_number(df, key, order_cols, start=start + 1, name=name)


def classify_quantity(lines: DataFrame, limit: int = 100) -> DataFrame:
    """accepted for 1..limit, else rejected with too_low, too_high or missing."""
    q = F.col("quantity")
    reason = first_failure([(q.isNull(), "missing"), (q <= 0, "too_low"), (q > limit, "too_high")])
    return lines.dropDuplicates(["line_id"]).select("line_id", "quantity", status_of(reason).alias("status"), reason.alias("reason"))


def gross_prices(lines: DataFrame, rate: Decimal | str | float) -> DataFrame:
    """``unit_price * (1 + rate)`` exactly, unrounded; the rate must lie in [0, 1]."""
    rate = Decimal(str(rate))
    if not Decimal(0) <= rate <= Decimal(1):
        raise ValueError(f"tax rate {rate} is outside 0 to 1")
    factor = F.lit(Decimal(1) + rate)
    digits = max(2, -rate.as_tuple().exponent)
    return lines.filter(F.col("unit_price").isNotNull()).dropDuplicates(["line_id"]).select(
        "line_id", "unit_price", (F.col("unit_price") * factor).cast(f"decimal({22 + digits},{4 + digits})").alias("gross")
    )


INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def product_quantity_checked(lines: DataFrame) -> DataFrame:
    """Total quantity per product as a 32-bit value; a total outside the range fails the job
    instead of wrapping (``sum`` itself widens to 64 bits, so the check sees the true total)."""
    q = F.col("_q")
    checked = F.when(q.between(INT32_MIN, INT32_MAX), q.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("32-bit overflow in quantity total of product "), F.col("product_id"))).cast("int"))
    return (
        lines.dropDuplicates(["line_id"])
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_q"))
        .select("product_id", checked.alias("quantity"))
    )


def every_other_line(lines: DataFrame) -> DataFrame:
    """Lines at even positions (0, 2, 4, …) of each order, in line order."""
    w = Window.partitionBy("order_id").orderBy("line_id")
    return (
        distinct_lines(lines)
        .withColumn("position", (F.row_number().over(w) - 1).cast("int"))
        .filter(F.col("position") % 2 == 0)
        .select("order_id", "line_id", "position")
    )


def page_size(take: int | None, default: int = 2, maximum: int = 50) -> int:
    """clamp(take or default, 1, maximum); ``maximum`` itself must lie in 1..100."""
    if not 1 <= maximum <= 100:
        raise ValueError("maximum page size must be between 1 and 100")
    return max(1, min(maximum, default if take is None else take))


def top_products(lines: DataFrame, take: int | None, default: int = 2, maximum: int = 50) -> DataFrame:
    """First page of products by total positive quantity (descending, then product id)."""
    size = page_size(take, default, maximum)
    q = F.col("quantity")
    totals = lines.dropDuplicates(["line_id"]).groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("quantity")
    )
    top = totals.orderBy(F.desc("quantity"), F.asc("product_id")).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id", "quantity",
    )


def full_join_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join of orders and lines on order id, unmatched rows of both sides kept."""
    o = orders.select("order_id", "status")
    ls = distinct_lines(lines).select(F.col("order_id").alias("line_order_id"), "line_id", "quantity")
    return o.join(ls, o.order_id == ls.line_order_id, "full").select(
        "order_id", "status", "line_order_id", "line_id", "quantity"
    )


def union_counts(*cols: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-null keys of a union of inputs, with their count as UNION ALL would keep them."""
    u = cols[0]
    for other in cols[1:]:
        u = u.unionByName(other)
    return u.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def frequent_customers(orders: DataFrame, minimum: int = 2) -> DataFrame:
    """Customers with at least ``minimum`` submitted orders (``HAVING count >= minimum``)."""
    return (
        orders.filter((F.col("status") == "Submitted") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("orders"))
        .filter(F.col("orders") >= minimum)
    )


_VERSION_FOLD = """
aggregate(reqs, named_struct('version', v0, 'status', s0, 'out', cast(array() as array<struct<event_id:string,outcome:string,new_version:bigint>>)),
  (s, r) -> if(r.aggregate_version = s.version,
     named_struct('version', s.version + 1, 'status', r.local, 'out',
                  array_append(s.out, named_struct('event_id', r.event_id, 'outcome', 'applied', 'new_version', s.version + 1))),
     named_struct('version', s.version, 'status', s.status, 'out',
                  array_append(s.out, named_struct('event_id', r.event_id, 'outcome', 'conflict', 'new_version', cast(null as bigint))))))
"""


def apply_versioned(target: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Optimistic concurrency: per order, in (occurred_at, event_id) order, a request applies when
    its expected version equals the current one, which then increases by one.

    ``requests`` has event_id, order_id, occurred_at, aggregate_version and ``local`` (the mapped
    status, null when unknown). Returns (outcomes, updated target).
    """
    shared_dir(target.sparkSession)
    unknown_status = requests.filter(F.col("local").isNull()).select(
        "event_id", "order_id", F.lit("unknown_status").alias("outcome"), F.lit(None).cast("bigint").alias("new_version"))
    known = requests.filter(F.col("local").isNotNull())
    t = target.select("order_id", F.col("version").alias("v0"), F.col("status").alias("s0"))
    unknown_order = known.join(t, "order_id", "left_anti").select(
        "event_id", "order_id", F.lit("unknown_order").alias("outcome"), F.lit(None).cast("bigint").alias("new_version"))
    folded = (
        known.join(t, "order_id")
        .groupBy("order_id", "v0", "s0")
        .agg(F.array_sort(F.collect_list(F.struct("occurred_at", "event_id", "aggregate_version", "local"))).alias("reqs"))
        .select("order_id", F.expr(_VERSION_FOLD).alias("st"))
        .checkpoint()
    )
    applied = folded.select("order_id", F.inline("st.out"))
    outcomes = applied.select("event_id", "order_id", "outcome", "new_version").unionByName(unknown_status).unionByName(unknown_order)
    changed = folded.select("order_id", F.col("st.version").alias("_v"), F.col("st.status").alias("_s"))
    updated = target.join(changed, "order_id", "left").withColumn("version", F.coalesce("_v", "version")).withColumn(
        "status", F.coalesce("_s", "status")).drop("_v", "_s")
    return outcomes, updated


def record_fingerprints(table: DataFrame, name: str, id_column: str) -> DataFrame:
    """Digest of every record with the number of its copies, to compare tables between systems."""
    rows = table.select(F.lit(name).alias("table_name"), F.col(id_column).alias("id"), record_digest(table.schema, name).alias("digest"))
    return rows.groupBy("table_name", "id", "digest").agg(F.count(F.lit(1)).alias("copies"))
