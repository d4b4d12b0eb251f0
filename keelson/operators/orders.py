"""Stored orders and their lines: money values, totals, business rules and nested documents.

Lines are de-duplicated on ``(order_id, line_id)`` after hash-partitioning on ``order_id``; the
de-duplication, the join with the orders and the per-order aggregate then all reuse that one
partitioning, so the lines table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.money import MONEY, currency_problem, normalize_currency, round_money
from keelson.functions.rules import first_failure

LINE_COLUMNS = ["order_id", "line_id", "product_id", "quantity", "unit_price", "currency"]


def snapshot(orders: DataFrame, day: str) -> DataFrame:
    """Rows of one daily snapshot of the stored orders (the date filter reaches the Parquet scan)."""
    return orders.filter(F.col("snapshot_date") == F.lit(day).cast("date"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines without repeated copies, clustered by ``order_id``."""
    return lines.repartition("order_id").dropDuplicates(["order_id", "line_id"])


def normalize_money(lines: DataFrame) -> DataFrame:
    """One money value per line, or the first rule it breaks.

    Negative amounts are rejected before rounding, so -0.001 is rejected rather than becoming 0.
    """
    price = F.col("unit_price")
    reason = F.coalesce(first_failure([(price.isNull(), "null_amount"), (price < 0, "negative_amount")]),
                        currency_problem("currency"))
    return (
        lines.dropDuplicates(["line_id"])
        .withColumn("reason", reason)
        .select(
            "line_id",
            F.when(F.col("reason").isNull(), round_money(price)).alias("amount"),
            F.when(F.col("reason").isNull(), normalize_currency("currency")).alias("currency"),
            "reason",
        )
    )


def _invalid_line(quantity: F.Column, price: F.Column) -> F.Column:
    return quantity.isNull() | (quantity <= 0) | price.isNull() | (price < 0)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total of every order from its distinct lines.

    ``error`` is ``bad_currency``, ``invalid_line`` or ``mixed_currency`` (first that applies);
    ``total`` is null on error and 0.00 for an order without lines.
    """
    o = orders.select("order_id", normalize_currency("currency").alias("currency"),
                      F.col("currency").isNotNull().alias("_has_raw"))
    o = o.withColumn("_order_bad", F.col("currency").isNull())
    lt = distinct_lines(lines).select(
        "order_id",
        "line_id",
        (round_money("unit_price") * F.col("quantity")).alias("_amount"),
        _invalid_line(F.col("quantity"), F.col("unit_price")).alias("_bad"),
        normalize_currency("currency").alias("_cur"),
    )
    j = o.join(lt, "order_id", "left")
    agg = j.groupBy("order_id").agg(
        F.first("currency").alias("currency"),
        F.first("_order_bad").alias("_order_bad"),
        F.count("line_id").alias("line_count"),
        F.sum("_amount").alias("_sum"),
        F.max(F.coalesce(F.col("_bad"), F.lit(False))).alias("_any_bad"),
        F.max(
            F.col("line_id").isNotNull()
            & (F.col("_cur").isNull() | ~F.col("_cur").eqNullSafe(F.col("currency")))
        ).alias("_mixed"),
    )
    error = (
        F.when(F.col("_order_bad"), F.lit("bad_currency"))
        .when(F.col("_any_bad"), F.lit("invalid_line"))
        .when(F.col("_mixed"), F.lit("mixed_currency"))
    )
    return agg.select(
        "order_id",
        "currency",
        "line_count",
        F.when(error.isNull(), F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY)).alias("total"),
        error.alias("error"),
    )


def validate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per broken business rule; ``line_id`` is null for order-level rules."""
    o = orders.select(
        "order_id", "status", "created_at", "submitted_at",
        normalize_currency("currency").alias("_ocur"),
    )
    ls = distinct_lines(lines).select(
        "order_id", "line_id", "quantity", "unit_price", normalize_currency("currency").alias("_lcur")
    )
    joined = o.join(ls, "order_id", "inner")
    q, p, lc = F.col("quantity"), F.col("unit_price"), F.col("_lcur")
    line_rules = F.array(
        F.when(q.isNull() | (q <= 0), F.lit("bad_quantity")),
        F.when(p < 0, F.lit("negative_price")),
        F.when(p.isNull(), F.lit("missing_price")),
        F.when(lc.isNull() | ~lc.eqNullSafe(F.col("_ocur")), F.lit("currency_mismatch")),
    )
    line_v = joined.select(
        "order_id", "line_id", F.explode(F.array_compact(line_rules)).alias("rule")
    )
    has_lines = ls.select("order_id").distinct().withColumn("_has", F.lit(True))
    oh = o.join(has_lines, "order_id", "left")
    submitted = F.col("status") == "Submitted"
    order_rules = F.array(
        F.when(F.col("_ocur").isNull(), F.lit("bad_currency")),
        F.when(submitted & F.col("_has").isNull(), F.lit("empty_submission")),
        F.when(F.col("submitted_at") < F.col("created_at"), F.lit("submitted_before_created")),
        F.when(submitted & F.col("submitted_at").isNull(), F.lit("missing_submission_time")),
    )
    order_v = oh.select(
        "order_id", F.lit(None).cast("string").alias("line_id"),
        F.explode(F.array_compact(order_rules)).alias("rule"),
    )
    return line_v.unionByName(order_v)


LINE_STRUCT = "array<struct<line_id:string,product_id:string,quantity:int,unit_price:decimal(18,4),currency:string>>"


def nest_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per order with its distinct lines sorted by ``line_id``; never a null array."""
    nested = (
        distinct_lines(lines)
        .groupBy("order_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("line_id", "product_id", "quantity", "unit_price", "currency"))
            ).alias("lines")
        )
    )
    return orders.select(
        "order_id", "customer_id", "currency", "status", "created_at", "submitted_at", "version"
    ).join(nested, "order_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.array().cast(LINE_STRUCT))
    )


def flatten_orders(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_orders`: one row per line with its order id."""
    return nested.select("order_id", F.inline("lines"))


ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSxxx"


def iso_time(c: str) -> F.Column:
    """ISO 8601 with seven fraction digits and the UTC offset (the session runs in UTC)."""
    return F.date_format(F.col(c), ISO_UTC)


def order_documents(orders: DataFrame) -> DataFrame:
    """Compact JSON per order in a ``{"success": true, "data": {...}}`` envelope; nulls are kept."""
    data = F.struct(
        F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"), "currency", "status",
        iso_time("created_at").alias("createdAt"), iso_time("submitted_at").alias("submittedAt"), "version",
    )
    doc = F.struct(F.lit(True).alias("success"), data.alias("data"))
    return orders.select("order_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the documents as JSON-lines text files (one document per line) to a new folder."""
    docs.select("json").write.mode("errorifexists").text(path)
