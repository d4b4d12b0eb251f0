"""Gap-free global numbering without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single task. Instead the rows
are cut into ranges of a numeric range key at approximate quantiles, numbered inside each range in
parallel, and shifted by the number of rows in all earlier ranges; those per-range counts form a
table with one row per range, small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_count(df: DataFrame) -> int:
    """Ranges to cut into: as many as the session's shuffle partitions, which are sized to the data."""
    return max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_cuts(df: DataFrame, key: Column, ranges: int | None = None, error: float | None = None) -> list[float]:
    """Approximate quantile boundaries of ``key``, one fewer than ``ranges``."""
    ranges = ranges or range_count(df)
    probs = [i / ranges for i in range(1, ranges)]
    error = error or min(0.001, 0.1 / ranges)
    return sorted(set(df.select(key.cast("double").alias("_k")).approxQuantile("_k", probs, error)))


def range_bucket(key: Column, cuts: list[float]) -> Column:
    """Number of boundaries at or below ``key``, by bisection, so that many ranges nest only a few levels."""
    value = key.cast("double")

    def side(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(cuts[middle]), side(middle + 1, high)).otherwise(side(low, middle))

    return side(0, len(cuts))


def global_row_number(df: DataFrame, key: Column, order_cols: list[Column | str], start: int = 1,
                      ranges: int | None = None, name: str = "row_number") -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, … in the order of ``order_cols``, whose first element
    must sort the same way as ``key`` (a numeric expression)."""
    cuts = range_cuts(df, key, ranges)
    b = df.withColumn("_bucket", range_bucket(key, cuts))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    return local.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint")
    ).drop("_bucket", "_local", "_offset")


def segmented_scan(df: DataFrame, partition: list[str], order_cols: list[Column | str], key: Column,
                   sums: dict[str, Column] | None = None, maxes_before: dict[str, Column] | None = None,
                   ranges: int | None = None) -> DataFrame:
    """Running aggregates per ``partition`` in ``order_cols`` order that stay parallel when one
    partition value holds a large share of the rows.

    ``sums`` become inclusive running sums; ``maxes_before`` become maxima over strictly earlier
    rows. Each partition is cut into ranges of ``key`` (the first order column as a number); a
    range computes its own running values, and a small table with one row per (partition, range)
    supplies the totals of all earlier ranges of the same partition.
    """
    sums = sums or {}
    maxes_before = maxes_before or {}
    b = df.withColumn("_bucket", range_bucket(key, range_cuts(df, key, ranges)))
    for name, c in {**sums, **maxes_before}.items():
        b = b.withColumn(f"_v_{name}", c)
    inside = Window.partitionBy(*partition, "_bucket").orderBy(*order_cols)
    for name in sums:
        b = b.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    for name in maxes_before:
        b = b.withColumn(f"_l_{name}", F.max(f"_v_{name}").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    per_range = b.groupBy(*partition, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes_before],
    )
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(
        *partition, "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_e_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(earlier).alias(f"_e_{n}") for n in maxes_before],
    )
    out = b.join(per_range, [*partition, "_bucket"])
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_e_{name}"))
    for name in maxes_before:
        out = out.withColumn(name, F.greatest(f"_l_{name}", f"_e_{name}"))
    helpers = [c for c in out.columns if c.startswith(("_v_", "_l_", "_e_"))] + ["_bucket"]
    return out.drop(*helpers)
