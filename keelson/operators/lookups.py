"""Dimension lookups: left joins with defaults and case-insensitive code translation.

Spark broadcasts a dimension whose size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``; larger
ones are joined with a shuffle like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import trim_unicode


def left_join_default(left: DataFrame, right: DataFrame, on: str, defaults: dict[str, object]) -> DataFrame:
    """Left join that fills the right side's columns with ``defaults`` where nothing matched."""
    joined = left.join(right, on, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def _folded(c: Column) -> Column:
    return F.collate(trim_unicode(c), "UTF8_LCASE")


def translate_codes(df: DataFrame, mapping: DataFrame, col: str, key: str = "code", value: str = "local") -> DataFrame:
    """Add ``value`` from ``mapping`` where ``df[col]`` equals ``mapping[key]`` after trimming Unicode
    white space and ignoring case (an equi-join under the UTF8_LCASE collation); null when unmapped."""
    m = mapping.select(_folded(F.col(key)).alias("_k"), F.col(value).alias(value))
    return df.join(m, _folded(F.col(col)) == F.col("_k"), "left").drop("_k")
