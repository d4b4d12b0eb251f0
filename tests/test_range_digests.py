"""Hash trees over key ranges tell where two tables differ."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators.tables import differing_ranges, range_digests, range_of


def made(spark, count=5_000):
    return spark.range(count).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") * 3).alias("value"))


def test_one_changed_row_is_one_range(spark):
    old = made(spark)
    new = old.withColumn("value", F.when(F.col("key") == "k77", None).otherwise(F.col("value")))
    trees = [range_digests(df, "key").checkpoint() for df in (old, new)]
    depth, ranges = differing_ranges(*trees)
    assert ranges == [old.where("key = 'k77'").select(range_of(F.col("key"), depth)).first()[0]]
    assert old.where(range_of(F.col("key"), depth).isin(ranges)).count() < 10


def test_equal_tables_in_any_order_and_missing_rows(spark):
    old = made(spark)
    tree = range_digests(old, "key").checkpoint()
    assert differing_ranges(tree, range_digests(old.orderBy(F.desc("value")), "key"))[1] == []
    gone = {f"k{i}" for i in range(0, 5_000, 1_000)}
    depth, ranges = differing_ranges(tree, range_digests(old.where(~F.col("key").isin(*gone)), "key"))
    assert set(ranges) == {r[0] for r in old.where(F.col("key").isin(*gone)).select(range_of(F.col("key"), depth)).collect()}
    twice = old.unionByName(old.where("key = 'k1'"))
    assert len(differing_ranges(tree, range_digests(twice, "key"))[1]) == 1


def test_against_an_empty_table(spark):
    old = made(spark, 20)
    depth, ranges = differing_ranges(range_digests(old, "key"), range_digests(old.limit(0), "key"))
    assert len(ranges) == old.select(range_of(F.col("key"), depth)).distinct().count()
    assert differing_ranges(range_digests(old.limit(0), "key"), range_digests(old.limit(0), "key")) == (0, [])
