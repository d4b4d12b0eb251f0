"""How many outbox events wait to be sent, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(at: str) -> Column:
    return F.date_trunc("hour", at)


def _waiting_changes(waits: DataFrame) -> DataFrame:
    """Per hour, how the number waiting changes (``net``), its highest point above the start (``top``), and whether
    something changed at the hour's very first moment.

    Changes are added up per moment, then within minutes, then over the minutes of an hour, so no task holds a busy hour.
    """
    moments = waits.select(F.inline(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("sent_at").alias("at"), F.lit(-1).alias("step"))))
    ).filter("at is not null").groupBy("at").agg(F.sum("step").alias("step"))
    in_minute = Window.partitionBy("minute").orderBy("at")
    minutes = (
        moments.withColumn("minute", F.date_trunc("minute", "at")).withColumn("level", F.sum("step").over(in_minute))
        .groupBy("minute").agg(F.sum("step").alias("net"), F.max("level").alias("top"), F.min("at").alias("first"))
    )
    before = F.coalesce(F.sum("net").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return minutes.withColumn("hour", _hour("minute")).withColumn("top", before + F.col("top")).groupBy("hour").agg(
        F.sum("net").alias("net"), F.max("top").alias("top"), (F.min("first") == F.col("hour")).alias("from_start"))


def _oldest_waiting(waits: DataFrame, end: Column) -> DataFrame:
    """Per hour, when the oldest event was created that still waits at its end.

    Events are first reduced to one per pair of hours of creation and sending. Of these only those count that outlast
    all older ones, each from the hour in which the older ones are gone; so every hour gets at most one.
    """
    pairs = waits.groupBy(_hour("created_at").alias("from_hour"), F.coalesce(_hour("sent_at"), end).alias("to_hour")).agg(
        F.min("created_at").alias("oldest"))
    older = Window.orderBy("oldest", F.desc("to_hour")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("from_hour", F.max("to_hour").over(older))
    return pairs.withColumn("from_hour", start).filter("from_hour < to_hour").select(
        F.explode(F.expr("sequence(from_hour, to_hour - interval 1 hour, interval 1 hour)")).alias("hour"), "oldest")


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Events created, sent and waiting per UTC hour, the most that waited at once, and the age of the oldest at the end.

    An event waits from its creation until it is sent, that moment excluded. Windows over all hours see one row per
    hour or pair of hours, not the events.
    """
    events = outbox.select("created_at", "sent_at")
    span = events.agg(_hour(F.min("created_at")).alias("a"), _hour(F.greatest(F.max("created_at"), F.max("sent_at"))).alias("b"))
    hours = span.filter("a is not null").select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour"))
    first, last = span.first()
    if first is None:
        return outbox.sparkSession.createDataFrame([], "hour timestamp, created bigint, sent bigint, peak bigint, waiting bigint, oldest_seconds bigint")
    waits = events.filter("sent_at is null or sent_at > created_at")
    counts = [events.groupBy(_hour(at).alias("hour")).agg(F.count(F.lit(1)).alias(name)) for at, name in (("created_at", "created"), ("sent_at", "sent"))]
    rows = hours.join(counts[0], "hour", "left").join(counts[1], "hour", "left").join(_waiting_changes(waits), "hour", "left").join(
        _oldest_waiting(waits, F.lit(last) + F.expr("interval 1 hour")), "hour", "left")
    waiting = F.sum(F.coalesce("net", F.lit(0))).over(Window.orderBy("hour"))
    rows = rows.withColumn("waiting", waiting).withColumn("at_start", F.col("waiting") - F.coalesce("net", F.lit(0)))
    # What waited before counts for this hour too, unless it changed at the hour's first moment.
    carried = F.when(~F.coalesce("from_start", F.lit(False)), F.col("at_start"))
    return rows.select(
        "hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("created", "sent")],
        F.greatest(carried, F.col("at_start") + F.col("top")).cast("bigint").alias("peak"), F.col("waiting").cast("bigint"),
        F.expr("(unix_micros(hour + interval 1 hour) - unix_micros(oldest)) div 1000000").alias("oldest_seconds"))
