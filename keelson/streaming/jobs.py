"""Streaming jobs over the access log, the inbox and the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.rules import first_failure, status_of
from keelson.operators import commands as cmd_ops
from keelson.operators import messages as msg_ops
from keelson.operators import requests as req_ops
from keelson.sinks import read_if_present, write_table


#: Most partitions of a stream's state. Every task reports a figure for each partition to the driver, so what the
#: driver gets grows with their square. With 48 it is under 1 MB per trigger and state.
STATE_PARTITIONS = 48


def run_available(spark: SparkSession, writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now (in bounded triggers) and stop; rerunning with the same
    checkpoint continues after the last committed batch."""
    conf, key = spark.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, str(min(int(usual), STATE_PARTITIONS)))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()  # keeps the settings of now
    finally:
        conf.set(key, usual)
    q.awaitTermination()
    return q


def watermark_of(q: StreamingQuery) -> str | None:
    progress = q.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


# --- access log ----------------------------------------------------------------------------------

def pass_once(stream: DataFrame, key: str, horizon: str = "1 day") -> DataFrame:
    """Rows whose ``key`` was not read within ``horizon`` before.

    The state is bounded by the time of reading, not by the rows' own times, so no row is ever too late.
    """
    seen = stream.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", horizon)
    return seen.dropDuplicatesWithinWatermark([key]).drop("_read_at")


def bytes_total(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running bytes per host in complete mode; the output table is replaced every trigger."""
    totals = pass_once(stream, "request_id").groupBy(F.lower("host").alias("host")).agg(F.sum("bytes").alias("total_bytes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return run_available(stream.sparkSession, totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def interval_counts(stream: DataFrame, out: str, checkpoint: str, minutes: int = 5,
                    delay: str = "10 minutes") -> StreamingQuery:
    """Requests per host and tumbling interval, appended once the watermark passes the interval."""
    counts = (
        stream.withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("ts", f"{minutes} minutes").alias("w"), F.lower("host").alias("host"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host", "requests")
    )
    return run_available(stream.sparkSession, counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def route_tail(stream: DataFrame, routes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Route every request and append it to folders partitioned by upstream. The route table is
    read once when the query starts and compiled into the projection."""
    routed = req_ops.route(pass_once(stream.select("request_id", "ts", "path"), "request_id"), routes).select(
        "request_id", "ts", "upstream", "forwarded_path")
    return run_available(
        stream.sparkSession, routed.writeStream.outputMode("append").format("parquet").partitionBy("upstream").option("path", out),
        checkpoint)


# --- inbox ---------------------------------------------------------------------------------------

def dedup_inbox(stream: DataFrame, out: str, checkpoint: str, horizon_days: int = 1) -> StreamingQuery:
    """Idempotent consumer: each event id passes once, and of copies in one trigger the earliest.

    Accepted messages are written under their batch id, so a retried batch replaces its own output.
    Redeliveries arrive within ``horizon_days``; a batch therefore compares its ids only with those of the days
    before its earliest message, and its cost does not grow with the inbox.
    """
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)

    def accept(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.agg(F.min("received_at")).first()[0]
        if earliest is None:
            return
        known = read_if_present(batch.sparkSession, out, kinds + ", batch_id bigint, day date").where(
            (F.col("batch_id") != batch_id) & (F.col("day") >= F.date_sub(F.lit(earliest), horizon_days)))
        first = msg_ops.dedup_events(batch).join(known.select("event_id"), "event_id", "left_anti")
        rows = first.select(*batch.columns, F.lit(batch_id).alias("batch_id"), F.to_date("received_at").alias("day"))
        write_table(rows.hint("rebalance", "day"), out, ["batch_id", "day"])  # one file per day, more for large days

    return run_available(stream.sparkSession, stream.writeStream.foreachBatch(accept), checkpoint)


def replay_guard(stream: DataFrame, key: bytes, out: str, checkpoint: str, max_age_minutes: int = 15) -> None:
    """Judge messages by tag and age as they arrive, and remember when each nonce was first used properly.

    The state per nonce is one arrival, however often the nonce comes. Whether a message repeats a nonce is told
    on reading (see :func:`read_guard`) by comparing the two, so the order of files does not matter.
    """
    old = F.col("received_at") > F.col("occurred_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_age_minutes))
    reason = first_failure([(~msg_ops.tag_matches(key), "bad_tag"), (old, "stale")])
    judged = stream.select("nonce", "event_id", "received_at", reason.alias("reason"))
    run_available(stream.sparkSession, judged.writeStream.format("parquet").option("path", f"{out}/messages"), f"{checkpoint}/messages")

    good = stream.where(msg_ops.tag_matches(key)).groupBy("nonce").agg(F.min(F.struct("received_at", "event_id")).alias("first"))

    def remember(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id)), f"{out}/nonces", ["batch_id"])

    run_available(stream.sparkSession, good.writeStream.outputMode("update").foreachBatch(remember), f"{checkpoint}/nonces")


def read_guard(spark: SparkSession, out: str) -> DataFrame:
    """Verdict on every message: a nonce is reused if a message with a good tag had it before."""
    nonces = read_if_present(spark, f"{out}/nonces", "nonce string, first struct<received_at:timestamp,event_id:string>")
    first = nonces.groupBy("nonce").agg(F.min("first").alias("first"))
    reused = F.col("first") < F.struct("received_at", "event_id")
    reason = F.coalesce("reason", F.when(reused, F.lit("reused_nonce")))
    rows = spark.read.parquet(f"{out}/messages").join(first, "nonce", "left").withColumn("reason", reason)
    return rows.select("event_id", "received_at", status_of(F.col("reason")).alias("status"), "reason")


def saga_status(stream: DataFrame, out: str, checkpoint: str, timeout_minutes: int = 60, lateness: str = "4 days") -> StreamingQuery:
    """Pair each submission with the inventory outcomes of its order within ``timeout_minutes`` of event time.

    ``stream`` has each event once, as :func:`dedup_inbox` writes them; equal copies change nothing. Both sides are the same stream, joined by order and time range. A submission without an outcome is written
    once the watermark (event time less ``lateness``) has passed its time; state older than that is dropped. A
    submission with several outcomes gives several rows, see :func:`read_sagas`.
    """
    events = (
        stream.where(F.col("event_type").isin(msg_ops.SUBMITTED, msg_ops.RESERVED, msg_ops.FAILED) & F.col("order_id").isNotNull())
        .select("event_id", "event_type", "order_id", "occurred_at")
        .withWatermark("occurred_at", lateness)
    )
    submitted = events.where(F.col("event_type") == msg_ops.SUBMITTED).select("order_id", F.col("occurred_at").alias("submitted_at"))
    outcomes = events.where(F.col("event_type") != msg_ops.SUBMITTED).select(
        F.col("order_id").alias("outcome_order"), F.col("occurred_at").alias("outcome_at"), (F.col("event_type") == msg_ops.FAILED).alias("failed"))
    in_time = F.expr(f"order_id = outcome_order and outcome_at between submitted_at and submitted_at + interval {int(timeout_minutes)} minutes")
    sagas = submitted.join(outcomes, in_time, "left").drop("outcome_order")
    return run_available(stream.sparkSession, sagas.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def read_sagas(spark: SparkSession, out: str) -> DataFrame:
    """Status of every order written so far, from its first submission and that one's first outcome; of
    outcomes at one moment a failure counts."""
    rows = read_if_present(spark, out, "order_id string, submitted_at timestamp, outcome_at timestamp, failed boolean")
    place = F.struct("submitted_at", F.col("outcome_at").isNull(), "outcome_at", ~F.col("failed"))
    first = rows.groupBy("order_id").agg(F.min_by(F.struct("submitted_at", "outcome_at", "failed"), place).alias("s")).select("order_id", "s.*")
    status = F.when(F.col("outcome_at").isNull(), "timed_out").when(F.col("failed"), "compensate").otherwise("completed")
    return first.select("order_id", "submitted_at", status.alias("status"), "outcome_at")


# --- command log ---------------------------------------------------------------------------------

def replay_orders(stream: DataFrame, model: str, checkpoint: str, merge_every: int = 20) -> StreamingQuery:
    """Maintain the order read model from the command stream.

    Each order's command history is the state of a streaming aggregation (``collect_list`` per
    order, kept in the state store of the checkpoint). In update mode a micro-batch emits only the
    orders it touched, with their whole history, so its cost follows its own size, not the size of
    the log. The histories are replayed with the batch fold (late commands fall into ``seq``
    order, redeliveries are removed by command id) and written under the batch id, so a retried
    batch overwrites its own output. One batch in ``merge_every`` also takes over all orders it did not touch and so
    starts a new generation of the table. Readers (see :func:`read_model`) need the last generation only, and those before the
    last two may be deleted. ``merge_every`` must stay the same for one checkpoint.
    """
    fields = [c for c in cmd_ops.COMMAND_COLUMNS if c != "order_id"]
    histories = stream.groupBy("order_id").agg(F.collect_list(F.struct(*fields)).alias("history"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        generation, place = divmod(batch_id, merge_every)
        merging = generation > 0 and place == 0
        if merging:
            batch.persist()  # it is read twice
        state = cmd_ops.replay_order_commands(batch.select("order_id", F.inline("history")))
        if merging:
            before = read_generation(batch.sparkSession, model, generation - 1)
            state = state.unionByName(before.join(batch.select("order_id"), "order_id", "left_anti"))
        state.write.mode("overwrite").parquet(f"{model}/generation={generation}/batch_id={batch_id}")
        if merging:
            batch.unpersist()

    return run_available(stream.sparkSession, histories.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def read_generation(spark: SparkSession, model: str, generation: int) -> DataFrame:
    """For each order the row that the latest batch of a generation wrote."""
    rows = spark.read.parquet(f"{model}/generation={generation}")
    cols = [c for c in rows.columns if c not in ("batch_id", "order_id")]
    return rows.groupBy("order_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("s")).select("order_id", "s.*")


def read_model(spark: SparkSession, model: str) -> DataFrame:
    """Current order states."""
    return read_generation(spark, model, spark.read.parquet(model).agg(F.max("generation")).first()[0])


# --- outbox --------------------------------------------------------------------------------------

def relay_outbox(stream: DataFrame, published: str, checkpoint: str) -> StreamingQuery:
    """Publish unsent order-submitted outbox events as they arrive, each with the time it was sent.

    Message and sent time are one row, and the file sink puts a batch in force as a whole, under its number. A run
    that stops at any point therefore publishes nothing twice, and no batch reads what was published before.
    """
    messages = pass_once(msg_ops.outbox_relay(stream), "message_id").withColumn("sent_at", F.current_timestamp())
    return run_available(stream.sparkSession, messages.writeStream.format("parquet").option("path", published), checkpoint)
