"""Writers for the jobs' outputs.

Partitioned writes replace exactly the partitions the job produces (dynamic partition overwrite),
so rerunning a job after a failure leaves one copy of every row and touches no other partition.
Unpartitioned writes never replace anything: they fail if the folder exists. Paths are arguments;
callers pick a location on storage the cluster shares.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. With ``partition_by`` only the partitions present in ``df`` are
    replaced; without it the folder must not exist yet."""
    if partition_by:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may not have been written yet. Only a missing path counts as empty; any other fault
    is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_ingested_commands(ingested: DataFrame, valid_path: str, quarantine_path: str, batch: str) -> None:
    """Valid commands by arrival batch and issue date; commands with a reason to the quarantine table.

    Writing a batch again replaces what it wrote before and leaves other batches alone. Rows of one date meet in
    one task first, so that a date gets one file; adaptive execution splits dates that are too large for that.
    """
    dated = ingested.withColumns({"batch": F.lit(batch), "issue_date": F.to_date("issued_at")}).hint("rebalance", "issue_date")
    write_table(dated.filter(F.col("reason").isNull()).drop("reason"), valid_path, ["batch", "issue_date"])
    write_table(dated.filter(F.col("reason").isNotNull()), quarantine_path, ["batch", "issue_date"])


def write_state_and_events(state: DataFrame, events: DataFrame, path: str, run_id: str) -> None:
    """Order state and its outbox events in one write (one job commit), by run and kind.

    Runs append; writing a run again replaces its rows only. The current state is that of the latest
    run, the outbox holds the events of all runs.
    """
    s = state.select(F.lit("order_state").alias("kind"), F.col("order_id"),
                     F.struct(*state.columns).alias("order_state"),
                     F.lit(None).cast(events.select(F.struct(*events.columns)).schema[0].dataType).alias("event"))
    e = events.select(F.lit("outbox").alias("kind"), F.col("order_id"),
                      F.lit(None).cast(state.select(F.struct(*state.columns)).schema[0].dataType).alias("order_state"),
                      F.struct(*events.columns).alias("event"))
    write_table(s.unionByName(e).withColumn("run_id", F.lit(run_id)), path, ["run_id", "kind"])


def append_audit(lines: DataFrame, path: str, run_id: str) -> None:
    """Append audit lines under this run's id; writing the same run again replaces its lines."""
    write_table(lines.withColumn("run_id", F.lit(run_id)), path, ["run_id"])


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table does not hold yet, so a rerun writes none twice. Returns the
    whole table. Key values are never null, and no two of ``rows`` share them."""
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    before = read_if_present(rows.sparkSession, path, kinds).select(keys)
    rows.join(before, keys, "left_anti").select(rows.columns).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(kinds).parquet(path)


def publish_messages(messages: DataFrame, published_path: str, published_at: str) -> DataFrame:
    """Publish relay messages not yet published (keyed by ``message_id``); returns all published ones."""
    return append_new(messages.withColumn("published_at", F.lit(published_at).cast("timestamp")), published_path, ["message_id"])


def record_sent_times(published: DataFrame, sent_path: str, sent_at: str) -> DataFrame:
    """Record ``sent_at`` for every published message without a sent time; returns all sent times."""
    sent = published.select(F.col("message_id").alias("event_id"), F.lit(sent_at).cast("timestamp").alias("sent_at"))
    return append_new(sent, sent_path, ["event_id"])


def publish_outbox(messages: DataFrame, published_path: str, sent_path: str, sent_at: str) -> DataFrame:
    """Publish relay messages not yet published and record their sent times.

    A run that stops between the two writes loses and repeats nothing: the next one skips what is
    published and records its own time for it. Returns the messages published with this time.
    """
    published = publish_messages(messages, published_path, sent_at)
    record_sent_times(published, sent_path, sent_at)
    return published.filter(F.col("published_at") == F.lit(sent_at).cast("timestamp"))
