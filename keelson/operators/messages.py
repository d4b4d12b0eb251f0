"""Messages received from the bus and events waiting in the outbox.

Payload parsing, signatures and de-duplication are narrow expressions; only the jobs that relate
messages to each other (nonce reuse, saga outcomes, reconciliation) shuffle, each on its own key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.digest import hmac_sha256_hex, sha256_hex, truncate_hex
from keelson.functions.jsonx import (
    field_ignore_case,
    has_duplicate_names,
    is_json_null_literal,
    is_valid_json,
    parse_variant,
    starts_object,
    typed_field,
    value_types,
)
from keelson.operators.lookups import translate_codes

PROFILE = "CustomerProfileSubmitted"
STATUS_CHANGE = "OrderStatusChangeRequested"


def dedup_events(messages: DataFrame, key: str = "event_id", order_by: str = "received_at") -> DataFrame:
    """First delivery of every event (at-least-once delivery repeats events)."""
    w = Window.partitionBy(key).orderBy(F.col(order_by), F.col("body") if "body" in messages.columns else F.col(order_by))
    return messages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def ingest_json_strict(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed profile columns, or a quarantine reason: ``invalid_json``, ``not_object``, ``duplicate_key``.

    Property names match exactly; a field of the wrong type is null.
    """
    body = F.col("body")
    reason = (
        F.when(~is_valid_json(body), F.lit("invalid_json"))
        .when(~starts_object(body), F.lit("not_object"))
        .when(has_duplicate_names(body), F.lit("duplicate_key"))
    )
    v = parse_variant(body)
    ok = F.col("reason").isNull()
    fields = {
        "customer_id": typed_field(v, "customerId", "string", "STRING"),
        "name": typed_field(v, "name", "string", "STRING"),
        "email": typed_field(v, "email", "string", "STRING"),
        "tags": F.when(
            F.schema_of_variant(F.variant_get(v, "$.tags", "variant")).isin("ARRAY<STRING>", "ARRAY<VOID>"),
            F.try_variant_get(v, "$.tags", "array<string>"),
        ),
    }
    return messages.filter(F.col("event_type") == PROFILE).withColumn("reason", reason).select(
        "event_id",
        "received_at",
        *[F.when(ok, e).alias(n) for n, e in fields.items()],
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
        *keep,
    )


DEFAULT_TAGS = ["existing"]


def ingest_json_populate(messages: DataFrame, default_tags: list[str] | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles with property names matched ignoring case; incoming tags append to the defaults.

    Reasons: ``invalid_json``, ``null_payload`` (the literal null), ``not_object`` and
    ``duplicate_key`` (a name repeated in one object, ignoring case).
    """
    defaults = default_tags if default_tags is not None else DEFAULT_TAGS
    body = F.col("body")
    reason = (
        F.when(~is_valid_json(body, ignore_case=True), F.lit("invalid_json"))
        .when(is_json_null_literal(body), F.lit("null_payload"))
        .when(~starts_object(body), F.lit("not_object"))
        .when(has_duplicate_names(body, ignore_case=True), F.lit("duplicate_key"))
    )
    m = F.from_json(body, "map<string,string>")
    incoming = F.from_json(field_ignore_case(m, "tags"), "array<string>")
    tags = F.concat(F.array(*[F.lit(t) for t in defaults]).cast("array<string>"),
                    F.coalesce(incoming, F.array().cast("array<string>")))
    ok = F.col("reason").isNull()
    return messages.filter(F.col("event_type") == PROFILE).withColumn("reason", reason).select(
        "event_id",
        "received_at",
        F.when(ok, field_ignore_case(m, "customerId")).alias("customer_id"),
        F.when(ok, field_ignore_case(m, "name")).alias("name"),
        F.when(ok, field_ignore_case(m, "email")).alias("email"),
        F.when(ok, tags).alias("tags"),
        "reason",
        *keep,
    )


# Two optionally signed integers around one comma; \z (not $) so a trailing carriage return fails.
_INT_PAIR = r"^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\z"


def ingest_int_pairs(messages: DataFrame, content_type: str = "text/csv", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per uploaded line with its two 32-bit integers, or ``ok`` false.

    A line splits at its first comma; a second comma, an empty side or a value beyond the
    32-bit range rejects it. ``text`` keeps the raw line for the quarantine table.
    """
    lines = messages.filter(F.col("content_type") == content_type).select(
        "event_id", "received_at", *keep, F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "text")
    )
    a = F.regexp_extract("text", _INT_PAIR, 1).try_cast("int")
    b = F.regexp_extract("text", _INT_PAIR, 2).try_cast("int")
    ok = F.col("text").rlike(_INT_PAIR) & a.isNotNull() & b.isNotNull()
    return lines.select(
        "event_id",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(ok, a).alias("a"),
        F.when(ok, b).alias("b"),
        ok.alias("ok"),
        "text",
        *keep,
    )


STOCK_COUNT = "StockCountUploaded"


def stock_count_lines(messages: DataFrame) -> DataFrame:
    """Lines of the uploaded stock counts (``a`` product, ``b`` quantity), each upload once, as first received."""
    uploads = messages.filter(F.col("event_type") == STOCK_COUNT).select(
        "event_id", "occurred_at", "received_at", "content_type", "body")
    return ingest_int_pairs(dedup_events(uploads), keep=("occurred_at",))


def apply_stock_counts(lines: DataFrame) -> DataFrame:
    """Stock per product after all uploads without a bad line; the latest line of a product counts.

    Uploads apply by ``occurred_at``, then ``event_id``; one with any bad line changes nothing.
    """
    rejected = lines.filter(~F.col("ok")).select("event_id").distinct()
    last = F.max_by(F.struct("b", "event_id", "occurred_at"), F.struct("occurred_at", "event_id", "line_no"))
    stock = lines.join(rejected, "event_id", "left_anti").groupBy("a").agg(last.alias("last"))
    return stock.select(F.col("a").alias("product"), F.col("last.b").alias("quantity"), "last.event_id",
                        F.col("last.occurred_at").alias("counted_at"))


_FIELDS = "event_id string, event_type string, occurred_at timestamp, path array<string>, json_type string"


def _field_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [[{"path": list(path), "json_type": kind} for path, kind in value_types(text)] for text in pdf.pop("body")]
        rows = pdf.assign(found=found).explode("found", ignore_index=True)
        yield pd.concat([rows.drop(columns="found"), pd.DataFrame(rows["found"].tolist(), columns=["path", "json_type"])], axis=1)


def profile_message_fields(messages: DataFrame, content_type: str = "application/json") -> DataFrame:
    """Fields of message bodies per event type: path, JSON type, number of messages and when they were seen.

    List elements add ``[]`` to the path; bodies that are not JSON count under the empty path as ``invalid``.
    Copies of a message are merged first, which also spreads a common field over many tasks.
    """
    bodies = messages.filter(F.col("content_type") == content_type).select("event_id", "event_type", "occurred_at", "body")
    field = ["event_type", "path", "json_type"]
    each = bodies.mapInPandas(_field_batches, _FIELDS).groupBy(*field, "event_id").agg(
        F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"))
    return each.groupBy(*field).agg(
        F.count(F.lit(1)).alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def fingerprint_messages(messages: DataFrame) -> DataFrame:
    """``sha256:``-tagged digest of every body's UTF-8 bytes, exactly as stored."""
    return messages.select(
        "event_id", "received_at", F.concat(F.lit("sha256:"), sha256_hex("body")).alias("digest")
    )


def signed_text(nonce: str = "nonce", body: str = "body") -> Column:
    return F.concat(F.col(nonce), F.lit("\n"), F.col(body))


def sign_messages(messages: DataFrame, key: bytes, bits: int = 256) -> DataFrame:
    """Leftmost ``bits`` of HMAC-SHA-256 over ``nonce + "\\n" + body``, lowercase hex."""
    return messages.select(
        "event_id", "received_at", truncate_hex(hmac_sha256_hex(signed_text(), key), bits).alias("tag")
    )


def tag_matches(key: bytes) -> Column:
    expected = hmac_sha256_hex(signed_text(), key)
    return F.coalesce(F.lower(F.col("signature")) == expected, F.lit(False))


def verify_message_tags(messages: DataFrame, key: bytes) -> DataFrame:
    """Offline audit: ``valid`` is false for a missing or tampered tag."""
    return messages.select("event_id", "received_at", tag_matches(key).alias("valid"))


def replay_guard(messages: DataFrame, key: bytes, max_age_minutes: int = 15) -> DataFrame:
    """Reject bad tags, stale messages and reused nonces, judging rows in arrival order.

    A nonce counts as used once it appeared on an earlier-arriving row with a good tag.
    """
    good = tag_matches(key)
    stale = F.col("received_at") > F.col("occurred_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_age_minutes))
    w = (
        Window.partitionBy("nonce")
        .orderBy("received_at", "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_before = F.coalesce(F.max(F.col("_good").cast("int")).over(w), F.lit(0)) == 1
    reason = (
        F.when(~F.col("_good"), F.lit("bad_tag"))
        .when(stale, F.lit("stale"))
        .when(seen_before, F.lit("reused_nonce"))
    )
    return (
        messages.withColumn("_good", good)
        .withColumn("reason", reason)
        .select(
            "event_id",
            "received_at",
            F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            "reason",
        )
    )


# External order status codes and the local statuses they map to (compared trimmed, ignoring case).
STATUS_CODES = {"submitted": "Submitted", "cancelled": "Cancelled"}


def status_mapping(spark, mapping: dict[str, str] | None = None) -> DataFrame:
    """The status codes as a DataFrame ``(code, local)``, broadcast because they come from a dict."""
    return F.broadcast(spark.createDataFrame(sorted((mapping or STATUS_CODES).items()), "code string, local string"))


def status_requests(messages: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Status change requests, once per event, with the requested status text and its local status."""
    reqs = dedup_events(messages.filter(F.col("event_type") == STATUS_CHANGE)).withColumn(
        "external", F.get_json_object("body", "$.status"))
    return translate_codes(reqs, status_mapping(messages.sparkSession, mapping), "external")


def translate_status_codes(messages: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Every distinct external status value, its local status (or null) and how many events carry it."""
    reqs = messages.filter(F.col("event_type") == STATUS_CHANGE).select(
        "event_id", F.get_json_object("body", "$.status").alias("external")
    )
    counts = (
        reqs.filter(F.col("external").isNotNull())
        .groupBy("external")
        .agg(F.count_distinct("event_id").alias("messages"))
    )
    return translate_codes(counts, status_mapping(messages.sparkSession, mapping), "external").select(
        "external", "local", "messages")


def lookup_request_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Each status change request with the stored order it names, or ``found`` false."""
    reqs = status_requests(messages).select("event_id", "order_id")
    dim = orders.select("order_id", "status", "version", F.lit(True).alias("found"))
    return reqs.join(dim, "order_id", "left").select(
        "event_id", "order_id", F.coalesce("found", F.lit(False)).alias("found"), "status", "version"
    )


def outbox_relay(outbox: DataFrame, event_type: str = "OrderSubmitted") -> DataFrame:
    """Integration messages for unsent events; ``message_id`` is the event id, so retries repeat it."""
    p = F.col("payload")
    return outbox.filter(F.col("sent_at").isNull() & (F.col("event_type") == event_type)).select(
        F.col("event_id").alias("message_id"),
        F.col("aggregate_id").alias("order_id"),
        F.get_json_object(p, "$.customerId").alias("customer_id"),
        F.get_json_object(p, "$.total.amount").try_cast("decimal(18,2)").alias("total_amount"),
        F.get_json_object(p, "$.total.currency").alias("currency"),
        "occurred_at",
    )


def expired_outbox_events(outbox: DataFrame, as_of: str, minutes: int = 5) -> DataFrame:
    """Unsent events whose age at ``as_of`` is at least ``minutes``."""
    clock = F.lit(as_of).cast("timestamp")
    age = F.unix_micros(clock) - F.unix_micros(F.col("created_at"))
    return outbox.filter(
        F.col("sent_at").isNull() & (clock >= F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
    ).select("event_id", "created_at", "attempts", F.floor(age / 1_000_000).cast("bigint").alias("age_seconds"))


def inbox_to_outbox_reconcile(outbox: DataFrame, messages: DataFrame, event_type: str = "OrderSubmitted") -> DataFrame:
    """delivered, unsent, lost or unrecorded per event id, with the number of deliveries."""
    out = outbox.filter(F.col("event_type") == event_type).select(
        "event_id", F.col("sent_at").isNotNull().alias("_sent"), F.lit(True).alias("_out")
    )
    inb = (
        messages.filter(F.col("event_type") == event_type)
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    j = out.join(inb, "event_id", "full")
    received = F.col("deliveries").isNotNull()
    sent = F.coalesce(F.col("_sent"), F.lit(False))
    status = (
        F.when(sent & received, F.lit("delivered"))
        .when(received, F.lit("unrecorded"))
        .when(sent, F.lit("lost"))
        .otherwise(F.lit("unsent"))
    )
    return j.select("event_id", status.alias("status"), F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"))


def clean_profile_names(profiles: DataFrame) -> DataFrame:
    """Upper-cased names with Unicode white space trimmed; blank or null names are rejected."""
    from keelson.functions.text import blank_to_null

    clean = F.upper(blank_to_null("name"))
    return profiles.filter(F.col("reason").isNull()).select(
        "event_id", "received_at", clean.alias("clean_name"), clean.isNotNull().alias("ok"))


def merge_profile_tags(profiles: DataFrame, sep: str = ";") -> DataFrame:
    """Each customer's tag lists concatenated in arrival order (received_at, event_id)."""
    accepted = profiles.filter(F.col("reason").isNull() & F.col("customer_id").isNotNull())
    merged = accepted.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("received_at", "event_id", "tags"))).alias("_p"))
    tags = F.flatten(F.transform("_p", lambda x: x["tags"]))
    return merged.select("customer_id", tags.alias("tags")).withColumn("tags_text", F.array_join("tags", sep))


SUBMITTED = "OrderSubmitted"
RESERVED = "InventoryReserved"
FAILED = "InventoryReservationFailed"


def saga_status(messages: DataFrame, timeout_minutes: int = 60) -> DataFrame:
    """Pair each order's first submission with its earliest inventory outcome within the timeout.

    completed (reserved), compensate (failed; wins ties) or timed_out. Messages without an order
    id cannot be paired and are left out.
    """
    cols = [c for c in ("event_id", "event_type", "order_id", "occurred_at", "received_at", "body") if c in messages.columns]
    m = dedup_events(messages.select(*cols)).filter(F.col("order_id").isNotNull())
    subs = m.filter(F.col("event_type") == SUBMITTED).groupBy("order_id").agg(
        F.min("occurred_at").alias("submitted_at"))
    outs = m.filter(F.col("event_type").isin(RESERVED, FAILED)).select(
        F.col("order_id").alias("_oid"), F.col("occurred_at").alias("outcome_at"),
        (F.col("event_type") == FAILED).alias("_failed"))
    window_end = F.col("submitted_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(timeout_minutes))
    cond = (subs.order_id == outs._oid) & (outs.outcome_at >= subs.submitted_at) & (outs.outcome_at <= window_end)
    j = subs.join(outs, cond, "left")
    first = j.groupBy("order_id", "submitted_at").agg(
        F.min_by(F.struct("outcome_at", "_failed"), F.struct("outcome_at", ~F.col("_failed"))).alias("o"))
    status = (
        F.when(F.col("o.outcome_at").isNull(), F.lit("timed_out"))
        .when(F.col("o._failed"), F.lit("compensate"))
        .otherwise(F.lit("completed"))
    )
    return first.select("order_id", "submitted_at", status.alias("status"), F.col("o.outcome_at").alias("outcome_at"))


def terminal_sagas(sagas: DataFrame) -> DataFrame:
    return sagas.filter(F.col("status").isin("completed", "compensate"))


def compensate_failed_orders(sagas: DataFrame, messages: DataFrame) -> DataFrame:
    """Commands that undo orders without a reservation in time: cancel the order, and release stock that was
    reserved for it too late or beside a failure."""
    reason = F.when(F.col("status") == "compensate", F.lit("reservation_failed")).otherwise(F.lit("timed_out"))
    failed = sagas.filter(F.col("status").isin("compensate", "timed_out")).select("order_id", reason.alias("reason"))
    held = messages.filter((F.col("event_type") == RESERVED) & F.col("order_id").isNotNull()).select(
        "order_id", F.lit(True).alias("held")).distinct()
    actions = F.when(F.col("held"), F.array(F.lit("cancel_order"), F.lit("release_stock"))).otherwise(F.array(F.lit("cancel_order")))
    return failed.join(held, "order_id", "left").select("order_id", F.explode(actions).alias("action"), "reason")


def saga_outcome_latency(sagas: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Sagas, time-outs and exact latency percentiles per day of submission.

    A percentile is the smallest latency that so many percent of the day's latencies do not exceed.
    Latencies are counted by whole seconds first; only the seconds that hold a percentile are then put in
    order, so no task sorts a whole day.
    """
    micros = F.unix_micros("outcome_at") - F.unix_micros("submitted_at")
    rows = sagas.select(F.to_date("submitted_at").alias("day"), (F.col("status") == "timed_out").alias("late"), micros.alias("micros"))
    rows = rows.withColumn("second", F.floor(F.col("micros") / 1_000_000))
    days = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("sagas"), F.count_if("late").alias("timed_out"), (F.max("micros") / 1_000_000).alias("max_seconds"))
    by_day = Window.partitionBy("day")
    counts = rows.filter("micros is not null").groupBy("day", "second").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumns({"upto": F.sum("n").over(by_day.orderBy("second")), "total": F.sum("n").over(by_day)})
    rank = F.expr("(total * percent + 99) div 100")
    wanted = counts.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents]))).select(
        "day", "second", "percent", (rank - F.col("upto") + F.col("n")).alias("place"), "n").filter("place between 1 and n")
    near = rows.join(wanted.select("day", "second").distinct(), ["day", "second"], "left_semi")
    placed = near.select("day", "second", "micros", F.row_number().over(
        Window.partitionBy("day", "second").orderBy("micros")).alias("place"))
    found = placed.join(wanted, ["day", "second", "place"]).groupBy("day").agg(*[
        F.max(F.when(F.col("percent") == p, F.col("micros") / 1_000_000)).alias(f"p{p}_seconds") for p in percents])
    return days.join(found, "day", "left").select(
        "day", "sagas", "timed_out", (F.col("timed_out") / F.col("sagas")).alias("timed_out_share"),
        *[f"p{p}_seconds" for p in percents], "max_seconds")
