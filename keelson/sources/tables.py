"""Declared schemas of the input tables and readers that apply them.

Readers never infer: a schema drift in the files fails the read instead of silently changing a
column type downstream. Only the columns a job selects are read, because Parquet scans prune to
the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "order_commands": (
        "command_id string, order_id string, seq bigint, kind string, customer_id string, "
        "issued_at timestamp, received_at timestamp, currency string, line_id string, "
        "product_id string, quantity int, unit_price decimal(18,4)"
    ),
    "sales_orders": (
        "order_id string, snapshot_date date, customer_id string, currency string, status string, "
        "created_at timestamp, submitted_at timestamp, version bigint"
    ),
    "order_lines": (
        "order_id string, line_id string, product_id string, quantity int, "
        "unit_price decimal(18,4), currency string"
    ),
    "outbox": (
        "event_id string, aggregate_id string, event_type string, occurred_at timestamp, "
        "payload string, created_at timestamp, sent_at timestamp, attempts int"
    ),
    "inbox_messages": (
        "event_id string, event_type string, order_id string, occurred_at timestamp, "
        "received_at timestamp, aggregate_version bigint, content_type string, body string, "
        "nonce string, signature string"
    ),
    "config_layers": (
        "release string, chart string, revision int, action string, strategy string, "
        "rollback_to int, recorded_at timestamp, layer int, source string, path array<string>, "
        "value_json string"
    ),
    "chart_deps": "owner string, name string, constraint string, locked_version string",
    "chart_versions": "name string, version string, published_at timestamp, digest string",
    "request_log": (
        "request_id bigint, ts timestamp, client_ip string, method string, host string, "
        "path string, status int, bytes bigint, latency_ms double"
    ),
    "proxy_routes": "prefix string, upstream string",
    "repo_files": "path string, content binary, modified_at timestamp",
    "tracked_entities": (
        "graph_id string, entity_id string, entity_type string, is_root boolean, key_set boolean, "
        "is_new boolean, is_changed boolean, is_deleted boolean, quantity int, "
        "refs array<struct<target_id:string,navigation:string>>"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All business times are UTC instants; dates, windows and formatted times are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema (in a UTC session)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source needs a folder or a pattern; a single Parquet file, in any store that Spark
    reads, becomes a one-file pattern (``name.parque[t]``) so it can be streamed like a folder of files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if path.endswith("t") and store.exists(place) and store.getFileStatus(place).isFile():
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema, a bounded number of files per
    trigger (back-pressure on the producer side).

    A trigger has a task for every partition of the state, however little it reads; small files are therefore taken together."""
    use_utc(spark)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(stream_path(spark, table_path(base, name)))
    )
