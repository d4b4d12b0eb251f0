"""Jobs that change stored order tables in place: merging, loading under constraints, schema changes and archiving."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import tables as ops
from keelson.operators.constraints import Check, Key, Reference, column_violations, count_refused, load_constrained, not_null
from keelson.operators.erasure import CUSTOMER_TEXTS, erase_customers, touched_rows
from keelson.operators.schema_changes import Change, make_change, rehearse_changes
from keelson.plans.messages import SIGNING_KEY
from keelson.plans.orders import LATEST, PREVIOUS, latest_orders
from keelson.plans.outputs import store
from keelson.session import run_folder
from keelson.sources import read_table
from keelson.stored import StoredTables


@contextmanager
def run_tables(spark: SparkSession, job: str) -> Iterator[StoredTables]:
    """Stored tables for one run of a job, in a namespace that leaves the catalog afterwards."""
    root = run_folder(spark, job)
    tables = StoredTables(spark, f"keelson_{job}_{root[-12:]}", root)
    try:
        yield tables
    finally:
        tables.forget()


def merge_order_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Merge the newer snapshot into the stored orders in place; the counts of inserted, updated and kept rows are written beside them."""
    source = latest_orders(spark, base, LATEST)
    with run_tables(spark, "merge_order_snapshot") as tables:
        tables.create(orders=latest_orders(spark, base, PREVIOUS))
        store("merge_counts", counts=ops.upsert_counts(tables.read("orders"), source))
        tables.replace(orders=ops.upsert(tables.read("orders"), source))
        return tables.snapshot("orders")


#: What the order tables demand of their rows, in the order in which it is reported.
ORDER_CONSTRAINTS = [
    not_null("customer_given", "customer_id"),
    not_null("currency_given", "currency"),
    Check("currency_length", "length(currency) <= 3"),
    Key("orders_key", ("order_id",)),
]
LINE_CONSTRAINTS = [
    not_null("price_given", "unit_price"),
    not_null("quantity_given", "quantity"),
    Check("quantity_positive", "quantity > 0"),
    Check("unit_length", "length(currency) <= 3"),
    Reference("order_exists", ("order_id",), "orders"),
    Key("lines_key", ("order_id", "line_id")),
]


def load_constrained_tables(spark: SparkSession, base: str, order_rules: list = ORDER_CONSTRAINTS, line_rules: list = LINE_CONSTRAINTS) -> DataFrame:
    """Load orders and lines under the constraints given. Returns the refused rows per id; both loaded tables and the
    refused rows themselves are written beside it."""
    orders, bad_orders = load_constrained(latest_orders(spark, base), order_rules)
    loaded = store("constrained_orders", orders=orders, refused_orders=bad_orders)
    lines, bad_lines = load_constrained(read_table(spark, base, "order_lines"), line_rules, loaded)
    loaded |= store("constrained_lines", lines=lines, refused_lines=bad_lines)
    return count_refused(loaded["refused_orders"], "orders", "order_id").unionByName(count_refused(loaded["refused_lines"], "lines", "line_id"))


#: Changes planned for the order tables.
PLANNED_CHANGES = [
    Change("orders", "rename", "customer_id", to="buyer_id"),
    Change("orders", "not_null", "buyer_id"),
    Change("orders", "unique", "order_id"),
    Change("orders", "add", "channel", type="string", default="'web'"),
    Change("orders", "not_null", "channel"),
    Change("orders", "drop", "customer_id"),
    Change("lines", "retype", "quantity", type="tinyint"),
    Change("lines", "primary_key", "line_id"),
    Change("lines", "retype", "product_id", type="bigint"),
    Change("lines", "drop", "currency"),
]


def rehearse_schema_changes(spark: SparkSession, base: str, changes: list[Change] = PLANNED_CHANGES, namespace: str | None = None) -> DataFrame:
    """Try schema changes on copies of the order tables and tell which ones the data refuses.

    The changed tables stay in ``namespace`` if one is given; otherwise theirs leaves the catalog afterwards. A list of its
    tables and columns is written beside the result.
    """
    tables, outcomes = rehearse_changes({"orders": read_table(spark, base, "sales_orders"), "lines": read_table(spark, base, "order_lines")}, changes)
    root = run_folder(spark, "schema_rehearsal")
    stored = StoredTables(spark, namespace or f"keelson_rehearsal_{root[-12:]}", root)
    stored.create(**tables)
    store("rehearsed_columns", columns=stored.describe())
    if namespace is None:
        stored.forget()
    return spark.createDataFrame(outcomes, "step int, table_name string, status string, blocking_rows long")


def evolve_schema(spark: SparkSession, base: str) -> DataFrame:
    """The stored orders with a sales channel, without submission times, with buyers for customers and a shorter version."""
    orders = read_table(spark, base, "sales_orders")
    for change in [Change("orders", "add", "channel", type="string", default="'web'"), Change("orders", "drop", "submitted_at"),
                   Change("orders", "rename", "customer_id", to="buyer_id"), Change("orders", "retype", "version", type="int")]:
        orders = make_change(orders, change)
    return store("evolve_schema", orders=orders)["orders"]


#: Column rules of order lines: column, name of the rule, condition.
LINE_RULES = [(c, "not_null", f"{c} is not null") for c in ("order_id", "line_id", "product_id", "quantity", "unit_price", "currency")] + [
    ("quantity", "check", "quantity > 0"),
    ("unit_price", "check", "unit_price >= 0"),
    ("line_id", "length", "length(line_id) <= 50"),
    ("product_id", "length", "length(product_id) <= 50"),
    ("currency", "enum", "currency in ('CNY', 'USD', 'EUR', 'GBP', 'JPY')"),
    ("quantity", "unsigned", "quantity between 0 and 255"),
]


def check_columns(spark: SparkSession, base: str, rules: list[tuple[str, str, str]] = LINE_RULES) -> DataFrame:
    return column_violations(read_table(spark, base, "order_lines"), "line_id", rules)


#: Moves old finished orders with their lines out of the live tables. The new versions of all four tables are written
#: first; the switches then put them in force together.
ARCHIVE_SCRIPT = """
BEGIN
  DECLARE cut_off TIMESTAMP;
  DECLARE orders_due BIGINT DEFAULT 0;
  SET cut_off = (SELECT CAST(date_sub(max(snapshot_date), {days}) AS TIMESTAMP) FROM {ns}.orders);
  SET orders_due = (SELECT count(*) FROM {ns}.orders WHERE status IN ('Submitted', 'Cancelled') AND created_at < cut_off);
  IF orders_due > 0 THEN
    INSERT OVERWRITE DIRECTORY '{new}/archived_orders' USING parquet
      SELECT * FROM {ns}.orders WHERE status IN ('Submitted', 'Cancelled') AND created_at < cut_off;
    INSERT OVERWRITE DIRECTORY '{new}/orders' USING parquet
      SELECT * FROM {ns}.orders WHERE NOT coalesce(status IN ('Submitted', 'Cancelled') AND created_at < cut_off, false);
    INSERT OVERWRITE DIRECTORY '{new}/archived_lines' USING parquet
      SELECT l.* FROM {ns}.lines l LEFT SEMI JOIN parquet.`{new}/archived_orders` o ON l.order_id = o.order_id;
    INSERT OVERWRITE DIRECTORY '{new}/lines' USING parquet
      SELECT l.* FROM {ns}.lines l LEFT ANTI JOIN parquet.`{new}/archived_orders` o ON l.order_id = o.order_id;
    {switches};
  END IF;
  SELECT trunc(o.created_at, 'MM') AS month, count(*) AS orders, coalesce(sum(l.n), 0) AS lines
  FROM {ns}.archived_orders o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM {ns}.archived_lines WHERE run = '{version}' GROUP BY order_id) l ON l.order_id = o.order_id
  WHERE o.run = '{version}'
  GROUP BY ALL;
END
"""


def run_archive(tables: StoredTables, days: int = 90) -> DataFrame:
    """Archive orders created over ``days`` days before the latest snapshot; returns what moved per month."""
    version = tables.new_version()
    switches = tables.switches(version, ["orders", "lines"], ["archived_orders", "archived_lines"])
    return tables.spark.sql(ARCHIVE_SCRIPT.format(
        days=days, ns=tables.namespace, new=f"{tables.root}/{version}", version=version, switches=";\n    ".join(switches)))


def create_live_tables(tables: StoredTables, orders: DataFrame, lines: DataFrame) -> None:
    """Live order tables with empty archives."""
    tables.create(orders=orders, lines=lines)
    tables.create_log("archived_orders", orders)
    tables.create_log("archived_lines", lines)


def archive_old_orders(spark: SparkSession, base: str) -> DataFrame:
    """Archive the old finished orders of the latest snapshot in the table."""
    orders = read_table(spark, base, "sales_orders")
    newest = orders.groupBy().agg({"snapshot_date": "max"}).toDF("snapshot_date")
    with run_tables(spark, "archive_old_orders") as tables:
        create_live_tables(tables, orders.join(newest, "snapshot_date", "left_semi"), read_table(spark, base, "order_lines"))
        return store("archived_months", months=run_archive(tables))["months"]


def erase_customer(spark: SparkSession, base: str, customers: tuple[str, ...] = ("cus_7e3a90c1",)) -> DataFrame:
    """Erase customers from stored copies of all tables that name them; returns the rows touched."""
    with run_tables(spark, "erase_customer") as tables:
        tables.create(**{name: read_table(spark, base, name) for name in CUSTOMER_TEXTS})
        touched = store("erased_rows", rows=touched_rows(tables, list(customers)))["rows"]
        erase_customers(tables, list(customers), SIGNING_KEY, touched)
    return touched


def customer_order_count_function(spark: SparkSession, base: str, day: str = LATEST) -> DataFrame:
    """Store a SQL function that counts a customer's submitted orders, call it for every customer, then drop it.

    Spark puts the function's body into the query and turns the subquery into a join on the customer.
    """
    with run_tables(spark, "order_count_function") as tables:
        tables.create(orders=latest_orders(spark, base, day))
        name = f"{tables.namespace}.submitted_orders"
        spark.sql(f"""CREATE FUNCTION {name}(customer STRING) RETURNS BIGINT
            RETURN (SELECT count(*) FROM {tables.namespace}.orders WHERE customer_id = customer AND status = 'Submitted')""")
        try:
            counts = spark.sql(f"""SELECT customer_id, {name}(customer_id) AS submitted_orders
                FROM (SELECT DISTINCT customer_id FROM {tables.namespace}.orders WHERE customer_id IS NOT NULL)""")
            return store("customer_order_counts", counts=counts)["counts"]
        finally:
            spark.sql(f"DROP FUNCTION {name}")


EVOLVE_SCHEMA_SQL = """
SELECT order_id, snapshot_date, customer_id AS buyer_id, currency, status, created_at,
       TRY_CAST(version AS INTEGER) AS version, 'web' AS channel
FROM sales_orders
"""

CHECK_COLUMNS_SQL = """
WITH v AS (
  SELECT line_id, 'order_id' AS column_name, 'not_null' AS rule FROM order_lines WHERE order_id IS NULL
  UNION ALL SELECT line_id, 'line_id', 'not_null' FROM order_lines WHERE line_id IS NULL
  UNION ALL SELECT line_id, 'product_id', 'not_null' FROM order_lines WHERE product_id IS NULL
  UNION ALL SELECT line_id, 'quantity', 'not_null' FROM order_lines WHERE quantity IS NULL
  UNION ALL SELECT line_id, 'unit_price', 'not_null' FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT line_id, 'currency', 'not_null' FROM order_lines WHERE currency IS NULL
  UNION ALL SELECT line_id, 'quantity', 'check' FROM order_lines WHERE NOT (quantity > 0)
  UNION ALL SELECT line_id, 'unit_price', 'check' FROM order_lines WHERE NOT (unit_price >= 0)
  UNION ALL SELECT line_id, 'line_id', 'length' FROM order_lines WHERE length(line_id) > 50
  UNION ALL SELECT line_id, 'product_id', 'length' FROM order_lines WHERE length(product_id) > 50
  UNION ALL SELECT line_id, 'currency', 'enum' FROM order_lines WHERE currency NOT IN ('CNY', 'USD', 'EUR', 'GBP', 'JPY')
  UNION ALL SELECT line_id, 'quantity', 'unsigned' FROM order_lines WHERE quantity < 0 OR quantity > 255
)
SELECT DISTINCT line_id, column_name, rule FROM v
"""

MERGE_ORDER_SNAPSHOT_SQL = f"""
SELECT * FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'
UNION ALL
SELECT * FROM sales_orders WHERE snapshot_date = DATE '{PREVIOUS}'
  AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE snapshot_date = DATE '{LATEST}')
"""

CUSTOMER_ORDER_COUNT_FUNCTION_SQL = f"""
SELECT c.customer_id, count(s.order_id)::BIGINT AS submitted_orders
FROM (SELECT DISTINCT customer_id FROM sales_orders WHERE snapshot_date = DATE '{LATEST}' AND customer_id IS NOT NULL) c
LEFT JOIN sales_orders s ON s.customer_id = c.customer_id AND s.status = 'Submitted' AND s.snapshot_date = DATE '{LATEST}'
GROUP BY c.customer_id
"""

LOAD_CONSTRAINED_TABLES_SQL = f"""
WITH orders_in AS (SELECT * FROM sales_orders WHERE snapshot_date = DATE '{LATEST}'),
orders_judged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_given' WHEN currency IS NULL THEN 'currency_given'
                 WHEN length(currency) > 3 THEN 'currency_length' END AS bad FROM orders_in),
orders_keyed AS (SELECT *, row_number() OVER (PARTITION BY order_id, bad IS NULL) AS n FROM orders_judged),
loaded AS (SELECT order_id FROM orders_keyed WHERE bad IS NULL AND n = 1),
lines_judged AS (
  SELECT *, CASE WHEN unit_price IS NULL THEN 'price_given' WHEN quantity IS NULL THEN 'quantity_given'
                 WHEN quantity <= 0 THEN 'quantity_positive' WHEN length(currency) > 3 THEN 'unit_length'
                 WHEN order_id NOT IN (SELECT order_id FROM loaded) THEN 'order_exists' END AS bad FROM order_lines),
lines_keyed AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_id, bad IS NULL) AS n FROM lines_judged)
SELECT 'orders' AS table_name, order_id AS id, coalesce(bad, 'orders_key') AS constraint_name, count(*)::BIGINT AS rows
FROM orders_keyed WHERE bad IS NOT NULL OR n > 1 GROUP BY ALL
UNION ALL
SELECT 'lines', line_id, coalesce(bad, 'lines_key'), count(*)::BIGINT FROM lines_keyed WHERE bad IS NOT NULL OR n > 1 GROUP BY ALL
"""

ARCHIVE_OLD_ORDERS_SQL = """
WITH newest AS (SELECT max(snapshot_date) AS day FROM sales_orders),
moved AS (
  SELECT order_id, created_at FROM sales_orders, newest
  WHERE snapshot_date = day AND status IN ('Submitted', 'Cancelled') AND created_at < (day - INTERVAL 90 DAY)),
sizes AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT date_trunc('month', created_at)::DATE AS month, count(*)::BIGINT AS orders, coalesce(sum(n), 0)::BIGINT AS lines
FROM moved LEFT JOIN sizes USING (order_id) GROUP BY 1
"""
