"""Erasing customers from stored tables while orders keep their figures."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.digest import hmac_sha256_hex
from keelson.operators.messages import PROFILE, signed_text, tag_matches
from keelson.stored import StoredTables

#: Where customers are named: a table's text columns, or the field of an array's elements.
CUSTOMER_TEXTS = {
    "order_commands": ("customer_id",),
    "sales_orders": ("customer_id",),
    "outbox": ("payload",),
    "inbox_messages": ("body",),
    "tracked_entities": ("entity_id", "refs.target_id"),
}


def _id_pattern(customers: list[str]) -> str:
    """The ids as whole words: no ASCII letter, digit or underscore next to them."""
    return rf"(?<![A-Za-z0-9_])(?:{'|'.join(re.escape(c) for c in customers)})(?![A-Za-z0-9_])"


def _names(place: str, pattern: str) -> Column:
    column, _, field = place.partition(".")
    found = F.exists(column, lambda e: F.coalesce(e[field].rlike(pattern), F.lit(False))) if field else F.col(column).rlike(pattern)
    return F.coalesce(found, F.lit(False))


def erasure_action(table: str, customers: list[str]) -> Column:
    """What erasing does to a row: ``deleted`` for profiles of the customers, ``changed`` for other rows that name them,
    else null."""
    named = reduce(lambda a, b: a | b, [_names(place, _id_pattern(customers)) for place in CUSTOMER_TEXTS[table]])
    changed = F.when(named, F.lit("changed"))
    return F.when(named & (F.col("event_type") == PROFILE), F.lit("deleted")).otherwise(changed) if table == "inbox_messages" else changed


def erased_rows(table: str, rows: DataFrame, stand_ins: dict[str, str], key: bytes) -> DataFrame:
    """The table without the customers: their profiles go, elsewhere a stand-in takes the place of each id. A changed message
    is signed again if its tag was valid."""

    def replaced(text: Column) -> Column:
        return reduce(lambda t, pair: F.regexp_replace(t, _id_pattern([pair[0]]), pair[1]), stand_ins.items(), text)

    action = erasure_action(table, list(stand_ins))
    kept = rows.withColumn("_action", action).filter(~F.col("_action").eqNullSafe("deleted"))
    if table == "inbox_messages":
        kept = kept.withColumn("_sign", F.col("_action").isNotNull() & tag_matches(key))
    for place in CUSTOMER_TEXTS[table]:
        column, _, field = place.partition(".")
        kept = kept.withColumn(column, F.transform(column, lambda e: e.withField(field, replaced(e[field]))) if field else replaced(F.col(column)))
    if table == "inbox_messages":
        kept = kept.withColumn("signature", F.when(F.col("_sign"), hmac_sha256_hex(signed_text(), key)).otherwise(F.col("signature")))
    return kept.select(rows.columns)


def touched_rows(tables: StoredTables, customers: list[str]) -> DataFrame:
    """Rows that name the customers, counted per table, id (the table's first column) and action."""
    parts = []
    for name in CUSTOMER_TEXTS:
        rows = tables.read(name)
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("id"), erasure_action(name, customers).alias("action")))
    return reduce(DataFrame.unionByName, parts).filter("action is not null").groupBy("table_name", "id", "action").agg(F.count(F.lit(1)).alias("rows"))


def erase_customers(tables: StoredTables, customers: list[str], key: bytes, touched: DataFrame) -> None:
    """Erase customers from the stored tables that ``touched`` lists, in one commit.

    Stand-ins are random and kept nowhere, so no id can be worked out from them. All new tables are written before the first
    one is switched; a run that stops between two switches is finished when the tables are opened again. Old versions that
    ``tables`` wrote itself are deleted; those of earlier runs still hold the customers until the storage's owner deletes them.
    """
    stand_ins = {c: f"erased_{uuid.uuid4().hex}" for c in customers}
    names = [row.table_name for row in touched.select("table_name").distinct().collect()]
    if names:
        tables.replace(**{name: erased_rows(name, tables.read(name), stand_ins, key) for name in names})
    left = touched_rows(tables, customers).first()
    if left:
        raise RuntimeError(f"{left.table_name} still names an erased customer in {left.id}")
    tables.purge()
