"""Changes to the columns of tables, given by the caller: making them, and trying them on the data first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Change:
    """One change to ``table``.

    ``kind`` is add (``column`` of ``type`` with the SQL value ``default``), drop, rename (to ``to``), retype (to ``type``),
    not_null, unique or primary_key. The last two take several columns separated by commas.
    """

    table: str
    kind: str
    column: str
    to: str | None = None
    type: str | None = None
    default: str = "null"

    @property
    def columns(self) -> list[str]:
        return [c.strip() for c in self.column.split(",")]


def make_change(rows: DataFrame, change: Change) -> DataFrame:
    """The table after a change. Values that a new type can't hold become null; constraints change no row."""
    if change.kind == "add":
        return rows.withColumn(change.column, F.expr(change.default).cast(change.type))
    if change.kind == "drop":
        return rows.drop(change.column)
    if change.kind == "rename":
        return rows.withColumnRenamed(change.column, change.to)
    if change.kind == "retype":
        return rows.withColumn(change.column, F.col(change.column).try_cast(change.type))
    if change.kind in ("not_null", "unique", "primary_key"):
        return rows
    raise ValueError(f"unknown kind of change: {change.kind}")


def is_possible(rows: DataFrame, change: Change) -> bool:
    """Whether the table has the columns that the change names, and lacks the one that it makes."""
    made = change.column if change.kind == "add" else change.to
    named = [] if change.kind == "add" else change.columns
    return set(named) <= set(rows.columns) and made not in rows.columns


def blocking_rows(rows: DataFrame, change: Change) -> int:
    """Rows that stand in the way of a change, copies included: a null where none may be, a value that the new
    type can't hold, or a key that another row has too."""
    some_null = F.lit(False)
    for c in change.columns if change.kind != "add" else []:
        some_null |= F.col(c).isNull()
    if change.kind == "not_null":
        return rows.where(some_null).count()
    if change.kind == "retype":
        return rows.where(F.col(change.column).isNotNull() & F.col(change.column).try_cast(change.type).isNull()).count()
    if change.kind in ("unique", "primary_key"):
        keys = rows.groupBy(*change.columns).agg(F.count("*").alias("n"))
        blocked = some_null | (F.col("n") > 1) if change.kind == "primary_key" else ~some_null & (F.col("n") > 1)
        return keys.where(blocked).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return 0


def rehearse_changes(tables: dict[str, DataFrame], changes: list[Change]) -> tuple[dict[str, DataFrame], list[tuple[int, str, str, int | None]]]:
    """Try changes in order, each on what the earlier ones left.

    Returns the changed tables and a row (step, table, status, blocking rows) per change: applied; blocked if rows stand in
    its way; or impossible if the table has not the columns for it. Only applied changes take effect.
    """
    tables, outcomes = dict(tables), []
    for step, change in enumerate(changes, 1):
        rows = tables[change.table]
        if not is_possible(rows, change):
            outcomes.append((step, change.table, "impossible", None))
            continue
        blocked = blocking_rows(rows, change)
        outcomes.append((step, change.table, "blocked" if blocked else "applied", blocked))
        if not blocked:
            tables[change.table] = make_change(rows, change)
    return tables, outcomes
