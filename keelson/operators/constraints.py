"""Constraints that a caller declares for a table, and what a load under them accepts and refuses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.rules import first_failure


@dataclass(frozen=True)
class Check:
    """A condition in SQL. As in a database, a row for which it is unknown (null) passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class Reference:
    """``columns`` must hold values of the same columns in another table; a null passes."""

    name: str
    columns: tuple[str, ...]
    table: str


@dataclass(frozen=True)
class Key:
    """No two rows share ``columns``, and none of them is null."""

    name: str
    columns: tuple[str, ...]


def not_null(name: str, column: str) -> Check:
    return Check(name, f"`{column}` is not null")


def load_constrained(rows: DataFrame, constraints: list[Check | Reference | Key], others: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that a table with these constraints accepts and those refused.

    Refused rows also have ``constraint_name``, the first constraint in the given order that they break. ``others`` holds
    the tables that references name. Keys are judged last, among the rows that pass everything else, so
    a refused row takes no key; of several rows with one key the first in column order is accepted.
    """
    broken, judged = [], rows
    for n, rule in enumerate(constraints):
        if isinstance(rule, Check):
            broken.append((~F.expr(rule.condition), rule.name))
        elif isinstance(rule, Reference):
            known = others[rule.table].select(*[F.col(c).alias(f"_{n}_{c}") for c in rule.columns]).distinct().withColumn(f"_{n}", F.lit(True))
            same = F.lit(True)
            for c in rule.columns:
                same &= F.col(c) == F.col(f"_{n}_{c}")
            judged = judged.join(known, same, "left")
            given = F.lit(True)
            for c in rule.columns:
                given &= F.col(c).isNotNull()
            broken.append((given & F.col(f"_{n}").isNull(), rule.name))
    judged = judged.withColumn("constraint_name", first_failure(broken)).select(*rows.columns, "constraint_name")
    for rule in constraints:
        if isinstance(rule, Key):
            # Refused rows stand in a group of their own per key and are left as they are.
            place = F.row_number().over(Window.partitionBy(F.col("constraint_name").isNull(), *rule.columns).orderBy(*rows.columns))
            missing = F.lit(False)
            for c in rule.columns:
                missing |= F.col(c).isNull()
            again = F.col("constraint_name").isNull() & ((F.col("_place") > 1) | missing)
            judged = judged.withColumn("_place", place).withColumn(
                "constraint_name", F.when(again, rule.name).otherwise(F.col("constraint_name"))).drop("_place")
    return judged.where("constraint_name is null").drop("constraint_name"), judged.where("constraint_name is not null")


def count_refused(refused: DataFrame, table: str, id_column: str) -> DataFrame:
    """Refused rows per id and constraint."""
    return refused.groupBy(F.lit(table).alias("table_name"), F.col(id_column).alias("id"), "constraint_name").agg(F.count("*").alias("rows"))


def column_violations(rows: DataFrame, id_column: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Every broken column rule of every row, once per id.

    A rule is (column, name, condition in SQL); rows for which the condition is unknown pass.
    """
    found = [F.when(~F.expr(condition), F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule"))) for column, name, condition in rules]
    broken = rows.select(id_column, F.explode(F.array_compact(F.array(*found))).alias("v"))
    return broken.select(id_column, "v.column_name", "v.rule").distinct()
