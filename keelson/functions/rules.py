"""Ordered validation rules as one expression.

Rules are decided once on the driver and become a single ``CASE WHEN`` chain, so each row stops
at its first failing rule (later checks are not evaluated) and no per-row code runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose failure condition is true, or null when all pass.

    A null condition counts as passing, as a SQL CHECK does.
    """
    expr = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def status_of(reason: Column, ok: str = "accepted", rejected: str = "rejected") -> Column:
    return F.when(reason.isNull(), F.lit(ok)).otherwise(F.lit(rejected))
