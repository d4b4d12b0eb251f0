"""JSON payload checks.

One strict parser decides whether a text is JSON and whether an object in it repeats a name. Fields are
then read with Spark's variant functions.
"""

from __future__ import annotations

import json
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keelson.functions.text import col_of

INVALID, DUPLICATE = "invalid", "duplicate"
JSON_TYPES = {tuple: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def json_problem(text: str | None, ignore_case: bool = False) -> str | None:
    """``invalid`` unless the whole text is one JSON value, ``duplicate`` if an object at any depth
    repeats a name, else None. Texts nested too deeply to parse are invalid."""
    repeated = False

    def names(pairs: list[tuple]) -> None:
        nonlocal repeated
        seen = {k.lower() if ignore_case else k for k, _ in pairs}
        repeated |= len(seen) < len(pairs)

    def constant(name: str) -> None:
        raise ValueError(name)

    try:
        json.loads(text or "", object_pairs_hook=names, parse_constant=constant, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return INVALID
    return DUPLICATE if repeated else None


def value_types(text: str | None) -> set[tuple[tuple[str, ...], str]]:
    """Path and type of every value in a JSON text. The text itself has the empty path, list elements add
    ``[]``, repeated names count with each value. A text that is not JSON has type ``invalid``."""
    def constant(name: str) -> None:
        raise ValueError(name)

    try:
        # Objects become tuples of pairs, so that they differ from lists and keep repeated names.
        root = json.loads(text or "", object_pairs_hook=tuple, parse_constant=constant, parse_int=len, parse_float=len)
    except (ValueError, RecursionError):
        return {((), INVALID)}
    found, left = set(), [((), root)]
    while left:
        path, value = left.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            left += [((*path, name.encode("utf-8", "replace").decode()), x) for name, x in value]
        elif isinstance(value, list):
            left += [((*path, "[]"), x) for x in value]
    return found


@cache
def _checker(ignore_case: bool):
    """One function per setting, so that Spark parses a text once although several columns ask about it."""
    def check(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: json_problem(t, ignore_case))

    return F.pandas_udf(check, StringType())


def _problem(text: Column, ignore_case: bool = False) -> Column:
    return _checker(ignore_case)(text)


def parse_variant(c: str | Column) -> Column:
    return F.try_parse_json(col_of(c))


def is_json_null_literal(c: str | Column) -> Column:
    return F.btrim(col_of(c), F.lit(" \t\r\n")) == "null"


def is_valid_json(c: str | Column, ignore_case: bool = False) -> Column:
    """Parseable JSON, duplicates allowed."""
    return ~_problem(col_of(c), ignore_case).eqNullSafe(INVALID)


def starts_object(c: str | Column) -> Column:
    """Valid JSON text whose value is an object (its first non-blank character is '{')."""
    return col_of(c).rlike(r"^[ \t\n\r]*\{")


def has_duplicate_names(c: str | Column, ignore_case: bool = False) -> Column:
    """A valid payload in which some object repeats a property name, at any depth."""
    return _problem(col_of(c), ignore_case).eqNullSafe(DUPLICATE)


def typed_field(v: Column, name: str, spark_type: str, variant_type: str) -> Column:
    """Field ``name`` of a variant object when it holds ``variant_type``; else null."""
    x = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(x) == variant_type, F.try_variant_get(x, "$", spark_type))


def field_ignore_case(m: Column, name: str) -> Column:
    """Value of the entry of map ``m`` whose key equals ``name`` ignoring case."""
    lowered = name.lower()
    return F.try_element_at(
        F.map_values(F.map_filter(m, lambda k, _v: F.lower(k) == F.lit(lowered))), F.lit(1)
    )
