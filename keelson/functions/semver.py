"""Semantic versions as sortable structs and dependency range constraints as comparator lists.

A version becomes ``struct(major, minor, patch, is_release, pre)`` where ``pre`` is an array of
``struct(alpha, num, str)`` identifiers; Spark's struct and array ordering then gives semantic
version precedence: a pre-release sorts below its release, numeric identifiers below
alphanumeric ones and numerically among themselves, and a longer identifier list wins a tie.
Build metadata is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION = r"^v?(0|[1-9][0-9]*)(?:\.(0|[1-9][0-9]*))?(?:\.(0|[1-9][0-9]*))?(?:-([0-9A-Za-z.-]+))?(?:\+[0-9A-Za-z.-]+)?$"
FULL_VERSION = r"^v?(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)(?:-([0-9A-Za-z.-]+))?(?:\+[0-9A-Za-z.-]+)?$"


def _num(s: Column) -> Column:
    return F.coalesce(F.when(F.length(s) > 0, s.try_cast("bigint")), F.lit(0).cast("bigint"))


def key_of(major: Column, minor: Column, patch: Column, pre: Column) -> Column:
    ids = F.when(F.length(pre) > 0, F.split(pre, r"\.", -1)).otherwise(F.array().cast("array<string>"))
    pre_ids = F.transform(ids, lambda x: F.struct(
        F.when(x.rlike("^[0-9]+$"), 0).otherwise(1).alias("alpha"),
        F.when(x.rlike("^[0-9]+$"), x.try_cast("decimal(38,0)")).otherwise(F.lit(0).cast("decimal(38,0)")).alias("num"),
        F.when(x.rlike("^[0-9]+$"), F.lit("")).otherwise(x).alias("str"),
    ))
    return F.struct(
        major.alias("major"), minor.alias("minor"), patch.alias("patch"),
        F.when(F.length(pre) > 0, 0).otherwise(1).alias("is_release"), pre_ids.alias("pre"),
    )


def version_key(v: Column, pattern: str = FULL_VERSION) -> Column:
    """Sortable key of a version text, or null when it is not a version."""
    g = [F.regexp_extract(v, pattern, i) for i in range(1, 5)]
    return F.when(v.rlike(pattern), key_of(_num(g[0]), _num(g[1]), _num(g[2]), g[3]))


def _cmp(op: str, major: Column, minor: Column, patch: Column, pre: Column) -> Column:
    return F.struct(F.lit(op).alias("op"), key_of(major, minor, patch, pre).alias("key"),
                    (F.length(pre) > 0).alias("pre"))


_OP = r"^(>=|<=|>|<|=)?(.*)$"
_TILDE = r"^~(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)(?:\.(0|[1-9][0-9]*))?(?:-([0-9A-Za-z.-]+))?$"
_CARET = r"^\^(0|[1-9][0-9]*)(?:\.(0|[1-9][0-9]*))?(?:\.(0|[1-9][0-9]*))?(?:-([0-9A-Za-z.-]+))?$"
_XRANGE = r"^(0|[1-9][0-9]*)\.x(?:\.x)?$"


def _token_comparators(t: Column) -> Column:
    """Comparators of one constraint token, or null when the token is not understood."""
    empty = F.lit("")
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    tilde = F.array(
        _cmp(">=", _num(grp(_TILDE, 1)), _num(grp(_TILDE, 2)), _num(grp(_TILDE, 3)), grp(_TILDE, 4)),
        _cmp("<", _num(grp(_TILDE, 1)), _num(grp(_TILDE, 2)) + one, zero, empty),
    )
    caret = F.array(
        _cmp(">=", _num(grp(_CARET, 1)), _num(grp(_CARET, 2)), _num(grp(_CARET, 3)), grp(_CARET, 4)),
        _cmp("<", _num(grp(_CARET, 1)) + one, zero, zero, empty),
    )
    xrange = F.array(
        _cmp(">=", _num(grp(_XRANGE, 1)), zero, zero, empty),
        _cmp("<", _num(grp(_XRANGE, 1)) + one, zero, zero, empty),
    )
    op = F.regexp_extract(t, _OP, 1)
    ver = F.regexp_extract(t, _OP, 2)
    g = [F.regexp_extract(ver, VERSION, i) for i in range(1, 5)]
    plain = F.array(F.struct(
        F.when(op == "", F.lit("=")).otherwise(op).alias("op"),
        key_of(_num(g[0]), _num(g[1]), _num(g[2]), g[3]).alias("key"),
        (F.length(g[3]) > 0).alias("pre"),
    ))
    return (
        F.when(t == "*", F.slice(plain, 1, 0))
        .when(t.rlike(_TILDE), tilde)
        .when(t.rlike(_CARET), caret)
        .when(t.rlike(_XRANGE), xrange)
        .when(ver.rlike(VERSION), plain)
    )


def parse_constraint(constraint: Column) -> Column:
    """All comparators of a range (every one must hold), or null for a blank or unknown range."""
    from keelson.functions.text import trim_unicode

    c = F.regexp_replace(trim_unicode(constraint), r"(>=|<=|>|<|=|~|\^)\s+", "$1")
    tokens = F.split(c, r"\s+", -1)
    per = F.transform(tokens, _token_comparators)
    return F.when((F.length(c) > 0) & F.forall(per, lambda x: x.isNotNull()), F.flatten(per))


def satisfies(key: Column, comparators: Column) -> Column:
    """``key`` meets every comparator; a pre-release only when some comparator has one."""
    def ok(c: Column) -> Column:
        k = c["key"]
        return (F.when(c["op"] == ">=", key >= k).when(c["op"] == ">", key > k).when(c["op"] == "<=", key <= k)
                .when(c["op"] == "<", key < k).otherwise(key == k))
    pre_allowed = (key["is_release"] == 1) | F.exists(comparators, lambda c: c["pre"])
    return F.forall(comparators, ok) & pre_allowed
