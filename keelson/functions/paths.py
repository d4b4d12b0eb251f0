"""Repository paths and link targets: URL-style resolution, percent-decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_of(path: Column) -> Column:
    """Everything before the last '/', or '' for a top-level file."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def resolve_link(folder: Column, target: Column) -> Column:
    """Resolve ``target`` against ``folder`` like a URL path: '.' and '..' segments are removed and
    never climb above the root; the result is percent-decoded as UTF-8 with '+' kept as '+'."""
    path_only = F.regexp_replace(target, r"[?#].*$", "")
    joined = F.when(F.startswith(path_only, F.lit("/")), F.substring(path_only, 2, 1 << 30)).otherwise(
        F.when(folder == "", path_only).otherwise(F.concat(folder, F.lit("/"), path_only)))
    segs = F.split(joined, "/", -1)
    last = F.element_at(segs, -1)
    expr = F.array_join(_fold(segs), "/")
    dir_suffix = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    raw = F.concat(expr, F.when(F.length(expr) > 0, dir_suffix).otherwise(F.lit("")))
    protected = F.replace(raw, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), raw)


def _fold(segs: Column) -> Column:
    return F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.array_append(acc, s)),
    )


def encode_segment(seg: Column) -> Column:
    """Percent-encode one path segment, keeping A-Z a-z 0-9 - _ . ! ~ * ' ( ) and writing a space
    as %20."""
    e = F.url_encode(seg)
    for code, char in (("+", "%20"), ("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        e = F.replace(e, F.lit(code), F.lit(char))
    return e


def encode_path(path: Column) -> Column:
    return F.array_join(F.transform(F.split(path, "/", -1), encode_segment), "/")
