"""Judge URLs by a list of host and path rules held in cascades of Bloom filters.

A Bloom filter of the listed keys also passes some keys that are not listed. As every key that a URL
of the corpus can ask for is known, these false positives are collected and put into a second
filter, the listed keys that pass the second one into a third, and so on until none are left. The
filter at which a key stops then tells exactly whether it is listed, so URLs are judged in one pass
over their table, without joining it to the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column, materialize

#: Greatest size of one filter in bytes; it is sent to every executor. At most 45 bits go to a rule.
FILTER_BYTES = 256 << 20

Filter = tuple[np.ndarray, int]


def hash_keys(keys: np.ndarray, level: int) -> np.ndarray:
    """64-bit hashes of texts; every level has a hash function of its own."""
    return pd.util.hash_array(keys, hash_key=f"{level:016d}", categorize=False) if len(keys) else np.zeros(0, np.uint64)


def bit_places(hashes: np.ndarray, bits: int, number: int) -> np.ndarray:
    """Place of the bit ``number`` of each key in a filter of ``bits`` bits."""
    return ((hashes & np.uint64(0xFFFFFFFF)) + np.uint64(number) * (hashes >> np.uint64(32) | np.uint64(1))) % np.uint64(bits)


def passes_filter(keys: np.ndarray, level: int, words: np.ndarray, count: int) -> np.ndarray:
    """Whether each key has all its ``count`` bits in the filter ``words``."""
    found, hashes = np.ones(len(keys), dtype=bool), hash_keys(keys, level)
    for number in range(count):
        place = bit_places(hashes, len(words) * 64, number)
        found &= (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def is_member(keys: np.ndarray, cascade: list[Filter]) -> np.ndarray:
    """Whether each key is a member: it is if the first filter that stops it is at an even level
    (the second, the fourth, ...), or if it passes all of an odd number of filters."""
    inside = np.zeros(len(keys), dtype=bool)
    left = np.arange(len(keys))
    for level, (words, count) in enumerate(cascade):
        left = left[passes_filter(keys[left], level, words, count)]
        inside[left] = level % 2 == 0
    return inside


def make_filter(keys: DataFrame, level: int, size: int, share: float) -> Filter:
    """Bloom filter of the ``size`` rows of ``keys``, passing about ``share`` of other keys.

    Tasks make the words of the filter; Spark joins them, and only the filter reaches the driver.
    """
    count = max(1, round(-math.log2(share)))
    width = max(1, math.ceil(size * count / math.log(2) / 64))
    if width * 8 > FILTER_BYTES:
        raise ValueError(f"a filter of {size} keys takes {width * 8} bytes, more than {FILTER_BYTES}; split the list of rules")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_keys(np.array(batch.column(0).to_pylist(), dtype=object), level)
            place = np.concatenate([bit_places(hashes, width * 64, number) for number in range(count)])
            masks = np.left_shift(np.uint64(1), place & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(masks.view(np.int64))], names=["word", "mask"])

    rows = keys.mapInArrow(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    out = np.zeros(width, dtype=np.uint64)
    out[rows["word"].to_numpy(dtype=np.int64)] = rows["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return out, count


def keep_passing(keys: DataFrame, level: int, made: Filter) -> DataFrame:
    """Rows of the table ``keys`` that pass a filter."""
    words, count = made

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes_filter(np.array(batch.column(0).to_pylist(), dtype=object), level, words, count)))

    return keys.mapInArrow(run, keys.schema)


def build_cascade(members: DataFrame, others: DataFrame, asked: int) -> list[Filter]:
    """Filters that tell the ``members`` from all ``others``; both have one text column ``key``.

    ``others`` may hold members and repeated keys. ``asked`` is about the number of its different keys
    and only sets how fine the first filter is, so that about as many others pass it as there are
    members. The two tables after the first filter are no larger than that and halve with each level.
    """
    inside = materialize(members.distinct(), "url_keys")
    size = inside.count()
    cascade: list[Filter] = []
    share = min(0.5, max(2.0**-30, size / max(1, asked)))
    outside = others
    while size:
        level = len(cascade)
        cascade.append(make_filter(inside, level, size, share))
        passing = keep_passing(outside, level, cascade[-1])
        if not level:
            passing = passing.distinct().join(inside, "key", "left_anti")
        inside, outside = materialize(passing, "url_keys"), inside
        size, share = inside.count(), 0.5
    return cascade


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for nulls and texts without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All keys under which a URL may be listed: the last labels of its host with the first characters
    of its path, for each pair (labels, characters) that some rule has."""
    shape = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in shapes])
    fits = F.filter(shape, lambda s: (s.labels <= F.size(F.split(host, r"\."))) & (s.chars <= F.length(path)))
    return F.transform(fits, lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s.labels), F.substring(path, F.lit(1), s.chars)))


def judge_urls(pages: DataFrame, rules: DataFrame, column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's path; the longest host and path win, and of two equally
    long ones that with the longer host. ``rule`` is their text, or null if none fits; such URLs are
    on no list and allowed. Null URLs and those without ``://`` have an empty host and path and fit no
    rule. A rule listed both ways blocks. Rules without a host, with another verdict or with a path that
    does not start with ``/`` fit nothing. Input columns with the names of new ones are replaced.

    The work per URL grows with the number of different shapes of rules (labels of the host, length of
    the path), not with the number of rules.
    """
    host, path = F.lower("host"), F.coalesce("path", F.lit(""))
    listed = materialize(
        rules.where((host != "") & F.col("verdict").isin("allow", "block") & ((path == "") | path.startswith("/"))).select(
            F.concat(host, path).alias("key"), F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("chars"), "verdict"),
        "url_rules")
    shapes = [tuple(row) for row in listed.select("labels", "chars").distinct().sort("labels", "chars").collect()]
    host, path = split_url(F.col(column))
    known = blocked = []
    if shapes:
        keys = pages.select(F.explode(rule_keys(host, path, shapes)).alias("key"))
        known = build_cascade(listed.select("key"), keys, pages.count() * len(shapes))
        blocked = build_cascade(listed.where("verdict = 'block'").select("key"), listed.select("key"), 2)

    def judge(rows: list[list[str]]) -> list[list]:
        flat = np.array([key for keys in rows for key in keys], dtype=object)
        hits = np.flatnonzero(is_member(flat, known))
        owner = np.repeat(np.arange(len(rows)), [len(keys) for keys in rows])[hits]
        found: list[str | None] = [None] * len(rows)
        for row, key in zip(owner.tolist(), flat[hits].tolist(), strict=True):
            best = found[row]
            if best is None or (len(key), len(key.partition("/")[0])) > (len(best), len(best.partition("/")[0])):
                found[row] = key
        bad = is_member(np.array([key or "" for key in found], dtype=object), blocked)
        return [found, ["block" if key is not None and b else "allow" for key, b in zip(found, bad.tolist(), strict=True)]]

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "rule_keys")]
    keys = rule_keys(host, path, shapes) if shapes else F.array().cast("array<string>")
    out = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"), keys.alias("rule_keys"))
    fields = [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    return add_from_column(out, "rule_keys", judge, fields).drop("rule_keys")
