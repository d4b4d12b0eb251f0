"""Group near copies of texts by the overlap of their word shingles.

1. Texts with equal shingle sets become one member; copies need no comparison.
2. Each member has ``bands * rows`` MinHash samples. Members that agree in all samples of a band meet
   in that band's bucket.
3. An odd sketch folds a member's samples into a bitmap of parities. The number of bits in which two
   sketches differ estimates the overlap of high similarities well, so buckets only connect
   members whose sketches are close. A bucket reports a spanning forest, never all pairs.
4. Members connected in this way form a candidate cluster. Its full shingle sets are brought together
   and only exact overlaps link. Clusters over ``cluster_shingles`` are cut into slices, and every
   pair of slices is settled by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column, column_index, materialize
from keelson.llm.links import components
from keelson.llm.words import distinct, mix, passes, shingle_sets

_BITS = 256
_FEATURES = [
    T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType()),
]
_EDGES = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def sketch_distance(similarity: float, samples: int) -> int:
    """Expected number of differing bits of two odd sketches at this similarity."""
    return round(_BITS / 2 * (1 - np.exp(-4 * (1 - similarity) * samples / _BITS)))


def set_features(texts: list[str | None], size: int, bands: int, rows: int) -> list[list]:
    """Shingle count, 128-bit set print, band hashes and odd sketch of each text."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    out: list[list] = [[], [], [], [], []]
    for start, end in passes(texts, 1_000_000):
        flat, sizes = shingle_sets(texts[start:end], size)
        full = np.flatnonzero(sizes)
        begins = (np.cumsum(sizes) - sizes)[full]
        prints = np.zeros((2, len(sizes)), dtype=np.uint64)
        samples = np.zeros((len(full), bands * rows), dtype=np.uint64)
        if len(full):
            prints[0, full] = np.add.reduceat(mix(flat), begins)
            prints[1, full] = np.add.reduceat(mix(flat ^ seeds[0]), begins)
            for k in range(bands * rows):
                samples[:, k] = np.minimum.reduceat((flat ^ seeds[2 * k]) * seeds[2 * k + 1], begins)
        spots = mix(samples + np.arange(bands * rows, dtype=np.uint64)) % np.uint64(_BITS)
        cells = (np.arange(len(full))[:, None] * _BITS + spots.astype(np.int64)).ravel()
        parity = np.bincount(cells, minlength=len(full) * _BITS).astype(np.uint8) & 1
        sketches = np.packbits(parity.reshape(-1, _BITS), axis=1)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
        for r in range(rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples.reshape(-1, bands, rows)[:, :, r])
        lists = [None] * len(sizes), [None] * len(sizes)
        for i, own, sketch in zip(full.tolist(), keys.view(np.int64).tolist(), sketches, strict=True):
            lists[0][i], lists[1][i] = own, sketch.tobytes()
        for column, new in zip(out, [sizes.tolist(), *prints.view(np.int64).tolist(), *lists], strict=True):
            column += new
    return out


def forest(sketches: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect all members reachable over sketches at most ``most`` bits apart."""
    left, links = np.arange(1, len(sketches)), []
    queue = [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1) <= most
        found = left[near].tolist()
        links += [(at, i) for i in found]
        queue += found
        left = left[~near]
    return links


def _buckets(most: int):
    """Forest links of every bucket, from rows sorted by bucket. A bucket that goes on in the next
    batch is carried over: 40 bytes for each of its members."""

    def links(key: np.ndarray, member: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        sizes = np.diff(np.r_[heads, len(key)])
        two = heads[sizes == 2]
        close = two[np.bitwise_count(sketch[two] ^ sketch[two + 1]).sum(axis=1) <= most]
        a, b = [member[close]], [member[close + 1]]
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            pairs = np.array(forest(sketch[head : head + size], most), dtype=np.int64).reshape(-1, 2)
            a.append(member[head + pairs[:, 0]])
            b.append(member[head + pairs[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(-1, _BITS // 64)
            own = batch.column(0).to_numpy(), batch.column(1).to_numpy(), sketch
            if own[0][-1] == own[0][0] and (not held or held[0][0][0] == own[0][0]):
                held.append(own)
                continue
            key, member, sketch = (np.concatenate(x) for x in zip(*held, own, strict=True))
            last = int(np.searchsorted(key[::-1] != key[-1], True))
            cut = len(key) - last
            held = [(key[cut:], member[cut:], sketch[cut:])]
            yield links(key[:cut], member[:cut], sketch[:cut])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def exact_links(members: np.ndarray, texts: list[str], size: int, percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over members whose sets overlap by at least ``percent``.

    Two such sets share one of their rarest shingles: of ``n``, those left when ``percent`` of them are taken away,
    and one more. So every member reached is compared only with members not reached yet that have one of its
    rarest shingles among theirs. Texts that merely share a common part never meet.
    """
    flat, sizes = shingle_sets(texts, size)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.searchsorted(distinct(flat), flat)
    held = np.bincount(codes)
    rank = np.empty(len(held), dtype=np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    codes = rank[codes]
    codes = codes[np.lexsort((codes, owner))]
    starts = np.cumsum(sizes) - sizes
    rare = sizes + (-percent * sizes) // 100 + 1
    first = np.arange(len(codes)) - np.repeat(starts, sizes) < np.repeat(rare, sizes)
    shelf, holder = codes[first], owner[first]
    shelf, holder = shelf[order := np.argsort(shelf, kind="stable")], holder[order]

    left = sizes > 0
    marked = np.zeros(len(held), dtype=bool)
    links, queue, waiting = [], [], int(left.sum())
    for head in np.flatnonzero(left).tolist():
        if not left[head]:
            continue
        left[head], queue, waiting = False, [head], waiting - 1
        while queue and waiting:
            at = queue.pop()
            mine = codes[starts[at] : starts[at] + sizes[at]]
            low, high = np.searchsorted(shelf, mine[: rare[at]]), np.searchsorted(shelf, mine[: rare[at]], "right")
            near = distinct(np.concatenate([holder[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)]))
            near = near[left[near]]
            if not len(near):
                continue
            marked[mine] = True
            ends = np.cumsum(sizes[near])
            both = np.add.reduceat(marked[codes[np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])]].astype(np.int64), ends - sizes[near])
            marked[mine] = False
            found = near[100 * both >= percent * (sizes[at] + sizes[near] - both)]
            links += [(int(members[at]), int(members[i])) for i in found.tolist()]
            left[found] = False
            queue += found.tolist()
            waiting -= len(found)
            if 2 * left[holder].sum() < len(holder):  # forget members reached by now
                shelf, holder = shelf[left[holder]], holder[left[holder]]
    return links


def group_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 75,
    bands: int = 32, rows: int = 4, candidate_similarity: float = 0.45, cluster_shingles: int = 4_000_000,
) -> DataFrame:
    """One row per text with ``n_shingles`` (long), ``component_id`` (smallest id of the texts linked
    directly or over others, itself included) and ``kept`` (it is that text).

    Texts link when 100 times the common shingles reach ``percent`` times all shingles of both. A
    shingle is ``shingle`` lower-cased words; shorter texts count as one shingle, texts without words
    link with nothing. Rows that share an id count as one text when linking. Rows without an id have
    no component and are kept. The result has the id column and the three new ones.
    """
    name = docs.columns[column_index(docs, id_column)]
    text = docs.columns[column_index(docs, text_column)]
    plain = docs.select(F.col(f"`{name}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    features = materialize(
        add_from_column(plain, "text", lambda t: set_features(t, shingle, bands, rows), _FEATURES).drop("text"), "shingles")
    copies = features.where("id is not null and n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("id").alias("member"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    members = materialize(copies, "shingle-sets")

    links = (
        members.select(F.explode("bands").alias("key"), "member", "sketch").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_buckets(sketch_distance(candidate_similarity, bands * rows)), _EDGES)
    )
    clusters = components(links)
    sizes = members.groupBy("member").agg(F.sum("n_shingles").alias("n"))
    clusters = clusters.join(sizes, F.col("node") == F.col("member")).select("node", "root", "n")
    slices = clusters.groupBy("root").agg(F.ceil(F.sum("n") / cluster_shingles).cast("int").alias("slices"))
    placed = clusters.join(slices, "root").withColumn("own", F.pmod(F.xxhash64("node"), "slices").cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                         lambda i: F.struct(F.least("own", i).alias("low"), F.greatest("own", i).alias("high")))
    blocks = plain.join(placed.select(F.col("node").alias("id"), "root", "own", "slices"), "id").select(
        "id", "text", "root", F.explode(others).alias("block"))

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(exact_links(group["id"].to_numpy(), group["text"].tolist(), shingle, percent), columns=["a", "b"])

    exact = components(blocks.groupBy("root", "block").applyInPandas(settle, _EDGES))
    found = features.join(members.select("set_a", "set_b", "n_shingles", "member"), ["set_a", "set_b", "n_shingles"], "left")
    found = found.join(exact.withColumnRenamed("node", "member"), "member", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "member", "id"))
    return found.select(F.col("id").alias(name), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
