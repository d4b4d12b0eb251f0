"""Draw documents whose word pairs resemble a target collection (importance resampling).

Every run of one or two words is a feature and falls into one of a fixed number of buckets. A
document's weight is the mean log ratio of the target's to the corpus's share of its buckets. Random
Gumbel noise, fixed by the document's id, turns the weights into a draw without replacement: the
documents with the highest sums are taken.

Inside a task the features of many texts are interned in an open-addressed numpy table. Its slots
hold the bucket and the count of each distinct feature, so both the corpus counts and the weights
come from gathering slots instead of handling each occurrence in Python.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from keelson.llm.frames import add_from_column, materialize
from keelson.operators.sequence import global_row_number

#: Features interned together, and bytes of one text that are split into words together.
TABLE_FEATURES = 400_000
PIECE_BYTES = 1_000_000

#: Lower-cases A-Z; every other ASCII character but digits and letters separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """Words of a text in lists of bounded length; the last word of a list also starts the next."""
    data = (text or "").encode().translate(WORD_BYTES)
    at, last = 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        if words:
            yield last + words
            last = words[-1:]
        at = end


class FeatureTable:
    """Distinct features of a batch in an open-addressed table.

    ``slots`` has the slot of every occurrence; ``buckets`` and ``counts`` belong to slots. The key is the
    64-bit xxHash of a feature; a slot is shared only if the bytes are equal too.
    """

    def __init__(self, features: list[bytes], buckets: int) -> None:
        grams = np.empty(len(features), dtype=object)
        grams[:] = features
        keys = np.fromiter(map(xxh64_intdigest, features), dtype=np.uint64, count=len(features))
        size = 1 << (2 * len(features)).bit_length()
        owner = np.full(size, -1, dtype=np.int64)
        at = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(features))
        self.slots = np.empty(len(features), dtype=np.int64)
        while len(left):
            place = at[left]
            free = owner[place] < 0
            owner[place[free]] = left[free]
            held = owner[place]
            same = keys[held] == keys[left]
            same[same] = grams[held[same]] == grams[left[same]]
            self.slots[left[same]] = place[same]
            left = left[~same]
            at[left] = (at[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[used] = [zlib.crc32(g) % buckets for g in grams[owner[used]]]


def feature_tables(texts: list[str | None], buckets: int) -> Iterator[tuple[FeatureTable, np.ndarray]]:
    """Tables over the features of all texts, each with the text number of every occurrence."""
    features: list[bytes] = []
    rows: list[int] = []
    sizes: list[int] = []
    for row, text in enumerate(texts):
        for number, words in enumerate(word_pieces(text)):
            before = len(features)
            features += words[1:] if number else words
            features += [a + b" " + b for a, b in zip(words, words[1:])]
            rows.append(row)
            sizes.append(len(features) - before)
            if len(features) >= TABLE_FEATURES:
                yield FeatureTable(features, buckets), np.repeat(rows, sizes)
                features, rows, sizes = [], [], []
    if features:
        yield FeatureTable(features, buckets), np.repeat(rows, sizes)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of features per bucket in all texts of a table with the one column ``text``. Each task
    gives its sums, so what is shuffled does not depend on the length of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for table, _ in feature_tables(batch.column(0).to_pylist(), buckets):
                np.add.at(total, table.buckets, table.counts)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the shares of each bucket in thousandths, rounded down, with one added to every count."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document in thousandths, rounded down, from a digest of the seed and its id."""
    part = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 25, buckets: int = 10_000, least_words: int = 20,
                       seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those like ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns all rows of ``docs`` without the text, with
    ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest score, ties to the smaller id; null
    if not drawn). Null texts, and texts without words, have no features and the weight 0. Rows without an
    id share their noise and rank first among ties; repeated rows count and are drawn one by one. An empty
    target leaves weights that only follow how rare a document's buckets are. Input columns with the names of
    new ones are replaced.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), buckets), bucket_counts(target.select("text"), buckets))

    def score(texts: list[str | None], ids: list[int | None]) -> list:
        features, total = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for table, rows in feature_tables(texts, buckets):
            np.add.at(features, rows, 1)
            np.add.at(total, rows, gains[table.buckets][table.slots])
        weight = total // np.maximum(features, 1)
        return [features, weight, weight + np.array([gumbel_noise(i, seed) for i in ids], dtype=np.int64)]

    fields = [T.StructField(name, T.LongType()) for name in ("n_features", "weight", "score")]
    scored = add_from_column(docs.drop("rank"), ["text", "doc_id"], score, fields).drop("text")
    scored = materialize(scored, "scored_documents")
    # A text of n words has n single words and n - 1 pairs.
    fit = F.col("n_features") >= 2 * least_words - 1
    drawn = scored.where(fit).count() * percent // 100
    ranked = global_row_number(scored.where(fit), -F.col("score"), [F.col("score").desc(), F.col("doc_id")], name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
