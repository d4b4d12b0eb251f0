"""Importance resampling against plain Python, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from keelson.llm import importance
from keelson.llm.importance import FeatureTable, feature_tables, resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target, buckets=500, percent=30, least=5, seed=3):
    def count(texts):
        out = [0] * buckets
        for text in texts:
            for feature in features(text):
                out[zlib.crc32(feature.encode()) % buckets] += 1
        return out

    corpus, wanted = count(text for _, text in docs), count(target)
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        part = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if r[1] >= 2 * least - 1), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_draw_equals_plain_python(spark):
    rng = random.Random(2)
    words = ["Straße", "ok", "ÄB", "x1", "don't", "漢字", "a_b", "K", "é"]
    docs = [(i, rng.choice([" ", "-", "\n\n"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "?! ..."), (203, "long " * 30_000), (204, "y" * 100_000), (205, "\u212a K")]
    target = [" ".join(rng.choices(words[:4], k=40)) for _ in range(5)] + [None, ""]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"Rank": F.lit("old"), "lang": F.lit("de")})
    out = resample_documents(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 500, 5, 3)
    rows = out.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(tuple(r) for r in rows) == expected(docs, target)
    assert sorted(out.columns) == ["doc_id", "lang", "n_features", "rank", "score", "weight"]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    target = spark.createDataFrame([(text,)], "text string")
    assert sorted(r["rank"] for r in resample_documents(docs, target, 100, least_words=3).where("n_features > 0").collect()) == [1, 2, 3]
    assert resample_documents(docs.limit(0), target).collect() == []
    assert resample_documents(docs, target.limit(0)).count() == 4


def test_pieces_of_a_long_text_give_all_features(monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    monkeypatch.setattr(importance, "TABLE_FEATURES", 30)
    text = " ".join(f"w{i % 37}" for i in range(500))
    counts: dict[int, int] = {}
    for table, rows in feature_tables([None, text, "w1"], 100):
        for slot, row in zip(table.slots.tolist(), rows.tolist(), strict=True):
            counts[row, int(table.buckets[slot])] = counts.get((row, int(table.buckets[slot])), 0) + 1
    plain: dict[int, int] = {}
    for row, own in ((1, text), (2, "w1")):
        for feature in features(own):
            key = row, zlib.crc32(feature.encode()) % 100
            plain[key] = plain.get(key, 0) + 1
    assert counts == plain


def test_equal_hashes_do_not_join_features(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda feature: 7)
    table = FeatureTable([b"a", b"b", b"a", b"c", b"b", b"a"], 10)
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
