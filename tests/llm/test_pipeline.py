"""Stages of the corpus pipeline and the registered text jobs on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from keelson.llm import queries
from keelson.session import run_folder, shared_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark):
    """Documents with copies, a shared passage, benchmark passages, insults, nulls, empty texts and repeated rows."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(3_000)]

    def text(n=80):
        return " ".join(rng.choices(words, k=n))

    items = [text(30) for _ in range(10)]
    shared = text(60)
    texts = {i: text() for i in range(200)}
    toxic = set(range(0, 60, 3))
    for i in toxic:
        texts[i] += " you awful stupid idiot" * 4
    texts[101] = texts[100]
    texts[102] = texts[100] + " more"
    texts[110], texts[111] = f"{text()} {shared} {text(5)}", f"{text(9)} {shared}"
    texts[120] = f"{text()} {items[3]} {text()}"
    texts |= {300: None, 301: "", 302: " \t\n", 303: "one"}
    rows = [(i, t, "en", "made", len(t or "")) for i, t in texts.items()] + [(150, texts[150], "en", "made", len(texts[150])), (None, "no id here", None, None, None)]
    folder = run_folder(spark, "pipeline_tables")
    spark.createDataFrame(rows, COLUMNS).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {"toxic": toxic, "texts": texts, "shared": shared}


def stage(spark, tables, name):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, tables[0])
    assert out.columns[:5] == docs.columns
    return docs.count(), out.collect()


def test_toxic_documents_go_and_others_stay(spark, tables):
    count, rows = stage(spark, tables, "toxicity")
    assert len(rows) == count - len(tables[1]["toxic"]) and not tables[1]["toxic"] & {r.doc_id for r in rows}


def test_one_near_copy_stays(spark, tables):
    count, rows = stage(spark, tables, "near_copies")
    assert len(rows) == count - 2 and {100, 300, 301, 302, None} <= {r.doc_id for r in rows} and not {101, 102} & {r.doc_id for r in rows}


def test_repeated_passages_are_cut(spark, tables):
    _, rows = stage(spark, tables, "repeated_passages")
    texts = {r.doc_id: r.text for r in rows}
    assert tables[1]["shared"] in texts[110] and texts[111] == " ".join(tables[1]["texts"][111].split()[:9])
    assert 101 not in texts and texts[302] == " \t\n" and texts[300] is None
    assert all(r.n_chars == (len(r.text) if r.text is not None else r.n_chars) for r in rows)


def test_documents_with_benchmark_passages_go(spark, tables):
    count, rows = stage(spark, tables, "benchmark_passages")
    assert len(rows) == count - 1 and 120 not in {r.doc_id for r in rows}


def test_whole_pipeline_leaves_only_its_result(spark, tables):
    root = Path(shared_dir(spark))
    before = {p for p in root.glob("*/*")}
    out = corpus_pipeline.run(spark, tables[0])
    rows = out.collect()
    assert {r.doc_id for r in rows} == set(tables[1]["texts"]) - tables[1]["toxic"] - {101, 102, 120} | {None}
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)
    left = {p for p in root.glob("*/*") if p not in before and p.parent.name != "" and any(p.glob("*.parquet"))}
    assert [p.parent.name for p in left] == ["encode"]


def test_registered_jobs_report_digests_of_their_results(spark, tables):
    from tokenizers import Tokenizer

    texts = tables[1]["texts"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    library.no_truncation()
    library.no_padding()
    encoded = {r.doc_id: r for r in queries.encoded_documents(spark, tables[0]).collect()}
    repeated = {r.doc_id: r for r in queries.repeated_passages(spark, tables[0]).collect()}
    scored = {r.doc_id: r for r in queries.toxic_documents(spark, tables[0]).collect()}
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = encoded[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        row = repeated[doc_id]
        assert row.n_words == len(words)
        if not row.n_removed:
            assert row.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()
        row = scored[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and row.predicted == int(row.score >= 0.3)
    assert repeated[111].kept_sha256 == hashlib.sha256(" ".join(texts[111].split()[:9]).encode()).hexdigest()
