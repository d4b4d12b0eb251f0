"""Text jobs against brute force, exact round trips and held-out accuracy, on small texts made up for
the tests. Every job also meets nulls, empty and long texts, repeated rows, clashing columns and empty
tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import language, repeated_passages, toxicity
from keelson.llm.benchmark_overlap import common_words, find_benchmark_passages
from keelson.llm.bpe import PairMerger, encode_texts
from keelson.llm.links import components
from keelson.llm.mail_threads import rebuild_threads, split_quotes, thread_starts
from keelson.llm.near_copies import exact_links, forest, group_near_copies
from keelson.llm.quality import judge_quality, language_references
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.llm.sampling import labelled_sample
from keelson.llm.token_counts import CountTree, apply_edits, build_count_trees, cut_leaves, pack_leaves
from keelson.llm.web_archive import VERSION, frame_chunks, page_of, read_archives, read_chunks, write_pages
from keelson.llm.words import shingle_sets, split_words, window_hashes, word_hashes
from keelson.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that clash with names the jobs give or use inside.
CLASHES = {"Score": "'s'", "key": "1", "n_words": "'w'", "kept": "'k'", "id": "7", "ROOT": "cast(null as string)"}


def clashing(df):
    return df.withColumns({name: F.expr(value) for name, value in CLASHES.items()})


def made_texts(count: int = 60, seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Random texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    shared, texts = words(30), []
    for i in range(count):
        own = words(rng.randint(5, 120))
        if i % 4 == 1:
            own[len(own) // 2 : len(own) // 2] = shared
        if i % 4 == 2:
            own = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    odd = [None, "", " \n\t ", "x", "a b c", "a b c", " ".join(words(20)), "tail\x0bof\x0cit\xa0all", " ".join(words(9) * 40), "Y" * 5_000]
    return list(enumerate([*texts, *odd]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), "doc_id long, text string").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_window_hashes_tell_windows_apart():
    words = np.random.default_rng(0).integers(0, 4, 3_000).astype(np.uint64)
    for size in (1, 2, 5, 20):
        seen = defaultdict(set)
        for i, h in enumerate(window_hashes(words, size).tolist()):
            seen[h].add(tuple(words[i : i + size].tolist()))
        assert all(len(x) == 1 for x in seen.values())
        assert len(seen) == len({tuple(words[i : i + size].tolist()) for i in range(len(words) - size + 1)})


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (9, 3), (3, 9), (None, 4)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), 9: 3, 3: 3}


def test_repeated_passages_against_a_scan(spark, docs):
    seen, expected = set(), {}
    for i, text in made_texts():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    out = remove_repeated_passages(clashing(docs.union(docs.where("doc_id % 3 = 0"))))
    rows = out.collect()
    assert len(rows) == len(expected) + len([i for i in expected if i % 3 == 0])
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all((r.n_words, r.n_removed, r.kept_text) == expected[r.doc_id] for r in rows)
    assert rows[0].kept == "k" and rows[0].key == 1


def test_near_copies_against_all_pairs(spark, docs):
    sets = {}
    for i, text in made_texts():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    # A tiny slice size makes every cluster take the way of very large ones.
    for size in (4_000_000, 150):
        out = group_near_copies(clashing(docs).drop("kept"), cluster_shingles=size)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()} == {
            i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_forest_and_exact_links_connect_groups():
    sketches = np.array([[0, 0], [1, 0], [3, 0], [2**64 - 1, 7], [2**64 - 1, 3]], dtype=np.uint64)
    assert sorted(tuple(sorted(x)) for x in forest(sketches, 1)) == [(0, 1), (1, 2), (3, 4)]
    words = [str(i) for i in range(40)]
    texts = [" ".join(words), " ".join([*words[:39], "x"]), " ".join(words[::-1]), ""]
    assert exact_links(np.array([5, 6, 7, 8]), texts, 5, 75) == [(5, 6)]
    assert shingle_sets(texts, 5)[1].tolist() == [36, 36, 36, 0]


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer())
    odd = ["<|endoftext|>Hi<|startoftext|>!!", "ΑΣ ΣΑΣ İstanbul", "it's WE'LL 12½", "a\x1cb \x85 c​d", "é 각 한국어", "😀😀👩‍👧", "aab" * 700]
    more = spark.createDataFrame([(1_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    for r in encode_texts(clashing(docs.union(more)), tokenizer()).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_follow_edits(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer())
    rng = random.Random(5)
    rows = []
    for i, text in made_texts():
        size = len(text or "")
        edits = [(rng.randint(0, size + 3), rng.choice([0, 1, 30, 600]), rng.choice(["", " ", "new words", "x\n"])) for _ in range(6)]
        rows.append((i, text, edits))
    made = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    for r in apply_edits(build_count_trees(clashing(made), tokenizer()), tokenizer()).collect():
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        for e in r.edits:
            text = text[: e.start] + e.inserted + text[e.start + e.removed :]
        assert r.edited_text == text
        assert r.tokens_after == len(library.encode(text, add_special_tokens=False).ids)
        assert np.frombuffer(r.token_tree, "<u4").reshape(-1, 2)[:, 0].sum() == len(text)


def test_leaves_cut_at_white_space():
    text = "ab " * 1_000
    leaves = cut_leaves(text)
    sizes = [len(leaf) for leaf in leaves]
    assert "".join(leaves) == text and all(leaf[0] == " " for leaf in leaves[1:]) and cut_leaves(None) == []
    tree = CountTree(text, pack_leaves(sizes, [1] * len(leaves)))
    assert tree.tokens[1] == len(leaves) and tree.find(sum(sizes[:3])) == (3, 0)


def labelled(spark, count: int = 600):
    """Made-up texts: label 1 has a rude word, and the language is told by the syllables."""
    rng = random.Random(1)
    kinds = {"aa": ["the", "thing", "ed", "ly"], "bb": ["le", "eau", "é", "que"]}
    rows = []
    for i in range(count):
        lang, bad = rng.choice(list(kinds)), i % 5 == 0
        words = ["".join(rng.choices(kinds[lang], k=2)) for _ in range(rng.randint(10, 80))]
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["Dolt!", "numskull"])
        rows.append((i, " ".join(words), lang, int(bad)))
    return spark.createDataFrame(rows, "id long, text string, lang string, toxic int")


def test_toxicity_on_held_out_texts(spark, docs, empty):
    made = labelled(spark)
    known = made.where("id % 4 <> 2").select("id", F.col("toxic").alias("label"))
    model = toxicity.train_on(labelled_sample(made.select("id", "text"), known, 5_000, 10_000))
    rows = toxicity.score_toxicity(made.where("id % 4 = 2"), model).collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.97 * len(rows)
    odd = toxicity.score_toxicity(clashing(docs).drop("id"), model).collect()
    assert len(odd) == len(made_texts()) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(empty, model).count() == 0
    nothing = toxicity.train([], np.zeros(0))
    assert nothing.score(["a", None]).tolist() == [0.5, 0.5]


def test_languages_of_held_out_texts(spark, docs, empty):
    made = labelled(spark)
    known = made.where("id % 3 <> 1").select("id", F.col("lang").alias("label"))
    net = language.train_on(labelled_sample(made.select("id", "text"), known, 5_000, 10_000))
    rows = language.predict_language(made.where("id % 3 = 1"), net).collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)
    found = {r.text: (r.lang_pred, r.score) for r in language.predict_language(docs, net).collect()}
    assert found[None] == found[""] == found[" \n\t "] == ("und", 0.0)
    assert language.predict_language(docs, None).select("lang_pred").distinct().collect()[0][0] == "und"
    assert language.predict_language(empty, net).count() == 0


def test_quality_counts_and_verdicts(spark, docs, empty):
    references = language_references(docs.withColumn("lang", F.lit("xx")))
    junk = spark.createDataFrame([(900, " ".join(["%%$$ ##&&"] * 3 + [f"{i}|{i * 7}" for i in range(200)]))], "doc_id long, text string")
    rows = {r.doc_id: r for r in judge_quality(clashing(docs.union(junk)), references).collect()}
    for i, text in made_texts():
        words, r = WORD.findall(text or ""), rows[i]
        seen, twice = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7)), set()
        for k in range(len(words) - 7):
            if seen[tuple(words[k : k + 8])] > 1:
                twice.update(range(k, k + 8))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert not rows[900].kept and not rows[900].base_failed
    assert language_references(empty) == [] and judge_quality(empty, []).count() == 0


def test_common_words_of_a_large_vocabulary(spark):
    # Made-up words: 40,000 rare ones and 30 that are a little more frequent.
    words = [f"w{i}" for i in range(40_000)] * 3 + [f"c{i}" for i in range(30) for _ in range(10 + i)]
    random.Random(6).shuffle(words)
    rows = [(" ".join(words[i : i + 500]), "xx") for i in range(0, len(words), 500)]
    found = language_references(spark.createDataFrame(rows, "text string, lang string"))
    assert found[0]["words"] == {f"c{i}": (10 + i) / len(words) for i in range(5, 30)}


def test_archives_round_trip(spark):
    big, marker = "é<p>" * 900, "a" + VERSION + VERSION + "\r\n\r\nb" * 300
    rows = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", marker), (7, "u", marker)]
    path = run_folder(spark, "test-archives")
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z", segment=700)

    def read(folder: str):
        pages = {c: F.concat(F.lit("urn:page:"), page_of(F.col(c))) for c in ("record_id", "refers_to")}
        return read_archives(spark, folder).withColumns(pages).collect()

    got = read(path)
    assert len(got) == len(rows) and all(r.intact for r in got)
    kinds = {r.record_id: (r.record_type, r.refers_to) for r in got}
    assert kinds["urn:page:1"] == kinds["urn:page:2"] == ("revisit", "urn:page:3")
    assert all(kinds[f"urn:page:{i}"] == ("response", None) for i in range(3, 8))
    plain = {f"urn:page:{i}": (html or "").encode() for i, _, html in rows}
    for r in got:
        assert r.payload_digest == hashlib.sha1(plain[r.record_id]).hexdigest()
        assert r.record_type == "revisit" or r.payload == plain[r.record_id]
    # An archive that lost a continuation record is reported.
    text = spark.read.option("lineSep", VERSION).text(path).where("value <> '' and not value like '%Segment-Number: 2%'")
    broken = run_folder(spark, "test-archives")
    text.select(F.concat(F.lit(VERSION), "value").alias("value")).write.option("lineSep", "\n").text(broken)
    assert {r.record_id for r in read(broken) if not r.intact} == {"urn:page:3", "urn:page:7"}


def test_long_pages_without_an_id_of_their_own(spark):
    # Made-up pages in several segments each; some share an id or a payload, and one row is there three times.
    texts = [c * 3_000 for c in "abcd"]
    rows = [(None, "u", texts[0]), (None, "u", texts[1]), (None, "v", texts[1]), (5, "u", texts[2]), (5, "u", texts[3]), (5, "w", texts[3])]
    rows += [rows[0]] * 2
    path = run_folder(spark, "test-archives")
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z", segment=700)
    got = read_archives(spark, path).withColumn("page", page_of(F.col("record_id")).cast("long")).collect()
    assert all(r.intact for r in got)
    assert Counter((r.page, r.target_uri, r.payload.decode()) for r in got) == Counter(rows)


def test_chunks():
    text = "x" * 10 + VERSION + "é"
    assert VERSION not in frame_chunks(text, 4) and read_chunks(frame_chunks(text, 4).encode()) == text.encode()
    assert read_chunks(b"5\r\nab") is None and read_chunks(b"zz\r\n") is None and read_chunks(b"0\r\n\r\n") == b""


def test_benchmark_passages(spark, empty):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3_000)]
    items = [rng.sample(words, 30) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(words, k=150))) for i in range(200)]
    expected = set()
    for i in range(0, 200, 4):  # every fourth text gets an item, every eighth with some words changed
        own = list(items[i // 4 % 40])
        if i % 8 == 0:
            own[3:6] = rng.choices(words, k=2)
        rows[i] = i, f"{rows[i][1]} {' '.join(own).upper()}, {rows[i][1][:300]}"
        expected.add((i, i // 4 % 40))
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (98, None), (99, "")], "item_id long, text string")
    made = spark.createDataFrame([*rows, (500, None), (501, ""), rows[4]], "doc_id long, text string")
    found = find_benchmark_passages(clashing(made), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert find_benchmark_passages(empty, bench).count() == 0
    assert find_benchmark_passages(made, bench.where("item_id > 90")).count() == 0
    asked = bench.withColumn("answer", F.when(F.col("item_id") == 1, F.lit("never there")))
    assert 1 not in {r.item_id for r in find_benchmark_passages(made, asked, answer_column="answer").collect()}
    assert common_words(list(b"abcde"), list(b"xacxe")) == 3


def test_short_items_of_a_large_benchmark(spark):
    # Made-up words, nearly all of which the benchmark has too.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4_000)]
    items = [rng.choices(words, k=rng.randint(6, 24)) for _ in range(3_000)]
    rows, planted = [], set()
    for i in range(400):
        item, own = rng.randrange(len(items)), rng.choices(words, k=200)
        place = rng.randrange(200)
        rows.append((i, " ".join([*own[:place], *items[item], *own[place:]])))
        planted.add((i, item))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    got = {(r.doc_id, r.item_id) for r in found.where("overlap = 1").collect()}
    assert len(planted & got) >= 0.99 * len(planted)


def test_partial_copies_of_long_items(spark):
    # Made-up words; texts hold 40 words from anywhere in an item of 200.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5_000)]
    items = [rng.choices(words, k=200) for _ in range(30)]
    rows = []
    for i in range(120):
        own, start = rng.choices(words, k=160), rng.randrange(161)
        rows.append((i, " ".join(own[:70] + (items[i % 30][start : start + 40] if i < 60 else []) + own[70:])))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    planted = {(i, i % 30) for i in range(60)}
    assert found <= planted and len(found) >= 0.9 * len(planted)


def test_a_common_phrase_does_not_fill_one_bucket(spark):
    # Made-up texts; three in four share a phrase of four words and nothing else. Its hash is a low one, so
    # that windows around it choose it.
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50_000)]
    phrase = min((rng.choices(words, k=4) for _ in range(300)), key=lambda own: int(window_hashes(word_hashes([" ".join(own)])[0], 4)[0]))
    rows = [(i, " ".join(rng.choices(words, k=30) + (phrase if i % 4 else []) + rng.choices(words, k=30))) for i in range(6_000)]
    texts = spark.createDataFrame(rows, "id long, text string")
    crowded = repeated_passages.crowded_minimisers(texts, 20, 4)
    assert 0 < len(crowded) < 10

    def largest(found):
        pieces = texts.mapInArrow(repeated_passages._pieces(20, 4, found), repeated_passages._PIECES)
        return pieces.groupBy("key").agg(F.sum("size").alias("n")).agg(F.max("n")).first()[0]

    assert largest(crowded[:0]) > 10_000 > 1_000 > largest(crowded)
    assert remove_repeated_passages(texts, "id").where("n_removed > 0").count() == 0


def test_near_copy_clusters_are_not_compared_pair_by_pair(monkeypatch):
    # Made-up pages that share half their text, and two real copies among them.
    rng = random.Random(3)
    common = [f"c{i}" for i in range(100)]
    texts = [" ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(100)]) for _ in range(2_000)]
    texts[1500] = texts[3] + " more"
    start = time.process_time()
    assert exact_links(np.arange(2_000), texts, 5, 75) == [(3, 1500)]
    assert time.process_time() - start < 5


def test_exact_links_equal_all_comparisons():
    rng = random.Random(12)
    base = [[f"v{rng.randrange(300)}" for _ in range(60)] for _ in range(6)]
    texts = ["", "one two"]
    for _ in range(150):
        own = list(rng.choice(base))[: rng.randint(40, 60)]
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = "new"
        texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in texts]

    def groups(links):
        root = list(range(len(texts)))
        for a, b in links:
            a, b = root[a], root[b]
            root = [min(a, b) if r in (a, b) else r for r in root]
        return root

    every = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert groups(exact_links(np.arange(len(texts)), texts, 5, 75)) == groups(every)


def test_long_and_unspaced_words():
    from tokenizers import Tokenizer

    rng = random.Random(7)
    with open(tokenizer(), encoding="utf-8") as file:
        merger, library = PairMerger(file.read()), Tokenizer.from_file(tokenizer())
    library.no_truncation()
    library.no_padding()
    long = ["".join(rng.choices(["the", "ing", "a", "aa", "é"], k=n)) for n in (2_000, 60_000)] + ["a" * 9_999]
    for word in long:
        data = merger.words([word])[0][0][0]
        assert np.frombuffer(data, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    before = len(merger.young)
    merger.words(["".join(rng.choices("天地玄黃宇宙洪荒", k=60)) for _ in range(2_000)])  # sentences without spaces
    assert len(merger.young) == before


def test_threads_from_quotes(spark):
    # Made-up mail; two threads start with the same words.
    rows = [(10, "Shall we meet?"), (20, "Shall we meet?"), (30, "> Shall we meet?\nYes, at noon."), (40, "Ann wrote:\n> > Shall we meet?\n> Yes,   at NOON.\nFine."),
            (50, None), (60, "> nobody said this\nHm."), (60, "> nobody said this\nHm.")]
    out = rebuild_threads(clashing(spark.createDataFrame(rows, "message_id long, text string"))).collect()
    assert {r.message_id: (r.thread_id, r.position, r.parent_id, r.body) for r in out} == {
        10: (10, 1, None, "Shall we meet?"), 20: (20, 1, None, "Shall we meet?"), 30: (20, 2, 20, "Yes, at noon."),
        40: (20, 3, 30, "Fine."), 50: (50, 1, None, ""), 60: (60, 1, None, "Hm.")}
    assert len(out) == 6
    assert split_quotes("a\n\n>b\n> c\n>>d")[1] == [(0, "a"), (1, "b\nc"), (2, "d")]
    assert rebuild_threads(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_threads_across_lost_messages(spark):
    # Made-up mail; the message that 20 replies to is not there, and 40 quotes two known ones.
    rows = [(10, "Shall we meet?"), (20, "> Yes, at noon.\n> > Shall we meet?\nFine."), (30, "Who else?"),
            (40, "> Who else?\n>> Shall we meet?\n>> And a much longer line.\nAnn."), (50, "> lost\n> > lost too\n> > > Who else?\nBob.")]
    out = rebuild_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.thread_id, r.parent_id) for r in out} == {
        10: (10, None), 20: (10, 10), 30: (30, None), 40: (30, 30), 50: (30, 30)}


def test_threads_from_partly_quoted_paragraphs(spark):
    # Made-up mail: 20 quotes one sentence wrapped anew, 30 answers between the lines, 40 quotes a line that ends in mid-sentence.
    rows = [(10, "The hall is free on Monday. We could\nmeet there at noon, if the others\nagree. Who brings the keys?"), (15, "Something else."),
            (20, "> We could meet there\n> at noon, if the others agree.\nThey do."),
            (30, "> The hall is free on Monday. We could\nGood.\n> meet there at noon, if the others\n> agree. Who brings the keys?\nI do."),
            (40, "> meet there at noon, if the others\nWho?"), (50, "> Nobody wrote this. Really.\nHm.")]
    out = rebuild_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in out} == {10: None, 15: None, 20: 10, 30: 10, 40: 10, 50: None}


def test_thread_starts_of_long_and_wide_threads(spark):
    rng = random.Random(9)
    parents = {i: i - 1 for i in range(1, 40)} | {i: rng.randrange(50, i) for i in range(51, 120)} | {i: 200 for i in range(201, 230)}
    found = thread_starts(spark.createDataFrame(list(parents.items()), "id long, parent long")).collect()
    assert {r.id: (r.parent, r.top) for r in found} == {i: (p, 0 if i < 50 else 50 if i < 200 else 200) for i, p in parents.items()}


def test_empty_tables(spark, empty):
    assert remove_repeated_passages(empty).count() == 0
    assert group_near_copies(empty).count() == 0
    assert encode_texts(empty, tokenizer()).count() == 0
    assert split_words(None) == []


def test_rows_without_an_id(spark):
    made = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in group_near_copies(made).collect()} == {(None, None, True), (3, 3, True)}
    assert remove_repeated_passages(made).where("n_removed > 0").count() == 0
