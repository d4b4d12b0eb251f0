"""Entity graph walk and documentation corpus jobs against plain-Python versions and known cases."""

from __future__ import annotations

import random
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from keelson.session import run_folder
from keelson.operators import corpus as corpus_ops
from keelson.plans import changes, corpus


def bfs(folder: str) -> dict:
    rows = pq.read_table(f"{folder}/tracked_entities.parquet").to_pylist()
    nodes, edges, stop, roots = defaultdict(set), defaultdict(set), set(), set()
    for r in rows:
        nodes[r["graph_id"]].add(r["entity_id"])
    for r in rows:
        g = r["graph_id"]
        if r["entity_type"] == "Category":
            stop.add((g, r["entity_id"]))
        if r["is_root"]:
            roots.add((g, r["entity_id"]))
        for ref in r["refs"] or []:
            if ref["target_id"] in nodes[g]:
                edges[(g, r["entity_id"])].add(ref["target_id"])
    out = {}
    by_graph = defaultdict(list)
    for g, e in roots:
        by_graph[g].append(e)
    for g, starts in by_graph.items():
        depth = {e: 0 for e in starts}
        via = {e: None for e in starts}
        frontier = sorted(starts)
        d = 0
        while frontier:
            d += 1
            nxt = {}
            for src in frontier:
                if (g, src) in stop:
                    continue
                for dst in edges[(g, src)]:
                    if dst not in depth and (dst not in nxt or src < nxt[dst]):
                        nxt[dst] = src
            for dst, src in nxt.items():
                depth[dst], via[dst] = d, src
            frontier = sorted(nxt)
        for e in depth:
            out[(g, e)] = (depth[e], via[e])
    return out


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_track_graph_is_breadth_first(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    got = {(r.graph_id, r.entity_id): (r.depth, r.via) for r in changes.track_graph(spark, folder).collect()}
    assert got == bfs(folder)


def test_save_graphs_keeps_absent_rows(spark, sf001):
    out = changes.save_entity_graphs(spark, sf001)
    assert out.count() == out.select("line_id").distinct().count()
    lines = pq.read_table(f"{sf001}/order_lines.parquet").to_pandas()
    tracked = set(pq.read_table(f"{sf001}/tracked_entities.parquet").to_pandas().entity_id)
    untouched = set(lines.line_id) - tracked
    assert untouched <= {r.line_id for r in out.select("line_id").collect()}


def test_manifest_and_avalanche_known_answers(spark):
    # made-up files for the test, including the published test vectors
    files = [("a/empty", b""), ("a/abc", b"abc"), ("a/long", b"a" * 1_000_000),
             ("a/two", b"abcdbcdecdefdefgefghfghighijhijkijkljklmklmnlmnomnopnopq"), ("b/abc", b"abc")]
    df = spark.createDataFrame(files, "path string, content binary")
    got = {r.path: r.sha256 for r in corpus_ops.file_manifest(df).collect()}
    assert got["a/empty"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got["a/abc"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert got["a/two"] == "248d6a61d20638b8e5c026930c3e6039a33ce45964ff2167f6ecedd419db06c1"
    assert got["a/long"] == "cdc76e5c9914fb9281a1c7e284d73e67f1809a48a497200e046d39ccc7112cd0"
    only_abc = spark.createDataFrame([("x", b"abc")], "path string, content binary")
    assert [(r.distance, r.files) for r in corpus_ops.digest_avalanche(only_abc).collect()] == [(112, 1)]
    dedup = {r.keep_path: (r.copies, r.paths) for r in corpus_ops.dedup_by_content(df).collect()}
    assert dedup["a/abc"] == (2, ["a/abc", "b/abc"])


def test_boundary_lengths_match_hashlib(spark):
    data = [(str(n), bytes(range(256))[:n] if n <= 256 else b"x" * n) for n in (55, 56, 63, 64, 65)]
    df = spark.createDataFrame(data, "path string, content binary")
    got = {r.path: r.sha256 for r in corpus_ops.file_manifest(df).collect()}
    assert got == {p: hashlib.sha256(c).hexdigest() for p, c in data}


NOTE = (
    "# Title one\n\nText with `code $x$ here` and $a+b$ and \\$5 and [src](../x.sql#L3) [page](y.md).\n"
    "```py\n# not a heading\nprint('$q$')\n```\n\n## Second\n$$\nE=mc^2\n$$\n### Third\nline\n#### Deep\nkeep\n"
)


def test_spans_sections_links_on_a_note(spark):
    # a made-up note for the test
    df = spark.createDataFrame([("a/b.md", NOTE.encode())], "path string, content binary")
    spans = [(r.kind, r.content) for r in corpus_ops.extract_code_math(df).orderBy("ordinal").collect()]
    assert spans == [("code", "`code $x$ here`"), ("inline_math", "$a+b$"),
                     ("fence", "```py\n# not a heading\nprint('$q$')\n```"), ("block_math", "$$\nE=mc^2\n$$")]
    masked = corpus_ops.mask_and_restore(df).first()
    assert masked.spans == 4 and masked.restored_ok and "$a+b$" not in masked.masked
    sections = [(r.level, r.title, r.text) for r in corpus_ops.split_sections(df, 3).orderBy("ordinal").collect()]
    assert [s[:2] for s in sections] == [(1, "Title one"), (2, "Second"), (3, "Third")]
    assert sections[2][2] == "line\n#### Deep\nkeep"
    links = {r.target: (r.kind, r.fragment) for r in corpus_ops.extract_links(df).collect()}
    assert links == {"../x.sql": ("source", "L3"), "y.md": ("page", None)}
    resolved = {r.resolved for r in corpus_ops.check_links(df).collect()}
    assert resolved == {"x.sql", "a/y.md"}
    text = corpus_ops.rewrite_source_links(df, "https://code.example.test/blob/main/").first().text
    assert "[src](https://code.example.test/blob/main/x.sql#L3)" in text and "[page](y.md)" in text


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_mask_restore_law_on_repository(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    assert all(r.restored_ok for r in corpus.mask_and_restore(spark, folder).collect())


def test_link_resolution_cases(spark):
    from pyspark.sql import functions as F

    from keelson.functions.paths import encode_path, resolve_link

    cases = [("a/b", "../x.sql", "a/x.sql"), ("a", "../../../x.md", "x.md"), ("a", "./c%20d.md", "a/c d.md"),
             ("", "p+q.md", "p+q.md"), ("a/b", "/top.md", "top.md")]
    df = spark.createDataFrame(cases, "folder string, target string, expected string")
    got = df.select(resolve_link(F.col("folder"), F.col("target")).alias("r"), "expected").collect()
    assert all(r.r == r.expected for r in got)
    enc = spark.createDataFrame([("My Notes/a~b(c)!.md",)], "p string").select(encode_path(F.col("p")).alias("e")).first().e
    assert enc == "My%20Notes/a~b(c)!.md"


def test_search_ranks_title_hits_higher(spark):
    # made-up notes for the test
    docs = [("n/a.md", "# merge notes\nnothing\n".encode()), ("n/b.md", "# other\nmerge merge snapshot\n".encode()),
            ("n/c.md", "# 数据\n数据订 数据\n".encode())]
    df = spark.createDataFrame(docs, "path string, content binary")
    got = [(r.query_id, r.rank, r.path, r.score) for r in corpus_ops.search_postings(corpus_ops.search_index(df), {"q1": "merge snapshot", "q3": "数据"}, 10).orderBy("query_id", "rank").collect()]
    assert got == [("q1", 1, "n/a.md", 4), ("q1", 2, "n/b.md", 3), ("q3", 1, "n/c.md", 5)]


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_verify_manifest_against_listing(spark, request, tables_dir):
    import re as _re
    from collections import Counter

    folder = request.getfixturevalue(tables_dir)
    files = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/repo_files.parquet").to_pylist()}
    digest = {p: hashlib.sha256(c).hexdigest() for p, c in files.items()}
    expected = Counter()
    for path, content in files.items():
        if not (path == "SHA256SUMS" or path.endswith("/SHA256SUMS")):
            continue
        base = path.rsplit("/", 1)[0] if "/" in path else ""
        listed = set()
        for line in content.decode("utf-8", "replace").split("\n"):
            if not line:
                continue
            m = _re.match(r"^(.*?)  (.*)$", line)
            d, name = (m.group(1), m.group(2)) if m else (line, "")
            listed.add(name)
            full = f"{base}/{name}" if base else name
            if not _re.fullmatch(r"[0-9A-Fa-f]{64}", d):
                status = "malformed"
            elif full not in digest:
                status = "missing"
            elif d.lower() != digest[full]:
                status = "mismatch"
            else:
                status = "ok"
            expected[(base, name, status)] += 1
        for p in files:
            if "/" in p and p.rsplit("/", 1)[0] == base:
                child = p.rsplit("/", 1)[1]
                if child != "SHA256SUMS" and child not in listed:
                    expected[(base, child, "unexpected")] += 1
    got = Counter((r.folder, r.name, r.status) for r in corpus.verify_manifest(spark, folder).collect())
    assert got == expected


def test_prev_next_follow_sidebar_order(spark, sf001):
    import re as _re
    from urllib.parse import unquote

    files = {r["path"]: r["content"] for r in pq.read_table(f"{sf001}/repo_files.parquet").to_pylist()}
    expected = {}
    for path, content in files.items():
        if not path.endswith("_sidebar.md"):
            continue
        base = path.rsplit("/", 1)[0] if "/" in path else ""
        pages = [unquote(f"{base}/{t}" if base else t) for t in _re.findall(r"\[[^\[\]\n]*\]\(([^)\n]*)\)", content.decode())]
        for i, p in enumerate(pages):
            expected[p] = (pages[i - 1] if i else None, pages[i + 1] if i + 1 < len(pages) else None)
    got = {r.path: (r.prev_path, r.next_path) for r in corpus.prev_next_pages(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_check_links_like_url_resolution(spark, request, tables_dir):
    import re as _re
    from urllib.parse import unquote, urljoin, urlsplit

    folder = request.getfixturevalue(tables_dir)
    files = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/repo_files.parquet").to_pylist()}
    got = {(r.path, r.ordinal): (r.resolved, r.exists) for r in corpus.check_links(spark, folder).collect()}
    links = {(r.path, r.ordinal): (r.target, r.kind) for r in corpus.extract_links(spark, folder).collect()}
    for key, (target, kind) in links.items():
        if kind not in ("page", "source"):
            continue
        path = key[0]
        base = path[: path.rfind("/") + 1] if "/" in path else ""
        resolved = unquote(urlsplit(urljoin("https://notes.local/" + base, target)).path.lstrip("/"))
        assert got[key] == (resolved, resolved in files), (path, target)


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_sections_against_line_scan(spark, request, tables_dir):
    import re as _re

    folder = request.getfixturevalue(tables_dir)
    expected = {}
    for r in pq.read_table(f"{folder}/repo_files.parquet").to_pylist():
        if not r["path"].endswith(".md"):
            continue
        text = r["content"].decode("utf-8", "replace")
        inside, open_at, rows = set(), None, text.split("\n")
        for i, row in enumerate(rows):
            if open_at is not None and row == fence:
                inside.update(range(open_at, i + 1))
                open_at = None
            elif open_at is None and (m := _re.match(r"[ \t]*(```+|~~~+)", row)) and m.group() in rows[i + 1:]:
                open_at, fence = i, m.group()
        heads, lines = [], text.split("\n")
        for i, line in enumerate(lines):
            h = _re.match(r"^(#{1,6}) (.*)$", line)
            if h and i not in inside and len(h.group(1)) <= 3:
                heads.append((i, len(h.group(1)), h.group(2).strip()))
        for n, (i, level, title) in enumerate(heads):
            end = heads[n + 1][0] if n + 1 < len(heads) else len(lines)
            expected[(r["path"], n + 1)] = (level, title, "\n".join(lines[i + 1:end]).rstrip("\n"))
    got = {(r.path, r.ordinal): (r.level, r.title, r.text) for r in corpus.split_sections(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_save_graphs_against_plain_apply(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    ents = pq.read_table(f"{folder}/tracked_entities.parquet").to_pylist()

    def state(e):
        if e["entity_type"] == "Category":
            return "Unchanged"
        return "Added" if e["is_new"] else "Deleted" if e["is_deleted"] else "Modified" if e["is_changed"] else "Unchanged"

    graphs = defaultdict(list)
    for e in ents:
        graphs[e["graph_id"]].append(e)
    valid, roots = set(), {}
    stored = {r["line_id"] for r in pq.read_table(f"{folder}/order_lines.parquet", columns=["line_id"]).to_pylist()}
    for g, es in graphs.items():
        ids = [e["entity_id"] for e in es]
        bad_q = any(e["entity_type"] == "OrderLine" and state(e) in ("Added", "Modified")
                    and (e["quantity"] is None or not 1 <= e["quantity"] <= 100) for e in es)
        repeats_key = any(e["entity_type"] == "OrderLine" and state(e) == "Added" and e["entity_id"] in stored for e in es)
        if len(ids) == len(set(ids)) and not bad_q and not repeats_key:
            valid.add(g)
            roots[g] = min((0 if e["is_root"] else 1, e["entity_id"]) for e in es)[1]
    pending = defaultdict(list)
    for g in valid:
        for e in graphs[g]:
            if e["entity_type"] == "OrderLine" and state(e) != "Unchanged":
                pending[e["entity_id"]].append((g, state(e), e["quantity"]))
    lines = {}
    for r in pq.read_table(f"{folder}/order_lines.parquet").to_pylist():
        lines.setdefault(r["line_id"], r)
    for line_id, cs in pending.items():
        if len({g for g, _, _ in cs}) != 1:
            continue
        g, st, q = cs[0]
        if st == "Deleted":
            lines.pop(line_id, None)
        elif st == "Modified" and line_id in lines:
            lines[line_id] = {**lines[line_id], "quantity": q}
        elif st == "Added" and line_id not in lines:
            lines[line_id] = {"order_id": roots[g], "line_id": line_id, "product_id": None, "quantity": q,
                              "unit_price": None, "currency": None}
    expected = {k: (v["order_id"], v["quantity"]) for k, v in lines.items()}
    got = {r.line_id: (r.order_id, r.quantity) for r in changes.save_entity_graphs(spark, folder).collect()}
    assert got == expected


def test_search_index_reads_only_its_shelves_and_ranks_like_a_full_count(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)]
    notes = []  # made-up notes, a few of them much longer than the rest
    for i in range(300):
        words = rng.choices(vocabulary, weights=[1 / (n + 1) for n in range(30)], k=rng.choice([5, 20, 400]))
        notes.append((f"n{i:03}.md", f"# {' '.join(words[:3])}\n{' '.join(words[3:])}"))
    files = spark.createDataFrame([(p, bytearray(t.encode())) for p, t in notes], "path string, content binary")
    folder = f"{run_folder(spark, 'search_index_test')}/postings"
    corpus_ops.write_index(corpus_ops.search_index(files), folder)
    queries = {"common": "w0 w1", "mixed": "w0 W25 w0", "rare": "w29", "none": "absent"}
    expected = []
    for query, text in queries.items():
        tokens = set(text.lower().split())
        scores = []
        for path, note in notes:
            title, body = note.split("\n")[0][2:].split(), note[2:].split()
            scores.append((-sum(3 * title.count(t) + body.count(t) for t in tokens), path))
        expected += [(query, n, path, -score) for n, (score, path) in enumerate(sorted(scores)[:10], 1) if score]
    found = corpus_ops.search_postings(spark.read.parquet(folder), queries)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [shelf" in plan or "shelf#" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
