"""Documentation repository jobs: file digests and manifests, content de-duplication, links,
code and math spans, sections, search and page order.

Each note is processed with narrow expressions inside its own row (regular expressions,
``split``/``zip_with`` rebuilds of the text); only link checks, de-duplication, manifests and
search results shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.digest import hex_bit_distance, sha256_hex
from keelson.functions.markdown import fenced_blocks, find_spans, mask_spans, restore_spans
from keelson.functions.paths import encode_path, folder_of, resolve_link
from keelson.functions.text import trim_unicode
from keelson.session import shared_dir
from keelson.sinks import write_table


def text_of(content: Column) -> Column:
    """File bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def notes(files: DataFrame) -> DataFrame:
    """Markdown notes as ``(path, text)``."""
    return files.filter(F.endswith(F.col("path"), F.lit(".md"))).select("path", text_of(F.col("content")).alias("text"))


# --- digests and manifests ---------------------------------------------------------------------

def file_manifest(files: DataFrame) -> DataFrame:
    """Path, byte size and SHA-256 of the raw bytes of every file."""
    return files.select("path", F.length("content").cast("bigint").alias("size"), sha256_hex("content").alias("sha256"))


_SUMS_LINE = r"^(.*?)  (.*)$"


def verify_manifest(files: DataFrame, list_name: str = "SHA256SUMS") -> DataFrame:
    """Check each folder's digest list against the files present.

    ok, mismatch (digest differs, ignoring case), missing (no such file), malformed (not 64 hex
    digits) for listed names; unexpected for files of the folder that no line names.
    """
    manifest = file_manifest(files).select("path", "sha256")
    lists = files.filter(F.endswith(F.col("path"), F.lit("/" + list_name)) | (F.col("path") == list_name)).select(
        folder_of(F.col("path")).alias("folder"), text_of(F.col("content")).alias("text"))
    lines = lists.select("folder", F.explode(F.split("text", "\n", -1)).alias("line")).filter(F.length("line") > 0)
    lines = lines.select(
        "folder",
        F.when(F.col("line").rlike(_SUMS_LINE), F.regexp_extract("line", _SUMS_LINE, 1)).otherwise(F.col("line")).alias("digest"),
        F.when(F.col("line").rlike(_SUMS_LINE), F.regexp_extract("line", _SUMS_LINE, 2)).otherwise(F.lit("")).alias("name"),
    )
    full = F.when(F.col("folder") == "", F.col("name")).otherwise(F.concat("folder", F.lit("/"), "name"))
    listed = lines.withColumn("path", full).join(manifest, "path", "left")
    status = (
        F.when(~F.col("digest").rlike("^[0-9A-Fa-f]{64}$"), F.lit("malformed"))
        .when(F.col("sha256").isNull(), F.lit("missing"))
        .when(F.lower("digest") != F.col("sha256"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    listed_rows = listed.select("folder", "name", status.alias("status"))
    children = manifest.select(folder_of(F.col("path")).alias("folder"),
                               F.regexp_extract("path", r"([^/]*)$", 1).alias("name")).filter(F.col("name") != list_name)
    children = children.join(lists.select("folder"), "folder", "left_semi")
    unexpected = children.join(lines.select("folder", "name"), ["folder", "name"], "left_anti").select(
        "folder", "name", F.lit("unexpected").alias("status"))
    return listed_rows.unionByName(unexpected)


def dedup_by_content(files: DataFrame) -> DataFrame:
    """One row per distinct content: digest, smallest path, number of copies and all paths.

    Contents are the same if their SHA-256 digest and length are, so no file's bytes pass a shuffle.
    """
    return files.groupBy(sha256_hex("content").alias("sha256"), F.length("content").alias("_size")).agg(
        F.min("path").alias("keep_path"), F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths")).drop("_size")


def flip_first_bit(content: Column) -> Column:
    """The bytes with the lowest bit of byte 0 flipped."""
    first = F.conv(F.hex(F.substring(content, 1, 1)), 16, 10).cast("int")
    flipped = F.unhex(F.lpad(F.hex(first.bitwiseXOR(F.lit(1))), 2, "0"))
    return F.concat(flipped, F.substring(content, 2, 1 << 30))


def digest_avalanche(files: DataFrame) -> DataFrame:
    """How many digest bits change when one input bit flips, as a distribution over distinct contents."""
    d = files.filter(F.length("content") > 0).select(
        sha256_hex("content").alias("a"), sha256_hex(flip_first_bit(F.col("content"))).alias("b"))
    return d.dropDuplicates(["a"]).groupBy(hex_bit_distance(F.col("a"), F.col("b")).alias("distance")).agg(
        F.count(F.lit(1)).alias("files"))


def truncation_collisions(texts: DataFrame, col: str = "body", bits: tuple[int, ...] = (8, 16, 24, 32)) -> DataFrame:
    """Colliding pairs of distinct values when SHA-256 is cut to ``bits``, against the birthday
    estimate n(n-1)/2 / 2^bits. Distinct values are counted by their full digest."""
    digests = texts.select(sha256_hex(col).alias("h")).distinct()
    per_prefix = digests.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("bits"), F.substring("h", 1, b // 4).alias("prefix")) for b in bits])).alias("p")).groupBy(
        "p.bits", "p.prefix").agg(F.count(F.lit(1)).alias("c"))
    # Every distinct digest falls in exactly one prefix group per cut, so n is the sum of the groups.
    per_bits = per_prefix.groupBy("bits").agg(
        F.sum("c").alias("n"), F.sum(F.expr("c * (c - 1) div 2")).alias("pairs"))
    return per_bits.select(
        F.col("bits").cast("int"), F.col("n").cast("bigint"), "pairs",
        (F.col("n").cast("double") * (F.col("n") - 1) / 2 / F.pow(F.lit(2.0), F.col("bits"))).alias("expected"))


# --- links -------------------------------------------------------------------------------------

# A Markdown link or image: [text](target).
LINK = r"\[([^\[\]\n]*)\]\(([^)\n]*)\)"
# Source files are linked to the code browser rather than rendered.
SOURCE_SUFFIX = r"(?i)(\.(cs|csproj|slnx|sql|txt|ps1|sh|yaml|yml|json|xml)|/(Dockerfile|apt-install-retry))$"


def link_kind(target: Column) -> Column:
    path = F.regexp_replace(target, "#.*$", "")
    return (
        F.when(target.rlike("^https?://"), F.lit("external"))
        .when(F.startswith(target, F.lit("mailto:")), F.lit("mailto"))
        .when(F.startswith(target, F.lit("#")), F.lit("anchor"))
        .when(path.rlike(SOURCE_SUFFIX), F.lit("source"))
        .otherwise(F.lit("page"))
    )


def extract_links(files: DataFrame) -> DataFrame:
    """Every link occurrence in the notes (code included) with target, fragment and kind."""
    n = notes(files)
    links = n.select("path", F.posexplode(F.regexp_extract_all("text", F.lit(LINK), 2)).alias("pos", "raw"))
    has_frag = F.col("raw").contains("#")
    return links.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.regexp_replace("raw", "#.*$", "").alias("target"),
        F.when(has_frag, F.regexp_extract("raw", "#(.*)$", 1)).alias("fragment"),
        link_kind(F.col("raw")).alias("kind"),
    )


def check_links(files: DataFrame) -> DataFrame:
    """Page and source links resolved against the linking note's folder, with ``exists``."""
    links = extract_links(files).filter(F.col("kind").isin("page", "source"))
    resolved = links.select("path", "ordinal", resolve_link(folder_of(F.col("path")), F.col("target")).alias("resolved"))
    present = files.select(F.col("path").alias("resolved"), F.lit(True).alias("exists"))
    return resolved.join(present, "resolved", "left").select(
        "path", "ordinal", "resolved", F.coalesce("exists", F.lit(False)).alias("exists"))


def site_reachability(files: DataFrame, sidebar: str = "_sidebar.md") -> DataFrame:
    """Clicks from the nearest sidebar to each note (null if no chain of links leads there), and how many
    other files link to it. Each step follows the links of the notes found last, for the whole site at once."""
    shared_dir(files.sparkSession)
    is_bar = F.substring_index("path", "/", -1) == sidebar
    pages = files.filter(F.endswith("path", F.lit(".md")) & ~is_bar).select("path")
    links = check_links(files).filter("exists").select("path", F.col("resolved").alias("target")).distinct().checkpoint()

    def reached(sources: DataFrame, clicks: int) -> DataFrame:
        return sources.select(F.col("target").alias("path")).distinct().join(pages, "path", "left_semi").withColumn("clicks", F.lit(clicks))

    found, clicks = reached(links.filter(is_bar), 1).checkpoint(), 1
    while not found.filter(F.col("clicks") == clicks).isEmpty():
        last = found.filter(F.col("clicks") == clicks).select("path")
        clicks += 1
        found = found.union(reached(links.join(last, "path", "left_semi"), clicks).join(found, "path", "left_anti")).checkpoint()
    linked = links.filter("path <> target").groupBy(F.col("target").alias("path")).agg(F.count(F.lit(1)).alias("linked_from"))
    return pages.join(found, "path", "left").join(linked, "path", "left").select(
        "path", "clicks", F.coalesce("linked_from", F.lit(0)).cast("bigint").alias("linked_from"))


def interleave(parts: Column, fills: Column) -> Column:
    """parts[0] + fills[0] + parts[1] + … (``parts`` has one element more than ``fills``)."""
    return F.array_join(F.zip_with(parts, F.concat(fills, F.array(F.lit(""))), lambda p, f: F.concat(p, f)), "")


def rewrite_source_links(files: DataFrame, base_url: str) -> DataFrame:
    """Source-file links become ``base_url`` + encoded resolved path (+ '#fragment'); the rest of
    each note is kept byte for byte."""
    n = notes(files)
    folder = folder_of(F.col("path"))

    def rewrite(m: Column) -> Column:
        label = F.regexp_extract(m, LINK, 1)
        target = F.regexp_extract(m, LINK, 2)
        fragment = F.regexp_extract(target, "#(.*)$", 1)
        frag = F.when(F.length(fragment) > 0, F.concat(F.lit("#"), fragment)).otherwise(F.lit(""))
        url = F.concat(F.lit(base_url), encode_path(resolve_link(folder, F.regexp_replace(target, "#.*$", ""))), frag)
        return F.when(link_kind(target) == "source", F.concat(F.lit("["), label, F.lit("]("), url, F.lit(")"))).otherwise(m)

    matches = F.regexp_extract_all("text", F.lit(LINK), 0)
    return n.select("path", interleave(F.split("text", LINK, -1), F.transform(matches, rewrite)).alias("text"))


# --- code and math spans -----------------------------------------------------------------------

_SPAN_SCHEMA = "path string, spans array<struct<kind:string,content:string>>, masked string, restored_ok boolean"


def _span_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, text in zip(pdf["path"], pdf["text"], strict=True):
            found = find_spans(text)
            contents = [text[a:b] for a, b, _ in found]
            masked, mark = mask_spans(text, found)
            spans = [{"kind": kind, "content": c} for (_, _, kind), c in zip(found, contents, strict=True)]
            rows.append((path, spans, masked, restore_spans(masked, mark, contents) == text))
        yield pd.DataFrame(rows, columns=["path", "spans", "masked", "restored_ok"])


def note_spans(files: DataFrame) -> DataFrame:
    """``(path, spans, masked, restored_ok)`` per note, scanned by a per-row helper over Arrow batches."""
    return notes(files).mapInPandas(_span_batches, _SPAN_SCHEMA)


def extract_code_math(files: DataFrame) -> DataFrame:
    """Fenced code, then inline code outside fences, then math outside code, in text order."""
    return note_spans(files).select("path", F.posexplode("spans").alias("pos", "sp")).select(
        "path", (F.col("pos") + 1).cast("int").alias("ordinal"), F.col("sp.kind").alias("kind"),
        F.col("sp.content").alias("content"))


def mask_and_restore(files: DataFrame) -> DataFrame:
    """Replace every span by a numbered placeholder, then put the spans back; ``restored_ok`` checks
    the round trip and ``masked`` is what text cleaning would see."""
    return note_spans(files).select("path", F.size("spans").cast("int").alias("spans"), "masked", "restored_ok")


def _line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, text in zip(pdf["path"], pdf["text"], strict=True):
            blocks, lines, at, n = fenced_blocks(text), [], 0, 0
            for line in text.split("\n"):
                while n < len(blocks) and blocks[n][1] < at:
                    n += 1
                lines.append({"line": line, "fenced": n < len(blocks) and blocks[n][0] <= at})
                at += len(line) + 1
            rows.append((path, lines))
        yield pd.DataFrame(rows, columns=["path", "lines"])


def note_lines(files: DataFrame) -> DataFrame:
    """``(path, lines)`` per note; each line says whether it belongs to a fenced block."""
    return notes(files).mapInPandas(_line_batches, "path string, lines array<struct<line:string,fenced:boolean>>")


# --- sections, search and page order -----------------------------------------------------------

HEADING = r"^(#{1,6}) (.*)$"


def split_sections(files: DataFrame, depth: int = 3) -> DataFrame:
    """Headings up to ``depth`` outside fenced code, each with the text up to the next such heading."""
    lines = note_lines(files).select("path", F.posexplode("lines").alias("pos", "l")).select("path", "pos", "l.*")
    level = F.length(F.regexp_extract("line", HEADING, 1))
    lines = lines.withColumn("_lvl", F.when(F.col("line").rlike(HEADING) & ~F.col("fenced"), level).otherwise(0))
    lines = lines.withColumn("_head", (F.col("_lvl") >= 1) & (F.col("_lvl") <= depth))
    w = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("ordinal", F.sum(F.col("_head").cast("int")).over(w)).filter(F.col("ordinal") > 0)
    grouped = lines.groupBy("path", "ordinal").agg(
        F.max(F.when(F.col("_head"), F.col("_lvl"))).alias("level"),
        F.max(F.when(F.col("_head"), trim_unicode(F.regexp_extract("line", HEADING, 2)))).alias("title"),
        F.array_sort(F.collect_list(F.when(~F.col("_head"), F.struct("pos", F.col("line").alias("l"))))).alias("_body"),
    )
    text = F.regexp_replace(F.array_join(F.transform("_body", lambda x: x["l"]), "\n"), "\n+$", "")
    return grouped.select("path", F.col("ordinal").cast("int"), F.col("level").cast("int"), "title", text.alias("text"))


TOKEN = r"[\p{L}\p{Nd}]+"


def tokens_of(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def search_index(files: DataFrame) -> DataFrame:
    """Postings of all notes: what each token adds to a note's score, 3 points per occurrence in the title (first
    level-1 heading outside fenced code) and 1 per occurrence anywhere in the text.

    ``shelf`` spreads tokens over folders when the index is written, see :func:`write_index`.
    """
    titles = F.filter("lines", lambda x: ~x["fenced"] & F.startswith(x["line"], F.lit("# ")))
    body = tokens_of(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"))
    title = tokens_of(F.coalesce(F.substring(F.get(titles, 0)["line"], 3, 1 << 30), F.lit("")))

    def worth(tokens: Column, points: int) -> Column:
        return F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(points).alias("points")))

    points = note_lines(files).select("path", F.explode(F.concat(worth(body, 1), worth(title, 3))).alias("t")).groupBy("path", "t.token").agg(F.sum("t.points").alias("points"))
    return points.withColumn("shelf", shelf_of(F.col("token")))


SHELVES = 64


def shelf_of(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SHELVES)).cast("int")


def write_index(postings: DataFrame, path: str) -> None:
    """Write postings with the tokens of one shelf in one folder, sorted by token, so that a search opens only the folders
    of its tokens and skips the row groups of others."""
    write_table(postings.repartition("shelf").sortWithinPartitions("shelf", "token"), path, ["shelf"])


def search_postings(postings: DataFrame, queries: dict[str, str], k: int = 10) -> DataFrame:
    """Top ``k`` notes per query by the points of its distinct tokens; ties by path.

    The ``k``-th best note of a single token already sets a score that the result must reach. Notes that can't
    reach it, even with the most points any note has for the query's other tokens, are left out before the
    scores are added up.
    """
    spark = postings.sparkSession
    asked = [(query, token) for query, text in queries.items() for token in sorted(set(regex.findall(TOKEN, text.lower())))]
    tokens = sorted({token for _, token in asked})
    shelves = [row[0] for row in spark.createDataFrame([(t,) for t in tokens], "token string").select(shelf_of(F.col("token"))).distinct().collect()]
    found = postings.where(F.col("shelf").isin(shelves) & F.col("token").isin(tokens)).join(
        F.broadcast(spark.createDataFrame(asked, "query_id string, token string")), "token")
    best = Window.partitionBy("query_id", "token").orderBy(F.desc("points"))
    leading = found.select("query_id", "token", "points", F.row_number().over(best).alias("place")).where(F.col("place") <= k)
    bounds = leading.groupBy("query_id", "token").agg(F.max("points").alias("most"), F.max(F.when(F.col("place") == k, F.col("points"))).alias("least"))
    query = bounds.groupBy("query_id").agg(F.sum("most").alias("_all"), F.coalesce(F.max("least"), F.lit(0)).alias("_needed"))
    able = found.join(F.broadcast(bounds.select("query_id", "token", "most")), ["query_id", "token"]).join(F.broadcast(query), "query_id").where(
        F.col("points") + F.col("_all") - F.col("most") >= F.col("_needed"))
    scores = able.groupBy("query_id", "path", "_needed").agg(F.sum("points").cast("bigint").alias("score")).where("score >= _needed")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("path"))
    ranked = scores.select("query_id", F.row_number().over(order).cast("int").alias("rank"), "path", "score")
    return ranked.where(F.col("rank") <= k)


def prev_next_pages(files: DataFrame, sidebar: str = "_sidebar.md") -> DataFrame:
    """Previous and next listed page of every page in each sidebar, in listing order."""
    bars = files.filter((F.col("path") == sidebar) | F.endswith(F.col("path"), F.lit("/" + sidebar))).select(
        "path", text_of(F.col("content")).alias("text"))
    links = bars.select(folder_of(F.col("path")).alias("folder"), F.col("path").alias("bar"),
                        F.posexplode(F.regexp_extract_all("text", F.lit(LINK), 2)).alias("pos", "target"))
    pages = links.select("bar", "pos", resolve_link(F.col("folder"), F.regexp_replace("target", "#.*$", "")).alias("path"))
    w = Window.partitionBy("bar").orderBy("pos")
    return pages.select("path", F.lag("path").over(w).alias("prev_path"), F.lead("path").over(w).alias("next_path"))
