"""Jobs over the documentation repository files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import corpus as ops
from keelson.operators import moves
from keelson.plans.outputs import store
from keelson.session import run_folder
from keelson.sinks import read_if_present
from keelson.sources import read_table

CODE_BROWSER = "https://code.example.test/blob/main/"
QUERIES = {"q1": "merge snapshot", "q2": "outbox replay", "q3": "数据"}


MOVED_FOLDER, NEW_FOLDER = "Component", "Guides/Component"


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "repo_files")


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return store("file_manifest", manifest=ops.file_manifest(_files(spark, base)))["manifest"]


def verify_manifest(spark: SparkSession, base: str) -> DataFrame:
    return ops.verify_manifest(_files(spark, base))


def dedup_files_by_content(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedup_by_content(_files(spark, base))


def digest_avalanche(spark: SparkSession, base: str) -> DataFrame:
    return ops.digest_avalanche(_files(spark, base))


def truncation_collisions(spark: SparkSession, base: str) -> DataFrame:
    return ops.truncation_collisions(read_table(spark, base, "inbox_messages"), "body")


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    return ops.extract_links(_files(spark, base))


def check_links(spark: SparkSession, base: str) -> DataFrame:
    return ops.check_links(_files(spark, base))


def site_reachability(spark: SparkSession, base: str) -> DataFrame:
    return ops.site_reachability(_files(spark, base))


def rewrite_source_links(spark: SparkSession, base: str) -> DataFrame:
    return ops.rewrite_source_links(_files(spark, base), CODE_BROWSER)


def move_notes_folder(spark: SparkSession, base: str, old: str = MOVED_FOLDER, new: str = NEW_FOLDER) -> DataFrame:
    """Move a folder of every repository and mend the links that this would break. Returns the mended links; the files as
    they are after the move are written beside them."""
    files = _files(spark, base)
    mended = store("mended_links", links=moves.links_to_mend(files, old, new))["links"]
    store("moved_files", files=moves.move_folder(files, mended, old, new))
    return mended.drop("new_target")


def extract_code_math(spark: SparkSession, base: str) -> DataFrame:
    return ops.extract_code_math(_files(spark, base))


def mask_and_restore(spark: SparkSession, base: str) -> DataFrame:
    return ops.mask_and_restore(_files(spark, base))


def split_sections(spark: SparkSession, base: str) -> DataFrame:
    return ops.split_sections(_files(spark, base), 3)


def search_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Index all notes, then search the stored index."""
    path = f"{run_folder(spark, 'search_index')}/postings"
    ops.write_index(ops.search_index(_files(spark, base)), path)
    return ops.search_postings(read_if_present(spark, path, "path string, token string, points bigint, shelf int"), QUERIES, 10)


def prev_next_pages(spark: SparkSession, base: str) -> DataFrame:
    return ops.prev_next_pages(_files(spark, base))


FILE_MANIFEST_SQL = "SELECT path, octet_length(content)::BIGINT AS size, sha256(content) AS sha256 FROM repo_files"

DEDUP_FILES_BY_CONTENT_SQL = """
SELECT sha256(content) AS sha256, min(path) AS keep_path, count(*)::BIGINT AS copies, list_sort(list(path)) AS paths
FROM repo_files GROUP BY content
"""


TRUNCATION_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT sha256(body) AS h FROM inbox_messages),
n AS (SELECT count(*) AS n FROM d),
b AS (SELECT unnest([8, 16, 24, 32]) AS bits),
c AS (SELECT b.bits, substr(d.h, 1, b.bits // 4) AS prefix, count(*) AS c FROM d, b GROUP BY 1, 2)
SELECT bits::INTEGER AS bits, (SELECT n FROM n)::BIGINT AS n, sum(c * (c - 1) / 2)::BIGINT AS pairs,
  (SELECT n FROM n)::DOUBLE * ((SELECT n FROM n) - 1) / 2 / pow(2, bits) AS expected
FROM c GROUP BY bits
"""

EXTRACT_LINKS_SQL = r"""
WITH n AS (SELECT path, decode(content) AS text FROM repo_files WHERE ends_with(path, '.md') AND octet_length(content) >= 0),
l AS (
  SELECT path, unnest(regexp_extract_all(text, '\[([^\[\]\n]*)\]\(([^)\n]*)\)', 2)) AS raw,
         unnest(generate_series(1, len(regexp_extract_all(text, '\[([^\[\]\n]*)\]\(([^)\n]*)\)', 2)))) AS ordinal
  FROM n
)
SELECT path, ordinal::INTEGER AS ordinal, regexp_replace(raw, '#.*$', '') AS target,
  CASE WHEN strpos(raw, '#') > 0 THEN substr(raw, strpos(raw, '#') + 1) END AS fragment,
  CASE WHEN regexp_matches(raw, '^https?://') THEN 'external' WHEN starts_with(raw, 'mailto:') THEN 'mailto'
       WHEN starts_with(raw, '#') THEN 'anchor'
       WHEN regexp_matches(regexp_replace(raw, '#.*$', ''), '(?i)(\.(cs|csproj|slnx|sql|txt|ps1|sh|yaml|yml|json|xml)|/(Dockerfile|apt-install-retry))$') THEN 'source'
       ELSE 'page' END AS kind
FROM l
"""
