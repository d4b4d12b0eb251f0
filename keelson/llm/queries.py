"""The text jobs bound to the tables of a folder, with their results as counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import language, toxicity
from keelson.llm.benchmark_overlap import find_benchmark_passages
from keelson.llm.bpe import encode_texts
from keelson.llm.importance import resample_documents
from keelson.llm.near_copies import group_near_copies
from keelson.llm.quality import judge_quality, language_references
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.llm.sampling import labelled_sample
from keelson.llm.url_rules import judge_urls
from keelson.llm.web_archive import page_of, read_archives, write_pages
from keelson.session import run_folder
from keelson.sources.tables import read_table

#: Labelled texts that a classifier learns from at most, and their greatest length in characters.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 20_000
TOKENIZER = "word_bpe_49k.json"
#: Which sites and sections to take pages from: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, column: str = "doc_id") -> Column:
    """Fold of a row by the checksum of its id; rows without an id are in none."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them repeat earlier passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the decoded text."""
    out = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document."""
    return group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.NaiveBayesLogit:
    """Model from labelled documents outside fold 2 of 4, which is left for testing."""
    known = labels.where(fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return toxicity.train_on(labelled_sample(texts, known, TRAINING_ROWS, TRAINING_CHARS))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return out.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(fold(3) != 1).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    sample = labelled_sample(docs.select(F.col("doc_id").alias("id"), "text"), known, TRAINING_ROWS, TRAINING_CHARS)
    out = language.predict_language(docs.select("doc_id", "text"), language.train_on(sample))
    return out.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs.select("doc_id", "text"), language_references(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back: size and digest of each payload and its record type."""
    path = run_folder(spark, "archives")
    write_pages(read_table(spark, folder, "pages"), path, date="2026-01-01T00:00:00Z")
    records = read_archives(spark, path)

    def page(column: str) -> Column:
        return page_of(F.col(column)).cast("long")

    rows = records.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), "payload_bytes",
                          "payload_digest", "intact")
    # A revisit has no payload; its size is that of the response it names.
    sizes = rows.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("size"))
    out = rows.join(sizes, ["refers_to", "payload_digest"], "left")
    return out.select("page_id", F.coalesce("size", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to",
                      "intact")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return resample_documents(docs, read_table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
