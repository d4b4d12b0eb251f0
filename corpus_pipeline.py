"""Clean a document corpus for training and encode it, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents the stage before kept.
``run`` applies them to the table ``documents`` of a folder, which also holds ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import queries
from keelson.llm.benchmark_overlap import find_benchmark_passages
from keelson.llm.bpe import encode_texts
from keelson.llm.frames import delete_folder, scratch
from keelson.llm.near_copies import group_near_copies
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.llm.toxicity import score_toxicity
from keelson.session import run_folder
from keelson.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts are scored like any other, and rows
    with one id each by their own text."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Of repeated ids all rows stay."""
    dropped = group_near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; untouched documents keep their white
    space, and those of which nothing is left go."""
    out = remove_repeated_passages(docs).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    out = out.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages. Of repeated ids all rows go if one has a passage; rows without an id and
    null or empty texts stay."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids; null and empty texts have none."""
    return encode_texts(docs, queries.tokenizer_path()).select(*docs.columns, "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it. Only the
    last one stays, the others and all tables written on the way are deleted when they are no longer read."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = run_folder(spark, name)
        with scratch(spark):
            done = stage(spark, docs, folder)
            done.write.parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
        if before:
            delete_folder(spark, before)
        before = path
    return docs
