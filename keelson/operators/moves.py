"""Moving a folder of the documentation repository without breaking links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.paths import encode_path, folder_of, resolve_link
from keelson.operators.corpus import LINK, extract_links, interleave


def moved_path(path: Column, old: str, new: str) -> Column:
    """Where a file lies after the move; both folders are taken below each repository, the first part of a path."""
    repository = F.substring_index(path, "/", 1)
    before = F.concat(repository, F.lit(f"/{old.strip('/')}/"))
    after = F.concat(repository, F.lit(f"/{new.strip('/')}/" if new.strip("/") else "/"))
    return F.when(F.startswith(path, before), F.concat(after, F.substring(path, F.length(before) + 1, F.length(path)))).otherwise(path)


def relative_target(folder: Column, path: Column) -> Column:
    """Link target that leads from a note in ``folder`` to ``path``; brackets are encoded, as they would end a link."""
    start, goal = F.when(folder == "", F.array().cast("array<string>")).otherwise(F.split(folder, "/", -1)), F.split(path, "/", -1)
    goal_folder = F.slice(goal, 1, F.size(goal) - 1)
    shared = F.size(F.filter(start, lambda _, i: F.slice(start, 1, i + 1) == F.slice(goal_folder, 1, i + 1)))
    down = encode_path(F.array_join(F.slice(goal, shared + 1, F.size(goal)), "/"))
    for bracket, code in (("(", "%28"), (")", "%29")):
        down = F.replace(down, F.lit(bracket), F.lit(code))
    return F.concat(F.repeat(F.lit("../"), F.size(start) - shared), down)


def links_to_mend(files: DataFrame, old: str, new: str) -> DataFrame:
    """Links to existing files that would lead elsewhere after the move, with the target they need then."""
    links = extract_links(files).filter(F.col("kind").isin("page", "source")).withColumn("resolved", resolve_link(folder_of(F.col("path")), F.col("target")))
    whole = links.join(files.select(F.col("path").alias("resolved")), "resolved", "left_semi")
    placed = whole.withColumns({"new_path": moved_path(F.col("path"), old, new), "new_resolved": moved_path(F.col("resolved"), old, new)})
    folder = folder_of(F.col("new_path"))
    return placed.filter(resolve_link(folder, F.col("target")) != F.col("new_resolved")).select(
        "path", "ordinal", "new_path", "new_resolved", relative_target(folder, F.col("new_resolved")).alias("new_target"))


def move_folder(files: DataFrame, mended: DataFrame, old: str, new: str) -> DataFrame:
    """All files as they are after the move, with the targets of ``mended`` links replaced and every other byte kept.

    Refuses the move if two files would share a path. Texts are cut as single-byte characters, so that broken UTF-8
    stays as it is; a query or fragment behind the target stays too.
    """
    taken = files.groupBy(moved_path(F.col("path"), old, new).alias("path")).count().filter("count > 1").first()
    if taken:
        raise ValueError(f"cannot move {old} to {new}: {taken.path} is already taken")
    targets = mended.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("ordinal", "new_target"))).alias("targets"))

    def mend(link: Column, i: Column) -> Column:
        target = F.try_element_at("targets", (i + 1).cast("int"))
        rest = F.regexp_extract(F.regexp_extract(link, LINK, 2), r"(?s)([?#].*)\z", 1)
        return F.when(target.isNull(), link).otherwise(F.concat(F.lit("["), F.regexp_extract(link, LINK, 1), F.lit("]("), target, rest, F.lit(")")))

    text = F.decode("content", "ISO-8859-1")
    rewritten = F.encode(interleave(F.split(text, LINK, -1), F.transform(F.regexp_extract_all(text, F.lit(LINK), 0), mend)), "ISO-8859-1")
    return files.join(targets, "path", "left").withColumn("content", F.when(F.col("targets").isNull(), F.col("content")).otherwise(rewritten)).withColumn(
        "path", moved_path(F.col("path"), old, new)).select(files.columns)
