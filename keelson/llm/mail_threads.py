"""Rebuild conversations from messages that quote each other.

Each message is split by its quote marks into own passages and quoted ones. Passages are normalised
and hashed, and a quoted passage is linked to the latest earlier message that wrote it. The message
that wrote most of what another quotes is the one it replies to. Passages that nobody wrote as a whole
are looked up by their sentences and lines, because replies often quote a part or answer in between. Of nested quotes the outermost level
with a known writer counts, so that a lost message does not cut its thread in two.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column, materialize

_MARKS = re.compile(r"(?:[ \t]*>)*")
_INTRO = re.compile(r".{0,200}\b(wrote|schrieb|a écrit|escribió)\s*:\s*")
#: Ends of sentences in text with levelled white space.
_STOPS = "(?<=[.!?…][\"'”’»)\\]]{0,2}) |(?<=[。！？])"
#: Ranges of message ids in which a passage's latest writer is sought first.
RANGES = 1_024


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """Own text without quotes and lead-ins such as "Ann wrote:", and all passages with their quote level,
    which is 0 for own ones.

    A passage is a run of lines of one level without a blank line, with case and the white space in
    each line levelled.
    """
    own: list[str] = []
    passages: dict[int, list[list[str]]] = defaultdict(lambda: [[]])
    last = 0
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line).group()
        level = marks.count(">")
        content = line[len(marks) :].strip() if level else line
        if level and own and _INTRO.fullmatch(own[-1].strip()):
            own.pop()
            passages[0][-1] = passages[0][-1][:-1]
        if level == 0:
            own.append(line.rstrip("\r"))
        if level != last or not content.strip():
            passages[level].append([])
        if content.strip():
            passages[level][-1].append(" ".join(content.lower().split()))
        last = level
    return "\n".join(own).strip("\n"), [(level, "\n".join(p)) for level in sorted(passages) for p in passages[level] if p]


def thread_starts(parents: DataFrame) -> DataFrame:
    """First message above each reply (``id``, ``parent`` with a smaller id) as ``top``.

    Each step doubles the distance that replies look up, and only those below a first message that they
    have not reached yet take part. Every step is written to the shared folder.
    """
    replies = parents.select(F.col("id").alias("top"), F.lit(False).alias("known"))
    state = parents.withColumn("top", F.col("parent")).join(replies, "top", "left")
    state = materialize(state.select("id", "parent", "top", F.coalesce("known", F.lit(True)).alias("known")), "starts")
    while not state.where("not known").isEmpty():
        above = state.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("known").alias("reached"))
        moved = state.where("not known").join(above, "top").select("id", "parent", "higher", "reached")
        state = materialize(state.where("known").union(moved), "starts")
    return state.select("id", "parent", "top")


def rebuild_threads(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Replace the text column by ``body`` (text without quotes) and add ``parent_id``, ``thread_id`` (id of
    the thread's first message) and ``position`` (from 1, replies after what they reply to).

    Ids are whole numbers that grow with time, one row per id: of repeated ids the row whose body comes
    first in alphabetical order counts. Messages that quote nothing known start a thread. Null texts are
    empty. Rows without an id are left out. Other columns pass through, but those named like the new ones
    are replaced.
    """
    new = {"body", "parent_id", "thread_id", "position"}
    others = [c for c in messages.columns if c.lower() not in new and c != text_column]

    def run(texts: list) -> list:
        return [list(x) for x in zip(*map(split_quotes, texts), strict=True)] if texts else [[], []]

    def prints(passage: Column) -> Column:
        text = F.translate(passage["text"], "\n", " ")
        parts = F.array_distinct(F.concat(F.split(text, _STOPS), F.split(passage["text"], "\n")))
        parts = F.filter(parts, lambda p: p != "")
        return F.struct(passage["level"].alias("level"), F.xxhash64(text).alias("print"), F.length(text).alias("size"),
                        F.transform(parts, lambda p: F.xxhash64(p)).alias("parts"), F.transform(parts, F.length).alias("sizes"))

    many = T.ArrayType(T.StructType([T.StructField("level", T.IntegerType()), T.StructField("text", T.StringType())]))
    rows = messages.where(F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").cast("long").alias("__id"), F.col(f"`{text_column}`").alias("__text"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("__row"))
    rows = add_from_column(rows, "__text", run, [T.StructField("__body", T.StringType()), T.StructField("__passages", many)])
    # Passages leave their task as hashes and lengths; only bodies are shuffled as text.
    one = rows.groupBy("__id").agg(F.min(F.struct(
        "__body", F.transform(F.array_distinct("__passages"), prints).alias("__passages"), "__row")).alias("__one"))
    split = materialize(one.select("__id", "__one.*"), "messages")
    bounds = split.agg(F.min("__id"), F.max("__id")).first()
    step = max(1, ((bounds[1] or 0) - (bounds[0] or 0)) // RANGES + 1)
    part = F.floor((F.col("id") - F.lit(bounds[0] or 0)) / step).cast("int")

    def find_writers(passages: DataFrame) -> DataFrame:
        """Quoted passages with the latest earlier message that wrote each as ``parent``, or null."""
        # The latest writer is in the same range of ids, or else in the last range before it that has one.
        # No task sees all uses of a common passage.
        every = passages.withColumn("part", part)
        writer = F.when(F.col("level") == 0, F.col("id"))
        inside = Window.partitionBy("print", "part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
        quotes = every.withColumn("near", F.max(writer).over(inside)).where("level > 0")
        before = Window.partitionBy("print").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        earlier = every.groupBy("print", "part").agg(F.max(writer).alias("last")).withColumn("far", F.max("last").over(before))
        return quotes.join(earlier.select("print", "part", "far"), ["print", "part"]).select(
            "id", "level", "print", "size", F.coalesce("near", "far").alias("parent"))

    passages = split.select(F.col("__id").alias("id"), F.inline("__passages"))
    linked = materialize(find_writers(passages.drop("parts", "sizes")), "quotes")
    missed = linked.where("parent is null").select("id", "level", "print")
    if not missed.isEmpty():
        def parts(whole: DataFrame) -> DataFrame:
            pairs = F.arrays_zip(F.col("parts").alias("print"), F.col("sizes").alias("size"))
            return whole.select("id", "level", F.inline(pairs).alias("print", "size")).distinct()

        asked = parts(passages.join(missed, ["id", "level", "print"], "left_semi"))
        wrote = parts(passages.where("level = 0")).join(asked.select("print").distinct(), "print", "left_semi")
        linked = linked.union(find_writers(asked.unionByName(wrote)))
    votes = linked.where("parent is not null").groupBy("id", "level", "parent").agg(F.sum("size").alias("size"))
    best = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "size", "parent")).alias("best"))
    parents = materialize(best.select("id", "best.parent"), "replies")

    # Threads are put in order by ids alone; the messages themselves are joined once, at the end.
    ids = split.select(F.col("__id").alias("id")).join(thread_starts(parents), "id", "left")
    place = F.row_number().over(Window.partitionBy("thread_id").orderBy("id"))
    placed = ids.select("id", "parent", F.coalesce("top", "id").alias("thread_id")).withColumn("position", place)
    out = split.join(placed, F.col("__id") == F.col("id"))
    return out.select(*[F.col("__row").getField(c).alias(c) for c in others], F.col("__body").alias("body"),
                      F.col("parent").alias("parent_id"), "thread_id", "position")
