"""Quality rules for texts: counts, repetition, and divergence from the language's usual make-up.

Only built-in Spark functions are used. A text's shares of character classes and of common words are
compared with those of each language of the corpus by Jensen-Shannon distance, and the closest
language decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.frames import materialize

_BLANK = "\\x20\\x09-\\x0D"
_SYMBOLS = "#*$%&|<>"
#: Character classes; all other characters form one more.
CLASSES = {"lower": "\\p{Ll}", "upper": "\\p{Lu}", "digit": "\\p{Nd}", "space": _BLANK, "stop": ".,;:!?'\"()-",
           "symbol": "#*$%&|<>"}


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{_BLANK}]+"), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def repeated_words(words: Column, window: int) -> Column:
    """Number of words inside windows that occur more than once among ``words``."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.when(i == 0, window).otherwise(
            F.least(F.lit(window), s - F.element_at(starts, F.greatest(i, F.lit(1))))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def twice(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, i: (
            (F.get(ranked, i - 1)["h"] == x["h"]) | (F.get(ranked, i + 1)["h"] == x["h"])))

    def repeats(prints: Column) -> Column:
        ranked = F.array_sort(F.transform(prints, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _bound(ranked, lambda r: F.array_sort(F.transform(twice(r), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(prints)) == F.size(prints), 0).otherwise(_bound(starts, covered))

    prints = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, 0).otherwise(_bound(prints, repeats)).cast("long")


def class_counts(text: Column) -> list[Column]:
    """Characters of ``text`` by class, and all of them. The column ``rest`` holds the text without
    its lower-case letters, so that the other classes are counted in what little is left."""
    counts = {"lower": F.length(text) - F.length("rest")}
    for name, characters in list(CLASSES.items())[1:]:
        counts[name] = F.length("rest") - F.length(_without(F.col("rest"), characters))
    return [n.cast("long").alias(c) for c, n in {**counts, "all": F.length(text)}.items()]


def base_measures(docs: DataFrame, text_column: str = "text", repeat_window: int = 8) -> DataFrame:
    """Add the word array ``words`` and the counts that the rules need."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    df = docs.withColumns({"words": words_of(text), "rest": _without(text, "\\p{Ll}")})
    df = df.withColumn("classes", F.struct(*class_counts(text)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANK}]"))
    return df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": (F.col("classes.all") - F.col("classes.space")).cast("long"),
        "n_symbols": F.col("classes.symbol"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words"), repeat_window),
    }).drop("rest")


def language_references(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", common: int = 25) -> list[dict]:
    """Per language, the shares of character classes and of its ``common`` most frequent words.

    All words of all texts with a language are counted; of equally frequent words the first in
    alphabetical order count as more common.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    own = docs.where(F.col(f"`{lang_column}`").isNotNull()).select(F.col(f"`{lang_column}`").alias("lang"), text.alias("text"))
    counts = own.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("count"))
    counts = materialize(counts, "words")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= common).groupBy("lang").agg(
        F.collect_list(F.struct("word", "count")).alias("top"))
    words = counts.groupBy("lang").agg(F.sum("count").alias("n")).join(top, "lang")
    measured = own.withColumn("rest", _without(F.col("text"), "\\p{Ll}")).select("lang", *class_counts(F.col("text")))
    shares = measured.groupBy("lang").agg(*[F.sum(F.col(c)).alias(c) for c in [*CLASSES, "all"]])
    found = []
    for row in words.join(shares, "lang").orderBy("lang").collect():
        total = max(1, row["all"])
        classes = [row[c] / total for c in CLASSES]
        found.append({
            "lang": row["lang"], "classes": [*classes, max(0.0, 1 - sum(classes))],
            "words": {t["word"]: t["count"] / row["n"] for t in row["top"]},
        })
    return found


def _distance(own: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two lists of shares that each sum to 1."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(own, F.array(*[F.lit(float(x)) for x in reference]), lambda p, q: (half(p, q) + half(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def judge_quality(
    docs: DataFrame, references: list[dict], text_column: str = "text", least_words: int = 50,
    most_classes: float = 0.25, most_words: float = 0.45,
) -> DataFrame:
    """Add the base counts, ``class_distance``, ``word_distance``, ``base_failed`` and ``kept`` to all columns.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in repeated
    8-word windows. Otherwise it is kept unless it is far from every reference: only texts of at least
    ``least_words`` words can be far, because shares of shorter ones say little. Null texts count as
    empty. Without references nothing is far. Input columns named like new ones are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in RESULTS]
    df = base_measures(docs.select(*[F.col(f"`{c}`") for c in columns]), text_column)
    if references:
        vocabulary = sorted({w for r in references for w in r["words"]})
        codes = {w: chr(0x4E00 + i) for i, w in enumerate(vocabulary)}
        lookup = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
        marks = F.transform(F.filter("words", lambda w: w.isin(vocabulary)), lambda w: F.element_at(lookup, w))
        df = df.withColumn("marks", F.array_join(marks, ""))
        total = F.greatest(F.col("n_words"), F.lit(1))
        counts = F.array(*[F.length("marks") - F.length(F.replace("marks", F.lit(c), F.lit(""))) for c in codes.values()])
        df = df.withColumn("shares", F.transform(counts, lambda n: n / total))
        df = df.withColumn("shares", F.concat("shares", F.array(1 - F.length("marks") / total)))
        seen = F.greatest(F.col("classes.all"), F.lit(1))
        own = [F.col(f"classes.{c}") / seen for c in CLASSES]
        df = df.withColumn("class_shares", F.array(*own, F.greatest(F.lit(0.0), 1 - sum(own, F.lit(0.0)))))
        usual = [[r["words"].get(w, 0.0) for w in vocabulary] for r in references]
        gaps = F.array(*[F.struct(
            _distance(F.col("class_shares"), r["classes"]).alias("classes"),
            _distance(F.col("shares"), [*u, max(0.0, 1 - sum(u))]).alias("words"),
        ) for r, u in zip(references, usual, strict=True)])
        ranked = F.transform(gaps, lambda g: F.struct(
            (g["classes"] / most_classes + g["words"] / most_words).alias("sum"), g["classes"], g["words"]))
        df = df.withColumn("near", F.array_min(ranked))
        df = df.withColumns({"class_distance": F.col("near.classes"), "word_distance": F.col("near.words")})
    else:
        df = df.withColumns({"class_distance": F.lit(0.0), "word_distance": F.lit(0.0)})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("n_words") >= least_words) & ((F.col("class_distance") > most_classes) | (F.col("word_distance") > most_words))
    return df.withColumns({"base_failed": failed, "kept": ~failed & ~far}).select(*[F.col(f"`{c}`") for c in columns], *RESULTS)


RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
           "base_failed", "kept"]
