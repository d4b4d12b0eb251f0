"""Remove word passages that already occur earlier in a corpus.

Every window of ``window`` words is compared with all windows of all texts. Consecutive windows
that share their minimiser (the smallest hash among the short word groups inside a window) travel
together as one packed string to the minimiser's bucket. There the windows are sorted and all but
the first of equal ones are reported. A window is packed as 48 bits, which are only compared
under equal 64-bit minimisers.

A phrase that many texts share would draw all windows around it into one bucket. Such minimisers are found
in a sample first; windows that have one go by the smallest hash among longer word groups instead, which
differ from text to text. Equal windows still meet, whatever the sample holds.

Windows that repeat inside one batch of a map task are settled there and sent no further, so
thousands of copies of a text leave each task once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column, column_index, materialize
from keelson.llm.words import passes, sliding_min, split_words, window_hashes, word_hashes

#: Share of the texts that is searched for crowded minimisers, the share of all windows that makes one crowded, and the
#: fewest windows in the sample. At most ``1 / CROWDED`` minimisers can be crowded.
SAMPLE, CROWDED, LEAST_CROWD = 0.02, 1 / 5_000, 50
_PACKED = 6
_LOW = np.uint64((1 << 48) - 1)
_NO_ID = -(2**63)
_PIECES = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("place", T.LongType()), T.StructField("size", T.IntegerType()),
    T.StructField("packed", T.BinaryType()),
])
_SPANS = T.StructType(_PIECES.fields[1:4])


def _tag(text: str | None) -> int:
    """Tells rows with the same id but other texts apart; placed above the word position."""
    return (zlib.crc32((text or "").encode("utf-8", "surrogatepass")) - 2**31) << 32


def _again(keys: np.ndarray) -> np.ndarray:
    """True for every key that also stands further left."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][ranked[1:] == ranked[:-1]]] = True
    return out


def crowded_minimisers(texts: DataFrame, window: int, seed: int) -> np.ndarray:
    """Sorted minimisers that too many windows share, by a sample of ``texts``."""
    none = np.zeros(0, dtype=np.uint64)
    pieces = texts.sample(SAMPLE, 1).mapInArrow(_pieces(window, seed, none), _PIECES).where("octet_length(packed) > 0")
    counts = materialize(pieces.groupBy("key").agg(F.sum("size").alias("n")), "minimisers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where((F.col("n") >= LEAST_CROWD) & (F.col("n") > total * CROWDED)).select("key").toPandas()["key"]
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


def _pieces(window: int, seed: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            tags = np.array([_tag(t) for t in texts], dtype=np.int64)
            order = np.lexsort((tags, ids))
            ids, tags, texts = ids[order], tags[order], [texts[i] for i in order]
            for start, end in passes(texts):
                yield _pass(ids[start:end], tags[start:end], texts[start:end], window, seed, crowded)

    return run


def _pass(ids: np.ndarray, tags: np.ndarray, texts: list, window: int, seed: int, crowded: np.ndarray) -> pa.RecordBatch:
    words, counts = word_hashes(texts)
    # A repeated row is the same document and is judged once.
    twin = np.r_[False, (ids[1:] == ids[:-1]) & (tags[1:] == tags[:-1])] if len(ids) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    wins = window_hashes(words, window)
    at = np.flatnonzero((owner[: len(wins)] == owner[window - 1 :]) & ~twin[owner[: len(wins)]]) if len(wins) else \
        np.zeros(0, np.int64)
    keys = wins[at]
    least = sliding_min(window_hashes(words, seed), window - seed + 1)[at] if len(at) else keys
    if len(at) and len(crowded):
        busy = crowded[np.minimum(np.searchsorted(crowded, least), len(crowded) - 1)] == least
        longer = (window + seed) // 2
        least = np.where(busy, sliding_min(window_hashes(words, longer), window - longer + 1)[at], least)
    again = _again(keys)
    new = np.ones(len(at), dtype=bool)
    if len(at):
        new[1:] = (at[1:] != at[:-1] + 1) | (again[1:] != again[:-1]) | (~again[1:] & (least[1:] != least[:-1]))
    heads = np.flatnonzero(new)
    sizes = np.diff(np.r_[heads, len(at)])
    settled = again[heads]
    data = np.ascontiguousarray(keys[~again].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PACKED])
    offsets = np.r_[0, np.cumsum(np.where(settled, 0, sizes * _PACKED))].astype(np.int32)
    docs = owner[at[heads]]
    packed = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    columns = [
        np.where(settled, keys[heads], least[heads]).view(np.int64), ids[docs],
        tags[docs] + at[heads] - first[docs], sizes.astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), packed], names=_PIECES.names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that are not the first of their kind, from pieces sorted by bucket and place. Of a
    bucket that spans batches only the first window of each kind is remembered."""
    last, seen = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for whole in batches:
        for cut in range(0, whole.num_rows, 30_000):
            batch = whole.slice(cut, 30_000)
            key, ids, place, size = (batch.column(i).to_numpy() for i in range(4))
            packed = batch.column(4)
            ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
            lengths = np.diff(ends) // _PACKED
            known = lengths == 0
            raw = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].reshape(-1, _PACKED)
            wide = np.zeros((len(raw), 8), dtype=np.uint8)
            wide[:, :_PACKED] = raw
            group = np.cumsum(np.r_[False, key[1:] != key[:-1]]).astype(np.uint64)
            row = np.repeat(np.arange(len(key)), lengths)
            inside = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
            carry = seen if last == key[0] else [x[:0] for x in seen]
            marks = np.r_[carry[0], (group[row] << np.uint64(48)) | wide.view("<u8").ravel()]
            owner, at = np.r_[carry[1], ids[row]], np.r_[carry[2], place[row] + inside]

            order = np.argsort(marks, kind="stable")
            head = np.r_[True, marks[order][1:] != marks[order][:-1]][: len(order)]
            first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            # The same place twice is a repeated row, not a repeated passage.
            hit = np.sort(order[(owner[order] != owner[first]) | (at[order] != at[first])]) - len(carry[0])
            keep = order[head & (marks[order] >> np.uint64(48) == group[-1])]
            last, seen = key[-1], [marks[keep] & _LOW, owner[keep], at[keep]]

            new = np.ones(len(hit), dtype=bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
            heads = np.flatnonzero(new)
            runs = np.diff(np.r_[heads, len(hit)]).astype(np.int32)
            start = hit[heads]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[ids[known], ids[row[start]]]),
                pa.array(np.r_[place[known], (place[row] + inside)[start]]),
                pa.array(np.r_[size[known], runs]),
            ], names=_SPANS.names)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, seed: int = 4
) -> DataFrame:
    """Drop every word covered by a window of ``window`` words whose sequence also starts earlier,
    that is in a text with a smaller id or further left in the same text.

    Windows are judged on the given texts, not on what is left of them. Adds ``n_words``,
    ``n_removed`` (long) and ``kept_text`` (kept words joined by one space; empty for null or empty
    texts) to all columns of ``docs``; input columns with these names are replaced. Rows without an
    id come before all others. Repeated rows count as one document and get equal results; rows
    with one id and different texts are ordered by a checksum of the text.
    """
    columns = docs.columns
    id_name, text_name = columns[column_index(docs, id_column)], columns[column_index(docs, text_column)]
    the_id = F.coalesce(F.col(f"`{id_name}`").cast("long"), F.lit(_NO_ID))
    texts = docs.select(the_id.alias("id"), F.col(f"`{text_name}`").alias("text"))
    pieces = texts.mapInArrow(_pieces(window, seed, crowded_minimisers(texts, window, seed)), _PIECES)
    spans = (
        pieces.repartition("key").sortWithinPartitions("key", "id", "place").mapInArrow(_repeats, _SPANS)
        .groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("place", "size")).alias("__spans"))
    )

    def clean(texts: list, spans: list) -> list:
        totals, removed, kept = [], [], []
        for text, own in zip(texts, spans, strict=True):
            words = split_words(text)
            gone = 0
            if own:
                tag = _tag(text)
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                for span in own:
                    start = span["place"] - tag
                    if 0 <= start < len(words):
                        cover[start] += 1
                        cover[start + span["size"] + window - 1] -= 1
                hidden = np.cumsum(cover[:-1]) > 0
                gone = int(hidden.sum())
                words = [words[i] for i in np.flatnonzero(~hidden).tolist()] if gone else words
            totals.append(len(words) + gone)
            removed.append(gone)
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return [totals, removed, kept]

    joined = docs.withColumn("__id", the_id).join(spans, "__id", "left").select(*[f"`{c}`" for c in columns], "__spans")
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_text", T.StringType())]
    return add_from_column(joined, [text_name, "__spans"], clean, fields).drop("__spans")
