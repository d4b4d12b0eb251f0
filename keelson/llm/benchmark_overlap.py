"""Find benchmark passages in a corpus, also reworded ones, by latent semantic retrieval.

1. Word weights: the number of texts with each benchmark word is counted over the whole corpus.
2. A distributed randomised singular value decomposition of the benchmark's TF-IDF passages gives
   every benchmark word a vector of ``rank`` numbers.
3. Every text is cut into overlapping windows, whose summed word vectors are compared by cosine with
   the benchmark passages of about the same length: in a longer window, the words around a copy
   would hide it.
4. Close windows are checked on their words: the longest common subsequence has to cover most of the
   passage, and the passage's answer, or else its rarest words, has to be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import materialize
from keelson.llm.words import distinct, hash_words, passes

#: Words per half passage; items of more than two halves are cut into passages that move on by one half.
HALF = 20
#: Windows compared at once.
CHUNK = 4_096
#: Places of rare words held at once; with more, windows go to the word check without a count of them.
PLACES = 4_000_000
#: Characters of benchmark text compared in one pass over the corpus; more take more passes.
BLOCK_CHARS = 4_000_000
_CELL_BITS = 17
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_FOUND = "id long, item long, overlap double, first_word long"


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_cells(texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words of each text, the hash cells of all words in a row, and the number of words per text."""
    words = [plain_words(t) for t in texts]
    flat = hash_words([w for own in words for w in own])
    return words, (flat >> np.uint64(64 - _CELL_BITS)).astype(np.int64), np.array([len(w) for w in words], dtype=np.int64)


def random_signs(cells: np.ndarray, size: int) -> np.ndarray:
    """Random test matrix of the decomposition, row by row: the same signs wherever a cell is seen."""
    return np.stack([np.random.default_rng(int(c)).choice([-1.0, 1.0], size) for c in cells]) if len(cells) else np.zeros((0, size))


@dataclass
class LatentIndex:
    """``slot`` gives each hash cell its row in ``vectors``; row 0 is the zero vector of unknown words."""

    slot: np.ndarray
    vectors: np.ndarray
    weight: np.ndarray

    def embed(self, cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of passages whose cells stand in a row, ``counts`` of them each."""
        rows = np.repeat(np.arange(len(counts)), counts)
        slots = self.slot[cells]
        known = np.flatnonzero(slots)
        out = np.zeros((len(counts), self.vectors.shape[1]), dtype=np.float32)
        heads = known[np.r_[True, rows[known][1:] != rows[known][:-1]][: len(known)]]
        if len(known):
            out[rows[heads]] = np.add.reduceat(self.vectors[slots[known]], np.searchsorted(known, heads), axis=0)
        return out


def window_step(words: int) -> int:
    """Words by which a window of so many words moves on: a power of two, at most a quarter of it."""
    return 1 << max(0, (words // 4).bit_length() - 1)


def window_size(words: int) -> int:
    """Words of the windows that a passage is compared with: its own length, rounded up to whole steps."""
    step = window_step(words)
    return max(1, -(-words // step) * step)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def text_frequencies(docs: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of texts that hold each wanted cell, and of all texts."""
    mask = np.zeros(1 << _CELL_BITS, dtype=bool)
    mask[wanted] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << _CELL_BITS, dtype=np.int64), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            rows += len(texts)
            for start, end in passes(texts):
                _, cells, counts = word_cells(texts[start:end])
                owner = np.repeat(np.arange(len(counts)), counts)
                hit = mask[cells]
                total += np.bincount(distinct((owner[hit] << _CELL_BITS) | cells[hit]) & (len(mask) - 1), minlength=len(mask))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[found, -1]), pa.array(np.r_[total[found], rows])], names=["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << _CELL_BITS)
    known = sums[sums["cell"] >= 0]
    out[known["cell"]] = known["n"]
    return out, int(sums.loc[sums["cell"] < 0, "n"].sum())


def fit_index(docs: DataFrame, items: DataFrame, rank: int) -> LatentIndex:
    """Word vectors from the benchmark ``items`` (``item``, ``text``), weighted by the corpus ``docs``.

    The index holds at most one vector for each of the 131,072 hash cells, whatever the size of the
    benchmark, and is sent to all tasks.
    """
    size = rank + 16

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(distinct(word_cells(batch.column(0).to_pylist())[1]))], names=["cell"])

    wanted = np.sort(items.select("text").mapInArrow(cells, "cell long").distinct().toPandas()["cell"].to_numpy(dtype=np.int64))
    counts, total = text_frequencies(docs, wanted)
    weight = np.log((total + 1) / (counts + 1)) + 0.05

    def sketch(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows, cells and unit-length weights of the passages, and their products with the test matrix."""
        _, flat, lengths = word_cells(texts)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        values = weight[flat]
        norms = np.sqrt(np.bincount(rows, values**2, minlength=len(lengths)))
        values = values / np.maximum(norms[rows], 1e-9)
        own = distinct(flat)
        test = random_signs(own, size)[np.searchsorted(own, flat)] * values[:, None]
        product = np.zeros((len(lengths), size))
        np.add.at(product, rows, test)
        return rows, flat, values, product

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            product = sketch(batch.column(0).to_pylist())[3]
            total += product.T @ product
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], names=["at", "value"])

    parts = items.select("text").mapInArrow(gram, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    square = parts.toPandas().sort_values("at")["value"].to_numpy()
    scale, basis = np.linalg.eigh(square.reshape(size, size) if len(square) else np.zeros((size, size)))
    use = scale > max(1e-9, scale[-1] * 1e-9)
    # Test products times this matrix are orthonormal columns.
    turn = basis[:, use] / np.sqrt(scale[use])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, flat, values, product = sketch(batch.column(0).to_pylist())
            own = distinct(flat)
            sums = np.zeros((len(own), turn.shape[1]))
            np.add.at(sums, np.searchsorted(own, flat), (product @ turn)[rows] * values[:, None])
            at = np.repeat(own, turn.shape[1]) * turn.shape[1] + np.tile(np.arange(turn.shape[1]), len(own))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel())], names=["at", "value"])

    slot = np.zeros(1 << _CELL_BITS, dtype=np.int32)
    slot[wanted] = np.arange(1, len(wanted) + 1)
    small = np.zeros((len(wanted) + 1, turn.shape[1]))
    if turn.shape[1]:
        found = items.select("text").mapInArrow(project, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        small[slot[found["at"] // turn.shape[1]], found["at"] % turn.shape[1]] = found["value"]
    # Right singular vectors of the projected matrix are those of the passages.
    scale, basis = np.linalg.eigh(small.T @ small)
    best = np.argsort(-scale)[:rank]
    best = best[scale[best] > 1e-9]
    vectors = small @ basis[:, best] / np.sqrt(scale[best])
    vectors *= np.r_[0.0, weight[wanted]][:, None]
    return LatentIndex(slot, np.ascontiguousarray(vectors, dtype=np.float32), weight.astype(np.float32))


def common_words(passage: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit per word of the passage."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(passage)) - 1
    for word in text:
        both = row & places.get(word, 0)
        if both:
            row = ((row + both) | (row - both)) & full
    return len(passage) - row.bit_count()


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    answer_column: str | None = None, rank: int = 96, least_cosine: float = 0.5, least_overlap: float = 0.6,
) -> DataFrame:
    """Pairs of a text and a benchmark item it contains: the id columns, ``overlap`` (share of the words of the
    item's best passage found in order) and ``first_word`` (where the best window starts, counted from 0).

    Items of up to 40 words are one passage; of longer ones a passage of 40 words is enough. With
    ``answer_column`` the answer's words have to follow in order near the match; without it, or where it is null,
    most of the passage's rarest words have to. Null and empty texts and items match nothing. Repeated rows count
    once. Texts without an id are one text: what is found in any of them is reported once, with a null id.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    answer = F.col(f"`{answer_column}`") if answer_column else F.lit(None).cast("string")
    items = materialize(benchmark.select(F.col(f"`{item_column}`").cast("long").alias("item"),
                                         F.col("text").alias("text"), answer.alias("answer"))
                        .where("length(text) > 0").distinct(), "benchmark")
    index = fit_index(texts, items, rank)
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).toPandas()
        part = _search(texts, index, own["item"].tolist(), own["text"].tolist(), own["answer"].tolist(), least_cosine, least_overlap)
        found = part if found is None else found.union(part)
    best = found.groupBy("id", "item").agg(F.max(F.struct("overlap", "first_word")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.overlap", "best.first_word")


def _search(texts: DataFrame, index: LatentIndex, ids: list, items: list, answers: list, cosine: float, overlap: float) -> DataFrame:
    # A long item is found by any of its passages; each of them is searched and checked by itself.
    whole = [plain_words(item) for item in items]
    pieces = [(i, own[start : start + 2 * HALF]) for i, own in enumerate(whole) for start in range(0, max(1, len(own) - HALF), HALF)]
    words = [own for _, own in pieces]
    sizes = np.array([len(own) for own in words], dtype=np.int64)
    cells = (hash_words([w for own in words for w in own]) >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
    passages, owner = _unit(index.embed(cells, sizes)), np.arange(len(words))
    windows = np.array([window_size(n) for n in sizes.tolist()], dtype=np.int64)
    # By step: the steps in a window, and the passages it is compared with.
    plan: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for size in distinct(windows).tolist():
        own = windows == size
        plan.setdefault(window_step(size), []).append((size // window_step(size), passages[own].T.copy(), owner[own]))
    needed = []
    for i, own in pieces:
        answer = plain_words(answers[i]) if isinstance(answers[i], str) else []
        rare = sorted(set(own), key=lambda w: (-index.weight[hash_words([w]) >> np.uint64(64 - _CELL_BITS)][0], w))
        needed.append((answer, set(rare[: max(1, len(rare) // 5)])))

    # Passages by the cells of their rare words.
    rare_cells = (hash_words([w for _, rare in needed for w in rare]) >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
    rare_counts = np.array([len(rare) for _, rare in needed], dtype=np.int64)
    holders = np.repeat(owner, rare_counts)[np.argsort(rare_cells, kind="stable")]
    held = np.bincount(rare_cells, minlength=1 << _CELL_BITS)
    first_held = np.cumsum(held) - held
    least_rare = np.where([bool(answer) for answer, _ in needed], 0, rare_counts)
    # An answer may stand as far from its passage as in the item.
    reaches = np.array([len(whole[i]) if answer else len(own) for (i, own), (answer, _) in zip(pieces, needed, strict=True)], dtype=np.int64)

    def rare_places(flat: np.ndarray) -> np.ndarray | None:
        """Sorted places of each passage's rare words among the words of many texts, or None if they are too many."""
        at = np.flatnonzero(held[flat])
        times = held[flat[at]]
        if times.sum() > PLACES:
            return None
        nth = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        return np.sort(holders[np.repeat(first_held[flat[at]], times) + nth] * (len(flat) + 1) + np.repeat(at, times))

    def check(item: int, near: list[bytes]) -> float:
        answer, rare = needed[item]
        if not answer and 2 * len(rare.intersection(near)) < len(rare):  # the cheap test settles nearly all
            return 0.0
        share = common_words(words[item], near) / len(words[item])
        return share if share >= overlap and common_words(answer, near) == len(answer) else 0.0

    def close(flat: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, first word and passage of each window that is close to a passage and may have enough of its rare
        words around it."""
        slots, places, before = index.slot[flat], rare_places(flat), np.cumsum(lengths) - lengths
        for step, groups in plan.items():
            most = groups[-1][0]
            # Unknown words follow each text, so that no window reaches into the next one.
            steps = -(-lengths // step) + most - 1
            starts = np.cumsum(steps) - steps
            text_of = np.repeat(np.arange(len(lengths)), steps)
            padded = np.zeros((int(steps.sum()), step), dtype=slots.dtype)
            padded.ravel()[np.arange(len(slots)) + np.repeat(starts * step - before, lengths)] = slots
            for cut in range(0, len(padded) - most + 1, CHUNK):
                part = padded[cut : cut + CHUNK + most - 1]
                sums = index.vectors[part[:, 0]]
                for i in range(1, step):
                    sums += index.vectors[part[:, i]]
                count, done = len(part) - most + 1, 0
                window = np.zeros((count, sums.shape[1]), dtype=np.float32)
                for width, passages, owner in groups:
                    for i in range(done, width):
                        window += sums[i : i + count]
                    done = width
                    least = cosine * np.maximum(np.sqrt(np.einsum("ij,ij->i", window, window)), 1e-9)
                    near, piece = np.nonzero(window @ passages >= least[:, None])
                    at, item = np.divmod(distinct(near * len(words) + owner[piece]), len(words))
                    text = text_of[cut + at]
                    at = (cut + at - starts[text]) * step
                    if places is not None:
                        low = np.maximum(before[text] + at - reaches[item], 0)
                        high = np.minimum(before[text] + at + 2 * HALF + reaches[item], len(flat))
                        base = item * (len(flat) + 1)
                        may = 2 * (np.searchsorted(places, base + high) - np.searchsorted(places, base + low)) >= least_rare[item]
                        text, at, item = text[may], at[may], item[may]
                    yield from zip(text.tolist(), at.tolist(), item.tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bodies = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out: dict[tuple, tuple[float, int]] = {}
            for start, end in passes(bodies, 1_000_000):
                own, flat, lengths = word_cells(bodies[start:end])
                for text, at, item in close(flat, lengths):
                    reach = int(reaches[item])
                    share = check(item, own[text][max(0, at - reach) : at + 2 * HALF + reach])
                    key = names[start + text], ids[pieces[item][0]]
                    if share and share > out.get(key, (0.0, 0))[0]:
                        out[key] = share, at
            rows = [(a, b, s, p) for (a, b), (s, p) in out.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["id", "item", "overlap", "first_word"])

    return texts.where("length(text) > 0").mapInArrow(run, _FOUND)
