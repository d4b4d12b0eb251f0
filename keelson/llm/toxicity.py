"""Toxicity classifier over character n-grams whose features are scaled by naive Bayes ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column
from keelson.llm.words import distinct, passes

GRAMS = (3, 4, 5, 6)
_CELL_BITS = 20
_GAP = b" " * max(GRAMS)
#: ASCII letters folded to lower case; other ASCII characters but digits become a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def gram_cells(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash cell of every n-gram, by start byte and for each length, and the text that owns each byte."""
    data = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) + _GAP for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(d) for d in data])
    letters = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    cells, state = [], letters
    for size in range(2, max(GRAMS) + 1):
        state = state[:-1] * np.uint32(0x01000193) + letters[size - 1 :]
        if size in GRAMS:
            spread = (state ^ (state >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            cells.append(spread >> np.uint32(32 - _CELL_BITS))
    return cells, owner


@dataclass
class NaiveBayesLogit:
    """Weights of the n-gram cells that a text may contain, and the intercept."""

    cells: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the positive label for whole texts; each cell counts once per text."""
        table = np.zeros(1 << _CELL_BITS, dtype=np.float32)
        table[self.cells] = self.weights
        total = np.full(len(texts), self.intercept)
        for start, end in passes(texts, 1_000_000):
            cells, owner = gram_cells(texts[start:end])
            found = [np.zeros(0, np.int64)]
            for own in cells:
                hit = np.flatnonzero(table[own])
                found.append((owner[hit] << _CELL_BITS) | own[hit])
            once = distinct(np.concatenate(found))
            total[start:end] += np.bincount(
                once >> _CELL_BITS, table[once & ((1 << _CELL_BITS) - 1)], minlength=end - start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(texts: list[str], labels: np.ndarray, features: int = 3_000, steps: int = 150) -> NaiveBayesLogit:
    """Fit a logistic regression on the n-gram cells that tell the labels apart best.

    A cell's value is its log-count ratio between the two classes where the text contains it, else 0.
    With only one class in the sample every text gets that class's smoothed share.
    """
    labels = np.asarray(labels, dtype=np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return NaiveBayesLogit(np.zeros(0, np.int64), np.zeros(0, np.float32), prior)

    def contents(wanted: np.ndarray):
        for start, end in passes(texts, 500_000):
            cells, owner = gram_cells(texts[start:end])
            once = distinct(np.concatenate([((owner[: len(c)] << _CELL_BITS) | c)[wanted[c]] for c in cells]))
            yield start + (once >> _CELL_BITS), once & ((1 << _CELL_BITS) - 1)

    counts = np.zeros((2, 1 << _CELL_BITS))
    for rows, cells in contents(np.ones(1 << _CELL_BITS, dtype=bool)):
        counts[1] += np.bincount(cells, labels[rows], minlength=counts.shape[1])
        counts[0] += np.bincount(cells, 1 - labels[rows], minlength=counts.shape[1])
    sizes = np.array([len(labels) - labels.sum(), labels.sum()])
    pooled = counts.sum(axis=0) / len(labels)
    gap = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0])
    clear = gap / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / sizes).sum())
    clear[counts.sum(axis=0) < 3] = 0
    chosen = np.sort(np.argsort(-clear, kind="stable")[:features])
    smooth = counts + 1
    ratio = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())

    column = np.full(1 << _CELL_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    parts = [(r, column[c]) for r, c in contents(column >= 0)]
    rows, cols = (np.concatenate(x) for x in zip(*parts, strict=True))
    values = ratio[chosen][cols]
    weight, bias = np.zeros(len(chosen)), prior
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, values * weight[cols], minlength=len(labels)), -30, 30)))
        error = (guess - labels) / len(labels)
        slope = np.r_[np.bincount(cols, values * error[rows], minlength=len(chosen)) + 1e-4 * weight, error.sum()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return NaiveBayesLogit(chosen, (weight * ratio[chosen]).astype(np.float32), float(bias))


def train_on(sample: pd.DataFrame) -> NaiveBayesLogit:
    """Model from a sample with the columns ``text`` and ``label`` (1 for toxic)."""
    return train(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.float64))


def score_toxicity(docs: DataFrame, model: NaiveBayesLogit, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """Add ``score`` (double, 0 to 1) and ``predicted`` (int, 1 from ``threshold`` on) to all columns.

    Whole texts are read. Null and empty texts get the model's intercept as their score. Input
    columns named like the new ones are replaced.
    """

    def run(texts: list) -> list:
        score = model.score(texts)
        return [score, (score >= threshold).astype(np.int32)]

    return add_from_column(docs, text_column, run,
                           [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
