"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column
from keelson.llm.words import passes

#: Bytes in a window; texts are cut into windows one after another, the last is padded with zeros.
WINDOW = 192
WIDTHS = (2, 3, 4)
_REACH = max(WIDTHS)
UNKNOWN = "und"


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows of all texts and the text that owns each; empty texts have none."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    counts = [-(-len(d) // WINDOW) for d in data]
    padded = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts, strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteNet:
    """Byte vectors, filters (one column each; shorter filters end in zeros) and output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def patches(self, data: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(data), WINDOW + _REACH - 1), dtype=np.uint8)
        padded[:, :WINDOW] = data
        seen = self.vectors[padded]
        return np.concatenate([seen[:, i : i + WINDOW] for i in range(_REACH)], axis=2)

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Largest answer of each filter anywhere in each window."""
        found = self.patches(data).reshape(-1, len(self.filters)) @ self.filters
        return np.maximum(found.reshape(len(data), WINDOW, -1).max(axis=1) + self.offset, 0)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        parts = [self.pooled(data[i : i + 128]) for i in range(0, len(data), 128)]
        logits = np.concatenate(parts) @ self.output + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], kernels: int = 6, depth: int = 4, epochs: int = 6, seed: int = 1) -> ByteNet:
    """Train with Adam on at most four random windows of each text."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    data, owner = windows(texts)
    order = rng.permutation(len(data))
    order = order[np.argsort(owner[order], kind="stable")]
    keep = order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < 4]
    target = np.array([languages.index(x) for x in labels], dtype=np.int64)[owner[keep]]
    data = data[keep]
    total = kernels * len(WIDTHS)
    mask = np.repeat(np.concatenate([np.arange(_REACH)[:, None] < w for w in WIDTHS], axis=1), depth, axis=0)
    mask = np.repeat(mask, kernels, axis=1).astype(np.float32)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = ByteNet(languages, draw(256, depth), draw(_REACH * depth, total) * mask, np.zeros(total, np.float32),
                  draw(total, len(languages)), np.zeros(len(languages), np.float32))
    names = ("vectors", "filters", "offset", "output", "bias")
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for part in (order[i : i + 128] for i in range(0, len(order), 128)):
            step += 1
            own = data[part]
            patches = net.patches(own)
            found = (patches.reshape(-1, patches.shape[2]) @ net.filters).reshape(len(own), WINDOW, -1)
            best = found.argmax(axis=1)
            pooled = np.maximum(found.max(axis=1) + net.offset, 0)
            logits = pooled @ net.output + net.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(own)), target[part]] -= 1
            error /= len(own)
            back = (error @ net.output.T) * (pooled > 0)
            winners = patches[np.arange(len(own))[:, None], best]
            bytes_at = np.zeros((len(own), WINDOW + _REACH - 1), dtype=np.uint8)
            bytes_at[:, :WINDOW] = own
            vectors = np.zeros_like(net.vectors)
            inner = (back[:, :, None] * net.filters.T[None]).reshape(len(own), total, _REACH, depth)
            for i in range(_REACH):
                np.add.at(vectors, bytes_at[np.arange(len(own))[:, None], best + i], inner[:, :, i])
            slopes = {
                "vectors": vectors, "filters": np.einsum("nf,nfp->pf", back, winners) * mask, "offset": back.sum(axis=0),
                "output": pooled.T @ error, "bias": error.sum(axis=0),
            }
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                setattr(net, name, (getattr(net, name) - 0.01 * move).astype(np.float32))
    return net


def train_on(sample: pd.DataFrame) -> ByteNet | None:
    """Network from a sample with the columns ``text`` and ``label``; none if it has no text."""
    sample = sample[sample["text"].str.len() > 0]
    return train(sample["text"].tolist(), sample["label"].tolist()) if len(sample) else None


def has_letter(text: str) -> bool:
    return any(unicodedata.category(c)[0] == "L" for c in text)


def predict_language(docs: DataFrame, net: ByteNet | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` (string) and ``score`` (double, the language's mean probability over all
    windows of the text) to all columns.

    Null and empty texts, and texts without a letter, are ``und`` with score 0; so is every text when
    there was nothing to learn from. Input columns named like the new ones are replaced.
    """

    def run(texts: list) -> list:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start, end in passes(texts, 1_000_000) if net else ():
            data, owner = windows(texts[start:end])
            if not len(data):
                continue
            odds = net.probabilities(data)
            counts = np.bincount(owner, minlength=end - start)
            means = np.stack([np.bincount(owner, o, minlength=end - start) for o in odds.T], axis=1)
            means /= np.maximum(counts, 1)[:, None]
            best = means.argmax(axis=1)
            for i in np.flatnonzero(counts).tolist():
                if has_letter(texts[start + i]):
                    names[start + i], scores[start + i] = net.languages[best[i]], min(1.0, means[i, best[i]])
        return [names, scores]

    return add_from_column(docs, text_column, run,
                           [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
