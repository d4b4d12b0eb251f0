"""Byte-pair encoding with word ends, and its inverse.

Texts are cut into words and pre-tokens, and every distinct one is merged once per worker. Many
pre-tokens are merged side by side: each has a segment tree over the ranks of its adjacent pairs,
whose root names the leftmost pair of lowest rank. A merge changes at most three leaves, which
costs a logarithmic number of updates, and a pre-token is done when its root shows no pair.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from collections import ChainMap
from functools import lru_cache

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.llm.frames import add_from_column
from keelson.llm.words import distinct, passes, split_words

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_END = "</w>"
_NONE = np.int64(2**62)
#: Distinct words of at most ``LONGEST`` bytes that a worker remembers, twice at most: the least recently used half goes
#: first. An entry takes about 300 bytes, up to 1,000 for the longest words. Languages without spaces have sentences for
#: words; those are encoded anew each time.
REMEMBERED = 200_000
LONGEST = 64
#: Words of so many bytes are merged on their own, all equal pairs in one step.
LONG = 4_096
_PASS = 2_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 shows one, else
    the next free character from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger:
    """Vocabulary, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, data: str):
        spec = json.loads(data)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max([*vocab.values(), *self.special.values()]) + 1, dtype=object)
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + _END] for c in letters], dtype=np.int64)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        # A pair listed twice keeps its last rank.
        pairs, last = np.unique(pairs[::-1], return_index=True)
        self.ranks = len(merges) - 1 - last
        self.pairs, self.made = np.r_[pairs, _NONE], made
        # Usually no merge needs a token that a later one makes; then equal pairs can be merged together.
        made_at = np.full(len(self.tokens), -1, dtype=np.int64)
        np.maximum.at(made_at, made[self.ranks], self.ranks)
        self.in_order = bool((np.maximum(made_at[pairs >> 32], made_at[pairs & 0xFFFFFFFF]) < self.ranks).all())
        self.young: dict[bytes, tuple[bytes, str]] = {}
        self.old: dict[bytes, tuple[bytes, str]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or a very large number."""
        pair = (left << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, np.r_[self.ranks, 0][at], _NONE)

    def _merge(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``width`` bytes, in a row, and their number per word;
        ``width`` is a power of two."""
        count = len(words)
        lengths = np.fromiter(map(len, words), np.int64, count)
        ids = np.full((count, width + 1), -1, dtype=np.int64)
        rows = np.repeat(np.arange(count), lengths)
        cols = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids[rows, cols] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        every = np.arange(count)
        ids[every, lengths - 1] = self.final[[w[-1] for w in words]]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))

        # Node n has the children 2n and 2n+1; leaf width+i stands for the pair that starts at i.
        # A node holds rank * width + position, so that its minimum is the leftmost of equal ranks.
        tree = np.full((count, 2 * width), _NONE, dtype=np.int64)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        rank[(ids[:, :-1] < 0) | (ids[:, 1:] < 0)] = _NONE
        tree[:, width:] = np.where(rank < _NONE, rank * width + np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        live = every[tree[:, 1] < _NONE]
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            then = after[live, gone]
            ids[live, at], ids[live, gone] = self.made[rank], -1
            after[live, at] = then
            inner = then <= width
            before[live[inner], then[inner]] = at[inner]
            right = ids[live, np.minimum(then, width)]
            rank = np.where(right >= 0, self._rank(ids[live, at], right), _NONE)
            put(live, at, np.where(rank < _NONE, rank * width + at, _NONE))
            put(live, np.minimum(gone, width - 1), np.full(len(live), _NONE))
            prev = before[live, at]
            has = prev >= 0
            if has.any():
                row, prev = live[has], prev[has]
                rank = self._rank(ids[row, prev], ids[row, at[has]])
                put(row, prev, np.where(rank < _NONE, rank * width + prev, _NONE))
            live = live[tree[live, 1] < _NONE]
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    def _merge_long(self, word: bytes) -> tuple[np.ndarray, np.ndarray]:
        """As ``_merge`` for one long word: each step merges all pairs of the lowest rank, from left to right."""
        ids = self.inner[np.frombuffer(word, np.uint8)]
        ids[-1] = self.final[word[-1]]
        ranks = self._rank(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) < _NONE:
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap in a run, every other one is merged.
            run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            ids[at] = self.made[lowest]
            left = np.ones(len(ids), dtype=bool)
            left[at + 1] = False
            place = at - np.arange(len(at))
            ids, ranks = ids[left], np.r_[ranks, _NONE][left][:-1]
            near = distinct(np.r_[place, place - 1])
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self._rank(ids[near], ids[near + 1])
        return ids, np.array([len(ids)])

    def merge(self, tokens: set[str]) -> dict[str, tuple[bytes, str]]:
        """Ids (little-endian, four bytes each) and joined token strings of distinct pre-tokens."""
        out: dict[str, tuple[bytes, str]] = {}
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for token in tokens:
            if token in self.special:
                out[token] = self.special[token].to_bytes(4, "little"), token
                continue
            data = token.encode("utf-8", "surrogatepass")
            own = by_width.setdefault(max(2, 1 << (len(data) - 1).bit_length()), ([], []))
            own[0].append(token)
            own[1].append(data)
        for width, (names, words) in by_width.items():
            step = 1 if width >= LONG else 60_000 // width
            for start in range(0, len(words), step):
                if width >= LONG and self.in_order:
                    flat, counts = self._merge_long(words[start])
                else:
                    flat, counts = self._merge(words[start : start + step], width)
                data, strings, at = flat.astype("<u4").tobytes(), self.tokens[flat].tolist(), 0
                for name, count in zip(names[start : start + step], counts.tolist(), strict=True):
                    out[name] = data[4 * at : 4 * (at + count)], " ".join(strings[at : at + count])
                    at += count
        return out

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens and special tokens of a text in their order."""
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
            elif part:
                if not part.isascii():
                    # Capital sigma is lowered without regard to its place in the word.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += _WORD.findall(part.lower())
        return out

    def encode_words(self, wanted: set[bytes]) -> dict[bytes, tuple[bytes, str]]:
        """Ids and joined token strings of words, which hold no ASCII white space."""
        cut = {word: self.pre_tokens(word.decode("utf-8", "surrogatepass")) for word in wanted}
        merged = self.merge({token for tokens in cut.values() for token in tokens})
        out = {}
        for word, tokens in cut.items():
            own = [merged[t] for t in tokens]
            out[word] = own[0] if len(own) == 1 else (b"".join([o[0] for o in own]), " ".join([o[1] for o in own]))
        return out

    def look_up(self, wanted: set[bytes]) -> dict[bytes, tuple[bytes, str]]:
        """As ``encode_words`` for at least these words, with those of earlier calls remembered unless they are long."""
        if len(self.young) + len(wanted) > REMEMBERED:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        for word in wanted.difference(young):
            if word in old:
                young[word] = old[word]
        new = self.encode_words(wanted.difference(young))
        long = {word: new.pop(word) for word in [w for w in new if len(w) > LONGEST]}
        young.update(new)
        return ChainMap(young, long) if long else young

    def words(self, texts: list[str | None]) -> list[list[tuple[bytes, str]]]:
        """For each text, the ids and joined token strings of its words, cut at ASCII white space,
        which no pre-token and no composed character spans."""
        cut = [split_words(t) for t in texts]
        known = self.look_up(set().union(*cut))
        return [[known[w] for w in words] for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, which is how a tokenizer file without a decoder reads."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def load_merger(name: str) -> PairMerger:
    """The tokenizer that ``share_tokenizer`` sent to the tasks, read once per worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return PairMerger(file.read())


def share_tokenizer(df: DataFrame, path: str) -> str:
    """Send a tokenizer file to all tasks; returns the name to load it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``tokenizer`` is the path of a tokenizer file with lower-casing, byte letters and word ends. Adds
    ``token_ids`` (binary, four little-endian bytes per id), ``n_tokens`` (long) and ``decoded``
    (string) to all columns; input columns with these names are replaced. Null and empty texts
    have no tokens and decode to an empty string. Special tokens written out in a text are encoded as
    such.
    """
    name = share_tokenizer(docs, tokenizer)

    def run(texts: list) -> list:
        gc.disable()  # millions of small objects without cycles; scanning them costs a third of the time
        merger = load_merger(name)
        ids, counts, decoded = [], [], []
        for start, end in passes(texts, _PASS):
            for own in merger.words(texts[start:end]):
                data = b"".join([p[0] for p in own])
                ids.append(data)
                counts.append(len(data) // 4)
                decoded.append(" ".join([p[1] for p in own if p[0]]))
        return [ids, counts, decoded]

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("decoded", T.StringType())]
    return add_from_column(docs, text_column, run, fields)
