"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of about ``LEAF`` characters at white space, which no pre-token spans. A
segment tree over the leaves holds sums of characters and tokens. An edit finds its leaves by walking
down the character sums and changes only these. The changed leaves of many texts are then encoded
together, and the token sums above them updated.
"""

from __future__ import annotations

import gc
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.llm.bpe import PairMerger, load_merger, share_tokenizer
from keelson.llm.frames import add_from_column
from keelson.llm.words import passes, split_words

LEAF = 256
#: A leaf ends before the first white space at or after ``LEAF`` characters.
_LEAF = re.compile(rf"[\s\S]{{1,{LEAF}}}[^\t-\r ]*")
_SPACES = set("\t\n\v\f\r ")
_PASS = 1_000_000


def cut_leaves(text: str | None) -> list[str]:
    """The text in leaves; none for null and empty texts."""
    return _LEAF.findall(text or "")


def count_tokens(merger: PairMerger, texts: list[str]) -> list[int]:
    """Number of tokens of each text."""
    counts: list[int] = []
    for start, end in passes(texts, _PASS):
        cut = [split_words(t) for t in texts[start:end]]
        wanted = set().union(*cut)
        known = merger.look_up(wanted)
        sizes = {w: len(known[w][0]) // 4 for w in wanted}
        counts += [sum(map(sizes.__getitem__, words)) for words in cut]
    return counts


def pack_leaves(chars: list[int], tokens: list[int]) -> bytes:
    return np.array([chars, tokens], dtype="<u4").T.tobytes()


class CountTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str | None, packed: bytes | None):
        """``packed`` has the character and token count of each leaf, as ``pack_leaves`` writes them."""
        leaves = np.frombuffer(packed or b"", "<u4").reshape(-1, 2)
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        spare = self.width - len(leaves)
        self.chars, self.tokens = ([0] * self.width + column + [0] * spare for column in leaves.T.tolist())
        for sums in (self.chars, self.tokens):
            for node in range(self.width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        self.texts, at = [], 0
        for size in self.chars[self.width :]:
            self.texts.append((text or "")[at : at + size])
            at += size
        self.changed: set[int] = set()

    def find(self, at: int) -> tuple[int, int]:
        """Leaf that holds the character at this position, and the position inside the leaf. The end
        of the text belongs to the last leaf with characters."""
        node, chars = 1, self.chars
        at = min(at, chars[1])
        while node < self.width:
            node *= 2
            if at > chars[node] or (at == chars[node] and chars[node + 1]):
                at -= chars[node]
                node += 1
        return node - self.width, at

    def update(self, sums: list[int], leaf: int, value: int) -> None:
        node = leaf + self.width
        change = value - sums[node]
        while node and change:
            sums[node] += change
            node //= 2

    def put(self, leaf: int, text: str) -> None:
        """Give a leaf another text, which is counted later."""
        self.texts[leaf] = text
        self.changed.add(leaf)
        self.update(self.chars, leaf, len(text))

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on.

        The leaf before joins in where the change touches a leaf's start, and the leaf after where it
        reaches a leaf's end, unless white space still parts them.
        """
        first, low = self.find(max(0, start))
        last, high = self.find(max(0, start) + max(0, removed))
        text = self.texts[first][:low] + inserted + self.texts[last][high:]
        gone = list(range(first + 1, last + 1))
        left, right = first - 1, last + 1
        while left >= 0 and text[:1] not in _SPACES:
            if self.texts[left]:
                text = self.texts[left] + text
                gone.append(left)
                break
            left -= 1
        while right < self.width and not self.texts[right]:
            right += 1
        if right < self.width and text and self.texts[right][0] not in _SPACES:
            text += self.texts[right]
            gone.append(right)
        for leaf in gone:
            self.put(leaf, "")
        # The merged text takes the place of its first leaf; leaves in between are empty by now.
        self.put(first, text)

    def packed(self) -> bytes:
        kept = [i for i in range(self.width, 2 * self.width) if self.chars[i]]
        return pack_leaves([self.chars[i] for i in kept], [self.tokens[i] for i in kept])

    def text(self) -> str:
        return "".join(self.texts)


def recount(merger: PairMerger, trees: list[CountTree]) -> list[int]:
    """Encode the changed leaves of all trees together and update the token sums above them; returns
    how many characters of each text were encoded."""
    leaves = [(tree, leaf) for tree in trees for leaf in sorted(tree.changed)]
    for (tree, leaf), tokens in zip(leaves, count_tokens(merger, [t.texts[i] for t, i in leaves]), strict=True):
        tree.update(tree.tokens, leaf, tokens)
    encoded = [sum(len(tree.texts[leaf]) for leaf in tree.changed) for tree in trees]
    for tree in trees:
        tree.changed.clear()
    return encoded


def build_count_trees(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) and ``token_tree`` (binary: characters and tokens of each leaf, four
    little-endian bytes each) to all columns. Null and empty texts have no tokens and no leaves."""
    name = share_tokenizer(docs, tokenizer)

    def run(texts: list) -> list:
        gc.disable()  # many small objects without cycles
        merger, totals, trees = load_merger(name), [], []
        for start, end in passes(texts, _PASS):
            cut = [cut_leaves(t) for t in texts[start:end]]
            counts, at = count_tokens(merger, [leaf for leaves in cut for leaf in leaves]), 0
            for leaves in cut:
                tokens = counts[at : at + len(leaves)]
                at += len(leaves)
                trees.append(pack_leaves(list(map(len, leaves)), tokens))
                totals.append(sum(tokens))
        return [totals, trees]

    return add_from_column(docs, text_column, run, [T.StructField("n_tokens", T.LongType()), T.StructField("token_tree", T.BinaryType())])


def apply_edits(docs: DataFrame, tokenizer: str, text_column: str = "text", edits_column: str = "edits") -> DataFrame:
    """Apply edits to texts that have a ``token_tree``.

    ``edits`` is an array of structs ``start``, ``removed`` (characters) and ``inserted`` (string), each
    stated on the text that the one before left. Positions beyond the end mean the end; nulls mean 0
    or an empty string. Adds ``edited_text``, ``tokens_after`` (long) and ``chars_encoded`` (long) and
    replaces ``token_tree`` by that of the edited text.
    """
    name = share_tokenizer(docs, tokenizer)

    def run(texts: list, packed: list, edits: list) -> list:
        gc.disable()
        merger = load_merger(name)
        out: list[list] = [[], [], [], []]
        for start, end in passes(texts, _PASS):
            trees = [CountTree(t, p) for t, p in zip(texts[start:end], packed[start:end], strict=True)]
            for tree, own in zip(trees, edits[start:end], strict=True):
                for e in own or []:
                    if e:
                        tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
            encoded = recount(merger, trees)
            for column, values in zip(out, ([t.text() for t in trees], [t.tokens[1] for t in trees], encoded,
                                            [t.packed() for t in trees]), strict=True):
                column += values
        return out

    fields = [T.StructField("edited_text", T.StringType()), T.StructField("tokens_after", T.LongType()),
              T.StructField("chars_encoded", T.LongType()), T.StructField("token_tree", T.BinaryType())]
    return add_from_column(docs, [text_column, "token_tree", edits_column], run, fields)
