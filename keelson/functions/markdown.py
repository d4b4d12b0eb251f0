"""Fenced code, inline code and math in Markdown text, found by scanning lines and characters."""

from __future__ import annotations

from bisect import bisect_right

Span = tuple[int, int, str]


def fenced_blocks(text: str) -> list[tuple[int, int]]:
    """Start and end of every fenced block.

    A block opens at a line of at least three backticks or tildes, after any indentation, and ends
    with a later line that holds the same indentation and the same run and nothing else. An opening
    line without such an end is ordinary text.
    """
    lines = text.split("\n")
    closers: dict[str, list[int]] = {}
    starts, at = [], 0
    for i, line in enumerate(lines):
        starts.append(at)
        at += len(line) + 1
        if line.endswith(("```", "~~~")):
            closers.setdefault(line, []).append(i)
    blocks, i = [], 0
    while i < len(lines):
        body = lines[i].lstrip(" \t")
        mark = body[:1]
        run = len(body) - len(body.lstrip(mark)) if mark in ("`", "~") else 0
        if run >= 3:
            fence = lines[i][: len(lines[i]) - len(body) + run]
            ends = closers.get(fence, [])
            later = bisect_right(ends, i)
            if later < len(ends):
                last = ends[later]
                blocks.append((starts[i], starts[last] + len(lines[last])))
                i = last
        i += 1
    return blocks


def gaps(start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What ``taken`` ranges, in order, leave of a range."""
    out = []
    for low, high in taken:
        out.append((start, low))
        start = high
    return [*out, (start, end)]


def inline_code(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Each run of backticks up to the next run of equal length; a run without a partner is text."""
    runs, at = [], text.find("`", start, end)
    while at >= 0:
        stop = at
        while stop < end and text[stop] == "`":
            stop += 1
        runs.append((at, stop))
        at = text.find("`", stop, end)
    by_length: dict[int, list[int]] = {}
    for i, (low, high) in enumerate(runs):
        by_length.setdefault(high - low, []).append(i)
    found, i = [], 0
    while i < len(runs):
        low, high = runs[i]
        same = by_length[high - low]
        later = bisect_right(same, i)
        if later < len(same):
            i = same[later]
            found.append((low, runs[i][1]))
        i += 1
    return found


def math_spans(text: str, start: int, end: int) -> list[Span]:
    """``$$...$$`` and ``$...$`` (on one line, not empty, no dollar inside); after a backslash a dollar
    sign opens nothing."""
    found, at = [], text.find("$", start, end)
    while at >= 0:
        close = -1
        if at == start or text[at - 1] != "\\":
            if text.startswith("$$", at, end):
                close = text.find("$$", at + 2, end)
                if close >= 0:
                    found.append((at, close + 2, "block_math"))
                    close += 2
            else:
                partner = text.find("$", at + 1, end)
                if partner >= 0 and "\n" not in text[at:partner]:
                    close = partner + 1
                    found.append((at, close, "inline_math"))
        at = text.find("$", close if close >= 0 else at + 1, end)
    return found


def find_spans(text: str) -> list[Span]:
    """Fences, code outside fences and math outside code, in text order."""
    fences = fenced_blocks(text)
    spans = [(a, b, "fence") for a, b in fences]
    for start, end in gaps(0, len(text), fences):
        code = inline_code(text, start, end)
        spans += [(a, b, "code") for a, b in code]
        for low, high in gaps(start, end, code):
            spans += math_spans(text, low, high)
    return sorted(spans)


def mask_spans(text: str, spans: list[Span]) -> tuple[str, str]:
    """The text with each span replaced by ``mark`` + ordinal + ``;``, and the mark, which does not occur
    in the text."""
    private = (*range(0xE000, 0xF900), *range(0xF0000, 0x110000)) if "\ue000" in text else (0xE000,)
    mark = next(chr(c) for c in private if chr(c) not in text)
    parts, at = [], 0
    for i, (start, end, _) in enumerate(spans, 1):
        parts += [text[at:start], f"{mark}{i};"]
        at = end
    return "".join([*parts, text[at:]]), mark


def restore_spans(masked: str, mark: str, contents: list[str]) -> str:
    """Put the spans' contents back in place of their marks."""
    first, *rest = masked.split(mark)
    out = [first]
    for part in rest:
        number, _, after = part.partition(";")
        out += [contents[int(number) - 1], after]
    return "".join(out)
