"""Spans of Markdown text. All notes here are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.functions.markdown import find_spans, mask_spans, restore_spans


def spans(text: str) -> list[tuple[str, str]]:
    return [(kind, text[a:b]) for a, b, kind in find_spans(text)]


@pytest.mark.parametrize(("text", "expected"), [
    ("a ` b\n```\ncode\n```\nc ` d", [("fence", "```\ncode\n```")]),
    ("``a`b``", [("code", "``a`b``")]),
    ("``a`", []),
    ("$a$$b$", [("inline_math", "$a$"), ("inline_math", "$b$")]),
    ("$a `b$` c$", [("code", "`b$`")]),
    (r"\$5 and $x$", [("inline_math", "$x$")]),
    ("$$\nx\n$$", [("block_math", "$$\nx\n$$")]),
    ("```\nnever closed $x$", [("inline_math", "$x$")]),
    ("  ~~~~ py\n~~~\n  ~~~~", [("fence", "  ~~~~ py\n~~~\n  ~~~~")]),
    ("", []),
])
def test_spans(text, expected):
    assert spans(text) == expected


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="`~$\\ \na1;\ue000\ue001\ue002"))
def test_masked_text_is_restored(text):
    found = find_spans(text)
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))
    masked, mark = mask_spans(text, found)
    assert mark not in text
    assert restore_spans(masked, mark, [text[a:b] for a, b, _ in found]) == text
