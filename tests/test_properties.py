"""Property checks with generated inputs, batched into one DataFrame per example."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.operators import corpus as corpus_ops
from keelson.operators import orders as order_ops

# Generated note text built from Markdown-significant pieces, so fences, code and math collide.
PIECES = st.sampled_from(["`", "``", "```", "~~~", "$", "$$", "\\$", "\n", " ", "a", "x+y", "# h", "\n```\n", "[l](p.md)"])
NOTES = st.lists(st.lists(PIECES, max_size=40).map("".join), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(NOTES)
def test_mask_then_restore_is_identity(spark, texts):
    df = spark.createDataFrame([(f"n/{i}.md", t.encode()) for i, t in enumerate(texts)], "path string, content binary")
    assert all(r.restored_ok for r in corpus_ops.mask_and_restore(df).collect())


AMOUNTS = st.decimals(min_value=Decimal("-100"), max_value=Decimal("100000"), places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(AMOUNTS, min_size=1, max_size=50))
def test_money_rounds_half_even_after_sign_check(spark, amounts):
    rows = [(f"l{i}", "o", "p", 1, a, " usd ") for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "line_id string, order_id string, product_id string, quantity int, "
                                     "unit_price decimal(18,4), currency string")
    got = {r.line_id: (r.amount, r.reason) for r in order_ops.normalize_money(df).collect()}
    for i, a in enumerate(amounts):
        if a < 0:
            assert got[f"l{i}"] == (None, "negative_amount")
        else:
            assert got[f"l{i}"] == (a.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN), None)
