"""Bounded samples of labelled texts for training small classifiers on the Spark driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, rows: int, longest: int) -> pd.DataFrame:
    """About ``rows`` texts of at most ``longest`` characters with their labels.

    ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``; rows with a null in either
    are left out. Rows are chosen by a hash of their id, so a rerun gets the same sample. Only the
    chosen ids, at most about ``rows``, are broadcast.
    """
    labels = labels.dropna().select(F.col("id"), F.col("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    found = texts.where(F.length("text") <= longest).join(F.broadcast(chosen), "id")
    return found.select("id", "text", "label").toPandas().sort_values("id", kind="stable", ignore_index=True)
