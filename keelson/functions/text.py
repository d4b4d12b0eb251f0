"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing Unicode white space: tabs, no-break and ideographic spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_unicode(c)
    return F.when(F.length(t) > 0, t)


def compose_unicode(c: str | Column) -> Column:
    """Text in Unicode form NFC. Only texts beyond ASCII are sent to Python."""
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else unicodedata.normalize("NFC", t))

    text = col_of(c)
    return F.coalesce(F.pandas_udf(compose, StringType())(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
