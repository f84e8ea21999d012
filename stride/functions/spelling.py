"""Texts reduced to what counts when spellings differ: no case, no accents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(text: str) -> str:
    """Lower case without accents, whatever the Unicode form."""
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def plain_text(text: Column) -> Column:
    """``plain`` for a column. Python does it, so apply it to distinct texts."""
    @F.pandas_udf("string")
    def reduced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else plain(t))

    return reduced(text)
