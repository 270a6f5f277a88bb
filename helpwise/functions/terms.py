"""Folding of typed search text into comparable terms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold_text(s: str | None) -> str | None:
    """NFKC, lower case, trimmed, each run of white space as one space; '' -> None."""
    if not isinstance(s, str):
        return None
    folded = " ".join(unicodedata.normalize("NFKC", s).lower().split())
    return folded or None


@pandas_udf(StringType())
def _fold_series(text: pd.Series) -> pd.Series:
    return text.map(fold_text)


def fold_term(text: Column | str) -> Column:
    """Search term of a line's text.

    Spark has no NFKC built-in, so the folding runs as one Arrow-batched
    pandas function, applied only to search lines after the cheap filters.
    """
    from pyspark.sql import SparkSession

    from helpwise.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = F.col(text) if isinstance(text, str) else text
    return _fold_series(c)
