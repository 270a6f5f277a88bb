"""Joins of whole texts with what was found out about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def few(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """The same rows, sent to every task if a count shows that they are few.

    A join then leaves the texts where they are.  With more rows it stays a
    shuffled join.  The rows must be narrow and cheap to count.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
