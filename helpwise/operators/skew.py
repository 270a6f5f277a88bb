"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                share: float = 0.001, fanout: int = 32, counts: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (a few rows per key), splitting hot keys.

    A key is hot when it holds more than ``share`` of ``big``'s rows.  At
    most ``1 / share`` keys can be hot, so the list of hot keys has a size
    bound by construction and is broadcast.  Rows of a hot key are spread
    over ``fanout`` salts by a hash of the whole row, and only the hot keys'
    rows of ``small`` are copied once per salt; every other key joins on salt
    0 as usual.  The result equals the plain join.  ``counts`` (key,
    ``_rows``) may pass row counts per key that the caller already has.
    """
    if counts is None:
        counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    hot = counts.where(F.col("_rows") > total * F.lit(share)).select(key, F.lit(True).alias("_hot"))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = big.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(fanout))).otherwise(F.lit(0))
    ).drop("_hot")
    small_s = small.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
