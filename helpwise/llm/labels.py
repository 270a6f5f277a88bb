"""Labelled documents for training, kept apart from those that check the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold from 0 on for each document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """(doc_id, label): at most ``most`` labelled rows outside the fold ``held_out``, half of them for either label.

    They are drawn by a hash of their ids.
    """
    known = labels.where(fold(F.col("doc_id"), folds) != held_out)
    halves = (
        known.where(F.col(label) == value).select("doc_id", F.lit(value).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        for value in (0, 1)
    )
    return next(halves).unionByName(next(halves))
