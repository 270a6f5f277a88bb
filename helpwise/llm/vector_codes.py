"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  In every dimension
the entries' coordinates are sorted, and behind each stands a mask with one
bit for every entry up to there.  The distance to any one entry is a radius
within which the nearest must lie; the radius cuts a range out of each
dimension, whose entries are the difference of two masks.  The masks of all
dimensions together leave the few entries that are compared exactly.

All numbers are integers, so that sums, and with them the codebooks, do not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.joins import few
from helpwise.session import ship_package, stored


class Slices:
    """The entries of one codebook part, at most 64, ready for exact searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.masks = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))

    def within(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row a mask of the entries that are no farther than its radius in any dimension."""
        mask = np.full(len(rows), np.iinfo(np.uint64).max)
        for d, (line, masks) in enumerate(zip(self.sorted.T, self.masks.T, strict=True)):
            upto = masks[np.searchsorted(line, rows[:, d] + radius, "right")]
            mask &= upto ^ masks[np.searchsorted(line, rows[:, d] - radius, "left")]
        return mask

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, the first of several, and the squared distance to it."""
        # the entry next in the dimension in which they differ most gives the radius
        next_to = np.minimum(np.searchsorted(self.sorted[:, self.widest], rows[:, self.widest]), len(self.entries) - 1)
        some = self.entries[self.order[next_to, self.widest]]
        radius = np.sqrt(((rows - some) ** 2).sum(axis=1)).astype(np.int64) + 1
        mask = self.within(rows, radius)
        code, error = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            near = np.flatnonzero(mask >> np.uint64(k) & np.uint64(1))
            far = ((rows[near] - entry) ** 2).sum(axis=1)
            better = far < error[near]
            code[near[better]], error[near[better]] = k, far[better]
        return code, error


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of the vectors: its rows, their codes and their errors."""
    parts, _, width = books.shape
    rows = batch.column("vector").flatten().to_numpy().reshape(len(batch), parts, width)
    for p in range(parts):
        yield rows[:, p], *Slices(books[p]).nearest(rows[:, p])


def _sums(books: np.ndarray):
    """(part, entry, n, total): how many rows of the task are nearest to each entry, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for p, (rows, code, _) in enumerate(_parts(batch, books)):
                count[p] += np.bincount(code, minlength=books.shape[1])
                np.add.at(total[p], code, rows)
        part, entry = np.nonzero(count)
        for d in range(books.shape[2]):
            yield pa.record_batch({
                "part": part, "entry": entry, "place": np.full(len(part), d), "n": count[part, entry], "total": total[part, entry, d],
            })

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(code, error) for _, code, error in _parts(batch, books)]
            code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([row.tobytes() for row in code], pa.binary()), "error": sum(e for _, e in found),
            })

    return run


def whole_numbers(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """(vec_id, label, vector): vectors times ``scale``, rounded down, as long as most are, with zeros up to a multiple of ``parts``."""
    valid = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usual = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else parts
    padded = -(-width // parts) * parts
    most = isqrt(2**62 // padded) // 2  # squared distances of whole vectors then stay below 2**62
    number = F.transform("vector", lambda x: F.floor(F.greatest(F.lit(float(-most)), F.least(F.lit(float(most)), x * scale))))
    zeros = F.array_repeat(F.lit(0).cast("long"), padded - width)
    return valid.where(F.size("vector") == width).select("vec_id", "label", F.concat(number, zeros).alias("vector"))


def learned(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, place), from the rows with the smallest ids on, improved by all rows in each round."""
    first = rows.orderBy("vec_id").select("vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 1, 1), np.int64)
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        # one row for each number of the codebooks
        sums = rows.select("vector").mapInArrow(_sums(books), "part long, entry long, place long, n long, total long").groupBy(
            "part", "entry", "place"
        ).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        for r in sums.collect():
            books[r.part, r.entry, r.place] = r.total // r.n
    return books


def compressed(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for all vectors, and the codebooks (part, entry, place) that codes refer to.

    ``vectors`` has a unique ``vec_id``, an ``embedding`` and a ``label``,
    which is only handed on.  ``code`` has one byte for each part and
    ``error`` is the squared distance, in units of ``scale`` to one, between
    the vector and what its code stands for.  There are at most 64 ``entries``.

    A vector that is null or empty, of another length than most, or that holds
    a null or a value that is not finite, is left out.  Components too large
    for exact sums (32,768 and more with 64 of them) count as that limit.
    Equal vectors get equal codes; with fewer vectors than ``entries``, each
    has its own.
    """
    if not 0 < entries <= 64:
        raise ValueError("entries must be from 1 to 64")
    ship_package(vectors.sparkSession)
    rows = stored(whole_numbers(vectors, scale, parts))
    books = learned(rows, parts, entries, rounds)
    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(_encode(books), f"vec_id long, label {label}, code binary, error long"), books


def restored(codes: list[bytes], books: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vectors that codes stand for, one in each row; a component lies half a step above its whole number."""
    picked = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(books))
    return (books[np.arange(len(books)), picked].reshape(len(picked), -1) + 0.5) / scale


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as codes of eight bytes, with the error of each, of its label, and a checksum of the codebooks."""
    codes, books = compressed(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
    codes = stored(codes)
    by_label = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(few(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
