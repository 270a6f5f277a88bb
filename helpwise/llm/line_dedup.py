"""Remove passages that repeat across documents, line by line.

A passage is a run of consecutive lines with at least ``words`` words.  Every
shortest such run is a window, and the smallest line hash in a window marks a
line as fingerprint.  Equal windows choose equal fingerprints, so a repeated
passage always shares one: joining the fingerprints finds all candidates, and
only the windows around fingerprints that occur again are compared as a whole.
Windows reach both forward and backward from each line, so together they cover
a repeated passage to both its ends.  The first occurrence stays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.joins import few
from helpwise.llm.wordhash import as_lists, mixed, pieces, powers, text_bytes, word_hashes
from helpwise.session import ship_package, stored

NEWLINE = 10


def line_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and word count of every line of all texts, and for each text the index of its first line (and the total)."""
    newlines = np.flatnonzero(data == NEWLINE)
    # a line starts with each text, also an empty one, and after each newline
    starts = np.sort(np.concatenate([bounds[:-1], newlines + 1]))
    first = np.arange(len(bounds)) + np.searchsorted(newlines, bounds)
    words, at = word_hashes(data, np.append(starts, len(data)))
    up, down = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
    return mixed((sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]]), np.diff(at), first


def windows(counts: np.ndarray, words: int) -> np.ndarray:
    """(start, stop) of the shortest runs of lines with that many words, forward and backward from each line."""
    total = np.concatenate([[0], np.cumsum(counts)])
    lines = np.arange(len(counts))
    stop = np.searchsorted(total, total[:-1] + words)
    start = np.searchsorted(total, total[1:] - words, "right") - 1
    runs = np.concatenate([
        np.stack([lines, stop], 1)[stop <= len(counts)], np.stack([start, lines + 1], 1)[start >= 0],
    ])
    return np.unique(runs, axis=0) if len(runs) else runs


def _fingerprints(words: int):
    """Rows (mark, doc_id, runs, starts, stops): a fingerprint and the windows that chose it."""

    def of(doc_id: int, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        lines = np.flatnonzero(counts)  # blank lines neither count nor part passages
        hashes, runs = hashes[lines], windows(counts[lines], words)
        up, down = powers(len(hashes) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
        chosen: dict[int, list[int]] = {}
        for k, (a, b) in enumerate(runs.tolist()):
            chosen.setdefault(a + int(hashes[a:b].argmin()), []).append(k)
        whole = mixed((sums[runs[:, 1]] - sums[runs[:, 0]]) * down[runs[:, 0]])
        for at, ks in chosen.items():
            yield hashes[at], doc_id, whole[ks], lines[runs[ks, 0]], lines[runs[ks, 1] - 1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, counts, first = line_hashes(*text_bytes(piece.column("text")))
                total = np.concatenate([[0], np.cumsum(counts)])
                rows = []
                for doc_id, a, b in zip(piece.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                    if total[b] - total[a] >= words:
                        rows += of(doc_id, hashes[a:b], counts[a:b])
                if rows:
                    marks, ids, runs, starts, stops = zip(*rows, strict=True)
                    yield pa.record_batch({
                        "mark": np.array(marks, np.uint64).view(np.int64), "doc_id": pa.array(ids, pa.int64()),
                        "runs": as_lists(runs), "starts": as_lists(starts), "stops": as_lists(stops),
                    })

    return run


def repeated_lines(docs: DataFrame, words: int = 50) -> DataFrame:
    """(doc_id, starts, stops): runs of lines, counted from 0, that repeat an earlier passage."""
    ship_package(docs.sparkSession)
    marks = stored(docs.select("doc_id", "text").mapInArrow(
        _fingerprints(words), "mark long, doc_id long, runs array<long>, starts array<long>, stops array<long>"
    ))
    # both counts are stored before they are joined: only then can Spark split the rows of a very common line
    again = stored(marks.groupBy("mark").agg(F.count("*").alias("times")).where("times > 1").select("mark"))
    runs = stored(
        marks.join(again, "mark").select("doc_id", F.explode(F.arrays_zip("runs", "starts", "stops")).alias("x"))
        .select("doc_id", F.col("x.runs").alias("run"), F.col("x.starts").alias("start"), F.col("x.stops").alias("stop"))
    )
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.count("*").alias("times"))
    later = runs.join(stored(first.where("times > 1")), "run").where(
        "doc_id > first.doc_id or (doc_id = first.doc_id and start >= first.stop)"
    )
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in pieces(whole, most=1 << 22)):
        texts, removed = [], []
        for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops")), strict=True):
            gone = 0
            if starts:
                lines = text.split("\n")
                edge = np.zeros(len(lines) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, stops, -1)
                keep = np.cumsum(edge)[:-1] == 0
                gone = int((~keep).sum())
                text = "\n".join(line for line, stays in zip(lines, keep, strict=True) if stays)
            texts.append(text)
            removed.append(gone)
        yield pa.record_batch({
            "row": batch.column("row"), "text": pa.array(texts, pa.string()), "removed": pa.array(removed, pa.int64()),
        })


def without_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """(row, text, removed): each document's columns, its text without repeated passages, and the lines removed.

    ``docs`` has a unique ``doc_id`` and a ``text``.  Lines are compared by
    their words, A-Z read as a-z.  A line goes if it lies in a run of lines
    with at least ``words`` words that also stands earlier: in a document with
    a smaller doc_id, or further up in the same one without overlap.  Texts
    that are null or shorter stay as they are.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rows = rows.join(few(stored(repeated_lines(docs, words))), "doc_id", "left").select("row", "text", "starts", "stops")
    kinds = f"row {docs.select(F.struct(*docs.columns).alias('row')).schema['row'].dataType.simpleString()}"
    return rows.mapInArrow(_without, f"{kinds}, text string, removed long")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier line run already holds."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "removed", "text")
