"""Fingerprint documents by winnowing, so that shared passages show without the texts.

Every run of ``gram`` characters is hashed; of each ``window`` runs in a row
the smallest hash is kept, the rightmost where several are equal.  Two texts
that share ``gram + window - 1`` characters therefore always share a hash;
both are small, so that this also holds for half of a short text.
White space is left out and A-Z read as a-z; characters outside ASCII count
once for each of their UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.wordhash import IS_SPACE, mixed, pieces, powers
from helpwise.session import ship_package

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LOW32 = np.uint64(0xFFFFFFFF)


def winnow(text: str, gram: int = 8, window: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes and the character positions at which their runs start, in order of position.

    A text shorter than a run is one run; one without characters but white space has none.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    at = np.flatnonzero(~IS_SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint32), at
    used = _LOWER[data[at]].astype(np.uint64) + np.uint64(1)
    up, down = powers(len(used) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(used * up[:-1])])
    gram = min(gram, len(used))
    hashes = mixed((sums[gram:] - sums[:-gram]) * down[: len(used) - gram + 1])
    # the later of two equal hashes is the smaller key
    keys = (hashes & ~LOW32) | (LOW32 - np.arange(len(hashes), dtype=np.uint64))
    window, reach = min(window, len(keys)), 1
    while reach * 2 <= window:
        keys, reach = np.minimum(keys[:-reach], keys[reach:]), reach * 2
    if window > reach:
        keys = np.minimum(keys[: reach - window], keys[window - reach :])
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    place = (LOW32 - (keys & LOW32)).astype(np.int64)
    starts = at[place]
    if len(data) != len(text):
        starts = np.cumsum((data & 0xC0) != 0x80)[starts] - 1
    return (keys >> np.uint64(32)).astype(np.uint32), starts


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two sets of hashes that they have in common; two empty ones are alike."""
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def _deal(tops: np.ndarray):
    """Band of each document; the highest id of a band also goes, as its last row, to the band above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            band = np.searchsorted(tops, ids)
            yield pa.record_batch({"band": band, "extra": np.zeros(len(ids), bool), **dict(zip(batch.schema.names, batch.columns, strict=True))})
            also = np.flatnonzero(tops[band] == ids)
            if len(also):
                more = batch.take(pa.array(also))
                yield pa.record_batch({
                    "band": (band[also] + 1) % len(tops), "extra": np.ones(len(also), bool),
                    **dict(zip(more.schema.names, more.columns, strict=True)),
                })

    return run


def _places(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """For each text the positions of each distinct hash, in order of the hashes."""
    counts, places, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
    for hashes, starts in found:
        counts.append(np.unique(hashes, return_counts=True)[1])
        places.append(starts[np.argsort(hashes, kind="stable")])
        sizes.append(len(counts[-1]))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    each = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places).astype(np.int32)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), each)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by band in descending order, so each row's next document is the row after it."""
    last = None
    for batch in (piece for batch in batches for piece in pieces(batch)):
        rows, found = [], []
        for band, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            kept = winnow(text)
            marks = np.unique(kept[0])
            if last and last[0] == band:
                _, own_id, own, own_marks, own_kept = last
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                edited_marks = np.unique(winnow(edited)[0])
                rows.append((
                    own_id, len(own), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                    b64encode(own_marks.astype(">u4")).decode(), b64encode(edited_marks.astype(">u4")).decode(),
                    likeness(own_marks, edited_marks), likeness(own_marks, marks),
                ))
                found.append(own_kept)
            last = None if extra else (band, doc_id, text, marks, kept)
        if rows:
            yield pa.record_batch([*(pa.array(c) for c in zip(*rows, strict=True)), _places(found)], [c.split()[0] for c in COMPARED.split(", ")])


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, positions array<array<int>>"
)


def compared_with_next(docs: DataFrame, band: int = 2000, most_bands: int = 10_000) -> DataFrame:
    """Fingerprints of all texts, and how alike they stay when half a text is replaced.

    ``docs`` has a unique ``doc_id`` and a ``text``; null is empty.  The edited
    text has its last half replaced by the start of the next document's, in
    descending order of doc_id, the first following the last.  A fingerprint
    is its distinct hashes in order, four bytes each, in base64; ``positions``
    has, for each of the text's own, the characters at which its runs start.
    ``band`` is the number of documents that are sorted together, about; it
    grows where there would be more than ``most_bands`` bands, whose bounds
    pass through the driver.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    total, highest = docs.agg(F.count("*"), F.max("doc_id")).first()
    if not total:
        return docs.sparkSession.createDataFrame([], COMPARED)
    bands = min(max(1, total // band), most_bands)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / bands for k in range(1, bands + 1)], max(10_000, 10 * bands))).first()[0]
    tops = np.unique([*cuts, highest])
    dealt = docs.mapInArrow(_deal(tops), "band long, extra boolean, doc_id long, text string")
    ordered = dealt.repartition("band").sortWithinPartitions("band", "extra", F.desc("doc_id"))
    return ordered.mapInArrow(_compare, COMPARED)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its neighbour."""
    return compared_with_next(spark.read.parquet(os.path.join(folder, "documents.parquet")))
