"""Pack documents into training sequences without mixing documents or padding.

Each document's token count is written as a sum of whole sequences and
smaller powers of two, and the document is cut into pieces of those lengths.
Every piece is a sequence of its own; a training job batches the pieces of one
bucket, which all have the same length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from helpwise.llm.wordhash import pieces
from helpwise.session import ship_package

#: Letters up to ÿ with marks after them: the tokenizer splits these in two at most.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?*$%&#|]*)")


class WordIds(dict):
    """Token ids of the pieces of text between blanks, as little-endian unsigned 32-bit values.

    Words repeat, and finding a word's tokens costs far more than looking them
    up, so each is encoded once.  The number remembered is bounded.  Made for
    tokenizers that split at white space and drop it, with byte-level BPE on
    lower-case words.
    """

    MOST = 600_000

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk)
        if plain:
            letters, marks = plain[1].lower(), plain[2]
            if chunk == letters or chunk == marks:
                part = chunk if chunk.isascii() else chunk.translate(self.letters)
                ids = self._bytes([t.id for t in self.tokenize(part)])
            else:
                ids = self[letters] + self[marks]
        else:
            ids = self._bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(self) >= self.MOST:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def binary_lengths(tokens: int, most: int) -> list[int]:
    """Whole sequences first, then the powers of two that make up the rest."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << k for k in range(most.bit_length() - 1, -1, -1) if rest >> k & 1]


def _cut(path: str, most: int, end_id: int):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(path).encode
        for batch in (part for whole in batches for part in pieces(whole, most=1 << 22)):
            rows, size = [], 0
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = encode(text or "") + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, most):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                size += len(ids)
                if size > 1 << 24:
                    yield _table(rows)
                    rows, size = [], 0
            if rows:
                yield _table(rows)
        word_ids(path).clear()  # the worker may live on for tasks of another kind

    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "length", "doc_tokens", "ids"])


def pack(docs: DataFrame, tokenizer: str, most: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences (sequence_id, bucket, doc_id, start, length, offset, doc_tokens, ids), one piece in each.

    ``docs`` has ``doc_id`` and ``text``; a document is the ids of its text
    and then ``end_id``, so a null or empty text is that id alone.  ``most``
    is a power of two.  ``start`` counts the document's ids before the piece,
    ``bucket`` is the length that the piece shares with others, and ``ids``
    holds four bytes for each id, little-endian.  ``tokenizer`` is the path of
    a tokenizer file on every machine; see ``WordIds`` for its kind.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("most must be a power of two")
    ship_package(docs.sparkSession)
    cut = docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, most, end_id), "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return cut.select(
        F.monotonically_increasing_id().alias("sequence_id"), F.col("length").alias("bucket"),
        "doc_id", "start", "length", F.lit(0).cast("long").alias("offset"), "doc_tokens", "ids",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, with a checksum for the ids of each piece."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
