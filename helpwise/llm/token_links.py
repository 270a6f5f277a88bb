"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers cut the bytes of a text.  Where a token of each ends at the
same byte, the text is cut into groups; within a group every token of the one
links to every token of the other.  The ends of both are looked up in
dictionaries from end to index, and the common ones, in order, slice the two
lists.  Corpus-wide counts of linked ids then tell for each id its usual
partners, as needed to carry embeddings over to another vocabulary.

Texts are read in chunks that begin at a space.  Both tokenizers always cut
there, so a chunk is aligned once, however often it occurs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from helpwise.llm.wordhash import as_lists, pieces
from helpwise.session import new_run_dir, ship_package, stored

#: How byte-level BPE parts a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after anything but white space, with something behind it.
_CHUNKS = re.compile(r"(?<=\S) (?=[\s\S])")
_LONG = 400  # characters; the faster encoder slows down on long runs
_SHIFT = 32  # a pair of ids as one number: a << 32 | b


class ByteTokens:
    """A byte-level BPE tokenizer file whose ids follow the order of its merges; special tokens are plain text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["id"] for t in described["added_tokens"]}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        # the letter that stands for each byte: every byte occurs in some character's UTF-8 form
        letters = {}
        for code in (*range(0x800), *range(0x800, 0x10000, 0x40), *range(0x10000, 0x110000, 0x1000)):
            if not 0xD800 <= code < 0xE000:
                letters.update(zip(level.pre_tokenize_str(chr(code))[0][0], chr(code).encode(), strict=True))
        ids = {t: i for t, i in described["model"]["vocab"].items() if i not in special}
        self.bytes = {i: bytes(letters.get(c, 0xFF) for c in t) for t, i in ids.items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})

        self.sizes = np.array([len(self.bytes.get(i, b"")) for i in range(max(self.bytes) + 1)])

    def encode(self, text: str, one_chunk: bool = False) -> list[int]:
        if one_chunk and len(text) >= _LONG:
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A SentencePiece model with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = np.array(list(map(len, self.bytes)))

    def encode(self, texts: list[str]) -> list[int]:
        return list(chain.from_iterable(self.model.encode(texts, num_threads=1)))


@lru_cache(maxsize=2)
def tokenizers(a: str, b: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(a), PieceTokens(b)


def common_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both lengths end at the same byte: how many tokens of each lie before every such end.

    The dictionaries from end to index are arrays, with a place for each byte.
    """
    of_a, of_b = (np.zeros(int(x.sum()) + 1, np.int64) for x in (a, b))
    of_a[np.cumsum(a)] = np.arange(1, len(a) + 1)
    of_b[np.cumsum(b)] = np.arange(1, len(b) + 1)
    n = min(len(of_a), len(of_b))
    ends = np.flatnonzero((of_a[:n] > 0) & (of_b[:n] > 0))
    return of_a[ends], of_b[ends]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, and how often they occur there."""
    found, times = np.unique(group << _SHIFT | ids, return_counts=True)
    return found >> _SHIFT, found & (1 << _SHIFT) - 1, times


def _spread(n: np.ndarray, start: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... n[0] of them, then the same for the next."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


class Chunks:
    """The alignment of every chunk seen so far, as columns; ``index`` finds a chunk's row.

    ``pair`` and ``times`` hold the linked ids of all chunks and how often
    they are linked, one chunk after the other.  What is remembered must be
    bounded: ``clear`` it between texts when it is ``full``.
    """

    MOST = 400_000
    COLUMNS = A_TOKENS, B_TOKENS, GROUPS, LINKS, WRONG = range(5)

    def __init__(self, a: str, b: str):
        self.a, self.b = tokenizers(a, b)
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = array("q")  # COLUMNS of each chunk; WRONG: its tokens do not spell it out
        self.ends = array("q", [0])  # of each chunk in pair and times
        self.pair, self.times = array("q"), array("q")

    @property
    def full(self) -> bool:
        return len(self.index) > self.MOST or len(self.pair) > 10 * self.MOST

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all texts, and for each text the place of its first (and the total)."""
        split = [_CHUNKS.split(t) if t else [] for t in texts]
        new = [c for c in dict.fromkeys(chain.from_iterable(split)) if c not in self.index]
        # short chunks that end in no white space are encoded together: each begins a new token anyway
        together = [c for c in new if len(c) < _LONG and not c[-1].isspace()]
        self._add(together)
        if len(together) < len(new):
            for chunk in new:
                if chunk not in self.index:
                    self._add([chunk])
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64)
        return at, np.concatenate([[0], np.cumsum(list(map(len, split)))]).astype(np.int64)

    def _add(self, chunks: list[str]) -> None:
        if not chunks:
            return
        text = " ".join(chunks)
        whole = f" {text}".encode("utf-8", "replace")
        a, b = (np.array(ids, np.int64) for ids in (self.a.encode(f" {text}", len(chunks) == 1), self.b.encode(chunks)))
        # a BPE over bytes keeps them all, so that its length tells enough
        if self.a.sizes[a].sum() != len(whole) or b"".join(map(self.b.bytes.__getitem__, b.tolist())) != whole:
            if len(chunks) > 1:
                self._add(chunks[: len(chunks) // 2])
                self._add(chunks[len(chunks) // 2 :])
            else:
                self._append(chunks, np.array([[0, 0, 0, 0, 1]]), *np.zeros((3, 0), np.int64), [""])
            return
        sizes_a, sizes_b = self.a.sizes[a], self.b.sizes[b]
        cuts_a, cuts_b = common_cuts(sizes_a, sizes_b)
        in_a, in_b = (np.diff(cuts, prepend=0) for cuts in (cuts_a, cuts_b))
        # every chunk ends where a group ends
        last = np.cumsum([len(c.encode("utf-8", "replace")) + 1 for c in chunks] if len(whole) > len(text) + 1 else list(map(len, chunks)) + np.ones(len(chunks), np.int64))
        group_end = np.searchsorted(np.cumsum(sizes_a)[cuts_a - 1], last) + 1
        groups = np.diff(group_end, prepend=0)
        first = group_end - groups
        numbers = [np.add.reduceat(x, first) for x in (in_a, in_b, np.ones_like(in_a), in_a * in_b)]
        group_a, group_b = (np.repeat(np.arange(len(n)), n) for n in (in_a, in_b))
        of_a, id_a, times_a = _counted(group_a, a)
        of_b, id_b, times_b = _counted(group_b, b)
        many = np.bincount(of_b, minlength=len(in_b))
        n = many[of_a]
        other = _spread(n, (np.cumsum(many) - many)[of_a])
        chunk = np.repeat(np.arange(len(chunks)), groups)[np.repeat(of_a, n)]
        self._append(
            chunks, np.stack([*numbers, np.zeros_like(groups)], axis=1), np.bincount(chunk, minlength=len(chunks)),
            np.repeat(id_a, n) << _SHIFT | id_b[other], np.repeat(times_a, n) * times_b[other],
            self._named(a, b, group_a, group_b, cuts_a, cuts_b, group_end),
        )

    def _append(self, chunks, numbers, links, pair, times, groups) -> None:
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks)), strict=True))
        self.numbers.frombytes(numbers.astype(np.int64).tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(links if len(links) else [0])).astype(np.int64).tobytes())
        self.pair.frombytes(pair.tobytes())
        self.times.frombytes(times.tobytes())
        self.groups += groups

    @staticmethod
    def _named(a, b, group_a, group_b, cuts_a, cuts_b, group_end) -> list[str]:
        """The groups of each chunk as text: every id with the mark that follows it, joined at once."""
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[cuts_a - 1], marks_b[cuts_b - 1] = 1, 2
        marks_b[cuts_b[group_end - 1] - 1] = 3
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marked = (np.concatenate([a, b]) * 4 + np.concatenate([marks_a, marks_b]))[order]
        different, back = np.unique(marked, return_inverse=True)
        words = np.array([f"{x // 4}{',|;/'[x % 4]}" for x in different.tolist()], object)
        return "".join(words[back].tolist()).split("/")[:-1]

    def links_of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all links of these chunks: the place of the chunk in the list, the pair, and how often it occurs."""
        ends = np.frombuffer(self.ends, np.int64)
        n = ends[chunks + 1] - ends[chunks]
        at = _spread(n, ends[chunks])
        if not len(at):
            return at, at, at
        return np.repeat(np.arange(len(chunks)), n), np.frombuffer(self.pair, np.int64)[at], np.frombuffer(self.times, np.int64)[at]

    def column(self, k: int) -> np.ndarray:
        return np.array(self.numbers).reshape(-1, len(self.COLUMNS))[:, k]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(values)])[first])


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def _align(a: str, b: str, digest: bool):
    """Aligned texts, each with its different linked pairs and how often they are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks(a, b)
        for piece in (piece for batch in batches for piece in pieces(batch)):
            if chunks.full:
                chunks.clear()
            at, first = chunks.read(piece.column("text").to_pylist())
            spelled = _sums(chunks.column(Chunks.WRONG)[at], first) == 0
            numbers = [np.where(spelled, _sums(chunks.column(k)[at], first), 0) for k in Chunks.COLUMNS[:4]]
            groups = []
            for right, i, j in zip(spelled.tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                named = ";".join([chunks.groups[c] for c in at[i:j].tolist()]) if right else ""
                groups.append(hashlib.sha256(named.encode()).hexdigest() if digest and named else named)
            doc, n = np.repeat(np.arange(len(piece)), np.diff(first)), len(chunks.index) + 1
            used, often = _added((doc * n + at)[spelled[doc]], np.ones(int(spelled[doc].sum()), np.int64))
            place, pair, times = chunks.links_of(used % n)
            different, back = np.unique(pair, return_inverse=True)
            n_pairs = len(different) + 1
            linked, times = _added((used // n)[place] * n_pairs + back, times * often[place])
            cuts = np.searchsorted(linked // n_pairs, np.arange(1, len(piece)))
            yield pa.record_batch(
                [piece.column("doc_id"), *map(pa.array, numbers), pa.array(groups, pa.string()),
                 as_lists(np.split(np.append(different, 0)[linked % n_pairs], cuts)), as_lists(np.split(times, cuts))],
                [c.split()[0] for c in ALIGNED.split(", ")],
            )

    return run


def _weigh(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Sums over each document's links; ``pairs`` are sorted, and others weigh nothing."""
    pairs, counts = np.append(pairs, np.iinfo(np.int64).max), np.append(counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())]).astype(np.int64)
            found = np.searchsorted(pairs, own)
            count = np.where(pairs[found] == own, counts[found], 0)
            sums = _sums(times * (count == best[own >> _SHIFT]), first), _sums(times * count, first)
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    return run


def aligned(docs: DataFrame, a: str, b: str, most: int = 1_000_000, digest: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) for all documents.

    ``docs`` has a unique ``doc_id`` and a ``text``.  ``a`` is the path, on
    every machine, of a byte-level BPE tokenizer file and ``b`` that of a
    SentencePiece model; see ``ByteTokens`` and ``PieceTokens``.  ``groups``
    lists the ids of both in each group, as ``a1,a2|b1;a3|b2,b3``, or has its
    SHA-256 with ``digest``.  A link counts for ``n_best`` if no id of ``b``
    is linked with its id of ``a`` in more documents, and adds to
    ``count_sum`` the number of documents that link the two.

    A text that is null or empty, or that the tokens of either do not spell
    out byte by byte, has no tokens.  The aligned texts are written to the
    work folder once.  Tasks then get the ``most`` most frequent pairs with
    their counts; links of rarer ones are joined.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "token_links")
    docs.select("doc_id", "text").mapInArrow(_align(a, b, digest), ALIGNED).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")))
    a_id = F.shiftright("pair", _SHIFT)
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("docs").alias("best"))  # one row for each id of a vocabulary
    tops = best.toPandas()
    top = np.ones(int(tops["a_id"].max()) + 1 if len(tops) else 1, np.int64)
    top[tops["a_id"]] = tops["best"]
    frequent = counts.orderBy(F.desc("docs"), "pair").limit(most).toPandas()
    last = frequent.iloc[-1] if len(frequent) == most else None
    frequent = frequent.sort_values("pair")
    kept = [c for c in ALIGNED.split(", ") if c.split()[0] not in ("pairs", "times")]
    weighed = rows.mapInArrow(
        _weigh(frequent["pair"].to_numpy(np.int64), frequent["docs"].to_numpy(np.int64), top),
        ", ".join([*kept, "n_best long", "count_sum long"]),
    )
    if last is None:
        return weighed
    rare = counts.where((F.col("docs") < int(last["docs"])) | (F.col("docs") == int(last["docs"])) & (F.col("pair") > int(last["pair"])))
    rare = rare.withColumn("a_id", a_id).join(F.broadcast(best), "a_id")
    links = rows.select("doc_id", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("doc_id", F.col("x.pairs").alias("pair"), "x.times")
    more = links.join(rare, "pair").groupBy("doc_id").agg(
        F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("docs")).alias("more_sum"),
    )
    return weighed.join(more, "doc_id", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
    }).drop("more_best", "more_sum")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = aligned(spark.read.parquet(os.path.join(folder, "documents.parquet")), *files, digest=True)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
