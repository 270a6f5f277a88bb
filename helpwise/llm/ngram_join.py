"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with a prefix tree.

Two documents link when their sets of word n-grams overlap by at least
``percent`` hundredths of their union.  The join finds every document's group
of linked documents without comparing all pairs:

1. Of each set, the low end in hash order is looked up across all documents.
   Sets that could link share a known part of it, so documents with fewer
   shared n-grams are alone.  This leaves about a tenth of the corpus.
2. Equal sets become one.  Their n-grams are put in one global order, rare
   before common; sets that link must share one of the first few, and groups
   that share any form a family.
3. Families are dealt into blocks of bounded size.  In a block the sets are
   stored in a prefix tree and each set walks it: overlaps are counted once
   for all sets below a node, and a subtree is left as soon as the n-grams
   that remain could not make up the overlap.
4. Blocks of a large family are tied together through its best-linked set;
   only sets that this leaves apart are walked through the other blocks.

N-grams are compared as 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.components import connected_components
from helpwise.llm.joins import few
from helpwise.llm.wordhash import as_lists, pieces, shingle_sets
from helpwise.session import ship_package, stored

BLOCK = 1000  # sets that one prefix tree holds, about
PARTS = 4096  # parts into which the n-gram hashes are dealt for the look-up, or one for each partition if there are more
SIZE, SHARED, GRAMS = range(3)  # what a row of the look-up carries


def _overlap(n, percent: int):
    """N-grams that a set of n shares at least with any set it links to."""
    return (n * percent + 99) // 100


def _spare(n, percent: int):
    """Shared n-grams that the low end of a set is long enough to prove."""
    return n * (100 - percent) // 100 + 1


def _ask(words: int, percent: int, parts: int):
    """Rows (part, kind, docs, values) that carry the low ends of all sets, and what a batch knows by itself.

    Each n-gram of a batch goes to the part its hash names.  One that several
    documents of the batch have is shared already: it counts for them at once
    and travels without a document (-1), to tell other batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, most=1 << 23)):
            ids, low, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
            for piece in pieces(batch):
                ids.append(piece.column("doc_id").to_numpy())
                for grams in shingle_sets(piece.column("text"), words):
                    n = len(grams)
                    sizes.append(n)
                    low.append(grams[: n - _overlap(n, percent) + _spare(n, percent)] if n else grams)
            ids, owner = np.concatenate(ids), np.repeat(np.arange(len(sizes)), [len(x) for x in low[1:]])
            grams, at, back, times = np.unique(
                np.concatenate(low), return_index=True, return_inverse=True, return_counts=True
            )
            here = np.bincount(owner[times[back] > 1], minlength=len(ids))
            docs = np.where(times > 1, -1, ids[owner[at]])
            part = (grams % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            yield _rows([-1], [SIZE], [ids], [np.array(sizes, np.int64)])
            yield _rows([-1], [SHARED], [ids[here > 0]], [here[here > 0]])
            if len(cuts):
                yield _rows(
                    part[order][cuts], [GRAMS] * len(cuts),
                    np.split(docs[order], cuts[1:]), np.split(grams[order].view(np.int64), cuts[1:]),
                )

    return run


def _rows(part, kind, docs, values) -> pa.RecordBatch:
    return pa.record_batch({
        "part": pa.array(part, pa.int32()), "kind": pa.array(kind, pa.int32()),
        "docs": as_lists(docs), "values": as_lists(values),
    })


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, size, shared): what batches knew, and the n-grams that documents share with other batches."""
    docs, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        columns = (batch.column(c) for c in ("kind", "docs", "values"))
        for kind, ids, values in zip(*columns, strict=True):
            ids, values = ids.values.to_numpy(), values.values.to_numpy()
            if kind.as_py() == GRAMS:
                docs.append(ids)
                grams.append(values)
            else:
                nothing = np.zeros(len(ids), np.int64)
                size, shared = (values, nothing) if kind.as_py() == SIZE else (nothing, values)
                yield pa.record_batch({"doc_id": ids, "size": size, "shared": shared})
    docs, grams = np.concatenate(docs), np.concatenate(grams)
    order = np.argsort(grams, kind="stable")
    docs, same = docs[order], np.diff(grams[order]) == 0
    shared = np.zeros(len(docs), bool)
    shared[1:] |= same
    shared[:-1] |= same
    found, times = np.unique(docs[shared & (docs >= 0)], return_counts=True)
    yield pa.record_batch({"doc_id": found, "size": np.zeros(len(found), np.int64), "shared": times})


def set_sizes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, may_link): set sizes, and whether any other set could be near enough."""
    parts = max(PARTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = (
        docs.mapInArrow(_ask(words, percent, parts), "part int, kind int, docs array<long>, values array<long>")
        .repartition(F.when(F.col("part") < 0, F.xxhash64("docs")).otherwise(F.col("part")))
        .mapInArrow(_answer, "doc_id long, size long, shared long")
        .groupBy("doc_id").agg(F.sum("size").alias("n_shingles"), F.sum("shared").alias("shared"))
    )
    least = f"(n_shingles * {percent} + 99) div 100"
    needed = f"({least}) * {100 - percent} div 100 + 1"
    return counts.select("doc_id", "n_shingles", F.expr(f"n_shingles > 0 and shared >= {needed}").alias("may_link"))


def _whole_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), "grams": as_lists(shingle_sets(piece.column("text"), words)),
                })

    return run


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int, stray: np.ndarray | None = None):
    """Yield (i, others): the sets that set i links to, each pair once.

    ``sets`` hold numbers in the global order, ascending; ``sizes`` count also
    the n-grams that no other set has.  With ``stray``, only pairs with at
    least one stray set are looked for.
    """
    n = len(sets)
    order = sorted(range(n), key=lambda i: sets[i].astype(">u4").tobytes())
    rows, sizes = [sets[i] for i in order], np.asarray(sizes)[order]
    stray = np.ones(n, bool) if stray is None else np.asarray(stray)[order]
    order = np.array(order)
    lengths = np.array([len(r) for r in rows])
    # holders[start[t]:start[t + 1]] are the sets with n-gram t
    values = np.concatenate(rows)
    start = np.concatenate([[0], np.cumsum(np.bincount(values))])
    holders = np.repeat(np.arange(n), lengths)[np.argsort(values, kind="stable")]
    common = np.zeros(n, np.int64)  # length of the path that a set shares with the one before
    for i in range(1, n):
        k = min(lengths[i - 1], lengths[i])
        differs = rows[i - 1][:k] != rows[i][:k]
        common[i] = differs.argmax() if differs.any() else k
    nodes = [(0, n, 0, np.arange(n), np.zeros(n, np.int64))]
    while nodes:
        lo, hi, depth, walkers, overlap = nodes.pop()
        end = lengths[lo] if hi - lo == 1 else int(common[lo + 1 : hi].min())
        if end > depth:
            edge = rows[lo][depth:end]
            spans = start[edge + 1] - start[edge]
            at = np.repeat(start[edge] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            overlap = overlap + np.bincount(holders[at], minlength=n)[walkers]
        reach = overlap + int(lengths[lo:hi].max()) - end
        keep = (walkers > lo) & (reach * (100 + percent) >= percent * (sizes[walkers] + sizes[lo:hi].min()))
        if not stray[lo:hi].any():
            keep &= stray[walkers]
        walkers, overlap = walkers[keep], overlap[keep]
        while lo < hi and lengths[lo] == end and len(walkers):
            near = (walkers > lo) & (overlap * (100 + percent) >= percent * (sizes[walkers] + sizes[lo]))
            if not stray[lo]:
                near &= stray[walkers]
            if near.any():
                yield order[lo], order[walkers[near]]
            lo += 1
        if lo < hi and len(walkers):
            cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1 : hi] == end)).tolist(), hi]
            nodes += [(a, b, end, walkers, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _walk(percent: int):
    """Walk a block's sets through their prefix tree: (doc_id, lead, links).

    ``lead`` is the lowest document that links reach within the block and
    ``links`` the number of sets linked to.  With a column ``stray``, only
    links of stray sets count.
    """

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, lists = block["doc_id"].to_numpy(), block["rare_first"].combine_chunks()
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        # number the n-grams: those rare in the block first, then by hash
        found, back, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        place = np.empty(len(found), np.int64)
        place[np.lexsort((found, times))] = np.arange(len(found))
        sets = [np.sort(place[back[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        stray = block["stray"].to_numpy() if "stray" in block.column_names else None
        lead, links = ids.copy(), np.zeros(len(ids), np.int64)
        for i, others in tree_links(sets, block["n_shingles"].to_numpy(), percent, stray):
            links[i] += len(others)
            links[others] += 1
            joined = np.append(lead[others], lead[i])
            lead[np.isin(lead, joined)] = joined.min()
        return pa.table({"doc_id": ids, "lead": lead, "links": links})

    return run


WALKED = "doc_id long, lead long, links long"


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component) of different sets (doc_id, n_shingles, grams) that link to others."""
    grams = sets.select("doc_id", F.explode("grams").alias("gram"))
    times = grams.groupBy("gram").agg(F.count("*").cast("int").alias("times")).where("times > 1")
    near = stored(
        grams.join(times, "gram").groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("times", "gram"))).alias("shared"))
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("first", F.expr(f"size(shared) - (n_shingles * {percent} + 99) div 100 + 1").cast("int"))
        .where("first > 0")
        .select("doc_id", "n_shingles", "first", F.col("shared.gram").alias("rare_first"))
    )
    first = near.select("doc_id", F.explode(F.slice("rare_first", 1, F.col("first"))).alias("gram"))
    lead = first.groupBy("gram").agg(F.min("doc_id").alias("lead"))
    family = connected_components(first.join(lead, "gram").select("doc_id", "lead"))
    family = family.unionByName(family.select(F.col("component").alias("id"), "component").distinct())
    sizes = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    bins = max(1, near.count() // BLOCK)
    placed = near.join(
        family.join(sizes, "component").select(
            F.col("id").alias("doc_id"), "blocks",
            F.when(F.col("blocks") > 1, F.col("component")).alias("family"),
            F.when(F.col("blocks") > 1, F.expr("pmod(xxhash64(id), blocks)"))
            .otherwise(F.expr(f"pmod(xxhash64(component), {bins})")).alias("block"),
        ), "doc_id",
    )
    walked = stored(
        placed.groupBy("family", "block").applyInArrow(_walk(percent), WALKED)
        .join(placed.select("doc_id", "family", "block"), "doc_id")
    )
    large = walked.where("family is not null")
    whole = walked.where("family is null").select("doc_id", F.col("lead").alias("component"))
    if large.isEmpty():
        return whole
    links = _between_blocks(placed.where("family is not null"), large, percent)
    return whole.unionByName(connected_components(links).withColumnRenamed("id", "doc_id"))


def _between_blocks(placed: DataFrame, walked: DataFrame, percent: int) -> DataFrame:
    """Links that tie together what large families have linked in each block."""
    best = F.max_by("doc_id", F.struct("links", "doc_id"))
    groups = walked.groupBy("family", "block", "lead").agg(best.alias("top"))
    hubs = walked.groupBy("family").agg(best.alias("hub"))
    top, hub = (
        placed.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_n"), F.col("rare_first").alias(f"{x}_set"))
        for x in ("top", "hub")
    )
    both = F.size(F.array_intersect("top_set", "hub_set"))
    tied = stored(
        groups.join(hubs, "family").join(hub, "hub").join(top, "top")
        .select("family", "block", "lead", "top", "hub", (both * (100 + percent) >= (F.col("top_n") + F.col("hub_n")) * percent).alias("near"))
    )
    links = walked.select("doc_id", "lead").unionByName(tied.where("near").select(F.col("top").alias("doc_id"), F.col("hub").alias("lead")))
    strays = walked.join(tied.where("not near"), ["family", "block", "lead"], "left_semi").select("doc_id", "family")
    chunks = strays.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    spread = placed.select("doc_id", "n_shingles", "rare_first", "family", "block", "blocks").join(chunks, "family")
    chunk = F.expr("pmod(xxhash64(doc_id, 1), chunks)")
    apart = spread.join(strays.select("doc_id"), "doc_id", "left_semi")
    columns = ["doc_id", "n_shingles", "rare_first", "family", "block", "chunk", "stray"]
    # a stray meets every block of its family; a block's other sets meet every chunk of strays
    meet = (
        apart.withColumn("chunk", chunk).withColumn("stray", F.lit(True))
        .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(columns)
        .unionByName(
            spread.join(strays.select("doc_id"), "doc_id", "left_anti").withColumn("stray", F.lit(False))
            .withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)"))).select(columns)
        )
    )
    # strays of different chunks meet where the one's block holds the other
    own = apart.withColumn("stray", F.lit(True)).withColumn("own", chunk).withColumn(
        "chunk", F.explode(F.expr("sequence(0L, chunks - 1)"))
    ).where("own != chunk").select(columns)
    found = meet.unionByName(own).groupBy("family", "block", "chunk").applyInArrow(_walk(percent), WALKED)
    return links.unionByName(found.select("doc_id", "lead"))


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents that links connect.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are left
    aside.  n_shingles is the number of distinct runs of ``words`` words; a
    shorter text is one run.  component_id is the smallest doc_id that links
    reach, the document's own included.  A null, empty or blank text has no
    n-grams and links with nothing.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sizes = stored(set_sizes(docs, words, percent))
    sets = stored(
        docs.join(few(sizes.where("may_link").select("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_whole_sets(words), "doc_id long, grams array<long>")
        .select("doc_id", F.size("grams").cast("long").alias("n_shingles"), "grams",
                F.xxhash64("grams").alias("a"), F.xxhash64(F.lit(1), "grams").alias("b"))
    )
    same = ["n_shingles", "a", "b"]
    firsts = sets.groupBy(same).agg(F.min("doc_id").alias("first"))
    different = sets.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    linked = _linked_sets(different.select("doc_id", "n_shingles", "grams"), percent)
    groups = (
        sets.select("doc_id", *same).join(firsts, same)
        .join(linked.select(F.col("doc_id").alias("first"), "component"), "first", "left")
        .select("doc_id", F.coalesce("component", "first").alias("component"))
    )
    return sizes.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 hundredths of the union in common."""
    return ngram_components(spark.read.parquet(os.path.join(folder, "documents.parquet")), words=4, percent=85)
