"""Find the vectors with the largest inner product by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times)
turns each vector; its bucket is the signed axis that it then lies nearest to.
Each table has its own rotation.  A query looks into its nearest buckets of
every table, and all vectors found there are ranked by their exact product.
Buckets tell directions only, and a long vector can have a large product with
a query that points elsewhere; so the longest vectors meet every query.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpwise.llm.wordhash import as_lists
from helpwise.session import ship_package, stored

BLOCK = 4000  # stored vectors, and queries, of one bucket that a task compares at once
LONG = 0.05  # share of the vectors, the longest, that every query is compared with


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of a power-of-two width, turned by the table's pseudo-rotation."""
    rng = np.random.default_rng(table)
    for _ in range(3):
        x, half = x * rng.choice([-1.0, 1.0], x.shape[1]), 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def _hashed(tables: int, probes: int):
    """Rows (table, bucket, query, vec_id, vector): vectors in their bucket, queries in several.

    One more table has a single bucket, with all queries and the vectors marked ``long``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("vec_id").to_numpy()
            query, long = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("query", "long"))
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)

            def placed(table: int, rows: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
                return pa.record_batch({
                    "table": np.full(len(rows), table, np.int32), "bucket": bucket.astype(np.int32),
                    "query": query[rows], "vec_id": ids[rows], "vector": as_lists(list(vectors[rows])),
                })

            met = np.flatnonzero(query | long)
            if len(met):
                yield placed(tables, met, np.zeros(len(met)))
            dealt = np.flatnonzero(query | ~long)
            if not len(dealt):
                continue
            unit = vectors[dealt] / np.linalg.norm(vectors[dealt], axis=1)[:, None]
            width = 1 << (unit.shape[1] - 1).bit_length()
            unit = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
            for table in range(tables):
                turned = rotated(unit, table)
                near = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]
                times = np.where(query[dealt], near.shape[1], 1)
                rows = np.repeat(np.arange(len(dealt)), times)
                rank = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                yield placed(table, dealt[rows], near[rows, rank])

    return run


def _nearest(k: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        query = block["query"].to_numpy()
        ids = block["vec_id"].to_numpy()
        vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asked, stored_ids, known = ids[query], ids[~query], vectors[~query]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for a in range(0, len(asked) if len(known) else 0, 256):
            products = vectors[query][a : a + 256] @ known.T
            most = min(k + 1, products.shape[1])  # one more, for the query itself
            floor = np.partition(products, -most, axis=1)[:, -most] - 1e-9 * np.abs(products).max()
            for own, vector, row, least in zip(asked[a:], vectors[query][a:], products, floor, strict=False):
                near = np.flatnonzero((row >= least) & (stored_ids != own))
                score = (known[near] * vector).sum(axis=1)  # summed alike for equal vectors
                best = np.lexsort((stored_ids[near], -score))[:k]
                out.append((np.full(len(best), own), stored_ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def _ranked(hashed: DataFrame, k: int) -> DataFrame:
    """The k best of all vectors that share a bucket with a query."""
    # every block of a bucket's vectors meets every chunk of its queries; there are at most 2 * width buckets a table
    times = [F.count_if(F.expr(kind)) for kind in ("not query", "query")]
    grid = hashed.groupBy("table", "bucket").agg(*(F.ceil(n / BLOCK).alias(c) for n, c in zip(times, ("blocks", "chunks"), strict=True)))
    spread = (
        hashed.join(F.broadcast(grid.where("blocks > 0 and chunks > 0")), ["table", "bucket"])
        .withColumn("block", F.explode(F.expr("if(query, sequence(0L, blocks - 1), array(pmod(xxhash64(vec_id), blocks)))")))
        .withColumn("chunk", F.explode(F.expr("if(query, array(pmod(xxhash64(vec_id), chunks)), sequence(0L, chunks - 1))")))
    )
    found = spread.groupBy("table", "bucket", "block", "chunk").applyInArrow(
        _nearest(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest(vectors: DataFrame, queries: str, k: int = 20, tables: int = 10, probes: int = 10, exact: bool = False) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k other vectors with the largest inner product found.

    ``vectors`` has a unique ``vec_id`` and an ``embedding``; ``queries`` is a
    condition that picks the queries among them.  Ties go to the smaller
    vec_id.  A vector that is null, zero, of another length than most, or that
    holds a null or a value that is not finite, takes no part.  More
    ``tables`` and ``probes`` find more and cost more; ``exact`` compares every
    query with all vectors instead.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    valid = vectors.select("vec_id", F.expr(queries).alias("query"), vector.alias("vector")).where(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    shapes = valid.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.percentile_approx(norm, 1 - LONG))
    shape = shapes.orderBy(F.desc("rows"), "n").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, _, usual = shape
    valid = valid.where(F.size("vector") == width)
    # of equal vectors only the first few can be among the nearest
    alike = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("vec_id")
    known = valid.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)
    both = known.select("vec_id", F.lit(False).alias("query"), "vector", (F.lit(exact) | (norm > usual)).alias("long")).unionByName(
        valid.where("query").withColumn("long", F.lit(False))
    )
    hashed = stored(both.mapInArrow(
        _hashed(0 if exact else tables, probes),
        "table int, bucket int, query boolean, vec_id long, vector array<double>",
    ))
    best = _ranked(hashed, k)
    if exact:
        return best
    best = stored(best)
    full = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stored(valid.where("query").join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return best
    # queries that found too few in their buckets meet all vectors
    columns = [F.lit(0).alias("table"), F.lit(0).alias("bucket"), "query", "vec_id", "vector"]
    rest = _ranked(stored(both.where("not query").select(columns).unionByName(short.select(columns))), k)
    return best.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return nearest(spark.read.parquet(os.path.join(folder, "embeddings.parquet")), "vec_id % 20 = 0")
