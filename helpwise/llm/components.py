"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two columns of ids in either order; a row with a null or
    with twice the same id says nothing.  Returns (id, component) for the ids
    of the other rows, component itself left out.

    Each round hangs every id's larger neighbours, then its smaller ones, on
    the smallest id next to it.  Both steps are an aggregation and a join, so
    an id with very many links is summed up before it is shuffled and its join
    partition can be split; the number of rounds grows with the logarithm of
    the graph's size.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        large = (
            both.where("lo > hi").join(least, "hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()
        )
        lowest = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(lowest, "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = stored(lowest.withColumnRenamed("root", "lo").unionByName(small).distinct())
