"""Mix sources to target shares of all words, each cut at its exact budget.

Every document gets a random key from its id.  Within its source, documents
are read in key order, over and over if the budget asks for it, and the
document at which the budget runs out gives only its first words.  The running
word counts are sums over ranges of keys plus sums within a range, so no task
holds a whole source.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpwise.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, docs, target) with targets that add up to all sizes.

    Sources take the weights in turn, ordered by code point with null last.  A
    target stops at ``most`` times its source's size, and what is over goes to
    the others by weight.  The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources fill up in the order of cap / weight.  The level that the open ones share by
    # weight rises until the first that does not fill up, so it is the greatest level seen.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / still_open
    return ranked.withColumn("level", level).select(
        "source", "source_size", "docs",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mixture(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix takes of each document.

    ``docs`` has a unique ``doc_id``, a ``source`` (null is one too) and a
    ``text``.  ``taken`` counts repeats, is at most ``most`` times ``size``
    rounded up to whole epochs, and adds up to the rounded target of each
    source.  The same rows and seed give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized, weights, most)
    key = F.xxhash64("doc_id", F.lit(seed))
    # about as many key ranges in a source as documents in a range
    span = F.floor((key / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("docs")))
    targets = targets.withColumnRenamed("source", "of_source")
    keyed = stored(
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
            "doc_id", "source", "size", "source_size", "target", key.alias("key"), span.alias("span")
        )
    )
    spans = keyed.groupBy("source", "span").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("source").alias("in_source"), F.col("span").alias("in_span"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy("source", "span").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(within)).join(
        spans, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("span") == F.col("in_span"))
    )
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    epochs, rest = F.floor(budget / size), budget % size
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("upto") + F.col("size")))
    return placed.select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its given number of words."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with their columns: repeated for each epoch, the one at the cut shortened.

    Documents without words take no part.
    """
    mix = mixture(docs, **options).where("taken > 0").select("doc_id", "size", "taken")
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(mix, "doc_id")
    copies = whole.withColumn("copy", F.explode(F.expr("sequence(1L, (taken + size - 1) div size)")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), first_words(F.col("row.text"), left)).otherwise(F.col("row.text"))
    out = copies.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixture(spark.read.parquet(os.path.join(folder, "documents.parquet")))
