"""From raw documents to training sequences, one stage after the other.

Each stage takes the documents that the one before has left and returns
documents with the same columns; the last returns packed sequences.  Between
stages the documents are written to the shared work folder and read again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.joins import few
from helpwise.llm.line_dedup import without_repeats
from helpwise.llm.mixing import mixed_documents
from helpwise.llm.ngram_join import ngram_components
from helpwise.llm.packing import pack
from helpwise.llm.quality import quality_scores
from helpwise.session import new_run_dir, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_scores(docs, spark.read.parquet(os.path.join(folder, "labels.parquet")))
    rejected = stored(scores.where("predicted = 0").select("doc_id"))
    return docs.join(few(rejected), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those of which nothing is left go."""
    left = without_repeats(docs).where((F.col("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    out = left.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
    return out.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = stored(ngram_components(docs).where("doc_id != component_id").select("doc_id"))
    return docs.join(few(copies), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn and repeated so that sources have their target shares of all words."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the sequences."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    root = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
