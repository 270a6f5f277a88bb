"""Estimate at the moment of a read how likely it is that a ticket follows soon.

A logistic model sees only what is known when the article is opened: how the
article has fared before, what the visitor did last and how long ago, and whether the
id is an account or shared by many.  It learns from the days before the one
that it scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.timeparse import gap_seconds
from helpwise.operators import scoring
from helpwise.operators.sequence import with_neighbours
from helpwise.params import DEFAULT, READ, TICKET
from helpwise.plans.deflection import load_clean_events
from helpwise.plans.upkeep import ACCOUNT
from helpwise.session import new_run_dir, stored

GAPS = (60, 600)  # seconds since the visitor's last event, as steps
PRIOR = 200  # reads that an article's own record must outweigh
LEAST = 1e-6


def read_moments(clean: DataFrame) -> DataFrame:
    """Reads (uid, eventTime, eid) with ``before``: the kind of the visitor's last event and how long ago it was.

    Identical events count once.  Nothing after a read has a part in it.
    """
    paired = with_neighbours(
        clean.select("uid", "eventTime", "eid", "type"), nxt=None, prev="prev", slice_seconds=DEFAULT.slice_seconds, distinct=True
    )
    gap = gap_seconds(F.col("prev.eventTime"), F.col("eventTime"))
    step = sum((F.when(gap > s, 1).otherwise(0) for s in GAPS), F.lit(0))
    kind = F.when(F.col("prev.type") == TICKET, len(GAPS) + 2).otherwise(1)
    before = F.when(F.col("prev.eventTime").isNull(), 0).otherwise(step + kind)
    return paired.where(F.col("type") == READ).select("uid", "eventTime", "eid", before.cast("double").alias("before"))


def read_moments_since(clean: DataFrame, start: Column) -> DataFrame:
    """The rows of ``read_moments`` from ``start`` on; of what came before, each visitor's last event is enough."""
    last = scoring.user_last_action(clean.where(F.col("eventTime") < start)).select(
        "uid", F.col("ts").alias("eventTime"), F.col("prevEid").alias("eid"), F.col("prevActionType").alias("type")
    )
    recent = clean.where(F.col("eventTime") >= start).select("uid", "eventTime", "eid", "type")
    return read_moments(recent.unionByName(last)).where(F.col("eventTime") >= start)


def read_outcomes(clean: DataFrame) -> DataFrame:
    """Reads as in ``read_moments``, with ``failed``: 1 if a ticket followed within the failure threshold."""
    failed = scoring.deflection_verdicts(clean).where("FDefCount = 1").select(
        F.col("uid").alias("_uid"), F.col("eventTime").alias("_time"), F.col("eid").alias("_eid"), F.lit(1.0).alias("failed")
    )
    same = (F.col("uid") == F.col("_uid")) & (F.col("eventTime") == F.col("_time")) & F.col("eid").eqNullSafe(F.col("_eid"))
    return read_moments(clean).join(failed, same, "left").drop("_uid", "_time", "_eid").fillna(0.0, ["failed"])


def _described(reads: DataFrame, articles: DataFrame, usual: float) -> DataFrame:
    """Reads with the features of the model; an article without a record has the usual share of failures."""
    reads = reads.join(articles.withColumnRenamed("eid", "_of"), F.col("eid").eqNullSafe(F.col("_of")), "left").drop("_of")
    share = F.coalesce("share", F.lit(usual))
    return reads.withColumns({"article": F.log(share / (1 - share)), "shared": (~F.col("uid").rlike(ACCOUNT)).cast("double")})


def learn_risk(history: DataFrame, path: str) -> None:
    """Learn from clean events and save the model: the fitted pipeline, and the articles' shares of failed reads."""
    reads = stored(read_outcomes(history))
    count, failures = reads.agg(F.count("*"), F.sum("failed")).first()
    usual = ((failures or 0) + 1) / (count + 2)
    # a read has no part in the record that it is described by, or the model would trust records too much
    record = reads.groupBy("eid").agg(F.count("*").alias("n"), F.sum("failed").alias("f"))
    articles = record.select("eid", ((F.col("f") + PRIOR * usual) / (F.col("n") + PRIOR)).alias("share"))
    articles.withColumn("usual", F.lit(usual)).write.parquet(f"{path}/articles")
    if not 0 < (failures or 0) < count:
        return
    own = reads.join(record.withColumnRenamed("eid", "_of"), F.col("eid").eqNullSafe(F.col("_of"))).drop("_of")
    share = (F.col("f") - F.col("failed") + PRIOR * usual) / (F.col("n") - 1 + PRIOR)
    # stored, as each step of the training reads them again
    described = stored(own.select(
        "before", "failed", F.log(share / (1 - share)).alias("article"), (~F.col("uid").rlike(ACCOUNT)).cast("double").alias("shared")
    ))
    steps = [
        OneHotEncoder(inputCols=["before"], outputCols=["before_is"], handleInvalid="keep"),
        VectorAssembler(inputCols=["article", "shared", "before_is"], outputCol="features"),
        LogisticRegression(labelCol="failed", regParam=1e-4, maxIter=50),
    ]
    Pipeline(stages=steps).fit(described).save(f"{path}/model")


def score_risk(reads: DataFrame, path: str) -> DataFrame:
    """(uid, eventTime, eid, failure_probability) for reads from ``read_moments``, by a saved model.

    Where all or none of the reads that it learned from failed, there is no
    more to go by than their share.
    """
    spark = reads.sparkSession
    articles = spark.read.parquet(f"{path}/articles")
    usual = articles.agg(F.max("usual")).first()[0] or 0.5
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/model")
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        scored = PipelineModel.load(f"{path}/model").transform(_described(reads, articles.select("eid", "share"), usual))
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = reads, F.lit(usual)
    return scored.select("uid", "eventTime", "eid", F.greatest(F.lit(LEAST), F.least(F.lit(1 - LEAST), chance)).alias("failure_probability"))


def ticket_risk_scores(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 3, 8), path: str | None = None) -> DataFrame:
    """Learn from all events before ``day``, save the model under ``path``, and score the reads of that day."""
    path = path or new_run_dir(spark, "ticket_risk")
    clean = load_clean_events(spark, folder)
    start = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp")
    learn_risk(clean.where(F.col("eventTime") < start), path)
    upto = clean.where(F.col("eventTime") < start + F.expr("interval 1 day"))
    return score_risk(read_moments_since(upto, start), path)
