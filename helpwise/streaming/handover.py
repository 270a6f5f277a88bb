"""Start the streaming scorer on an existing history.

The past is scored in one batch job, which is far cheaper than streaming it
delivery by delivery.  What later events can still decide goes to the scorer's
state, so that the first new delivery is scored as if the stream had read
everything before it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.operators.scoring import next_in_time, score_reads
from helpwise.params import DEFAULT, READ, TICKET, ScoringParams
from helpwise.session import pin_utc
from helpwise.sources.ingest import EVENTS_SCHEMA
from helpwise.streaming.pipeline import CONTROL_SCHEMA, ChainPaths, past_path, score_step


def split_history(history: DataFrame, latest: dt.datetime | None, delay: str = "5 minutes",
                  params: ScoringParams = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The verdicts that no later event can change, and the events that may still matter.

    ``latest`` is the last event time of ``history``; events to come are later
    than ``latest`` less ``delay``.  A read is decided once its next event, or
    the end of its idle timeout, is not.  Open are the reads that are not
    decided, and all events after that moment, which may decide reads to come.
    """
    watermark = F.lit(latest).cast("timestamp") - F.expr(f"interval {delay}")
    idle = F.make_dt_interval(secs=F.lit(params.idle_seconds))
    decided_at = F.coalesce("next.eventTime", F.col("eventTime") + idle)
    verdicts = score_reads(next_in_time(history, params).where(decided_at <= watermark), params)
    recent = next_in_time(history.where(F.col("eventTime") > watermark - idle), params)
    still_open = (F.col("eventTime") > watermark) | ((F.col("type") == READ) & (decided_at > watermark))
    return verdicts, recent.where(still_open).select(CONTROL_SCHEMA.fieldNames())


def hand_over(spark: SparkSession, paths: ChainPaths, history: DataFrame, delay: str = "5 minutes",
              params: ScoringParams = DEFAULT) -> None:
    """Score ``history`` (clean events) into the verdict table of a new chain, and leave open reads to its stream.

    Call it before the first delivery is ingested, then go on with
    ``score_step`` and the same delay.  The past counts as one delivery, of
    which no row is late.  It is written to a folder of its own, and only a
    file beside that makes it the chain's past, so after a stop the call can be
    repeated; once the stream has taken the past over, it does nothing.
    """
    pin_utc(spark)
    first_batch = spark._jvm.org.apache.hadoop.fs.Path(f"{paths.checkpoint('score')}/offsets/0")
    store = first_batch.getFileSystem(spark._jsc.hadoopConfiguration())
    past = past_path(spark, paths)
    if store.exists(first_batch):
        if past is None:
            raise ValueError("this chain has begun to score without a past")
        return
    if not paths.read(spark, paths.events, EVENTS_SCHEMA).isEmpty():
        raise ValueError("hand the past over before new deliveries are ingested")
    if past is None:
        latest = history.agg(F.max("eventTime")).first()[0]
        verdicts, still_open = split_history(history, latest, delay, params)
        # The last time is marked by itself, as the scorer's watermark starts from it.
        mark = spark.createDataFrame([(None, latest, None, TICKET)] if latest else [], CONTROL_SCHEMA)
        target = f"{paths.past}/{uuid.uuid4().hex}"
        paths.append(verdicts, f"{target}/verdicts")
        paths.append(still_open.unionByName(mark), f"{target}/open_events")
        store.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(f"{target}.whole"))
    score_step(spark, paths, delay, params)
