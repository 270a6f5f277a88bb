"""Run-once, checkpointed streaming steps and the chain that links them.

events table --score--> verdict table --feed--> verdict feed
                                      \\-rollup-> change log --> rollup table

Each step is a Structured Streaming query started with
``trigger(availableNow=True)``: it processes what has arrived, commits its
offsets, state and output to its own checkpoint, and stops.  Rerunning a
step after a stop resumes from the checkpoint, so no row is lost or
repeated.  File sinks and sources keep a commit log, so a reader only sees
whole batches.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from helpwise.operators import rollup
from helpwise.params import DEFAULT, TICKET, ScoringParams
from helpwise.session import ensure_dir, list_in_few_tasks, pin_utc, ship_package
from helpwise.streaming.arrivals import DELIVERIES_PER_BATCH, arriving_events, late_in, not_late, scored_time
from helpwise.streaming.scoring import STATE_SCHEMA, VERDICT_SCHEMA, by_visitor_group, make_scorer

CONTROL_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("eventTime", TimestampType()),
    StructField("eid", StringType()),
    StructField("type", StringType()),
])

LATE_COUNTS_SCHEMA = "run_at timestamp, batches int, dropped_late bigint"

# Event time of the end-of-input marker: beyond any real event, so the
# watermark passes every pending read (and within pandas' time range).
END_OF_INPUT = dt.datetime(2200, 1, 1)


@dataclass(frozen=True)
class ChainPaths:
    """Folders of one chain, tables and one checkpoint per step, and the format of all its tables."""

    root: str
    table_format: str = "parquet"

    def read(self, spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
        return spark.read.format(self.table_format).schema(schema).load(ensure_dir(spark, path))

    def read_stream(self, spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
        list_in_few_tasks(spark)
        return spark.readStream.format(self.table_format).schema(schema).options(**options).load(ensure_dir(spark, path))

    def append(self, rows: DataFrame, path: str) -> None:
        rows.write.format(self.table_format).mode("append").save(path)

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    @property
    def past(self) -> str:
        return f"{self.root}/past"

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def late_counts(self) -> str:
        return f"{self.root}/late_counts"

    @property
    def feed(self) -> str:
        return f"{self.root}/feed"

    @property
    def changes(self) -> str:
        return f"{self.root}/rollup_changes"

    @property
    def rollup(self) -> str:
        return f"{self.root}/rollup"

    def checkpoint(self, step: str) -> str:
        return f"{self.root}/_checkpoints/{step}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for one query start, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Spark's late-row filter uses the watermark of the current batch (the latest
# event time of all earlier batches minus the delay), and progress is kept
# for every batch of a run so late rows can be summed.
SCORING_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
}


def _run(query) -> list[dict]:
    query.awaitTermination()
    return [p for p in query.recentProgress]


def past_path(spark: SparkSession, paths: ChainPaths) -> str | None:
    """Where ``handover`` has left the scored past of this chain, once it is whole; None without one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(paths.past)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    whole = sorted(n.removesuffix(".whole") for n in names if n.endswith(".whole"))
    return f"{paths.past}/{whole[0]}" if whole else None


def score_step(spark: SparkSession, paths: ChainPaths, delay: str = "5 minutes",
               params: ScoringParams = DEFAULT, deliveries_per_batch: int = DELIVERIES_PER_BATCH) -> int:
    """Score newly appended deliveries into the verdict table; returns rows dropped as late."""
    pin_utc(spark)
    ship_package(spark)
    events = arriving_events(spark, paths, "score", scored_time(), deliveries_per_batch)
    control = paths.read_stream(spark, paths.control, CONTROL_SCHEMA)
    on_time = not_late(events, F.col("seen") - F.expr(f"interval {delay}"))
    clean = on_time.select("uid", "eventTime", "eid", "type").unionByName(control)
    past = past_path(spark, paths)
    if past:
        clean = clean.unionByName(paths.read_stream(spark, f"{past}/open_events", CONTROL_SCHEMA))
    verdicts = by_visitor_group(clean.withWatermark("eventTime", delay)).applyInPandasWithState(
        make_scorer(params), VERDICT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    if past:
        verdicts = verdicts.unionByName(paths.read_stream(spark, f"{past}/verdicts", VERDICT_SCHEMA))
    with session_settings(spark, SCORING_SETTINGS):
        q = (
            verdicts.writeStream.format(paths.table_format)
            .option("checkpointLocation", paths.checkpoint("score"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start(paths.verdicts)
        )
        progress = _run(q)
    dropped = late_in([json_of(x) for x in progress])
    run = [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), len(progress), dropped)]
    paths.append(spark.createDataFrame(run, LATE_COUNTS_SCHEMA), paths.late_counts)
    return dropped


def json_of(progress) -> dict:
    if isinstance(progress, dict):
        return progress
    return json.loads(progress.json)


def close_input(spark: SparkSession, paths: ChainPaths) -> None:
    """Mark the end of input: a control row far in the future closes every open read, session and hour.

    After the next run of a step nothing of it is pending; later real rows
    would all be late, so this is the last step of a finite run.
    """
    paths.append(spark.createDataFrame([(None, END_OF_INPUT, None, TICKET)], CONTROL_SCHEMA), paths.control)


def dropped_late(spark: SparkSession, paths: ChainPaths) -> int:
    """Rows dropped as late over all scoring runs so far."""
    return paths.read(spark, paths.late_counts, LATE_COUNTS_SCHEMA).agg(F.sum("dropped_late")).first()[0] or 0


def feed_step(spark: SparkSession, paths: ChainPaths) -> None:
    """Deliver the verdicts appended since the previous run to the feed table."""
    v = paths.read_stream(spark, paths.verdicts, VERDICT_SCHEMA)
    q = (
        v.writeStream.format(paths.table_format)
        .option("checkpointLocation", paths.checkpoint("feed"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start(paths.feed)
    )
    q.awaitTermination()


ROLLUP_SCHEMA = (
    "window struct<start: timestamp, end: timestamp>, eid string, "
    "successful_deflections bigint, failed_deflections bigint"
)


def rollup_step(spark: SparkSession, paths: ChainPaths, width: str = "5 minutes") -> None:
    """Add new verdicts to running totals; log changed keys per batch; refresh the days they fall on.

    The aggregation runs in update mode with its totals in the checkpoint.
    Each batch's changed rows go to their own ``batch_id`` folder, written
    with overwrite so a replayed batch replaces rather than repeats itself.
    A batch is committed only after its days are refreshed, so a stop on the
    way repeats both and loses nothing.
    """
    totals = rollup.deflection_rollup(paths.read_stream(spark, paths.verdicts, VERDICT_SCHEMA), width)

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.withColumn("day", F.to_date("window.start"))
        by_day.write.format(paths.table_format).mode("overwrite").partitionBy("day").save(
            f"{paths.changes}/batch_id={batch_id}"
        )
        refresh_rollup(spark, paths, batch_id)

    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("rollup"))
        .foreachBatch(log_changes)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _changes(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return paths.read(spark, paths.changes, f"{ROLLUP_SCHEMA}, batch_id bigint, day date")


def read_changes(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return _changes(spark, paths).select("batch_id", "window", "eid", "successful_deflections", "failed_deflections")


def refresh_rollup(spark: SparkSession, paths: ChainPaths, batch_id: int) -> None:
    """Rewrite the days of the rollup table that a batch has changed, each from its own part of the change log."""
    changes = _changes(spark, paths)
    days = [r.day for r in changes.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    if not days:
        return
    totals = F.struct("successful_deflections", "failed_deflections")
    latest = changes.where(F.col("day").isin(days)).groupBy("day", "window", "eid").agg(
        F.max_by(totals, "batch_id").alias("latest")
    )
    latest.select("window", "eid", "latest.*", "day").write.format(paths.table_format).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").save(paths.rollup)


def read_rollup(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return paths.read(spark, paths.rollup, f"{ROLLUP_SCHEMA}, day date").drop("day")


def read_verdicts(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return paths.read(spark, paths.verdicts, VERDICT_SCHEMA)


def read_feed(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return paths.read(spark, paths.feed, VERDICT_SCHEMA)


def run_chain(spark: SparkSession, paths: ChainPaths, ingest, delay: str = "5 minutes",
              params: ScoringParams = DEFAULT, finish: bool = True) -> DataFrame:
    """Ingest, score, feed and roll up, each as one run-once step, in that order.

    ``ingest()`` appends the deliveries that have arrived.  With ``finish``
    the input is closed afterwards and the scoring, feed and rollup steps run
    once more so every read gets its verdict.  Returns the rollup table.
    """
    ingest()
    score_step(spark, paths, delay, params)
    feed_step(spark, paths)
    rollup_step(spark, paths)
    if finish:
        close_input(spark, paths)
        score_step(spark, paths, delay, params)
        feed_step(spark, paths)
        rollup_step(spark, paths)
    return read_rollup(spark, paths)
