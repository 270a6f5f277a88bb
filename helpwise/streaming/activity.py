"""Streaming activity jobs over the events table: line dedup, sessions, ticket volume and surges.

Each runs once per call with ``trigger(availableNow=True)`` and keeps its
state and offsets in its own checkpoint under the chain's folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpwise.functions.timeparse import strict_event_time
from helpwise.operators.cleaning import is_blank
from helpwise.params import READ, TICKET
from helpwise.sources.ingest import EVENTS_SCHEMA
from helpwise.streaming.arrivals import arriving_events, late_in, not_late, scored_time
from helpwise.streaming.pipeline import CONTROL_SCHEMA, SCORING_SETTINGS, ChainPaths, json_of, session_settings

# State that grows with the input lives on disk.  Counting its rows would cost a look-up for each one written.
ON_DISK = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Sessions are merged before the shuffle, so that a shared id sends few rows to its task.
MERGE_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def _run_append(df: DataFrame, paths: ChainPaths, name: str, settings: dict[str, str] | None = None) -> int:
    """Run an append query into the table ``name`` once; return the rows it dropped as late."""
    with session_settings(df.sparkSession, settings or {}):
        q = (
            df.writeStream.format(paths.table_format).outputMode("append")
            .option("checkpointLocation", paths.checkpoint(name)).trigger(availableNow=True).start(f"{paths.root}/{name}")
        )
        q.awaitTermination()
        return late_in([json_of(p) for p in q.recentProgress])


def _on_time(time: Column, columns: list[Column | str], keys: list[str], spark: SparkSession, paths: ChainPaths,
             name: str, delay: str) -> tuple[DataFrame, int]:
    """Lines with a ``time`` that came after the watermark of all earlier deliveries, each key once, and the number of late ones.

    A query with one stateful operator drops rows by the watermark of the
    batch they arrive in; in one with several, rows are dropped a batch later.
    So this first query decides what is late and writes the rest to a table,
    from which the returned stream reads.  The mark of the end of input passes
    through and moves the watermark there too.
    """
    rows = not_late(arriving_events(spark, paths, name, time), F.col("seen") - F.expr(f"interval {delay}")).select(*columns)
    control = paths.read_stream(spark, paths.control, CONTROL_SCHEMA)
    marks = control.select(*(c for c in control.columns if c in rows.columns))
    kept = rows.unionByName(marks, allowMissingColumns=True).withWatermark("eventTime", delay).dropDuplicates(keys)
    late = _run_append(kept, paths, name, SCORING_SETTINGS)
    return paths.read_stream(spark, f"{paths.root}/{name}", rows.schema).withWatermark("eventTime", delay), late


def dedup_step(spark: SparkSession, paths: ChainPaths) -> None:
    """Append each file line not written before; a re-delivered file adds nothing.

    The set of written (src_file, line_no) keys lives in the checkpoint's
    state store (on disk, in RocksDB), so restarts neither lose nor
    repeat a line.  The result does not depend on batch boundaries, so a run
    takes all deliveries that have arrived in one batch.
    """
    lines = paths.read_stream(spark, paths.events, EVENTS_SCHEMA).where(~is_blank()).dropDuplicates(["src_file", "line_no"])
    _run_append(lines.select("src_file", "line_no", "ts", "uid", "eid", "type"), paths, "events_dedup", ON_DISK)


def sessions_step(spark: SparkSession, paths: ChainPaths, delay: str = "30 minutes",
                  gap_seconds: int = 1800) -> int:
    """Append each visitor session once the watermark has passed its end.

    Lines are those of every type with a visitor, a type and a valid time;
    copies of a line are dropped first (the event time is part of the key so
    that state can be evicted by the watermark).  Sessions use Spark's native
    session windows with the gap as the timeout.  Returns late lines dropped.
    """
    time = F.when(F.col("uid").isNotNull() & F.col("type").isNotNull(), strict_event_time("ts"))
    columns = ["src_file", "line_no", "uid", "type", "eventTime"]
    lines, late = _on_time(time, columns, ["src_file", "line_no", "eventTime"], spark, paths, "session_lines", delay)
    s = lines.groupBy("uid", F.session_window("eventTime", f"{gap_seconds} seconds").alias("session")).agg(
        F.min("eventTime").alias("session_start"),
        F.max("eventTime").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("type") == READ, 1)).alias("reads"),
        F.count(F.when(F.col("type") == TICKET, 1)).alias("tickets"),
        F.count(F.when(F.col("type") == "s", 1)).alias("searches"),
    ).select("uid", "session_start", "session_end", "events", "reads", "tickets", "searches")
    _run_append(s, paths, "sessions", MERGE_FIRST)
    return late


def ticket_volume_step(spark: SparkSession, paths: ChainPaths, issue_types: DataFrame,
                       delay: str = "1 hour") -> int:
    """Append hourly ticket counts per queue once each hour can no longer change.

    Distinct visitors cannot be counted directly in a streaming aggregate, so
    tickets are first counted per (hour, queue, visitor), then those rows are
    counted per (hour, queue): two chained event-time aggregations, both
    closed by the watermark.  Identical ticket rows count once.  Returns late
    tickets dropped.
    """
    columns = ["uid", "eventTime", "eid"]
    tickets, late = _on_time(F.when(F.col("type") == TICKET, scored_time()), columns, columns, spark, paths, "tickets", delay)
    queues = issue_types.select("eid", "queue")
    t = tickets.join(queues, "eid", "left")
    per_user = t.groupBy(F.window("eventTime", "1 hour").alias("hour"), "queue", "uid").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_hour = per_user.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour"), "queue").agg(
        F.sum("n").cast("bigint").alias("tickets"), F.count(F.lit(1)).alias("users")
    )
    _run_append(per_hour, paths, "ticket_volume")
    return late


HOURS = "issue_eid string, hour_start timestamp, tickets bigint, first_ticket timestamp, batch_id bigint"
SURGES = "issue_eid string, hour_start timestamp, tickets bigint, usual double, batch_id bigint"


def surges(hours: DataFrame, least: int = 5, times_usual: int = 3, past_hours: int = 24) -> DataFrame:
    """Hours in which an issue type drew at least ``least`` tickets and ``times_usual`` times its usual number.

    ``hours`` has the tickets of each issue type (``issue_eid``, null being one
    type) and hour; hours without tickets are left out and count 0.  Usual is
    the mean of the ``past_hours`` before.  Nothing is a surge until tickets
    of any type go back that far.
    """
    start = F.unix_seconds("hour_start")
    before = Window.partitionBy("issue_eid").orderBy(start).rangeBetween(-3600 * past_hours, -3600)
    rows = hours.withColumn("_past", F.coalesce(F.sum("tickets").over(before), F.lit(0)))
    first = hours.agg(F.unix_seconds(F.min("first_ticket"))).scalar()
    return rows.where(
        (F.col("tickets") >= least) & (F.col("tickets") * past_hours >= F.col("_past") * times_usual)
        & (start - first >= 3600 * past_hours)
    ).withColumn("usual", F.col("_past") / past_hours).drop("_past")


def ticket_surges_step(spark: SparkSession, paths: ChainPaths, delay: str = "1 hour", **rule: int) -> int:
    """Append an alert for each surge of tickets once its hour can no longer change; ``rule`` is that of ``surges``.

    Reads move the watermark as tickets do; they pass the first query as bare
    times, at most one a second.  Closed hours go to the table ``ticket_hours``
    and are compared there with the hours before them.  Each batch writes its
    own folders, so that one run again after a stop repeats nothing.  Returns
    the reads and tickets dropped as late.
    """
    ticket = F.col("type") == TICKET
    columns = [F.when(ticket, F.col("uid")).alias("uid"), "eventTime", F.when(ticket, F.col("eid")).alias("eid"), "type"]
    rows, late = _on_time(scored_time(), columns, ["uid", "eventTime", "eid", "type"], spark, paths, "surge_tickets", delay)
    # Bare times are left out by the counts: a filter would keep them from moving the watermark.
    own = F.when(F.col("uid").isNotNull(), F.col("eventTime"))
    hours = rows.groupBy(F.window("eventTime", "1 hour").alias("hour"), "eid").agg(
        F.count(own).alias("tickets"), F.min(own).alias("first_ticket")
    ).where("tickets > 0").select(F.col("eid").alias("issue_eid"), F.col("hour.start").alias("hour_start"), "tickets", "first_ticket")
    table, alerts = f"{paths.root}/ticket_hours", f"{paths.root}/ticket_surges"

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(paths.table_format).mode("overwrite").save(f"{table}/batch_id={batch_id}")
        known = paths.read(spark, table, HOURS).where(F.col("batch_id") <= batch_id)
        found = surges(known, **rule).where(F.col("batch_id") == batch_id)
        found.select("issue_eid", "hour_start", "tickets", "usual").write.format(paths.table_format).mode("overwrite").save(
            f"{alerts}/batch_id={batch_id}"
        )

    hours.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint("ticket_surges")).foreachBatch(
        alert
    ).trigger(availableNow=True).start().awaitTermination()
    return late


def read_surges(spark: SparkSession, paths: ChainPaths) -> DataFrame:
    return paths.read(spark, f"{paths.root}/ticket_surges", SURGES).drop("batch_id")


def read_output(spark: SparkSession, paths: ChainPaths, name: str) -> DataFrame:
    return spark.read.format(paths.table_format).load(f"{paths.root}/{name}")
