"""Bring published verdict and rollup tables up to date with events that came too late for the streaming scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.operators import rollup, scoring
from helpwise.params import DEFAULT, ScoringParams
from helpwise.plans.maintenance import build_verdict_table, replace_days
from helpwise.plans.quality import delivered_events
from helpwise.session import new_run_dir, stored

VERDICT_COLUMNS = ["FDefCount", "SDefCount", "currentEid", "currentEventTime", "eid", "eventTime", "uid"]


def rollup_by_day(verdicts: DataFrame) -> DataFrame:
    """The five-minute rollup with the day of each window, as the rollup table keeps it."""
    return rollup.deflection_rollup(verdicts).withColumn("day", F.to_date("window.start"))


def verdict_changes(verdicts: DataFrame, clean: DataFrame, late: DataFrame, params: ScoringParams = DEFAULT) -> DataFrame:
    """(change, ..., day): the verdicts to remove from ``verdicts`` and to add, so that they take ``late`` into account.

    An event can change its own verdict and those of reads up to the idle
    timeout before it.  Each visitor's time is cut into slices, and only
    slices with such reads are scored anew, from all ``clean`` events in them
    and in the slice after.  The verdict table has a ``day`` column; days
    without late events are not read.
    """
    width = max(params.slice_seconds, params.idle_seconds)

    def slice_of(seconds):
        return F.floor(seconds / width)

    seconds = F.unix_seconds("eventTime")
    touched = stored(late.select(
        "uid", F.explode(F.sequence(slice_of(seconds - params.idle_seconds), slice_of(seconds))).alias("_part")
    ).distinct())
    needed = touched.select("uid", F.explode(F.array(F.col("_part"), F.col("_part") + 1)).alias("_part")).distinct()
    around = clean.withColumn("_part", slice_of(seconds)).join(needed, ["uid", "_part"], "left_semi").drop("_part")
    ends = (F.to_date(F.timestamp_seconds(s)) for s in (F.col("_part") * width, (F.col("_part") + 1) * width - 1))
    days = [r.day for r in touched.select(F.explode(F.array(*ends)).alias("day")).distinct().collect()]

    def in_touched(rows: DataFrame, sign: int) -> DataFrame:
        rows = rows.withColumn("_part", slice_of(seconds)).join(touched, ["uid", "_part"], "left_semi")
        return rows.select(*VERDICT_COLUMNS, F.lit(sign).alias("_sign"))

    both = in_touched(scoring.deflection_verdicts(around, params), 1).unionByName(
        in_touched(verdicts.where(F.col("day").isin(days)), -1)
    )
    changed = both.groupBy(*VERDICT_COLUMNS).agg(F.sum("_sign").alias("_sign")).where("_sign != 0")
    return changed.select(
        F.when(F.col("_sign") > 0, "add").otherwise("remove").alias("change"), *VERDICT_COLUMNS, F.to_date("eventTime").alias("day")
    )


def correct_tables(verdict_table: str, rollup_table: str, clean: DataFrame, late: DataFrame,
                   table_format: str = "parquet") -> DataFrame:
    """Apply to both day-partitioned tables what late events change; returns the changed verdicts.

    Only days with changes are written.  The rollup follows from the corrected
    verdicts of those days.  A run that stops on the way is made good by the
    next, which finds what is still to change; rollup days are compared with
    their verdicts, so they too are caught up.
    """
    spark = clean.sparkSession

    def read(path: str) -> DataFrame:
        return spark.read.format(table_format).load(path)

    changes = stored(verdict_changes(read(verdict_table), clean, late))
    days = [r.day for r in changes.select("day").distinct().collect()]
    if days:
        # a visitor has one verdict at a time, so that the key tells which one goes
        kept = read(verdict_table).where(F.col("day").isin(days)).join(
            changes.where("change = 'remove'").select("uid", "eventTime"), ["uid", "eventTime"], "left_anti"
        )
        added = changes.where("change = 'add'").drop("change")
        replace_days(kept.select(*VERDICT_COLUMNS, "day").unionByName(added), verdict_table, days, table_format)
    totals = ["successful_deflections", "failed_deflections"]
    of_verdicts = read(verdict_table).groupBy("day").agg(*(F.sum(c).alias(n) for c, n in zip(("SDefCount", "FDefCount"), totals, strict=True)))
    of_rollup = read(rollup_table).groupBy("day").agg(*(F.sum(c).alias(c) for c in totals))
    stale = {r.day for r in of_verdicts.unionByName(of_rollup).groupBy("day", *totals).count().where("count = 1").collect()}
    stale = sorted(stale | set(days))
    if stale:
        replace_days(rollup_by_day(read(verdict_table).where(F.col("day").isin(stale))), rollup_table, stale, table_format)
    return changes.drop("day")


def late_verdict_corrections(spark: SparkSession, folder: str, path: str | None = None, delay_seconds: int = 300,
                             table_format: str = "parquet") -> DataFrame:
    """Correct the verdict and rollup tables by the events that came behind the watermark; returns the changes.

    ``path`` holds the tables ``verdicts`` and ``rollup``.  Without it, they
    are first built from the events that came on time.
    """
    events = stored(delivered_events(spark, folder, delay_seconds))
    late = F.coalesce(F.col("eventTime") <= F.col("watermark"), F.lit(False))
    if path is None:
        path = new_run_dir(spark, "corrected")
        build_verdict_table(events.where(~late), f"{path}/verdicts", table_format)
        rows = rollup_by_day(spark.read.format(table_format).load(f"{path}/verdicts"))
        rows.write.format(table_format).partitionBy("day").save(f"{path}/rollup")
    return correct_tables(f"{path}/verdicts", f"{path}/rollup", events, events.where(late), table_format)
