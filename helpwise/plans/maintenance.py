"""Jobs that write tables: de-duplicated events, current profiles, restated days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from helpwise.operators import cleaning, profiles, scoring
from helpwise.plans.deflection import load_clean_events
from helpwise.session import new_run_dir
from helpwise.sources import tables


def write_table(df: DataFrame, path: str, table_format: str) -> DataFrame:
    """Write ``df`` and return the table read back from storage."""
    df.write.format(table_format).mode("overwrite").save(path)
    return df.sparkSession.read.format(table_format).load(path)


def event_dedup_table(spark: SparkSession, folder: str, path: str | None = None,
                      table_format: str = "parquet") -> DataFrame:
    """Write the loaded lines without re-delivered copies; one row per file line."""
    path = path or new_run_dir(spark, "event_dedup")
    return write_table(cleaning.event_dedup(tables.faq_events(spark, folder)), path, table_format)


def current_profiles_table(spark: SparkSession, folder: str, path: str | None = None,
                           table_format: str = "parquet") -> DataFrame:
    """Write one current profile per visitor from the versioned profile rows."""
    path = path or new_run_dir(spark, "current_user_profiles")
    return write_table(profiles.current_profiles(tables.site_users(spark, folder)), path, table_format)


def lines_around(lines: DataFrame, day: dt.date) -> DataFrame:
    """Lines that can decide the reads of ``day``.

    Valid times sort as text, so the scan can skip row groups of other days.
    """
    end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, seconds=scoring.DEFAULT.idle_seconds)
    return lines.where(F.col("ts").between(str(day), str(end)))


def verdicts_for_day(clean: DataFrame, day: dt.date) -> DataFrame:
    """Verdicts whose read falls on ``day``, computed from all events.

    Only events from the day itself and the idle timeout after it can
    decide such a read, so the scan is cut to that range before scoring.
    """
    start = dt.datetime.combine(day, dt.time())
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(start + dt.timedelta(days=1, seconds=scoring.DEFAULT.idle_seconds)).cast("timestamp")
    around = clean.where((F.col("eventTime") >= lo) & (F.col("eventTime") <= hi))
    return scoring.deflection_verdicts(around).where(F.to_date("eventTime") == F.lit(day))


def restate_day(verdict_table: str, clean: DataFrame, day: dt.date, table_format: str = "parquet") -> DataFrame:
    """Replace one day of a day-partitioned verdict table; other days stay as they are.

    The day's partition is overwritten as a whole, also when the day has no
    verdicts any more, so rerunning it changes nothing.
    """
    verdicts_for_day(clean, day).write.format(table_format).mode("overwrite").save(f"{verdict_table}/day={day}")
    spark = clean.sparkSession
    return spark.read.format(table_format).load(verdict_table).where(F.col("day") == F.lit(day)).drop("day")


def replace_days(rows: DataFrame, path: str, days: list[dt.date | None], table_format: str = "parquet") -> None:
    """Put ``rows`` in the place of these days of a table partitioned by ``day``; other days stay as they are.

    Days without rows become empty.  The rows may come from the table itself:
    Spark removes a day's old files only after all new ones are written.
    """
    spark, written = rows.sparkSession, Observation()
    seen = rows.observe(written, F.collect_set("day").alias("days"), F.count_if(F.col("day").isNull()).alias("undated"))
    seen.write.format(table_format).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").save(path)
    kept = {*written.get["days"], *([None] if written.get["undated"] else [])}
    for day in set(days) - kept:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
        spark.createDataFrame([], rows.drop("day").schema).write.format(table_format).mode("overwrite").save(f"{path}/day={name}")


def build_verdict_table(clean: DataFrame, path: str, table_format: str = "parquet") -> None:
    """Write all verdicts as a table partitioned by the read's UTC date."""
    verdicts = scoring.deflection_verdicts(clean).withColumn("day", F.to_date("eventTime"))
    verdicts.write.format(table_format).mode("overwrite").partitionBy("day").save(path)


def verdict_restatement(spark: SparkSession, folder: str, day: dt.date | None = None,
                        path: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Build the verdict table, then restate one day of it from all events.

    Without a day, the first day of the activity is restated.
    """
    clean = load_clean_events(spark, folder)
    if path is None:
        path = new_run_dir(spark, "verdicts")
        build_verdict_table(clean, path, table_format)
    if day is None:
        day = clean.agg(F.min(F.to_date("eventTime"))).first()[0]
    around = cleaning.clean_events(lines_around(tables.faq_events(spark, folder), day))
    return restate_day(path, around, day, table_format)
