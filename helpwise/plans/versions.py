"""Publish the verdict and rollup tables together, as one version per day of arrivals."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.timeparse import utc_day
from helpwise.operators import cleaning, rollup, scoring
from helpwise.session import new_run_dir
from helpwise.sources import tables

MARK = ".published"


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of every published version under ``root``, by its date, the earliest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    runs = sorted(n.removesuffix(MARK) for n in names if n.endswith(MARK))
    return {run[:10]: f"{root}/{run}" for run in runs}


def read_version(spark: SparkSession, root: str, version: str | None = None, table: str = "verdicts",
                 table_format: str = "parquet") -> DataFrame:
    """The table ``verdicts`` or ``rollup`` of a version, by default of the latest."""
    versions = published(spark, root)
    if not versions or (version and version not in versions):
        raise LookupError(f"no version {version or ''} is published in {root}; there are: {', '.join(versions) or 'none'}")
    return spark.read.format(table_format).load(f"{versions[version or max(versions)]}/{table}")


def publish(raw: DataFrame, deliveries: DataFrame, root: str, table_format: str = "parquet") -> None:
    """Add the versions that ``root`` lacks: one for each UTC date on which a delivery arrived.

    A version covers all deliveries up to its date.  Both of its tables go to
    a new folder, and one empty file beside it then makes them visible
    together.  A stop before that leaves a folder that no reader sees, and the
    next run writes the version anew.  Published folders are never written
    again.  Run one publisher at a time.
    """
    spark = raw.sparkSession
    arrivals = deliveries.select("src_file", utc_day("arrived_at").alias("day"))
    there = published(spark, root)
    for (day,) in arrivals.select("day").distinct().orderBy("day").collect():  # one row a day
        if day.isoformat() in there:
            continue
        arrived = arrivals.where(F.col("day") <= F.lit(day)).select("src_file").distinct()
        verdicts = scoring.deflection_verdicts(cleaning.clean_events(raw.join(arrived, "src_file", "left_semi")))
        run = f"{root}/{day.isoformat()}-{uuid.uuid4().hex[:12]}"
        verdicts.write.format(table_format).save(f"{run}/verdicts")
        verdicts = spark.read.format(table_format).load(f"{run}/verdicts")
        rollup.deflection_rollup(verdicts).write.format(table_format).save(f"{run}/rollup")
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{run}{MARK}")
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark)


def verdict_table_versions(spark: SparkSession, folder: str, root: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Publish what is missing, and return each version's figures per day of the read."""
    root = root or new_run_dir(spark, "verdict_versions")
    publish(tables.faq_events(spark, folder), tables.event_files(spark, folder), root, table_format)
    out = spark.createDataFrame([], "version date, day date, verdicts long, successful long, failed long")
    for version in published(spark, root):
        rows = read_version(spark, root, version, table_format=table_format)
        out = out.unionByName(rows.groupBy(F.lit(dt.date.fromisoformat(version)).alias("version"), utc_day("eventTime").alias("day")).agg(
            F.count(F.lit(1)).alias("verdicts"), F.sum("SDefCount").alias("successful"), F.sum("FDefCount").alias("failed")
        ))
    return out
