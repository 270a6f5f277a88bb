"""Delivered activity files: CSV scan and the append-only events table.

Web nodes upload headed CSV files (``ts,uid,eid,type``); each upload is a
delivery.  Ingest appends every delivery to the events table in arrival
order, exactly once, with the delivery id and each line's number.  The
table's own ``delivery_id`` column is the ledger: a rerun after a stop reads
the ids already present and resumes at the first delivery not yet appended.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from helpwise.operators.cleaning import is_blank
from helpwise.session import ensure_dir, list_in_few_tasks

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in ("ts", "uid", "eid", "type")])

EVENTS_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("src_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("ts", StringType()),
    StructField("uid", StringType()),
    StructField("eid", StringType()),
    StructField("type", StringType()),
])

# Values are kept exactly as typed: no trimming.  Writers put a null as an
# empty unquoted field and an empty string as "" (quoted); a quote inside a
# quoted field is doubled, as in standard CSV.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}

# Reading needs a null marker that no field holds: then an unquoted empty
# field reads as null and a quoted "" as the empty string.
NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "mode": "PERMISSIVE", "nullValue": NULL_MARKER}


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed activity CSV with the four text columns, nothing parsed."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(RAW_SCHEMA).csv(path)


def _scanned(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of delivered files with their file, the split they were read in and a number that rises by one within it."""
    return read_event_csv(spark, paths).select(
        *RAW_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _splits(rows: DataFrame) -> DataFrame:
    """Per split of a file, the id of its first row and the number of rows in the file's earlier splits."""
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")


def _line_no() -> Column:
    return (F.col("_id") - F.col("_first") + F.col("_before") + 2).cast("int").alias("line_no")


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of one or more delivered files with their line number (the header is line 1).

    A CSV scan reads each split of a file in order, one split per task.
    Within a split, ``monotonically_increasing_id`` numbers rows
    consecutively, so a row's offset in its split is its id minus the split's
    first id; the rows of the file's earlier splits (ordered by byte offset,
    ``_metadata.file_block_start``) are counted on a per-split table of a few
    rows per file and added.  Everything stays in the JVM.  ``_file`` names
    the file each row came from.
    """
    rows = _scanned(spark, paths)
    return rows.join(F.broadcast(_splits(rows)), ["_file", "_block"]).select(*RAW_SCHEMA.fieldNames(), _line_no(), "_file")


def _plain_path(address: str) -> str:
    """A path or URI without its scheme, for matching (``file:///a`` and ``/a`` agree)."""
    return re.sub("^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", address)


def chunk_rows(spark: SparkSession, chunk: list, resolve_path) -> DataFrame:
    """Several deliveries read in one scan, as events-table rows without blank lines; all rows of a delivery in one task.

    A file delivered twice yields its lines twice.  A landed file may be a
    single file or a folder of part files, so each file is matched on its own
    path or on its folder, written as Spark reports it: an address with
    special characters escaped.  Lines are numbered once they are dealt out by
    delivery, so that the files are read only once.
    """
    list_in_few_tasks(spark)
    address = spark._jvm.org.apache.hadoop.fs.Path
    landed = {r.src_file: resolve_path(r.src_file) for r in chunk}
    delivered: dict[str, list[tuple]] = {}
    for r in chunk:
        delivered.setdefault(_plain_path(address(landed[r.src_file]).toUri().toString()), []).append((r.delivery_id, r.src_file))
    rows = _scanned(spark, sorted(set(landed.values())))
    # Without a host, an address may be written ``file:///a`` or ``file:/a``.
    files = [
        (written, number, *delivery)
        for number, file in enumerate(rows.inputFiles())
        for written in {file, file.replace(":///", ":/", 1)}
        for path in (_plain_path(file), _plain_path(file).rpartition("/")[0])
        for delivery in delivered.get(path, ())
    ]
    known = spark.createDataFrame(files, "_file string, _number int, delivery_id bigint, src_file string")
    tasks = min(len(chunk), 4 * spark.sparkContext.defaultParallelism)
    in_file = Window.partitionBy("delivery_id", "_number").orderBy("_block", "_id")
    return (
        rows.join(F.broadcast(known), "_file").drop("_file").repartition(tasks, "delivery_id")
        .withColumn("line_no", F.row_number().over(in_file) + 1).where(~is_blank())
        .select("delivery_id", "src_file", "line_no", "ts", "uid", "eid", "type")
    )


def append_each(spark: SparkSession, rows: DataFrame, order: list[int], table_path: str, table_format: str) -> None:
    """Append deliveries one by one in the given order, after one job has written a file for each of them.

    The job writes beside the table.  Moving a finished file into the table is
    what appends its delivery: at once and whole.  Each file gets a later time
    and name than the one before, as streams take files in order of their time.
    All ``rows`` of a delivery are in one task, as ``chunk_rows`` leaves them.
    """
    address = spark._jvm.org.apache.hadoop.fs.Path
    beside = address(f"{table_path.rstrip('/')}_arriving/{uuid.uuid4().hex}")
    # Nobody reads this folder before the job has ended, so each task may put its own files in place (version 2).
    rows.withColumn("_delivery", F.col("delivery_id")).write.format(table_format).option(
        "maxRecordsPerFile", 0
    ).option("mapreduce.fileoutputcommitter.algorithm.version", 2).partitionBy("_delivery").save(beside.toString())
    store = beside.getFileSystem(spark._jsc.hadoopConfiguration())
    found = (f.getPath() for f in store.globStatus(address(beside, "_delivery=*/part-*")))
    written = {int(f.getParent().getName().removeprefix("_delivery=")): f for f in found}
    last = 0
    for number, delivery_id in enumerate(order):
        if delivery_id in written:
            file, last = written[delivery_id], max(last + 1, time.time_ns() // 1_000_000)
            store.setTimes(file, last, -1)
            if not store.rename(file, address(table_path, f"{last}-{number:08d}-{file.getName()}")):
                raise OSError(f"delivery {delivery_id} could not be moved to {table_path}")
    store.delete(beside, True)


def ingest_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    resolve_path,
    table_path: str,
    stop_after: int | None = None,
    deliveries_per_commit: int = 1,
    table_format: str = "parquet",
    deliveries_per_job: int = 5000,
) -> int:
    """Append pending deliveries to the events table in arrival order.

    ``deliveries`` has ``delivery_id``, ``src_file`` and ``arrived_at``;
    ``resolve_path(src_file)`` gives where that file landed.  With one
    delivery per commit (the default) each delivery is one file that is
    appended by itself, so readers and file streams see whole deliveries in
    arrival order; up to ``deliveries_per_job`` of these files are written by
    one job.  For backfills, ``deliveries_per_commit`` appends groups of
    consecutive deliveries at once; the table holds the same rows, but a
    stream that reads it sees no order within a group.  ``stop_after`` limits how many are appended in this call, to
    resume later.  ``table_format`` is one of Spark's file formats.  Returns the number appended.
    """
    done = read_events_table(spark, ensure_dir(spark, table_path), table_format).select("delivery_id").distinct()
    waiting = (
        deliveries.select("delivery_id", "src_file", "arrived_at").join(done, "delivery_id", "left_anti")
        .orderBy("arrived_at", "delivery_id")
    )
    pending = (waiting if stop_after is None else waiting.limit(stop_after)).collect()
    step = deliveries_per_commit if deliveries_per_commit > 1 else deliveries_per_job
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        rows = chunk_rows(spark, chunk, resolve_path)
        if deliveries_per_commit > 1:
            rows.write.format(table_format).mode("append").save(table_path)
        else:
            append_each(spark, rows, [r.delivery_id for r in chunk], table_path, table_format)
    return len(pending)


def read_events_table(spark: SparkSession, table_path: str, table_format: str = "parquet") -> DataFrame:
    return spark.read.format(table_format).schema(EVENTS_SCHEMA).load(table_path)
