"""Data-quality and delivery reports over the loaded activity files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpwise.functions.timeparse import strict_event_time
from helpwise.operators import cleaning
from helpwise.operators.skew import salted_join
from helpwise.params import READ
from helpwise.session import stored
from helpwise.sources import tables

DELIVERY_ORDER = ("arrived_at", "delivery_id")


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against loaded line counts per delivery, and repeat deliveries."""
    loaded = tables.faq_events(spark, folder).groupBy("src_file").agg(
        F.countDistinct("line_no").alias("actual_rows")
    )
    files = tables.event_files(spark, folder)
    nth = Window.partitionBy("src_file").orderBy(*DELIVERY_ORDER)
    d = files.join(loaded, "src_file", "left").withColumn(
        "actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("declared_rows").isNull(), "missing_count")
        .when(F.col("actual_rows") < F.col("declared_rows"), "short")
        .when(F.col("actual_rows") > F.col("declared_rows"), "extra")
        .otherwise("ok")
    )
    return d.select(
        "delivery_id", "src_file", "arrived_at", "declared_rows", "actual_rows",
        F.row_number().over(nth).cast("int").alias("delivery_no"), status.alias("status"),
    )


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, clean, ignored and rejected by reason, and reads of unknown FAQs.

    Lines are classified where they are read, so that only their class and read
    id are compared for copies.  They are counted per (file, read id), and only
    that small summary is matched against the catalog.
    """
    raw = tables.faq_events(spark, folder).withColumn("status", cleaning.line_status())
    clean_read = (F.col("status") == "clean") & (F.col("type") == READ)
    lines = cleaning.distinct_lines(raw.select(
        "src_file", "line_no", "status", clean_read.alias("_clean_read"), F.when(clean_read, F.col("eid")).alias("read_eid")
    ))
    per = lines.groupBy("src_file", "read_eid").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s)
          for s in ("clean", "ignored", "blank", "type_variant", "bad_ts", "null_uid")],
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_clean_read"), 1)).alias("_reads"),
    )
    # A read whose id is missing (null) names no catalog article either.
    catalog = tables.faq_articles(spark, folder).select(F.col("eid").alias("read_eid"), F.lit(1).alias("_known"))
    per = per.join(catalog, "read_eid", "left")
    cols = ["lines", "clean", "ignored", "blank", "type_variant", "bad_ts", "null_uid"]
    return per.groupBy("src_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
        F.sum(F.when(F.col("_known").isNull(), F.col("_reads")).otherwise(0)).cast("bigint").alias("unknown_faq"),
    ).select("src_file", *cols, "unknown_faq")


def _running_extreme_before(df: DataFrame, value: str, order: tuple[str, ...], name: str,
                            slice_col: Column) -> DataFrame:
    """Greatest ``value`` over all rows strictly before each row in ``order``.

    A global running maximum would need every row on one task.  Rows are cut
    into slices (``slice_col`` must grow with the order); the window runs per
    slice and each slice's maximum is carried over the small per-slice table.
    """
    d = df.withColumn("_gs", slice_col)
    within = F.max(value).over(
        Window.partitionBy("_gs").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_within", within)
    per_slice = d.groupBy("_gs").agg(F.max(value).alias("_smax"))
    carried = per_slice.withColumn(
        "_carried",
        F.max("_smax").over(Window.orderBy("_gs").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_gs", "_carried")
    return (
        d.join(carried, "_gs", "left")
        .withColumn(name, F.greatest("_within", "_carried"))
        .drop("_gs", "_within", "_carried")
    )


def delivery_watermarks(spark: SparkSession, folder: str, per_file: DataFrame, delay_seconds: int,
                        slice_seconds: int = 86400) -> DataFrame:
    """Deliveries with the watermark they meet: the latest event time of all earlier ones minus the delay.

    ``per_file`` has each file's latest clean event time as ``_file_max``, so
    the running maximum runs over deliveries, not events.
    """
    files = tables.event_files(spark, folder).select("delivery_id", "src_file", "arrived_at")
    d = files.join(per_file, "src_file", "left")
    slice_col = F.floor(F.unix_seconds("arrived_at") / slice_seconds)
    d = _running_extreme_before(d, "_file_max", DELIVERY_ORDER, "_max_before", slice_col)
    return d.withColumn("watermark", F.col("_max_before") - F.make_dt_interval(secs=F.lit(delay_seconds)))


def clean_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reads and tickets, one per file line, with the line they came from."""
    scored = tables.faq_events(spark, folder).where(F.col("type").isin(*cleaning.SCORED_TYPES))
    lines = scored.select("src_file", "line_no", strict_event_time("ts").alias("eventTime"), "uid", "eid", "type")
    return cleaning.distinct_lines(lines).where(F.col("uid").isNotNull() & F.col("eventTime").isNotNull())


def _latest_per_file(clean_rows: DataFrame) -> DataFrame:
    """One row per file, stored: it gives watermarks, the test for hot files and totals."""
    return stored(clean_rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.max("eventTime").alias("_file_max")
    ))


def delivered_events(spark: SparkSession, folder: str, delay_seconds: int = 300) -> DataFrame:
    """Clean events of every delivery, each with the watermark that it met on arrival (null for the first)."""
    clean_rows = clean_file_lines(spark, folder)
    per_file = _latest_per_file(clean_rows)
    marks = delivery_watermarks(spark, folder, per_file, delay_seconds).select("delivery_id", "src_file", "watermark")
    counts = per_file.select("src_file", F.col("clean_rows").alias("_rows"))
    return salted_join(clean_rows, marks, "src_file", how="inner", counts=counts).select(
        "delivery_id", "src_file", "line_no", "eventTime", "uid", "eid", "type", "watermark"
    )


def late_arrival_report(spark: SparkSession, folder: str, delay_seconds: int = 300,
                        slice_seconds: int = 86400) -> DataFrame:
    """Per delivery: clean rows, the watermark a streaming scorer would hold, late rows.

    Late rows are counted by joining each file's clean rows with the at most
    few deliveries of that file.
    """
    clean_rows = clean_file_lines(spark, folder).select("src_file", "eventTime")
    per_file = _latest_per_file(clean_rows)
    d = delivery_watermarks(spark, folder, per_file, delay_seconds, slice_seconds)
    late = (
        salted_join(clean_rows, d.select("delivery_id", "src_file", "watermark"), "src_file", how="inner",
                    counts=per_file.select("src_file", F.col("clean_rows").alias("_rows")))
        .where(F.col("eventTime") <= F.col("watermark"))
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return d.join(late, "delivery_id", "left").select(
        "delivery_id", "src_file", "arrived_at",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        "watermark",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def faq_read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reads and readers of every catalog article, including unread ones."""
    reads = cleaning.clean_lines(tables.faq_events(spark, folder)).where(F.col("type") == READ)
    per = reads.groupBy("eid").agg(F.count(F.lit(1)).alias("reads"), F.countDistinct("uid").alias("readers"))
    art = tables.faq_articles(spark, folder).select("eid", "title", "category", "retired_at")
    return art.join(per, "eid", "left").select(
        "eid", "title", "category", F.col("retired_at").isNotNull().alias("retired"),
        F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"),
        F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers"),
    )


def orphan_faq_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of FAQ ids missing from the catalog (a missing, null id included)."""
    reads = cleaning.clean_lines(tables.faq_events(spark, folder)).where(F.col("type") == READ)
    per = reads.groupBy("eid").agg(
        F.count(F.lit(1)).alias("reads"), F.countDistinct("uid").alias("readers"),
        F.min("eventTime").alias("first_seen"), F.max("eventTime").alias("last_seen"),
    )
    art = tables.faq_articles(spark, folder).select("eid")
    return per.join(art, "eid", "left_anti")
